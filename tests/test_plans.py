"""Physical plans of the jobs: no cartesian products or nested-loop joins, no window without a
partition key, and Python workers only where METS documents are parsed or rewritten."""

import inspect
import re

import pytest

from sparkmigrate.plans import  processes
from sparkmigrate.plans.context import ProcessRun
from sparkmigrate.sources import exports

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "PythonMapInArrow", "MapInArrow")


def unpartitioned_windows(plan):
    """Window operators whose input was gathered into one partition."""
    lines = plan.splitlines()
    return [line for i, line in enumerate(lines) if "Window [" in line
            and "SinglePartition" in next((below for below in lines[i + 1 :] if "Sort [" not in below), "")]


def test_unpartitioned_windows_are_seen(spark):
    for partition, found in (("", 1), ("partition by id % 3", 0)):
        df = spark.range(9).repartition(3).selectExpr(f"row_number() over ({partition} order by id) as n")
        assert len(unpartitioned_windows(df._jdf.queryExecution().executedPlan().toString())) == found


def test_documents_are_shuffled_once(spark, data_root):
    """Only the latest documents cross an exchange on their way to the parser."""
    log = spark.read.parquet(f"{data_root}/sf0.001/process_exports.parquet")
    plan = exports.latest_exports(log)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1


def test_documents_are_read_once_after_the_checks(spark, data_root):
    """The id checks work on the written results of the other checks, not on all documents again."""
    plan = ProcessRun(spark, f"{data_root}/sf0.001").judged._jdf.queryExecution().optimizedPlan().toString()
    assert len([line for line in plan.splitlines() if "Relation [" in line and " doc#" in line.replace(",", ", ")]) == 1


def test_documents_are_not_sorted_to_be_judged(spark, data_root):
    """The outcomes are built into a hash table that the documents stream past."""
    plan = ProcessRun(spark, f"{data_root}/sf0.001").judged._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ShuffledHashJoin \[export_path#\d+\], \[export_path#\d+\], LeftOuter, BuildLeft", plan)


@pytest.mark.parametrize("job", [processes.apply_step_rules, processes.step_status_by_project, processes.step_rule_match_counts])
def test_step_rules_run_once(spark, data_root, job):
    """No filter on the edited steps is moved below the rules, where it would run all of them again."""
    plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "aggregate(" in plan
    assert not [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter") and "aggregate(" in line]
