"""Shared building blocks of the process-import jobs: the current parsed exports, their outcomes,
profiles and renamed references, built once per job from the input tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmigrate.operators.extract import with_steps
from sparkmigrate.operators.reconcile import finished, judge_exports
from sparkmigrate.operators.rules import attach_profile, remap_name, with_default_docket
from sparkmigrate.session import new_run_folder
from sparkmigrate.sources.listing import DEFAULT_ROOT
from sparkmigrate.sources.parsed import current_parsed_documents, current_parsed_exports
from sparkmigrate.sources.tables import Tables


def rename_references(df: DataFrame, name_rules: DataFrame) -> DataFrame:
    """Add the renamed project, ruleset and docket of parsed exports with a ``rule_name``:
    ``new_project``, ``new_ruleset``/``new_ruleset_file`` and ``new_docket``/``new_docket_file``
    (an export without a docket gets the default docket first)."""
    df = remap_name(df, name_rules, "project", "project", "new_project")
    df = df.withColumn("ruleset", F.col("doc.ruleset._name")).withColumn("ruleset_file", F.col("doc.ruleset._filename"))
    df = remap_name(df, name_rules, "ruleset", "ruleset", "new_ruleset", "ruleset_file", "new_ruleset_file")
    df = with_default_docket(df)
    return remap_name(df, name_rules, "docket", "docket", "new_docket", "docket_file", "new_docket_file")


class ProcessRun:
    """Lazily built frames of one process import over the tables in ``tables_dir``.

    ``chosen`` names a rule profile (null autodetects it from the original project title),
    ``keep_ids`` keeps source process ids, ``run_ts`` is the import time (default: now).
    """

    def __init__(self, spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT,
                 chosen: str | None = None, keep_ids: bool = True, run_ts: str | None = None,
                 replace: bool = False):
        self.spark = spark
        self.t = Tables(spark, tables_dir)
        self.root = root
        self.chosen = chosen
        self.keep_ids = keep_ids
        self.run_ts = run_ts
        self.replace = replace

    def run_ts_col(self) -> Column:
        return F.current_timestamp() if self.run_ts is None else F.lit(self.run_ts).cast("timestamp")

    @cached_property
    def current(self) -> DataFrame:
        """Every current export (any folder) with ``doc`` and ``parsed``; only exports that landed since the last job are parsed."""
        return current_parsed_exports(self.t)

    @cached_property
    def parsed(self) -> DataFrame:
        """Current, well-formed exports (any folder) with ``doc`` and ``project``."""
        return self.current.where("parsed").withColumn("project", F.col("doc.project.title"))

    def profiled(self, df: DataFrame) -> DataFrame:
        return attach_profile(df, self.t.profiles, self.chosen)

    @cached_property
    def parsed_profiled(self) -> DataFrame:
        return self.profiled(self.parsed)

    @cached_property
    def judged(self) -> DataFrame:
        return judge_exports(self.t.export_listing, self.current, self.t.target_processes,
                             self.root, self.keep_ids, self.replace)

    @cached_property
    def finished(self) -> DataFrame:
        """FINISH exports with profile and the renamed project, ruleset and docket."""
        fin = finished(self.judged).withColumn("project", F.col("doc.project.title"))
        return self.renamed(self.profiled(fin))

    def renamed(self, df: DataFrame) -> DataFrame:
        """Add ``new_project``, ``new_ruleset``/``new_ruleset_file`` and ``new_docket``/``new_docket_file``."""
        return rename_references(df, self.t.name_rules)

    @cached_property
    def parsed_documents(self) -> DataFrame:
        """Every METS document, parsed; only those that landed since the last job are parsed."""
        return current_parsed_documents(self.t)

    def stage_judged(self) -> DataFrame:
        """Write the judged exports once and use the written table from here on.

        Must run before ``finished`` is first used. Every output of a process import starts
        from the judged exports, so staging them cuts the lineage of all of them at one point.
        """
        folder = new_run_folder(self.spark, "judged_exports")
        self.judged.write.mode("overwrite").option("compression", "zstd").parquet(folder)
        self.__dict__["judged"] = self.spark.read.parquet(folder)
        self.__dict__.pop("finished", None)
        self.__dict__.pop("finished_steps", None)
        return self.judged

    @cached_property
    def finished_steps(self) -> DataFrame:
        return with_steps(self.finished)
