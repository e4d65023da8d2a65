"""Two installations moved into one target: the first keeps its process ids, the second gets new ones above all others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmigrate.functions.ids import dense_rank_ids
from sparkmigrate.operators import extract as X
from sparkmigrate.operators import reconcile as R
from sparkmigrate.operators import workflow as W
from sparkmigrate.plans.context import ProcessRun
from sparkmigrate.plans.entities import extended_catalog, new_entities
from sparkmigrate.plans.migrate import final_journal, final_properties, final_steps, with_target_ids
from sparkmigrate.session import new_run_folder, stage_table
from sparkmigrate.sinks.tables import read_table, write_new_run
from sparkmigrate.sources.parsed import stage_parsed_exports

#: What the rules and tables of an import need to know of an accepted export.
EXPORT_COLUMNS = ["installation", "process_id", "source_id", "export_path", "folder", "doc", "project", "rule_name", "skip_journal", "skip_users",
                  "new_project", "new_ruleset", "new_ruleset_file", "new_docket", "new_docket_file"]


def accepted_exports(run: ProcessRun) -> DataFrame:
    """The exports of both installations that enter the target, with their final ids; written once.

    Exports of the partner need no free id, since each gets a new one by its rank.
    """
    source = with_target_ids(run).withColumn("installation", F.lit("source"))
    parsed = stage_parsed_exports(run.t.partner_exports, "partner_exports")
    partner = R.check_exports(parsed).where("check is null").withColumn("source_id", F.col("id")).withColumn("project", F.col("doc.project.title"))
    top = run.t.target_processes.select("process_id").union(source.select("process_id")).agg(F.max("process_id")).first()[0] or 0
    ids = dense_rank_ids(partner.select("source_id", "export_path"), ["source_id", "export_path"], int(top), "process_id")
    partner = run.renamed(run.profiled(partner.join(ids.select("export_path", "process_id"), "export_path"))).withColumn("installation", F.lit("partner"))
    return stage_table(source.select(EXPORT_COLUMNS).union(partner.select(EXPORT_COLUMNS)), "accepted_exports")


def merge_installations(spark: SparkSession, tables_dir: str, target_dir: str | None = None, run_ts: str | None = None) -> DataFrame:
    """Write the processes of both installations under their final ids, and return all processes of the target afterwards.

    Also writes steps, properties, journal, the map from partner ids to new ids, and the catalog, in which each missing
    entity is created once for both.
    """
    run = ProcessRun(spark, tables_dir, run_ts=run_ts)
    run.stage_judged()
    both = accepted_exports(run)
    run.finished = both
    counted = W.apply_step_rules(X.with_steps(both), run.t.step_rules)
    none = F.lit(None)
    processes = counted.select("process_id", "installation", "source_id", F.col("doc.title").alias("title"), F.col("new_project").alias("project"),
                               F.size("final_steps").alias("steps")).unionByName(run.t.target_processes.select(
        "process_id", F.lit("target").alias("installation"), none.cast("bigint").alias("source_id"), "title",
        F.col("project_title").alias("project"), none.cast("int").alias("steps")))
    folder = target_dir or new_run_folder(spark, "merge_installations")
    write_new_run(spark, {
        "processes": processes, "steps": final_steps(run.t, both), "properties": final_properties(run.t, both),
        "journal": final_journal(both, run.run_ts_col()), "catalog": extended_catalog(run.t.target_catalog, new_entities(run)),
        "partner_ids": both.where("installation = 'partner'").select("export_path", "source_id", "process_id")}, folder)
    return read_table(spark, folder, "processes")
