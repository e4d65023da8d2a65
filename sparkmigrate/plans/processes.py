"""Process-import jobs: reading and unnesting exports, rules, workflows and the reports built on
them. Every function takes ``(spark, tables_dir, ...)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmigrate.functions.columns import not_blank
from sparkmigrate.operators import extract as X
from sparkmigrate.operators import reconcile as R
from sparkmigrate.operators import rules as RU
from sparkmigrate.operators import workflow as W
from sparkmigrate.plans.context import ProcessRun
from sparkmigrate.sources import exports as E
from sparkmigrate.sources.listing import DEFAULT_ROOT
from sparkmigrate.sources.tables import Tables


def current_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current version of every export file: latest landing, ties by greatest XML."""
    return E.current_exports(Tables(spark, tables_dir).process_exports)


def reexported_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export files that landed more than once: row and version counts, first and last landing,
    and whether the current XML differs from the earliest one."""
    pe = Tables(spark, tables_dir).process_exports
    first = F.min(F.struct("modified", "xml"))
    last = F.max(F.struct("modified", "xml"))
    return (
        pe.groupBy("export_path")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("modified", F.sha2("xml", 256)).alias("versions"),
            F.min("modified").alias("first_modified"),
            F.max("modified").alias("last_modified"),
            (F.sha2(last["xml"], 256) != F.sha2(first["xml"], 256)).alias("changed"),
        )
        .where(F.col("rows") > 1)
    )


def read_process_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One typed header row per current export, with a ``parsed`` flag for bad documents."""
    return E.read_process_exports(Tables(spark, tables_dir).process_exports)


def extract_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed workflow steps of every well-formed current export, in list order."""
    return X.extract_steps(ProcessRun(spark, tables_dir).parsed)


def extract_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Process properties of every well-formed current export, values kept as text."""
    return X.extract_properties(ProcessRun(spark, tables_dir).parsed)


def extract_journal(spark: SparkSession, tables_dir: str, run_ts: str | None = None) -> DataFrame:
    """Journal entries; a missing or invalid date becomes the import time."""
    run = ProcessRun(spark, tables_dir, run_ts=run_ts)
    return X.extract_journal(run.parsed, run.run_ts_col())


def extract_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The project embedded in each well-formed export."""
    return X.extract_projects(ProcessRun(spark, tables_dir).parsed).select(
        "export_path", "title", "archived", "file_format_internal", "pages", "volumes",
        "dms_import_timeout", "start_date", "institution", "file_groups",
    )


def extract_file_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File groups of each embedded project."""
    return X.extract_file_groups(ProcessRun(spark, tables_dir).parsed)


def resolve_profile(spark: SparkSession, tables_dir: str, chosen: str | None = None) -> DataFrame:
    """The rule profile of each export with a project title: named, or autodetected by title."""
    run = ProcessRun(spark, tables_dir, chosen=chosen)
    return run.profiled(run.parsed.where(F.col("project").isNotNull())).select("export_path", "project", "rule_name")


def apply_privacy_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Journal entries and step users left after each profile's privacy flags."""
    return RU.privacy_counts(ProcessRun(spark, tables_dir).parsed_profiled)


def remap_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export's project title after the first matching project rule of its profile."""
    run = ProcessRun(spark, tables_dir)
    df = run.profiled(run.parsed.where(F.col("project").isNotNull()))
    return RU.remap_name(df, run.t.name_rules, "project", "project", "new_project").select(
        "export_path", "project", "new_project")


def remap_rulesets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export's ruleset name and file after the first matching ruleset rule."""
    run = ProcessRun(spark, tables_dir)
    df = run.parsed_profiled.withColumn("ruleset", F.col("doc.ruleset._name")).withColumn(
        "file", F.col("doc.ruleset._filename"))
    return RU.remap_name(df, run.t.name_rules, "ruleset", "ruleset", "new_ruleset", "file", "new_file").select(
        "export_path", "ruleset", "file", "new_ruleset", "new_file")


def remap_dockets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each export's docket (default docket when absent) after the first matching docket rule."""
    run = ProcessRun(spark, tables_dir)
    df = RU.with_default_docket(run.parsed_profiled, "docket", "file")
    return RU.remap_name(df, run.t.name_rules, "docket", "docket", "new_docket", "file", "new_file").select(
        "export_path", "docket", "file", "new_docket", "new_file")


def rewrite_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Property names and values after every property rule of the profile, in order."""
    run = ProcessRun(spark, tables_dir)
    out = RU.rewrite_properties(X.extract_properties(run.parsed_profiled, ("rule_name",)), run.t.property_rules)
    return out.select("export_path", "pos", "name", "value")


def _ruled_steps(run: ProcessRun, actions=None, catalog=None) -> DataFrame:
    df = X.with_steps(run.parsed_profiled)
    return W.apply_step_rules(df, run.t.step_rules, catalog, actions)


def change_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps after the profile's change rules."""
    out = _ruled_steps(ProcessRun(spark, tables_dir), ("change",))
    return X.explode_steps(out, "final_steps").select("export_path", "pos", "title", "priority", "step_order", "status")


def insert_steps_before(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps after the profile's insert-before rules; new steps are appended."""
    out = _ruled_steps(ProcessRun(spark, tables_dir), ("insertbefore",))
    return X.explode_steps(out, "final_steps").select("export_path", "pos", "title", "priority", "step_order", "status")


def insert_steps_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps after the profile's insert-after rules; new steps are appended."""
    out = _ruled_steps(ProcessRun(spark, tables_dir), ("insertafter",))
    return X.explode_steps(out, "final_steps").select("export_path", "pos", "title", "priority", "step_order", "status")


def delete_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps left after the profile's delete rules (marked first, removed at the end)."""
    out = _ruled_steps(ProcessRun(spark, tables_dir), ("delete",))
    return X.explode_steps(out, "final_steps").select("export_path", "pos", "title", "status")


def replace_step_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step user groups after change rules that list groups, resolved against the target."""
    run = ProcessRun(spark, tables_dir)
    rules = run.t.step_rules.where(F.coalesce(F.size("groups") > 0, F.lit(False)))
    df = X.with_steps(run.parsed_profiled)
    out = W.apply_step_rules(df, rules, run.t.target_catalog, ("change",))
    return X.explode_steps(out, "final_steps").select("export_path", "pos", "groups")


def apply_step_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Steps after all step rules of the profile, mixed actions in order."""
    out = _ruled_steps(ProcessRun(spark, tables_dir))
    return X.explode_steps(out, "final_steps").select("export_path", "pos", "title", "step_order", "status")


def classify_workflows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed, in-progress and locked step counts and the stalled flag of each export."""
    df = X.with_steps(ProcessRun(spark, tables_dir).parsed)
    return df.select("export_path", *W.workflow_counts(F.col("steps")))


def reopen_stalled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final steps after the rules, with the first locked step of stalled workflows opened."""
    out = _ruled_steps(ProcessRun(spark, tables_dir)).withColumn("final_steps", W.reopen_stalled(F.col("final_steps")))
    return X.explode_steps(out, "final_steps").select("export_path", "pos", "title", "status", "reopened")


def step_rule_match_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many exports of its profile each usable step rule fires on (0 when never)."""
    run = ProcessRun(spark, tables_dir)
    out = _ruled_steps(run)
    fired = out.select("rule_name", F.explode_outer("fired_rules").alias("seq")).where("seq is not null").groupBy("rule_name", "seq").agg(
        F.count(F.lit(1)).alias("exports"))
    rules = (
        run.t.step_rules.dropDuplicates(["rule_name", "seq"])
        .where(not_blank("match_title"))
        .join(run.t.profiles.select("rule_name").distinct(), "rule_name", "left_semi")
        .select("rule_name", "seq")
    )
    return rules.join(fired, ["rule_name", "seq"], "left").select(
        "rule_name", "seq", F.coalesce("exports", F.lit(0).cast("bigint")).alias("exports"))


def _finished_final(run: ProcessRun) -> DataFrame:
    df = W.apply_step_rules(run.finished_steps, run.t.step_rules)
    return df.withColumn("reopened_steps", W.reopen_stalled(F.col("final_steps")))


def stalled_workflows_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target project: processes, stalled before rules, stalled after rules, reopened."""
    df = _finished_final(ProcessRun(spark, tables_dir))
    before = W.is_stalled(F.col("steps"))
    after = W.is_stalled(F.col("final_steps"))
    reopened = F.exists("reopened_steps", lambda s: s["reopened"])
    return df.groupBy(F.col("new_project").alias("project")).agg(
        F.count(F.lit(1)).alias("processes"),
        F.count_if(before).alias("stalled_before"),
        F.count_if(after).alias("stalled_after"),
        F.count_if(reopened).alias("reopened"),
    )


def step_status_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After migrating: steps per target project and status, and reopened workflows per project."""
    df = _finished_final(ProcessRun(spark, tables_dir)).select(
        F.col("new_project").alias("project"), "reopened_steps")
    per_project = df.groupBy("project").agg(
        F.count_if(F.exists("reopened_steps", lambda s: s["reopened"])).alias("reopened"))
    steps = X.explode_steps(df, "reopened_steps", ("project",)).groupBy("project", "status").agg(F.count(F.lit(1)).alias("steps"))
    return steps.join(per_project, steps["project"].eqNullSafe(per_project["project"])).select(
        steps["project"], "status", "steps", "reopened")


def import_outcomes(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """FINISH or ERROR with a reason for every manifest folder; nothing is written."""
    return R.import_outcomes(ProcessRun(spark, tables_dir, root=root).judged)


def import_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome counts per original project, status and reason."""
    judged = ProcessRun(spark, tables_dir).judged
    project = F.when(F.col("parsed"), F.col("doc.project.title"))
    return judged.groupBy(project.alias("project"), "status", "reason").agg(F.count(F.lit(1)).alias("folders"))


def split_id_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept-id conflicts: ids already in the target or taken by an earlier export path."""
    run = ProcessRun(spark, tables_dir)
    return R.split_id_conflicts(run.parsed, run.t.target_processes)


def assign_process_ids(spark: SparkSession, tables_dir: str, new_ids: bool = False) -> DataFrame:
    """Old-to-new process id map: kept source ids, or dense new ids above the target's largest."""
    run = ProcessRun(spark, tables_dir, keep_ids=not new_ids)
    return R.assign_process_ids(run.judged, run.t.target_processes, new_ids)


# Reference SQL (DuckDB) for the landing-log reports, over a view named process_exports.
CURRENT_EXPORTS_SQL = """
WITH ranked AS (
    SELECT export_path, folder, modified, xml,
           row_number() OVER (PARTITION BY export_path ORDER BY modified DESC, xml DESC) AS rn
    FROM process_exports
), versions AS (
    SELECT export_path, count(*) AS versions
    FROM (SELECT DISTINCT export_path, modified, xml FROM process_exports) v
    GROUP BY export_path
)
SELECT r.export_path, r.folder, r.modified, r.xml, v.versions
FROM ranked r JOIN versions v USING (export_path)
WHERE r.rn = 1
"""

REEXPORTED_FOLDERS_SQL = """
WITH stats AS (
    SELECT export_path, count(*) AS rows, min(modified) AS first_modified, max(modified) AS last_modified
    FROM process_exports GROUP BY export_path HAVING count(*) > 1
), versions AS (
    SELECT export_path, count(*) AS versions
    FROM (SELECT DISTINCT export_path, modified, xml FROM process_exports) v
    GROUP BY export_path
), latest AS (
    SELECT export_path, xml FROM (
        SELECT export_path, xml,
               row_number() OVER (PARTITION BY export_path ORDER BY modified DESC, xml DESC) AS rn
        FROM process_exports) WHERE rn = 1
), earliest AS (
    SELECT export_path, xml FROM (
        SELECT export_path, xml,
               row_number() OVER (PARTITION BY export_path ORDER BY modified ASC, xml ASC) AS rn
        FROM process_exports) WHERE rn = 1
)
SELECT s.export_path, s.rows, v.versions, s.first_modified, s.last_modified, l.xml <> e.xml AS changed
FROM stats s JOIN versions v USING (export_path) JOIN latest l USING (export_path)
JOIN earliest e USING (export_path)
"""
