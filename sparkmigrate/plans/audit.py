"""Dry run of a migration: every value that the rules change, old beside new, without writing anything.

Each value is judged in the row that holds both versions: the rule folds keep the original value and position, so nothing
has to be matched up again afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmigrate.operators import extract as X
from sparkmigrate.operators import metadata as M
from sparkmigrate.operators import rules as RU
from sparkmigrate.operators import workflow as W
from sparkmigrate.plans.context import ProcessRun
from sparkmigrate.plans.migrate import owned_documents, with_target_ids
from sparkmigrate.sources import metadata as S

COLUMNS = ["process_id", "item", "section", "pos", "old_value", "new_value"]


def _change(item: str, old: Column, new: Column) -> Column:
    return F.struct(F.lit(item).alias("item"), old.cast("string").alias("old_value"), new.cast("string").alias("new_value"))


def _changed(df: DataFrame, changes: list[Column], section: Column | int = 0, pos: Column | int = 0) -> DataFrame:
    """The changes of each row whose values differ; null differs from empty text."""
    every = F.filter(F.array(*changes), lambda c: ~c["old_value"].eqNullSafe(c["new_value"]))
    return df.select("process_id", F.lit(section).cast("int").alias("section"), F.lit(pos).cast("int").alias("pos"), F.explode(every).alias("c")) \
        .select("process_id", "c.item", "section", "pos", "c.old_value", "c.new_value")


def reference_changes(fin: DataFrame) -> DataFrame:
    """Renamed projects, rulesets and dockets."""
    d = F.col("doc")
    return _changed(fin, [
        _change("project", d["project"]["title"], F.col("new_project")),
        _change("ruleset", d["ruleset"]["_name"], F.col("new_ruleset")), _change("ruleset_file", d["ruleset"]["_filename"], F.col("new_ruleset_file")),
        _change("docket", d["docket"]["_name"], F.col("new_docket")), _change("docket_file", d["docket"]["_file"], F.col("new_docket_file"))])


def property_changes(fin: DataFrame, rules: DataFrame) -> DataFrame:
    """Rewritten property names and values."""
    old = X.extract_properties(fin, ("process_id", "rule_name")).withColumn("old_name", F.col("name")).withColumn("old_value", F.col("value"))
    return _changed(RU.rewrite_properties(old, rules), [
        _change("property_name", F.col("old_name"), F.col("name")), _change("property_value", F.col("old_value"), F.col("value"))], pos=F.col("pos"))


def step_changes(fin: DataFrame, rules: DataFrame) -> DataFrame:
    """Changed, inserted and deleted steps, and those opened because their workflow was stalled."""
    ruled = W.apply_step_rules(X.with_steps(fin), rules)

    def by_pos(steps: Column) -> Column:
        return F.map_from_entries(F.transform(steps, lambda s: F.struct(s["pos"], F.struct(s["title"], s["step_order"], s["status"]))))

    both = ruled.select("process_id", by_pos(F.col("steps")).alias("old"), by_pos(W.reopen_stalled(F.col("final_steps"))).alias("new")) \
        .select("process_id", "old", "new", F.explode(F.array_union(F.map_keys("old"), F.map_keys("new"))).alias("pos")) \
        .select("process_id", "pos", F.element_at("old", F.col("pos")).alias("old"), F.element_at("new", F.col("pos")).alias("new"))
    return _changed(both, [_change(f"step_{name}", F.col("old")[field], F.col("new")[field])
                           for name, field in (("title", "title"), ("order", "step_order"), ("status", "status"))], pos=F.col("pos"))


def metadata_changes(run: ProcessRun, fin: DataFrame) -> DataFrame:
    """Changed, added and deleted metadata fields of main and anchor documents."""
    owned = owned_documents(run.parsed_documents, fin)
    judged = M.judge_fields(S.read_metadata(owned, ("rule_name",)), S.metadata_sections(owned, ("rule_name",)), M.normalized_rules(run.t.metadata_rules))
    old, new = F.when(F.col("born") == 0, F.col("value")), F.when(~F.col("result.deleted"), F.col("result.value"))
    return _changed(judged.where("doc = 'main'"), [_change("main_metadata", old, new)], F.col("section_pos"), F.col("pos")).unionByName(
        _changed(judged.where("doc = 'anchor'"), [_change("anchor_metadata", old, new)], F.col("section_pos"), F.col("pos")))


def audit_rule_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every reference, property, step and metadata value that the import would change."""
    run = ProcessRun(spark, tables_dir)
    run.stage_judged()
    fin = with_target_ids(run)
    parts = [reference_changes(fin), property_changes(fin, run.t.property_rules), step_changes(fin, run.t.step_rules), metadata_changes(run, fin)]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.select(*COLUMNS)
