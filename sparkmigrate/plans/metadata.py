"""Metadata jobs over METS documents: reading, rule edits, the search index and field profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmigrate.functions.columns import is_blank
from sparkmigrate.operators import metadata as M
from sparkmigrate.operators.metadata_documents import rewrite_documents
from sparkmigrate.sources import metadata as S
from sparkmigrate.sources.listing import DEFAULT_ROOT, numeric_folders
from sparkmigrate.sources.parsed import current_parsed_documents
from sparkmigrate.sources.tables import Tables

_FIELD_COLS = ["process_id", "doc", "section_pos", "pos", "name", "value"]


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_parsed_documents(Tables(spark, tables_dir))


def read_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field rows of every well-formed METS document."""
    return S.read_metadata(_parsed(spark, tables_dir))


def metadata_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Descriptive sections of every well-formed document, with container flag and field count."""
    return S.metadata_sections(_parsed(spark, tables_dir)).drop("first_physical")


def select_metadata(spark: SparkSession, tables_dir: str, name: str = "CatalogIDDigital",
                    position: str | None = None) -> DataFrame:
    """Fields of one name at a rule position (top, anchor, physical or all)."""
    fields = S.read_metadata(_parsed(spark, tables_dir))
    return M.select_metadata(fields, name, position).select("process_id", "doc", "section_pos", "pos", "value")


def _edit(spark: SparkSession, tables_dir: str, rule_name: str | None, actions: tuple[str, ...],
          main_required: bool) -> DataFrame:
    t = Tables(spark, tables_dir)
    parsed = _parsed(spark, tables_dir)
    fields = S.read_metadata(parsed)
    sections = S.metadata_sections(parsed)
    rules = M.normalized_rules(t.metadata_rules)
    profile = F.lit(rule_name if rule_name is not None else M.DEFAULT_PROFILE)
    if main_required:
        mains = parsed.where((F.col("doc") == "main") & F.col("ok")).select(F.col("process_id").alias("_main"))
        fields = fields.join(mains, F.col("process_id") == F.col("_main"), "left")
        sections = sections.join(mains, F.col("process_id") == F.col("_main"), "left")
        fields = fields.withColumn("rule_name", F.when(F.col("_main").isNotNull(), profile)).drop("_main")
        sections = sections.withColumn("rule_name", F.when(F.col("_main").isNotNull(), profile)).drop("_main")
    else:
        fields = fields.withColumn("rule_name", profile)
        sections = sections.withColumn("rule_name", profile)
    return M.apply_metadata_rules(fields, sections, rules, actions,
                                  rule_name if rule_name is not None else M.DEFAULT_PROFILE)


def change_metadata(spark: SparkSession, tables_dir: str, rule_name: str | None = None) -> DataFrame:
    """Field values after the profile's change rules (default profile: ``migration default``)."""
    return _edit(spark, tables_dir, rule_name, ("change",), False).select(*_FIELD_COLS)


def delete_metadata(spark: SparkSession, tables_dir: str, rule_name: str | None = None) -> DataFrame:
    """Fields left after the profile's delete rules."""
    return _edit(spark, tables_dir, rule_name, ("delete",), False).select(*_FIELD_COLS)


def add_metadata(spark: SparkSession, tables_dir: str, rule_name: str | None = None) -> DataFrame:
    """Fields appended by the profile's add rules."""
    out = _edit(spark, tables_dir, rule_name, ("add",), False)
    return out.where(F.col("born") > 0).select(*_FIELD_COLS)


def apply_metadata_rules(spark: SparkSession, tables_dir: str, rule_name: str | None = None) -> DataFrame:
    """Final fields after all the profile's metadata rules; processes without a good main file stay as read."""
    return _edit(spark, tables_dir, rule_name, M.ACTIONS, True).select(*_FIELD_COLS)


def build_metadata_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each process's metadata index: field name → values, main document first."""
    return M.build_metadata_index(S.read_metadata(_parsed(spark, tables_dir)))


def metadata_field_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per field name: occurrences, processes, distinct values and blank values."""
    fields = S.read_metadata(_parsed(spark, tables_dir))
    return fields.groupBy("name").agg(
        F.count(F.lit(1)).alias("fields"),
        F.count_distinct("process_id").alias("processes"),
        F.count_distinct("value").alias("distinct_values"),
        F.count_if(F.col("value").isNotNull() & is_blank("value")).alias("blank_values"),
    )


def approx_metadata_distinct_values(spark: SparkSession, tables_dir: str, lg_nom_entries: int = 12) -> DataFrame:
    """Distinct values per field name from mergeable theta sketches.

    A theta sketch with 2^12 nominal entries is exact below 4,096 distinct values and has a
    relative standard error of about 1.6% above; sketches merge map-side, so the estimate costs
    one small record per name and partition instead of a shuffle of all values. Sketches skip empty
    text, so every value is counted behind a sign.
    """
    fields = S.read_metadata(_parsed(spark, tables_dir))
    return fields.groupBy("name").agg(
        F.count(F.lit(1)).alias("fields"),
        F.theta_sketch_estimate(F.theta_sketch_agg(F.concat(F.lit("="), "value"), lg_nom_entries)).cast("double").alias("distinct_estimate"),
    )


def orphan_metadata_documents(spark: SparkSession, tables_dir: str, root: str = DEFAULT_ROOT) -> DataFrame:
    """Processes whose metadata cannot be edited, with the first reason that applies."""
    t = Tables(spark, tables_dir)
    parsed = _parsed(spark, tables_dir)
    per = parsed.groupBy("process_id").agg(
        F.count_if(F.col("doc") == "main").alias("mains"),
        F.count_if((F.col("doc") == "main") & F.col("ok")).alias("good_mains"),
        F.count_if((F.col("doc") == "anchor") & ~F.col("ok")).alias("bad_anchors"),
    )
    folders = numeric_folders(t.export_listing, root)
    both = folders.join(per, "process_id", "full")
    reason = (
        F.when(F.col("mains").isNull(), F.lit("no_metadata"))
        .when(F.col("mains") == 0, F.lit("no_main"))
        .when(F.col("good_mains") == 0, F.lit("main_unparsable"))
        .when(F.col("bad_anchors") > 0, F.lit("anchor_unparsable"))
    )
    return both.select("process_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def rewrite_metadata_documents(spark: SparkSession, tables_dir: str, rule_name: str | None = None) -> DataFrame:
    """METS documents with the profile's metadata rules applied and all other content kept.

    Only documents of processes with a well-formed main document are returned; documents that
    do not parse give no row.
    """
    t = Tables(spark, tables_dir)
    final = _edit(spark, tables_dir, rule_name, M.ACTIONS, True).select(*_FIELD_COLS)
    parsed = _parsed(spark, tables_dir)
    mains = parsed.where((F.col("doc") == "main") & F.col("ok")).select("process_id")
    docs = t.meta_documents.join(mains, "process_id", "left_semi")
    return rewrite_documents(docs, final)
