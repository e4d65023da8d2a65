"""Checks of the rule tables before a migration run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmigrate.functions.columns import is_blank, not_blank, regex_is_valid, strip_slashes
from sparkmigrate.operators.infrastructure import INFRASTRUCTURE_PROFILE
from sparkmigrate.sources.tables import Tables

STEP_ACTIONS = ("change", "insertbefore", "insertafter", "delete")
METADATA_ACTIONS = ("change", "delete", "add")
POSITIONS = ("all", "top", "anchor", "physical")


def _problems(rules: DataFrame, table: str, checks: list[tuple[str, F.Column]]) -> DataFrame:
    arr = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return rules.select(F.lit(table).alias("rule_table"), "rule_name", "seq",
                        F.explode(F.filter(arr, lambda p: p.isNotNull())).alias("problem"))


def validate_rule_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (rule table, rule name, seq, problem): rules no profile uses, blank step
    names, unknown actions or positions and patterns Java cannot compile."""
    t = Tables(spark, tables_dir)
    names = t.profiles.select(F.col("rule_name").alias("_p")).distinct()

    def no_profile(df: DataFrame, exempt: F.Column | None = None) -> DataFrame:
        flagged = df.join(names, F.col("rule_name") == F.col("_p"), "left").withColumn("_np", F.col("_p").isNull())
        if exempt is not None:
            flagged = flagged.withColumn("_np", F.col("_np") & ~exempt)
        return flagged

    step = no_profile(t.step_rules.dropDuplicates(["rule_name", "seq"]))
    act = F.lower("action")
    step_p = _problems(step, "step_rules", [
        ("no_profile", F.col("_np")),
        ("blank_match", is_blank("match_title")),
        ("unknown_action", not_blank("action") & ~act.isin(*STEP_ACTIONS)),
    ])
    prop = no_profile(t.property_rules.dropDuplicates(["rule_name", "seq"]))
    prop_p = _problems(prop, "property_rules", [
        ("no_profile", F.col("_np")),
        ("invalid_pattern", not_blank("value_pattern") & ~regex_is_valid(F.col("value_pattern"))),
    ])
    md = no_profile(t.metadata_rules.dropDuplicates(["rule_name", "seq"]))
    cond = strip_slashes(F.col("condition"))
    md_p = _problems(md, "metadata_rules", [
        ("no_profile", F.col("_np")),
        ("unknown_action", not_blank("action") & ~act.isin(*METADATA_ACTIONS)),
        ("unknown_position", F.col("position").isNotNull() & ~F.lower("position").isin(*POSITIONS)),
        ("invalid_pattern", (not_blank("pattern") & ~regex_is_valid(F.col("pattern")))
         | (not_blank(cond) & ~regex_is_valid(cond))),
    ])
    nr = no_profile(t.name_rules.dropDuplicates(["kind", "rule_name", "seq"]),
                    F.col("rule_name") == INFRASTRUCTURE_PROFILE)
    nr_p = _problems(nr, "name_rules", [("no_profile", F.col("_np"))])
    return step_p.unionByName(prop_p).unionByName(md_p).unionByName(nr_p).distinct()
