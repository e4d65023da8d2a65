"""Rule profiles and value rewrites: profile choice, privacy flags, name remaps, property rules.

All rule tables are small configuration; each profile's rules become one sorted array that is
broadcast-joined (behind a size check) to the exports, and first-match or ordered-fold logic runs
per row as higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmigrate.functions.columns import is_blank, not_blank, regex_is_valid
from sparkmigrate.functions.rules import first_match, pick_override, rule_arrays

DEFAULT_DOCKET = "Default docket"
DEFAULT_DOCKET_FILE = "docket.xsl"


def attach_profile(
    df: DataFrame,
    profiles: DataFrame,
    chosen: str | None = None,
    project_col: str = "project",
) -> DataFrame:
    """Add ``rule_name``, ``skip_journal`` and ``skip_users`` of each row's rule profile.

    With ``chosen`` null the profile named exactly like the original project title is used
    (case and blanks matter); with ``chosen`` set, that profile if it exists. No profile means
    no rules and both flags false.
    """
    if chosen is not None:
        # One named profile for every row: a one-row aggregate as a scalar subquery (a join on a
        # constant key would have no key to hash on).
        one = profiles.where(F.col("rule_name") == chosen).agg(F.max(F.struct(
            F.col("rule_name").alias("rule_name"),
            F.coalesce("skip_journal", F.lit(False)).alias("skip_journal"),
            F.coalesce("skip_users", F.lit(False)).alias("skip_users"),
        )).alias("p")).select("p")
        out = df.withColumn("_p", one.scalar())
        return out.select(
            *[c for c in df.columns],
            F.col("_p.rule_name").alias("rule_name"),
            F.coalesce("_p.skip_journal", F.lit(False)).alias("skip_journal"),
            F.coalesce("_p.skip_users", F.lit(False)).alias("skip_users"),
        )
    prof = (
        profiles.select(
            F.col("rule_name").alias("_profile"),
            F.coalesce("skip_journal", F.lit(False)).alias("_skip_journal"),
            F.coalesce("skip_users", F.lit(False)).alias("_skip_users"),
        ).dropDuplicates(["_profile"])
    )
    out = df.join(prof, F.col(project_col) == F.col("_profile"), "left")
    return out.select(
        *[c for c in df.columns],
        F.col("_profile").alias("rule_name"),
        F.coalesce("_skip_journal", F.lit(False)).alias("skip_journal"),
        F.coalesce("_skip_users", F.lit(False)).alias("skip_users"),
    )


def privacy_counts(df: DataFrame) -> DataFrame:
    """Journal entries and step users that survive the profile's privacy flags."""
    journal = F.coalesce(F.size("doc.log.entry"), F.lit(0))
    users = F.coalesce(
        F.size(F.filter("doc.tasks.task", lambda t: not_blank(t["user"]["_login"]))), F.lit(0)
    )
    return df.select(
        "export_path",
        "rule_name",
        F.when(F.col("skip_journal"), F.lit(0)).otherwise(journal).alias("journal_entries"),
        F.when(F.col("skip_users"), F.lit(0)).otherwise(users).alias("step_users"),
    )


def name_rule_arrays(name_rules: DataFrame, kind: str) -> DataFrame:
    """``rule_name`` → sorted ``name_rules`` of one kind (project, ruleset or docket)."""
    rules = name_rules.where(F.col("kind") == kind)
    return (
        rule_arrays(rules, ["rule_name"], ["old_name", "new_name", "new_file"], name="_name_rules")
        .withColumnRenamed("rule_name", "_rn")
    )


def _join_rules(df: DataFrame, arrays: DataFrame, rule_col: str = "rule_name") -> DataFrame:
    return df.join(arrays, F.col(rule_col) == F.col("_rn"), "left").drop("_rn")


def remap_name(
    df: DataFrame,
    name_rules: DataFrame,
    kind: str,
    name_col: str,
    out_col: str,
    file_col: str | None = None,
    out_file_col: str | None = None,
    rule_col: str = "rule_name",
) -> DataFrame:
    """First-match rename of ``name_col`` (and optionally its file) by the profile's name rules.

    A non-blank new name (new file) replaces the old one; a blank one, or no match, keeps it.
    """
    out = _join_rules(df, name_rule_arrays(name_rules, kind), rule_col)
    m = first_match(F.col("_name_rules"), F.col(name_col))
    out = out.withColumn("_m", m)
    out = out.withColumn(out_col, pick_override(F.col("_m.new_name"), F.col(name_col)))
    if file_col is not None:
        out = out.withColumn(out_file_col, pick_override(F.col("_m.new_file"), F.col(file_col)))
    return out.drop("_name_rules", "_m")


def with_default_docket(df: DataFrame, name_col: str = "docket", file_col: str = "docket_file") -> DataFrame:
    """An export without a docket element gets the default docket before rules run."""
    missing = F.col("doc.docket").isNull()
    return df.withColumn(name_col, F.when(missing, F.lit(DEFAULT_DOCKET)).otherwise(F.col("doc.docket._name"))) \
        .withColumn(file_col, F.when(missing, F.lit(DEFAULT_DOCKET_FILE)).otherwise(F.col("doc.docket._file")))


def property_rule_arrays(property_rules: DataFrame) -> DataFrame:
    """``rule_name`` → sorted property rules, each with its whole-value pattern and validity."""
    wrapped = F.concat(F.lit("\\A(?:"), F.col("value_pattern"), F.lit(")\\z"))
    valid = regex_is_valid(F.col("value_pattern")) & regex_is_valid(wrapped)
    rules = property_rules.withColumn(
        "pattern_test",
        F.when(is_blank("value_pattern"), F.lit(None)).when(valid, wrapped).otherwise(F.lit("(?!)")),
    )
    return (
        rule_arrays(rules, ["rule_name"], ["old_name", "pattern_test", "new_name", "new_value"],
                    name="_prop_rules").withColumnRenamed("rule_name", "_rn")
    )


def fold_properties(rules: Column, name: Column, value: Column) -> Column:
    """Run every property rule in order on (name, value), each seeing the previous result.

    A rule applies when its old name is blank or equals the current name ignoring case, and its
    pattern is blank or matches the whole current value; an invalid pattern never matches and a
    null value never matches a pattern. New name and value replace literally when non-blank.
    """
    start = F.struct(name.alias("name"), value.alias("value"))

    def step(acc: Column, r: Column) -> Column:
        name_ok = is_blank(r["old_name"]) | (F.lower(r["old_name"]) == F.lower(acc["name"]))
        value_ok = r["pattern_test"].isNull() | F.coalesce(
            F.regexp_like(acc["value"], F.coalesce(r["pattern_test"], F.lit("(?!)"))), F.lit(False)
        )
        applies = F.coalesce(name_ok, F.lit(False)) & value_ok
        return F.when(
            applies,
            F.struct(
                pick_override(r["new_name"], acc["name"]).alias("name"),
                pick_override(r["new_value"], acc["value"]).alias("value"),
            ),
        ).otherwise(acc)

    return F.when(rules.isNull(), start).otherwise(F.aggregate(rules, start, step))


def with_property_rules(df: DataFrame, property_rules: DataFrame, rule_col: str = "rule_name") -> DataFrame:
    """Add ``_prop_rules``, the sorted property rules of each row's profile, for ``fold_properties``."""
    return _join_rules(df, property_rule_arrays(property_rules), rule_col)


def rewrite_properties(properties: DataFrame, property_rules: DataFrame, rule_col: str = "rule_name") -> DataFrame:
    """Rewrite property names and values by every rule of each row's profile, in ``seq`` order."""
    out = _join_rules(properties, property_rule_arrays(property_rules), rule_col)
    out = out.withColumn("_r", fold_properties(F.col("_prop_rules"), F.col("name"), F.col("value")))
    return out.withColumn("name", F.col("_r.name")).withColumn("value", F.col("_r.value")).drop("_r", "_prop_rules")
