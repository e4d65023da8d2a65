"""Infrastructure merge: rename uploaded entities, compare them with the target by natural key,
overlay rule settings on new ones and edit their memberships as sets.

Keys are compared exactly (case-sensitive, blanks kept). Within the upload the first occurrence of
a key, by (upload path, position), wins. Existing target entities are never changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmigrate.functions.columns import is_blank, not_blank, parse_bool, parse_int32
from sparkmigrate.functions.rules import first_match, pick_override
from sparkmigrate.operators.rules import name_rule_arrays
from sparkmigrate.sources.infrastructure import entity_key, section

INFRASTRUCTURE_PROFILE = "infrastructure"
FILE_KEYED = ("ruleset", "docket", "ldap")


def infra_rule_array(infra_rules: DataFrame, kind: str) -> DataFrame:
    """At most one row (``_ik`` = kind) holding the kind's infrastructure rules sorted by ``seq``."""
    rules = infra_rules.where(F.col("kind") == kind).dropDuplicates(["seq"])
    return rules.groupBy(F.col("kind").alias("_ik")).agg(F.array_sort(F.collect_list(F.struct(
        "seq", "old_name", "new_name", "add_items", "remove_items", "add_members", "remove_members",
        "settings"))).alias("_infra_rules"))


def _rule_list(arrays: DataFrame, column: str) -> Column:
    """A one-row rule table as a scalar subquery: computed once, shipped with every task.

    Higher-order functions cannot hold a subquery, so callers add it as a column first.
    """
    return arrays.select(column).scalar()


def with_infra_rule(df: DataFrame, infra_rules: DataFrame, kind: str, match: Column) -> DataFrame:
    """Add ``rule``: the first infrastructure rule of ``kind`` matching ``match``."""
    out = df.withColumn("_infra_rules", _rule_list(infra_rule_array(infra_rules, kind), "_infra_rules"))
    return out.withColumn("rule", first_match(F.col("_infra_rules"), match)).drop("_infra_rules")


def _name_rule(df: DataFrame, name_rules: DataFrame, kind: str, name: Column, file: Column | None):
    """Rename an uploaded project, ruleset or docket by the infrastructure profile's first
    matching name rule; the rule may replace the file of a ruleset or docket as well."""
    arrays = name_rule_arrays(name_rules, kind).where(F.col("_rn") == INFRASTRUCTURE_PROFILE)
    out = df.withColumn("_name_rules", _rule_list(arrays, "_name_rules"))
    out = out.withColumn("_m", first_match(F.col("_name_rules"), name)).drop("_name_rules")
    out = out.withColumn("name", pick_override(F.col("_m.new_name"), name))
    out = out.withColumn("file", pick_override(F.col("_m.new_file"), file) if file is not None else F.lit(None).cast("string"))
    return out.drop("_m")


def incoming(parsed: DataFrame, kind: str, name_rules: DataFrame, infra_rules: DataFrame) -> DataFrame:
    """Uploaded elements of one kind with ``orig`` (name as written), final ``name`` and ``file``,
    and ``rule`` (the matching infrastructure rule for kinds that have them)."""
    df = section(parsed, kind)
    name, file = entity_key(kind)
    df = df.withColumn("orig", name).withColumn("orig_file", file)
    if kind in ("project", "ruleset", "docket"):
        df = _name_rule(df, name_rules, kind, F.col("orig"), None if kind == "project" else F.col("orig_file"))
        if kind == "project":
            df = with_infra_rule(df, infra_rules, kind, F.col("orig"))
        return df.withColumn("kind", F.lit(kind))
    df = with_infra_rule(df, infra_rules, kind, F.col("orig"))
    if kind == "usergroup":
        df = df.withColumn("name", pick_override(F.col("rule.new_name"), F.col("orig"))).withColumn(
            "file", F.lit(None).cast("string"))
    elif kind == "ldap":
        df = df.withColumn("name", pick_override(F.col("rule.new_name"), F.col("orig"))).withColumn(
            "file", pick_override(F.col("rule.settings.dn"), F.col("orig_file")))
    else:
        df = df.withColumn("name", F.col("orig")).withColumn("file", F.lit(None).cast("string"))
    return df.withColumn("kind", F.lit(kind))


def first_per_key(df: DataFrame) -> DataFrame:
    """The first occurrence, by (upload path, position), of each (kind, name, file) key.

    ``min_by`` over a struct of all columns combines map-side, so a heavily repeated key stays
    cheap; ``file`` takes part through a null-safe grouping key.
    """
    cols = [c for c in df.columns if c not in ("kind", "name", "file")]
    agg = df.groupBy("kind", "name", "file").agg(
        F.min_by(F.struct(*cols), F.struct("upload_path", "pos")).alias("_f"))
    return agg.select("kind", "name", "file", "_f.*")


def catalog_keys(catalog: DataFrame) -> DataFrame:
    return catalog.select(F.col("kind").alias("_ck"), F.col("name").alias("_cn"), F.col("file").alias("_cf")).distinct()


def mark_new(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``new``: no target row of the kind with equal name (and equal file for file-keyed kinds)."""
    keys = catalog_keys(catalog)
    file_keyed = F.col("kind").isin(*FILE_KEYED)
    cond = (F.col("kind") == F.col("_ck")) & (F.col("name") == F.col("_cn")) & (
        ~file_keyed | F.col("file").eqNullSafe(F.col("_cf")))
    # Names never repeat within a kind except for file-keyed kinds, so the semi join decides
    # presence without multiplying rows.
    hit = df.join(keys, cond, "left_semi").select("kind", "name", "file").withColumn("_hit", F.lit(True))
    out = df.join(hit, [df["kind"] == hit["kind"], df["name"].eqNullSafe(hit["name"]),
                        df["file"].eqNullSafe(hit["file"])], "left")
    return out.select(df["*"], F.coalesce(F.col("_hit"), F.lit(False)).alias("_existing")).withColumn(
        "new", ~F.col("_existing")).drop("_existing")


def set_edit(items: Column, add: Column, remove: Column) -> Column:
    """(items ∪ add) − remove, keeping first-seen order, repeats removed."""
    empty = F.array().cast("array<string>")
    return F.array_except(
        F.array_distinct(F.concat(F.coalesce(items, empty), F.coalesce(add, empty))),
        F.coalesce(remove, empty),
    )


def override_project(e: Column, rule: Column) -> list[Column]:
    """Overlay a project rule's non-blank settings on the uploaded project."""
    s = rule["settings"]
    return [
        pick_override(s["file_format_internal"], F.coalesce(e["fileFormatInternal"], F.lit(""))).alias("file_format_internal"),
        pick_override(s["mets_rights_owner"], F.coalesce(e["metsConfiguration"]["metsRightsOwner"], F.lit(""))).alias(
            "mets_rights_owner"),
    ]


def override_user(e: Column, rule: Column) -> list[Column]:
    """Overlay a user rule on the uploaded account; a blank password hash asks for a reset."""
    s = rule["settings"]
    return [
        pick_override(s["place"], e["_place"]).alias("place"),
        pick_override(s["email"], e["_email"]).alias("email"),
        F.coalesce(s["table_size"], parse_int32(e["_tablesize"])).alias("table_size"),
        F.coalesce(s["display_finished_processes"], parse_bool(e["_displayFinishedProcesses"])).alias(
            "display_finished_processes"),
        is_blank(e["_password"]).alias("needs_password_reset"),
    ]


FILE_GROUP_RULES = ("seq int, project string, file_groups array<struct<old_name: string, new_name: string, path: string, "
                    "suffix: string, mimetype: string, folder: string>>")
#: Content of an entity's element that other tables hold.
NOT_SETTINGS = ("fileGroups", "institution", "assignedProjects", "assignedUsers", "role")
#: Settings that a rule may replace or add, by kind, with the rule's name for each.
RULE_SETTINGS = {
    "user": {"place": "place", "email": "email", "tablesize": "table_size", "ldapgroup": "ldap_title",
             "displayFinishedProcesses": "display_finished_processes"},
    "project": {"fileFormatInternal": "file_format_internal", "metsRightsOwner": "mets_rights_owner"},
}


def _texts(e: Column, of: T.StructType) -> dict[str, Column]:
    """Every text of a parsed element at any depth by its attribute or element name; the first of equal names."""
    out: dict[str, Column] = {}
    for field in of.fields:
        name = field.name.removeprefix("_")
        if name in NOT_SETTINGS:
            continue
        found = _texts(e[field.name], field.dataType) if isinstance(field.dataType, T.StructType) else {name: e[field.name]}
        for key, value in found.items():
            out[key] = F.coalesce(out[key], value) if key in out else value
    return out


def entity_settings(entities: DataFrame, kind: str) -> Column:
    """All settings of uploaded entities of one kind as a map of names to texts.

    ``entities`` holds the element ``e``, its final ``name`` and ``file`` and its ``rule``. The entity's own name, and the dn
    of an LDAP profile, are the final ones; the rule's settings replace or add those of ``RULE_SETTINGS``. What the
    element does not hold is not in the map.
    """
    texts = _texts(F.col("e"), entities.schema["e"].dataType)
    own = {"ldap": {"title": "name", "dn": "file"}, "project": {"title": "name"}, "usergroup": {"name": "name"}, "user": {"login": "name"}}
    texts |= {key: F.col(column) for key, column in own[kind].items()}
    for key, setting in RULE_SETTINGS.get(kind, {}).items():
        texts[key] = pick_override(F.col("rule.settings")[setting].cast("string"), texts.get(key, F.lit(None).cast("string")))
    entries = F.array(*(F.struct(F.lit(key).alias("key"), value.alias("value")) for key, value in texts.items()))
    return F.map_from_entries(F.filter(entries, lambda entry: entry["value"].isNotNull()))


def override_file_groups(projects: DataFrame, file_group_rules: DataFrame) -> DataFrame:
    """The file groups of new projects with the overrides of each project's rule.

    ``projects`` holds ``name``, the uploaded title ``orig`` and the uploaded element ``e``. A project's rule is the
    one with the lowest ``seq`` whose ``project`` is blank or equals the uploaded title ignoring case. Its first item
    named exactly like a file group replaces the values for which it has text.
    """
    rule = F.struct("seq", F.col("project").alias("old_name"), "file_groups")
    rules = file_group_rules.agg(F.array_sort(F.collect_list(rule)).alias("rules"))
    ruled = projects.withColumn("_rules", rules.scalar()).withColumn("_rule", first_match(F.col("_rules"), F.col("orig")))
    groups = ruled.select(F.col("name").alias("project"), "_rule", F.posexplode("e.fileGroups.fileGroup").alias("i", "g"))
    item = F.get(F.filter("_rule.file_groups", lambda r: not_blank(r["old_name"]) & (r["old_name"] == F.col("g._name"))), 0)
    values = [pick_override(F.col(f"_item.{new}"), F.col(f"g._{old}")).alias(old)
              for old, new in (("name", "new_name"), ("path", "path"), ("suffix", "suffix"), ("mimetype", "mimetype"), ("folder", "folder"))]
    return groups.withColumn("_item", item).select("project", (F.col("i") + 1).alias("pos"), *values)
