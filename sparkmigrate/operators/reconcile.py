"""Validation of exports and reconciliation with the target: outcomes, id conflicts, id
allocation and get-or-create of the catalog entities that imported processes refer to.

Get-or-create keeps the target row with the key unchanged, or creates the entity from its first
incoming occurrence, "first" being the lowest (source id, export path[, position]). Firsts are
found with ``min_by`` aggregations, which combine map-side, so a key shared by a third of all
processes (one big project, one robot login) never piles up in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmigrate.functions.columns import int32_ok, is_blank, not_blank, parse_int32
from sparkmigrate.functions.ids import dense_rank_ids
from sparkmigrate.session import stage_table
from sparkmigrate.sources.exports import parse_exports
from sparkmigrate.sources.listing import DEFAULT_ROOT, export_path_of, manifest_folders

REASONS = ("no_export", "unparsable", "missing_field", "bad_number", "id_in_use")


def _missing_field(d: Column) -> Column:
    return (
        d["id"].isNull() | d["title"].isNull() | d["creationDate"].isNull() | d["project"].isNull()
        | d["project"]["title"].isNull() | d["ruleset"].isNull() | d["sorting"].isNull()
    )


def _bad_number(d: Column) -> Column:
    def bad(c: Column) -> Column:
        return ~int32_ok(c)

    sorting = bad(d["sorting"]["_articles"]) | bad(d["sorting"]["_docstructs"]) | bad(d["sorting"]["_images"]) \
        | bad(d["sorting"]["_metadata"])

    def task_bad(t: Column) -> Column:
        groups = F.coalesce(
            F.exists(t["assignedUserGroups"]["usergroup"], lambda g: bad(g["_accessLevel"])), F.lit(False)
        )
        return bad(t["priority"]) | bad(t["order"]) | bad(t["status"]) | bad(t["editionType"]) | groups

    tasks = F.coalesce(F.exists(d["tasks"]["task"], task_bad), F.lit(False))
    b = d["batch"]["_id"]
    batch = d["batch"].isNotNull() & ~is_blank(b) & (b != "0") & bad(b)
    return bad(d["id"]) | sorting | tasks | F.coalesce(batch, F.lit(False))


def check_exports(parsed: DataFrame) -> DataFrame:
    """Add ``id`` and ``check`` (the first failing reason before the id check, or null)."""
    d = F.col("doc")
    check = (
        F.when(F.col("export_path").isNull(), F.lit("no_export"))
        .when(~F.col("parsed"), F.lit("unparsable"))
        .when(_missing_field(d), F.lit("missing_field"))
        .when(_bad_number(d), F.lit("bad_number"))
    )
    return parsed.withColumn("check", check).withColumn(
        "id", F.when(F.col("parsed"), parse_int32(d["id"]).cast("bigint"))
    )


def first_per_id(candidates: DataFrame) -> DataFrame:
    """The candidate with the smallest ``export_path`` for each id (``export_path``, ``id``).

    A grouped ``min`` combines map-side; the join back uses adaptive skew handling when one id
    is very frequent.
    """
    return candidates.groupBy("id").agg(F.min("export_path").alias("_winner"))


def check_folders(listing: DataFrame, current: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """One row per manifest folder with its parsed export's ``id`` and ``check``, but without the document.

    Written once: the id checks read these rows several times, and each time would go through all documents again.
    """
    folders = manifest_folders(listing, root).withColumn("_path", export_path_of(F.col("folder"), root))
    checks = check_exports(current.select("export_path", "modified", "doc", "parsed")).drop("doc")
    return stage_table(folders.join(checks, F.col("_path") == F.col("export_path"), "left").drop("_path")
                       .withColumn("parsed", F.coalesce("parsed", F.lit(False)))
                       .withColumn("check", F.when(F.col("export_path").isNull(), F.lit("no_export")).otherwise(F.col("check"))), "checked_exports")


def judge_exports(
    listing: DataFrame,
    current: DataFrame,
    target_processes: DataFrame,
    root: str = DEFAULT_ROOT,
    keep_ids: bool = True,
    replace: bool = False,
) -> DataFrame:
    """One row per manifest folder with its current export, parsed document and outcome.

    ``current`` holds the current exports, either raw (``export_path``, ``modified``, ``xml``,
    as reduced by ``latest_exports``) or already parsed (with ``doc`` and ``parsed``, as
    staged once for several jobs).

    Columns: ``folder``, ``export_path`` (null without export), ``doc``, ``parsed``, ``id``,
    ``status`` (FINISH or ERROR) and ``reason`` (null for FINISH), in the order no_export,
    unparsable, missing_field, bad_number, id_in_use. With ``keep_ids`` false there is no id
    check, as every process gets a new id.
    """
    if "doc" not in current.columns:
        current = parse_exports(current.select("export_path", "modified", "xml")).drop("xml")
    # Exports are judged without their documents, which join the outcomes at the end: they are shuffled once and never sorted.
    checked = check_folders(listing, current, root)
    if keep_ids:
        used = target_processes.select("process_id")
        if replace:
            used = used.join(replaced_ids(checked), "process_id", "left_anti")
        judged = check_ids(checked, used.withColumn("holder", F.lit(None).cast("string")))
    else:
        judged = _with_status(checked.withColumnRenamed("check", "reason"))
    return judged.hint("shuffle_hash").join(current.select("export_path", "doc"), "export_path", "left").select(
        "folder", "export_path", "modified", "doc", "parsed", "id", "reason", "status")


def _with_status(checked: DataFrame) -> DataFrame:
    return checked.withColumn("status", F.when(F.col("reason").isNull(), F.lit("FINISH")).otherwise(F.lit("ERROR")))


def check_ids(checked: DataFrame, used: DataFrame) -> DataFrame:
    """Refuse exports whose id is in use, and of several with one id all but the first; replaces ``check`` by ``status`` and ``reason``.

    ``used`` holds ids (``process_id``) and the folder that may keep each (``holder``, null for none). Only exports that pass
    the other checks are compared, so the many that may lack an id never meet in one task.
    """
    taken = (F.col("id") == F.col("process_id")) & ~F.col("holder").eqNullSafe(F.col("folder"))
    free = checked.where("check is null").select("id", "export_path", "folder").join(used, taken, "left_anti")
    accepted = free.groupBy("id").agg(F.min(F.struct("export_path", "folder")).alias("first")) \
        .select(F.col("first.folder").alias("folder"), F.lit(True).alias("_accepted"))
    reason = F.coalesce("check", F.when(F.col("_accepted").isNull(), F.lit("id_in_use")))
    return _with_status(checked.join(accepted, "folder", "left").withColumn("reason", reason).drop("check", "_accepted"))


def replaced_ids(checked: DataFrame) -> DataFrame:
    """Target ids freed by re-imports: numeric folder names whose export passes all other checks."""
    return checked.where(F.col("check").isNull()).select(
        F.col("folder").try_cast("bigint").alias("process_id")).where(F.col("process_id").isNotNull()).distinct()


def import_outcomes(judged: DataFrame) -> DataFrame:
    return judged.select("folder", F.col("id").alias("process_id"), "status", "reason")


def finished(judged: DataFrame) -> DataFrame:
    """FINISH exports with their parsed document; ``source_id`` is the export's own id."""
    return judged.where(F.col("status") == "FINISH").withColumn("source_id", F.col("id"))


def split_id_conflicts(parsed: DataFrame, target_processes: DataFrame) -> DataFrame:
    """Accept or reject well-formed exports with a valid id by the id rules of a kept-id import."""
    d = F.col("doc")
    rows = parsed.where(int32_ok(d["id"])).select("export_path", parse_int32(d["id"]).cast("bigint").alias("id"))
    in_target = target_processes.select(F.col("process_id").alias("_tid")).distinct()
    rows = rows.join(in_target, F.col("id") == F.col("_tid"), "left")
    winners = first_per_id(rows.where(F.col("_tid").isNull()).select("id", "export_path"))
    rows = rows.join(winners, "id", "left")
    reason = F.when(F.col("_tid").isNotNull(), F.lit("in_target")).when(
        F.col("_winner") != F.col("export_path"), F.lit("taken"))
    return rows.select("export_path", "id", reason.isNull().alias("accepted"), reason.alias("reason"))


def max_target_id(target_processes: DataFrame) -> Column:
    """The largest target process id as a scalar subquery-free literal (one small aggregate)."""
    m = target_processes.agg(F.max("process_id")).first()[0]
    return F.lit(int(m) if m is not None else 0).cast("bigint")


def assign_process_ids(judged: DataFrame, target_processes: DataFrame, new_ids: bool = False) -> DataFrame:
    """Target id of every importable export, and thereby the old-to-new id map.

    With ``new_ids`` false, FINISH exports keep their source id. With ``new_ids`` true every
    export that passes the checks gets ``max(target id) + rank`` by (source id, export path),
    computed by a distributed dense rank, so the map does not depend on partitioning.
    """
    if not new_ids:
        return finished(judged).select("export_path", "source_id", F.col("source_id").alias("process_id"))
    ok = judged.where(F.col("reason").isNull()).select("export_path", F.col("id").alias("source_id"))
    return dense_rank_ids(ok, ["source_id", "export_path"], max_target_id(target_processes), "process_id")


# ---------------------------------------------------------------------------------------------
# Get-or-create against the target catalog
# ---------------------------------------------------------------------------------------------

def catalog_kind(catalog: DataFrame, kind: str) -> DataFrame:
    return catalog.where(F.col("kind") == kind)


def existing_names(catalog: DataFrame, kind: str) -> DataFrame:
    """Distinct names of one kind, with the lowest id and that row's file and active flag."""
    return catalog_kind(catalog, kind).groupBy("name").agg(
        F.min("entity_id").alias("_eid"),
        F.min_by(F.struct("file", "active", "institution"), F.col("entity_id")).alias("_erow"),
    )


def firsts(df: DataFrame, key: str, order: list[str], values: list[str]) -> DataFrame:
    """Per key, the values of the row that comes first by ``order`` (map-side combinable)."""
    return df.groupBy(key).agg(
        F.min_by(F.struct(*values), F.struct(*order)).alias("_first"),
        F.count(F.lit(1)).alias("_rows"),
    )


def get_or_create(df: DataFrame, catalog: DataFrame, kind: str, key: str, order: list[str],
                  values: list[str]) -> DataFrame:
    """Key, ``existing`` flag, first incoming values (``_first``), row count and existing row."""
    first = firsts(df.where(F.col(key).isNotNull()), key, order, values)
    known = existing_names(catalog, kind).withColumnRenamed("name", "_name")
    out = first.join(known, F.col(key) == F.col("_name"), "left").drop("_name")
    return out.withColumn("existing", F.col("_eid").isNotNull())


def step_groups(fin: DataFrame) -> DataFrame:
    """Every (step, group) assignment of the exports' tasks, before step rules."""
    tasks = fin.select("export_path", "source_id", F.posexplode("doc.tasks.task").alias("tpos", "t"))
    return tasks.select(
        "export_path", "source_id", (F.col("tpos") + 1).alias("task_pos"),
        F.posexplode("t.assignedUserGroups.usergroup").alias("gpos", "g"),
    ).select(
        "export_path", "source_id", "task_pos", (F.col("gpos") + 1).alias("group_pos"),
        F.col("g._name").alias("name"),
        parse_int32(F.col("g._accessLevel")).alias("access_level"),
        F.coalesce(F.col("g.role"), F.array().cast("array<string>")).alias("roles"),
    )


def step_users(fin: DataFrame) -> DataFrame:
    """Every task with a non-blank user login, with its display text."""
    tasks = fin.select("export_path", "source_id", F.posexplode("doc.tasks.task").alias("tpos", "t"))
    return tasks.where(not_blank(F.col("t.user._login"))).select(
        "export_path", "source_id", (F.col("tpos") + 1).alias("pos"),
        F.col("t.user._login").alias("login"), F.col("t.user._VALUE").alias("text"),
    )


def split_display_name(text: Column) -> tuple[Column, Column]:
    """Split ``Last, First`` at the first comma, untrimmed; without a comma both are null."""
    at = F.instr(text, ",")
    has = F.coalesce(at > 0, F.lit(False))
    last = F.when(has, text.substr(F.lit(1), at - 1))
    first = F.when(has, text.substr(at + 1, F.lit(1 << 30)))
    return last, first
