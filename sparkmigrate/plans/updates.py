"""Catch-up imports: after a first migration only exports that landed or changed since are imported.

The target's tables are kept in buckets of process ids, next to a record of every export version that was judged and the process
it gave. A run judges only exports whose current version is not recorded, replaces the rows of the processes that they gave
before, and leaves all other buckets as they lie. Everything becomes visible with one last write, so a run that dies
halfway leaves the earlier processes in place and can simply be started again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmigrate.operators import reconcile as R
from sparkmigrate.plans.context import ProcessRun
from sparkmigrate.plans.migrate import process_tables
from sparkmigrate.session import new_run_folder, stage_table
from sparkmigrate.sinks.buckets import BucketStore
from sparkmigrate.sources.exports import latest_exports, parse_exports

#: Columns of the record of judged versions; ``imported_id`` is the process that the folder gave, by this or an earlier version.
VERSIONS = "export_path string, folder string, digest string, imported_id bigint"
#: Tables that hold rows of a process.
PROCESS_TABLES = ("processes", "steps", "properties", "journal", "metadata_documents", "metadata_index", "relocation")


def judge_changes(run: ProcessRun, landed: DataFrame, known: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judge the manifest folders whose current export is among the ``landed`` rows and not the version that ``known`` records.

    Returns the judged folders, and the changed exports with their documents, which judging does not carry along. Judged folders
    have ``digest``, ``old_process_id`` and ``action``: accepted exports ``create`` or ``replace`` a process; refused ones
    ``keep`` the earlier one or ``reject`` the folder. An id is in use where the target had it before, another folder
    gave it, or an earlier export path of this run takes it.
    """
    earlier = known.select("export_path", F.col("digest").alias("_known"), F.col("imported_id").alias("old_process_id"))
    changed = latest_exports(landed).withColumn("digest", F.sha2("xml", 256)).join(earlier, "export_path", "left") \
        .where(~F.col("digest").eqNullSafe(F.col("_known")))
    changed = stage_table(parse_exports(changed).drop("xml", "_known"), "changed_exports")
    checked = R.check_folders(run.t.export_listing, changed, run.root).where("export_path is not null")
    used = run.t.target_processes.select("process_id", F.lit(None).cast("string").alias("holder")).union(
        known.where("imported_id is not null").select("imported_id", "folder"))
    judged = R.check_ids(checked, used).join(changed.select("export_path", "digest", "old_process_id"), "export_path")
    was_there = F.col("old_process_id").isNotNull()
    action = F.when(F.col("reason").isNull(), F.when(was_there, "replace").otherwise("create")).otherwise(F.when(was_there, "keep").otherwise("reject"))
    return stage_table(judged.withColumn("action", action), "judged_changes"), changed


def import_changes(run: ProcessRun, landed: DataFrame, store: BucketStore) -> DataFrame:
    """Import what changed among ``landed`` export rows into the tables of ``store``; returns the judged exports."""
    last = store.last()
    known = store.read("versions", VERSIONS, last)
    judged, changed = judge_changes(run, landed, known)
    run.judged = judged.hint("shuffle_hash").join(changed.select("export_path", "doc"), "export_path")
    if last >= 0:
        run.t.put("target_catalog", store.read("catalog", catalog_schema(store, last), last))
    run.finished = stage_table(run.finished, "accepted_changes")
    accepted = judged.where("reason is null")
    gone = stage_table(accepted.select(F.explode(F.array("id", "old_process_id")).alias("process_id")).where("process_id is not null"), "replaced_ids")
    tables = process_tables(run)
    changes = {name: (tables[name], gone) for name in PROCESS_TABLES}
    for name, key in (("catalog", "entity_id"), ("batches", "batch_id")):
        rows = stage_table(tables[name], name)
        changes[name] = rows, rows.select(key)
    imported: Column = F.when(F.col("reason").isNull(), F.col("id")).otherwise(F.col("old_process_id"))
    changes["versions"] = judged.select("export_path", "folder", "digest", imported.alias("imported_id")), judged.select("export_path")
    store.replace(last + 1, changes)
    return judged


def catalog_schema(store: BucketStore, number: int) -> T.StructType:
    """The columns of the stored catalog, which has more than the target's own."""
    path = next(path for (name, _), path in store.places(number).items() if name == "catalog")
    return store.spark.read.parquet(path).schema


def update_migration(spark: SparkSession, tables_dir: str, since: str = "2026-03-18T00:00:00Z", store_dir: str | None = None) -> DataFrame:
    """Import the exports that landed at or after ``since`` and differ from those imported before; one row per judged folder.

    ``store_dir`` holds the tables of earlier runs. Where it has none, the exports that landed before ``since`` are imported first.
    """
    store = BucketStore(spark, store_dir or new_run_folder(spark, "update_migration"), buckets=32)
    start = F.lit(since).cast("timestamp")
    if store.last() < 0:
        first = ProcessRun(spark, tables_dir)
        import_changes(first, first.t.process_exports.where(F.col("modified") < start), store)
    run = ProcessRun(spark, tables_dir)
    judged = import_changes(run, run.t.process_exports.where(F.col("modified") >= start), store)
    return judged.select("folder", "action", "reason", F.col("id").alias("process_id"), "old_process_id")
