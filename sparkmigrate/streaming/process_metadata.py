"""The search index of every imported process, whichever of its export and its metadata documents lands first.

Exports and documents are read as two streams with a state each, in which a later version replaces an earlier one. A document may
land long before or after its export, so neither stream waits for the other and no watermark drops a late row: both states
are joined when the streams have caught up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sparkmigrate.operators.metadata import build_metadata_index
from sparkmigrate.plans.migrate import edited_fields, owned_documents, with_target_ids
from sparkmigrate.session import landing_glob, new_run_folder, stage_table, work_root
from sparkmigrate.sinks.buckets import BucketStore
from sparkmigrate.sinks.tables import read_table, write_new_run
from sparkmigrate.sources.exports import CHECKED_SCHEMA
from sparkmigrate.sources.metadata import PARSED_TYPE
from sparkmigrate.sources.parsed import landed_documents
from sparkmigrate.sources.tables import Tables
from sparkmigrate.streaming.workflows import merge_versions, streamed_run


def merge_checked(batch: DataFrame, store: BucketStore, batch_id: int) -> None:
    """Put the export versions of one micro-batch into the state, without the parts that no index needs."""
    merge_versions(batch, store, batch_id, CHECKED_SCHEMA)


def merge_documents(batch: DataFrame, store: BucketStore, batch_id: int) -> None:
    """Put the metadata documents of one micro-batch into the state."""
    if not store.is_done(batch_id):
        store.replace(batch_id, {"documents": landed_documents(store, batch_id, batch)})


def _start(like: DataFrame, source: str, store: BucketStore, merge: Callable, files: int | None) -> StreamingQuery:
    reader = like.sparkSession.readStream.schema(like.schema)
    if files:
        reader = reader.option("maxFilesPerTrigger", files)
    return reader.parquet(source).writeStream.foreachBatch(lambda batch, batch_id: merge(batch, store, batch_id)) \
        .option("checkpointLocation", f"{store.folder}-checkpoint").trigger(availableNow=True).start()


def indexed_processes(tables: Tables, fin: DataFrame, documents: DataFrame) -> dict[str, DataFrame]:
    """``process_metadata``: documents and search index of each imported process; and what has no partner yet:
    ``waiting_exports`` without documents, and ``unclaimed_documents`` without an imported export."""
    owned = stage_table(owned_documents(documents, fin), "owned_documents")
    counts = owned.groupBy("process_id").agg(F.count("*").cast("int").alias("documents"))
    rows = fin.select("process_id", "export_path").join(counts, "process_id", "left").join(
        build_metadata_index(edited_fields(tables, owned)), "process_id", "left")
    rows = stage_table(rows.withColumn("documents", F.coalesce("documents", F.lit(0))), "process_metadata")
    claimed = owned.select(F.col("_source").alias("process_id")).distinct()
    return {"process_metadata": rows.select("process_id", "documents", "index"),
            "waiting_exports": rows.where("documents = 0").select("process_id", "export_path"),
            "unclaimed_documents": documents.select("process_id", "doc", "ok").join(claimed, "process_id", "left_anti")}


def stream_process_metadata(spark: SparkSession, tables_dir: str, work_dir: str | None = None, exports: str | None = None,
                            documents: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed exports and metadata documents until no input is left, then return one row per imported process.

    ``documents`` in the result counts those that belong to the process; with 0 it still waits for them, and ``index`` is null
    where no field was read. ``exports`` and ``documents`` are landing paths (default: the tables in ``tables_dir``). ``work_dir``
    holds checkpoints and states, must be kept between restarts, and lies below the session's work folder by default. Both
    reports of ``indexed_processes`` are written beside the result.
    """
    tables = Tables(spark, tables_dir)
    exports = exports or landing_glob(tables.folder, "process_exports")
    documents = documents or landing_glob(tables.folder, "meta_documents")
    key = hashlib.sha256(f"{exports} {documents}".encode()).hexdigest()[:16]
    base = (work_dir or f"{work_root(spark)}/stream_process_metadata/{key}").rstrip("/")
    versions, parsed = BucketStore(spark, f"{base}/exports"), BucketStore(spark, f"{base}/documents")
    queries = [_start(tables.process_exports, exports, versions, merge_checked, max_files_per_trigger),
               _start(tables.meta_documents, documents, parsed, merge_documents, max_files_per_trigger)]
    for query in queries:
        query.awaitTermination()
    run = streamed_run(spark, tables_dir, versions, CHECKED_SCHEMA)
    folder = new_run_folder(spark, "process_metadata")
    write_new_run(spark, indexed_processes(run.t, with_target_ids(run), parsed.read("documents", PARSED_TYPE, parsed.last())), folder)
    return read_table(spark, folder, "process_metadata")
