"""Workflows kept current while exports keep landing: a later version of an export replaces its steps.

The state holds the latest version of every export, parsed, in buckets of export paths. A batch reads and writes only the
buckets of the exports in it, and parses only versions that are newer than what the state holds. Keeping the latest of two
versions gives the same state in whatever order they arrive.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from sparkmigrate.plans.context import ProcessRun
from sparkmigrate.plans.migrate import final_steps, with_target_ids
from sparkmigrate.session import landing_glob, work_root
from sparkmigrate.sinks.buckets import BucketStore
from sparkmigrate.sources.exports import EXPORT_SCHEMA, parse_exports
from sparkmigrate.sources.parsed import VERSION, newer_exports
from sparkmigrate.sources.tables import Tables


def merge_versions(batch: DataFrame, store: BucketStore, batch_id: int, schema: T.StructType = EXPORT_SCHEMA) -> None:
    """Put the export versions of one micro-batch into the state, parsed as far as ``schema`` goes; older and repeated ones change nothing."""
    if not store.is_done(batch_id):
        store.replace(batch_id, {"exports": newer_exports(store, batch_id, batch, schema=schema)})


def streamed_run(spark: SparkSession, tables_dir: str, store: BucketStore, schema: T.StructType = EXPORT_SCHEMA) -> ProcessRun:
    """An import of the exports that the state holds."""
    run = ProcessRun(spark, tables_dir)
    columns = parse_exports(run.t.process_exports.select(VERSION).limit(0), schema).schema
    run.current = store.read("exports", columns, store.last()).drop("xml")
    run.stage_judged()
    return run


def current_workflows(spark: SparkSession, tables_dir: str, store: BucketStore) -> DataFrame:
    """Final steps of every process whose current export is accepted, as the state stands."""
    run = streamed_run(spark, tables_dir, store)
    return final_steps(run.t, with_target_ids(run)).select("process_id", "pos", "title", "step_order", "status", "user_login", "groups")


def stream_workflows(spark: SparkSession, tables_dir: str, work_dir: str | None = None, source: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed exports as a stream until no input is left, then return the steps of all current exports.

    ``source`` is the landing path of export rows (default: ``process_exports`` in ``tables_dir``). ``work_dir`` holds the
    checkpoint and the state, must be kept between restarts, and lies below the session's work folder by default.
    """
    tables = Tables(spark, tables_dir)
    source = source or landing_glob(tables.folder, "process_exports")
    base = (work_dir or f"{work_root(spark)}/stream_workflows/{hashlib.sha256(source.encode()).hexdigest()[:16]}").rstrip("/")
    store = BucketStore(spark, f"{base}/state")
    reader = spark.readStream.schema(tables.process_exports.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        merge_versions(batch, store, batch_id)

    reader.parquet(source).writeStream.foreachBatch(each).option("checkpointLocation", f"{base}/checkpoint") \
        .trigger(availableNow=True).start().awaitTermination()
    return current_workflows(spark, tables_dir, store)
