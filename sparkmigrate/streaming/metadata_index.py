"""A metadata index kept current as METS documents arrive.

Each micro-batch parses its documents, stores their field rows, and rebuilds the index rows of
the processes it touched from all stored fields of those processes, so an anchor file that arrives
after its main file ends up in the same index row. The current index is, per process, the row of
the latest committed batch that touched it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmigrate.operators.metadata import build_metadata_index
from sparkmigrate.session import landing_glob, work_root
from sparkmigrate.sinks.tables import committed_runs, is_committed, union_runs, write_run
from sparkmigrate.sources.metadata import parse_documents, read_metadata
from sparkmigrate.sources.tables import Tables

FIELD_SCHEMA = ("process_id bigint, doc string, section_pos int, section_id string, pos int, name string, "
                "value string, batch_id bigint")
DOCUMENT_SCHEMA = "process_id bigint, doc string, batch_id bigint"
INDEX_SCHEMA = "process_id bigint, index map<string,array<string>>, batch_id bigint"


def index_batch(spark: SparkSession, batch: DataFrame, store: str, batch_id: int) -> None:
    folder = f"{store}/batch={batch_id:012d}"
    if is_committed(spark, folder):
        return
    runs = committed_runs(spark, store)
    # Rows equal in (process_id, doc) are copies of one document; a document landed again
    # replaces the fields stored for it by earlier batches.
    docs = batch.dropDuplicates(["process_id", "doc"])
    fields = read_metadata(parse_documents(docs))
    touched = docs.select("process_id").distinct()
    number = F.lit(batch_id).cast("bigint").alias("batch_id")
    landed = docs.select("process_id", "doc", number)
    # Only the fields of a document's latest batch count, whether that batch is this one or an earlier one.
    documents = union_runs(spark, runs, "documents", spark.createDataFrame([], DOCUMENT_SCHEMA)).join(touched, "process_id", "left_semi")
    latest = documents.unionByName(landed).groupBy("process_id", "doc").agg(F.max("batch_id").alias("batch_id"))
    fields = fields.withColumn("batch_id", number)
    earlier = union_runs(spark, runs, "fields", spark.createDataFrame([], FIELD_SCHEMA))
    relevant = earlier.unionByName(fields).join(latest, ["process_id", "doc", "batch_id"], "left_semi").drop("batch_id")
    index = build_metadata_index(relevant).withColumn("batch_id", number)
    write_run(spark, {"fields": fields, "documents": landed, "index": index}, folder)


def current_index(spark: SparkSession, store: str) -> DataFrame:
    rows = union_runs(spark, committed_runs(spark, store), "index", spark.createDataFrame([], INDEX_SCHEMA))
    return rows.groupBy("process_id").agg(F.max_by("index", "batch_id").alias("index"))


def stream_metadata_index(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          source: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume landed METS documents until none are left; return the current index."""
    tables = Tables(spark, tables_dir)
    src = source or landing_glob(tables.folder, "meta_documents")
    key = hashlib.sha256(src.encode()).hexdigest()[:16]
    base = (work_dir or f"{work_root(spark)}/stream_metadata_index/{key}").rstrip("/")
    store = f"{base}/batches"
    reader = spark.readStream.schema(tables.meta_documents.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def each(batch: DataFrame, batch_id: int) -> None:
        index_batch(spark, batch, store, batch_id)

    query = (reader.parquet(src).writeStream.foreachBatch(each)
             .option("checkpointLocation", f"{base}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return current_index(spark, store)
