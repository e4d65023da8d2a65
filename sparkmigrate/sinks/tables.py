"""Run-scoped table writes.

Plain Parquet folders support neither transactions nor deletes, so every run writes its tables
into its own folder and writes a ``_committed`` marker only after all tables are complete.
Readers take committed run folders only, so a run that fails halfway is invisible, and a run id
that is already committed is skipped, which makes replays idempotent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

MARKER = "_committed"
BUCKET_KEY = "process_id"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_committed(spark: SparkSession, folder: str) -> bool:
    return _exists(spark, f"{folder.rstrip('/')}/{MARKER}")


def _write_bucketed(table: DataFrame, path: str, buckets: int) -> None:
    """Write one sorted file for each bucket of process ids. The catalog entry that Spark needs for it is taken back at once."""
    name = f"bucketed_{uuid.uuid4().hex}"
    table.repartition(buckets, BUCKET_KEY).write.mode("overwrite").format("parquet").bucketBy(buckets, BUCKET_KEY).sortBy(BUCKET_KEY) \
        .option("path", path).saveAsTable(name)
    table.sparkSession.sql(f"DROP TABLE {name}")


def write_run(spark: SparkSession, tables: dict[str, DataFrame], folder: str, buckets: int = 0) -> bool:
    """Write ``tables`` under ``folder`` and commit; returns False when already committed.

    With ``buckets``, tables that have a ``process_id`` are dealt to so many buckets by it; ``read_bucketed`` gives tables that
    Spark joins by process without a shuffle.
    """
    folder = folder.rstrip("/")
    if is_committed(spark, folder):
        return False
    for name, df in tables.items():
        if buckets and BUCKET_KEY in df.columns:
            _write_bucketed(df, f"{folder}/{name}", buckets)
        else:
            df.write.mode("overwrite").parquet(f"{folder}/{name}")
    spark.createDataFrame([(len(tables), buckets)], "tables int, buckets int").coalesce(1).write.mode("overwrite").json(
        f"{folder}/{MARKER}")
    return True


def write_new_run(spark: SparkSession, tables: dict[str, DataFrame], folder: str, buckets: int = 0) -> None:
    """``write_run`` for a job that must not find an earlier run's tables in its folder."""
    if not write_run(spark, tables, folder, buckets):
        raise FileExistsError(f"{folder} holds a finished run; choose a new folder")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}")


def read_bucketed(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Tables of a run that was written in buckets, which joins and groups by ``process_id`` take as they lie."""
    folder = folder.rstrip("/")
    buckets, tables = spark.read.json(f"{folder}/{MARKER}").first()["buckets"], []
    for table in names:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in read_table(spark, folder, table).schema)
        name, path = f"bucketed_{uuid.uuid4().hex}", f"{folder}/{table}".replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY ({BUCKET_KEY}) SORTED BY ({BUCKET_KEY}) "
                  f"INTO {buckets} BUCKETS LOCATION '{path}'")
        tables.append(spark.table(name))
        spark.sql(f"DROP TABLE {name}")
    return tables


def committed_runs(spark: SparkSession, root: str) -> list[str]:
    """Committed run folders directly under ``root`` (a listing of run names, not of data)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        p = st.getPath().toString()
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(p + "/" + MARKER)):
            out.append(p)
    return sorted(out)


def union_runs(spark: SparkSession, runs: list[str], name: str, empty: DataFrame) -> DataFrame:
    """One table read across committed runs (``empty`` gives the schema when there are none)."""
    paths = [f"{r}/{name}" for r in runs if _exists(spark, f"{r}/{name}")]
    if not paths:
        return empty
    return spark.read.parquet(*paths)
