"""Session settings the jobs rely on, and the shared work folder for checkpoints and outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    ``spark.checkpoint.dir`` names it. Only a local session may leave it unset and uses a folder below
    the SQL warehouse; on a cluster that folder could be the driver's own disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/_sparkmigrate_work"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``checkpoint()`` has a reliable folder; an existing setting is kept."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(work_root(spark) + "/checkpoints")
    return sc.getCheckpointDir()


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh output folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/{job}/run-{uuid.uuid4().hex}"


def landing_glob(folder: str, table: str) -> str:
    """A file-stream path for ``<folder>/<table>.parquet``, whether that is one file or a folder.

    File streams need a directory or a glob; a one-character class makes the path a glob
    without matching anything else.
    """
    return f"{folder.rstrip('/')}/[{table[0]}]{table[1:]}.parquet"


def stage_table(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the work root and read it back.

    Used for intermediate results that several outputs of one job share: the written table cuts
    the lineage (a lost executor costs a re-read, not a recomputation) and gives later size
    checks an exact, cheap row count.
    """
    folder = new_run_folder(df.sparkSession, job)
    df.write.mode("overwrite").option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.parquet(folder)
