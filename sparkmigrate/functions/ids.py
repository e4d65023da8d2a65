"""Dense, repeatable id allocation without a global single-partition window.

Rows are range-sorted on the ranking key, each sorted partition is numbered locally, and the
partition sizes (one number per partition) are turned into offsets. The sorted, numbered rows are
checkpointed first, so the offsets and the numbering come from the same materialised partitioning
even if tasks are retried or executors are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmigrate.session import ensure_checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def dense_rank_ids(df: DataFrame, order: Sequence[str | Column], base: Column | int, name: str = "new_id") -> DataFrame:
    """Add ``name`` = ``base`` + 1-based rank of each row in ``order`` (ties broken arbitrarily).

    ``order`` should be unique per row for a repeatable result.
    """
    spark: SparkSession = df.sparkSession
    ensure_checkpoint_dir(spark)
    numbered = (
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_local", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)))
        .checkpoint(eager=True)
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded, tiny table, so a running sum over it is cheap.
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(_window_all()) - F.col("_n")).alias("_offset"),
    )
    base_col = F.lit(base) if isinstance(base, int) else base
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(name, (base_col + F.col("_offset") + F.col("_local") + 1).cast("bigint"))
        .drop("_part", "_local", "_offset")
    )


def _window_all():
    from pyspark.sql import Window

    return Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
