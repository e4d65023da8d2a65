"""Tables whose rows lie in buckets, so that a change rewrites only the buckets that it touches.

A change writes new buckets beside the old ones. A small table that says where every bucket now lies is written last, so a
change that dies halfway changes nothing. Changes are numbered from 0 on; one that is repeated after it finished is skipped.
Replaced buckets stay where they are, for readers that began before the change.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmigrate.sinks.tables import is_committed, read_table, write_run


class BucketStore:
    """Tables below ``folder``, each dealt to ``buckets`` buckets by a key column.

    With more buckets a change rewrites fewer rows that it does not touch. The number must stay the same for a folder.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 256):
        self.spark, self.folder, self.buckets = spark, folder.rstrip("/"), buckets

    def change_folder(self, number: int) -> str:
        return f"{self.folder}/batch={number:012d}"

    def is_done(self, number: int) -> bool:
        return is_committed(self.spark, self.change_folder(number))

    def last(self) -> int:
        """The number of the last finished change, -1 without any. Changes finish in order, so few folders are looked at."""
        end = 1
        while self.is_done(end - 1):
            end *= 2
        done, open_ = end // 2 - 1, end - 1
        while open_ - done > 1:
            middle = (done + open_) // 2
            done, open_ = (middle, open_) if self.is_done(middle) else (done, middle)
        return done

    def places(self, number: int) -> dict[tuple[str, int], str]:
        """Where each bucket of each table lies after a change; at most ``buckets`` entries a table."""
        if number < 0:
            return {}
        return {(r.name, r.bucket): r.path for r in read_table(self.spark, self.change_folder(number), "buckets").collect()}

    def touched(self, keys: DataFrame) -> list[int]:
        """The buckets that hold the values of the first column of ``keys``."""
        return [r.bucket for r in keys.select(self._bucket(keys.columns[0])).distinct().collect()]

    def deal(self, rows: DataFrame, key: str, parts: int = 1) -> DataFrame:
        """Rows with their ``bucket`` by ``key``, each bucket in ``parts`` tasks, which ``part`` numbers.

        ``replace`` writes such rows as they lie. Grouping by ``bucket``, ``part`` and the key before that needs no other shuffle.
        """
        count = self.buckets * parts
        part = F.pmod(F.xxhash64(key), F.lit(count)).cast("int")
        dealt = rows.withColumn("part", part).repartitionById(count, F.col("part"))
        return dealt.withColumn("bucket", F.pmod("part", F.lit(self.buckets)))

    def read(self, name: str, schema: T.StructType | str, number: int, buckets: Iterable[int] | None = None) -> DataFrame:
        """A table as it stands after a change, whole or only some buckets; empty where it has none."""
        chosen = None if buckets is None else set(buckets)
        paths = [path for (table, bucket), path in self.places(number).items() if table == name and (chosen is None or bucket in chosen)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def replace(self, number: int, tables: dict[str, tuple[DataFrame, DataFrame]], anew: bool = False) -> None:
        """Apply a change: each table loses the rows with given keys and gets new ones.

        ``tables`` maps a name to its new rows and the keys to remove, those of the new rows included; the first key column
        deals rows to buckets. Keys are read more than once, so pass a written table. With ``anew`` all earlier rows of all
        tables are left out. New rows that have a ``bucket`` from ``deal`` are not shuffled again.
        """
        if self.is_done(number):
            return
        folder, places = self.change_folder(number), {} if anew else self.places(number - 1)
        for name, (rows, gone) in tables.items():
            keys = gone.columns
            touched = self.touched(gone)
            if not touched:
                continue
            if any(table == name for table, _ in places):
                held = self.read(name, rows.schema, number - 1, touched).join(gone.distinct(), keys, "left_anti")
                rows = held.select(rows.columns).union(rows)
            target = f"{folder}/{name}-{uuid.uuid4().hex}"
            if "bucket" not in rows.columns:
                rows = rows.withColumn("bucket", self._bucket(keys[0])).hint("rebalance", "bucket")
            rows.write.partitionBy("bucket").option("compression", "zstd").parquet(target)
            places = {place: path for place, path in places.items() if place[0] != name or place[1] not in touched}
            places |= {(name, bucket): f"{target}/bucket={bucket}" for bucket in self._written(target)}
        entries = [(name, bucket, path) for (name, bucket), path in places.items()]
        write_run(self.spark, {"buckets": self.spark.createDataFrame(entries, "name string, bucket int, path string")}, folder)

    def _bucket(self, key: str):
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int").alias("bucket")

    def _written(self, target: str) -> list[int]:
        """The buckets that got rows; one that lost its last row has no folder."""
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        names = (f.getPath().getName() for f in files)
        return [int(n.removeprefix("bucket=")) for n in names if n.startswith("bucket=")]
