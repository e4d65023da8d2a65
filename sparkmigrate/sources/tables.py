"""Loading the input tables of a migration run from one folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Lazy access to ``<folder>/<name>.parquet`` tables; each is read at most once per instance."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.get(name)

    def get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(f"{self.folder}/{name}.parquet")
        return self._cache[name]

    def put(self, name: str, table: DataFrame) -> None:
        """Use ``table`` in place of the stored one."""
        self._cache[name] = table
