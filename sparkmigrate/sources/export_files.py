"""Process exports read from the XML files of a transfer folder, as rows like those of the landing log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmigrate.sources.listing import DEFAULT_ROOT, EXPORT_SUFFIX


def decoded(content: Column) -> Column:
    """The text of an XML file in UTF-8 or, where it declares so, ISO-8859-1; empty for other bytes, which no export has."""
    start = F.decode(F.substring(content, 1, 200), "ISO-8859-1")
    latin = F.lower(F.regexp_extract(start, r"""^<\?xml[^>]*\sencoding\s*=\s*["']([^"']*)""", 1)).isin("iso-8859-1", "latin1")
    return F.when(latin, F.decode(content, "ISO-8859-1")).when(F.is_valid_utf8(content.cast("string")), content.cast("string")).otherwise("")


def read_export_files(spark: SparkSession, folder: str, listing: DataFrame | None = None, root: str = DEFAULT_ROOT) -> DataFrame:
    """Every export file below ``folder`` with ``export_path``, ``folder``, ``modified`` and ``xml``.

    Paths are given as if ``folder`` were ``root``, as a listing of the source installation names them. Spark leaves out
    empty files; those that ``listing`` (``path``, ``is_dir``, ``length``, ``modified``) has below ``root`` are added, so
    that they are reported as broken exports instead of missing ones.
    """
    root = root.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*" + EXPORT_SUFFIX).load(folder)
    without_host = r"^[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?"
    top = F.length(F.regexp_replace(F.lit(folder.rstrip("/")), without_host, ""))
    path = F.concat(F.lit(root), F.substring(F.regexp_replace("path", without_host, ""), top + 1, F.lit(1 << 30)))
    rows = files.select(path.alias("export_path"), F.col("modificationTime").alias("modified"), decoded(F.col("content")).alias("xml"))
    if listing is not None:
        empty = listing.where(~F.col("is_dir") & (F.col("length") == 0) & F.col("path").startswith(root + "/") & F.col("path").endswith(EXPORT_SUFFIX))
        rows = rows.union(empty.select("path", "modified", F.lit("")))
    return rows.select("export_path", F.element_at(F.split("export_path", "/"), -2).alias("folder"), "modified", "xml")
