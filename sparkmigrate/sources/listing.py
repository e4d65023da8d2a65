"""Folder listings: export manifest, folder audit and metadata history files.

A listing is a table of ``path``, ``is_dir``, ``length`` (and ``modified``), such as the recursive
listing of the transfer folder. Everything here is a filter, a path cut or a grouped count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_ROOT = "/data/transfer"
EXPORT_SUFFIX = "_db_export.xml"


def _quote(text: str) -> str:
    """Quote literal text for a Java regular expression."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def _root(root: str) -> str:
    return root.rstrip("/")


def discover_exports(
    listing: DataFrame,
    root: str = DEFAULT_ROOT,
    ids: Sequence[str] | None = None,
    staging_root: str | None = None,
) -> DataFrame:
    """Manifest of exports: files ending in ``_db_export.xml`` at most two levels below ``root``.

    ``source_id`` is the parent folder's name and ``folder`` its path. ``.bak`` and ``.tmp``
    variants do not count. With ``ids``, only those folder names stay; a staging root replaces
    ``root`` in the returned paths.
    """
    r = _root(root)
    pattern = "^" + _quote(r + "/") + r"(?:[^/]+/)?[^/]*" + _quote(EXPORT_SUFFIX) + r"\z"
    files = listing.where(~F.col("is_dir") & F.col("path").rlike(pattern))
    folder = F.regexp_extract("path", r"^(.*)/[^/]*\z", 1)
    out = files.select(
        F.regexp_extract(folder, r"([^/]*)\z", 1).alias("source_id"),
        folder.alias("folder"),
        F.col("path").alias("export_path"),
    )
    if ids is not None:
        wanted = listing.sparkSession.createDataFrame([(i,) for i in ids], "source_id string")
        out = out.join(F.broadcast(wanted.distinct()), "source_id", "left_semi")
    if staging_root is not None:
        s = _root(staging_root)
        def swap(c: Column) -> Column:
            return F.concat(F.lit(s), F.substring(c, len(r) + 1, 1 << 30))

        out = out.select("source_id", swap(F.col("folder")).alias("folder"), swap(F.col("export_path")).alias("export_path"))
    return out


def manifest_folders(listing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Folders ``f`` directly under ``root`` holding an export file in ``f`` or one level deeper."""
    r = _root(root)
    pattern = "^" + _quote(r + "/") + r"([^/]+)/(?:[^/]+/)?[^/]*" + _quote(EXPORT_SUFFIX) + r"\z"
    return (
        listing.where(~F.col("is_dir") & F.col("path").rlike(pattern))
        .select(F.regexp_extract("path", pattern, 1).alias("folder"))
        .distinct()
    )


def export_path_of(folder: Column, root: str = DEFAULT_ROOT) -> Column:
    """The expected export file of a manifest folder: ``<root>/<f>/<f>_db_export.xml``."""
    return F.concat(F.lit(_root(root) + "/"), folder, F.lit("/"), folder, F.lit(EXPORT_SUFFIX))


def audit_export_folders(listing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Per directory directly under ``root``: direct child exports, directories, other files, empty files."""
    r = _root(root)
    child = "^" + _quote(r + "/") + r"([^/]+)/([^/]+)\z"
    dirs = listing.where(F.col("is_dir") & F.col("path").rlike("^" + _quote(r + "/") + r"[^/]+\z")).select(
        F.substring("path", len(r) + 2, 1 << 30).alias("id")
    ).distinct()
    kids = listing.where(F.col("path").rlike(child)).select(
        F.regexp_extract("path", child, 1).alias("id"),
        F.regexp_extract("path", child, 2).alias("name"),
        "is_dir",
        "length",
    )
    is_export = ~F.col("is_dir") & (F.col("name") == F.concat("id", F.lit(EXPORT_SUFFIX)))
    counts = kids.groupBy("id").agg(
        F.count_if(is_export).alias("exports"),
        F.count_if(F.col("is_dir")).alias("dirs"),
        F.count_if(~F.col("is_dir") & ~is_export).alias("others"),
        F.count_if(~F.col("is_dir") & (F.col("length") == 0)).alias("empty_files"),
    )
    zero = F.lit(0).cast("bigint")
    return dirs.join(counts, "id", "left").select(
        "id",
        *[F.coalesce(c, zero).alias(c) for c in ("exports", "dirs", "others", "empty_files")],
    ).withColumn("ok", F.col("exports") == 1)


def find_metadata_history(listing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Current and backup ``meta.xml`` / ``meta_anchor.xml`` files directly in numeric process folders."""
    r = _root(root)
    pattern = "^" + _quote(r + "/") + r"([0-9]+)/(meta(_anchor)?\.xml(\.[0-9]+)?)\z"
    return listing.where(~F.col("is_dir") & F.col("path").rlike(pattern)).select(
        "path",
        F.regexp_extract("path", pattern, 1).try_cast("bigint").alias("process_id"),
        (F.regexp_extract("path", pattern, 3) != "").alias("anchor"),
        (F.regexp_extract("path", pattern, 4) != "").alias("backup"),
    )


def folder_files(listing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Non-directory paths anywhere below ``root/<folder>/`` with their first-level folder."""
    r = _root(root)
    pattern = "^" + _quote(r + "/") + r"([^/]+)/(.+)\z"
    return listing.where(~F.col("is_dir") & F.col("path").rlike(pattern)).select(
        F.regexp_extract("path", pattern, 1).alias("folder"),
        F.regexp_extract("path", pattern, 2).alias("rel_path"),
        "path",
        "length",
    )


def numeric_folders(listing: DataFrame, root: str = DEFAULT_ROOT) -> DataFrame:
    """Directories directly under ``root`` whose name is all digits, with the name as a number."""
    r = _root(root)
    pattern = "^" + _quote(r + "/") + r"([0-9]+)\z"
    return listing.where(F.col("is_dir") & F.col("path").rlike(pattern)).select(
        F.regexp_extract("path", pattern, 1).try_cast("bigint").alias("process_id")
    ).distinct()
