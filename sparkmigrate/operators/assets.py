"""Files that new dockets and rulesets need at the target and that only their upload holds.

The result is a copy plan; nothing is copied here.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Where the target keeps the files of each kind.
TARGET_FOLDERS = {"ruleset": "/data/config/rulesets/", "docket": "/data/config/xslt/"}


def plan_asset_copies(entities: DataFrame, entries: DataFrame, catalog: DataFrame, target_files: DataFrame,
                      folders: Mapping[str, str] = TARGET_FOLDERS) -> DataFrame:
    """One row per file to copy: ``destination``, ``kind``, ``file``, ``bundle_path`` and ``entry``.

    ``entities`` holds the uploaded dockets and rulesets as the import names them (``bundle_path``, ``uploaded``,
    ``kind``, ``name``, ``file``), ``entries`` the result of ``read_archives``. A file is copied when the ``catalog``
    lacks its entity, the entity's own bundle holds it and ``target_files`` does not. The bundle that was uploaded
    first wins.
    """
    known = catalog.select("kind", F.col("name").alias("_name"), F.col("file").alias("_file")).alias("known")
    new = entities.alias("new").join(known, (F.col("new.kind") == F.col("known.kind")) & (F.col("name") == F.col("_name"))
                                     & F.col("new.file").eqNullSafe(F.col("_file")), "left_anti")
    held = entries.where(F.col("kind").isin(*folders)).select(
        F.col("archive_path").alias("bundle_path"), "kind", F.regexp_replace("entry", "^[^/]*/", "").alias("file"), "entry")
    folder = F.create_map(*(F.lit(text) for pair in folders.items() for text in pair))[F.col("kind")]
    source = F.min_by(F.struct("kind", "file", "bundle_path", "entry"), F.struct("uploaded", "bundle_path", "entry"))
    copies = new.join(held, ["bundle_path", "kind", "file"]).groupBy(F.concat(folder, "file").alias("destination")).agg(source.alias("source"))
    present = target_files.select(F.col("path").alias("destination"))
    return copies.join(present, "destination", "left_anti").select("destination", "source.*")
