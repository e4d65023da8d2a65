"""Parsed exports and METS documents, kept between jobs, so that only files that landed since the last job are parsed.

Next to the parsed rows lies a table of the files they came from. Files that it lacks, by path and modification time, are
parsed and merged: of an export the latest version stays, and a document that lands again replaces the earlier one. Landing
folders only grow; where a known file was changed or removed, all files are parsed again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmigrate.session import stage_table, work_root
from sparkmigrate.sinks.buckets import BucketStore
from sparkmigrate.sources.exports import STAGE_VERSION, latest_exports, parse_exports
from sparkmigrate.sources.metadata import PARSE_VERSION, PARSED_TYPE, parse_documents
from sparkmigrate.sources.tables import Tables

#: Buckets of the parsed tables. What lands between two jobs mostly touches all of them, so more would save little; large ones
#: are split into many files.
BUCKETS = 32
VERSION = ["export_path", "folder", "modified", "xml"]
#: Bytes of XML that one task sorts and parses, so that none has to spill.
TASK_BYTES = 256 << 20
#: Landings of one path from which on superseded ones are left out before the shuffle.
MANY_LANDINGS = 1000
Replacement = tuple[DataFrame, DataFrame]


def first_exports(store: BucketStore, landed: DataFrame, **schema: T.StructType) -> Replacement:
    """All current exports, parsed, for a store that holds none. Each document is shuffled once and written once."""
    paths = landed.select("export_path")
    # At most one path in MANY_LANDINGS rows, so their latest times are few enough to broadcast.
    often = landed.groupBy("export_path").agg(F.count("*").alias("landings"), F.max("modified").alias("latest")) \
        .where(F.col("landings") > MANY_LANDINGS).select("export_path", "latest")
    landed = landed.select(VERSION).join(F.broadcast(often), "export_path", "left").where("latest is null or modified = latest").drop("latest")
    size = landed.agg(F.sum(F.octet_length("xml"))).first()[0] or 0
    dealt = store.deal(landed, "export_path", 1 + size // (store.buckets * TASK_BYTES))
    return parse_exports(latest_exports(dealt, "bucket", "part").drop("part"), **schema), paths


def newer_exports(store: BucketStore, number: int, landed: DataFrame, anew: bool = False, **schema: T.StructType) -> Replacement:
    """Parsed versions of landed exports that are newer than those the store holds, and the paths they replace."""
    if anew or number == 0:
        return first_exports(store, landed, **schema)
    landed = stage_table(latest_exports(landed).select(VERSION), "landed_exports")
    held = store.read("exports", parse_exports(landed.limit(0), **schema).schema, number - 1, store.touched(landed.select("export_path")))
    held = held.select("export_path", F.struct("modified", "xml").alias("earlier"))
    newer = landed.join(held, "export_path", "left").where("earlier is null or struct(modified, xml) > earlier").select(VERSION)
    newer = stage_table(parse_exports(newer, **schema), "newer_exports")
    return newer, newer.select("export_path")


def landed_documents(store: BucketStore, number: int, landed: DataFrame, anew: bool = False) -> Replacement:
    """Parsed METS documents, which replace earlier ones of the same process and kind."""
    parsed = stage_table(parse_documents(landed.dropDuplicates(["process_id", "doc"])), "landed_documents")
    return parsed, parsed.select("process_id", "doc")


def _up_to_date(source: DataFrame, folder: str, name: str, merge: Callable[..., Replacement]) -> tuple[BucketStore, int]:
    """The store of a landing table after all its files were merged, and its last change."""
    store = BucketStore(source.sparkSession, folder, BUCKETS)
    last = store.last()
    file = [F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("landed")]
    files = stage_table(source.select(*file).distinct(), "landing_files")
    known = store.read("files", files.schema, last)
    anew = last < 0 or not known.join(files, ["path", "landed"], "left_anti").isEmpty()
    if not anew:
        files = stage_table(files.join(known, ["path", "landed"], "left_anti"), "landing_files")
        first = files.agg(F.unix_micros(F.min("landed"))).first()[0]
        if first is None:
            return store, last
        # The time keeps Spark from opening older files; the join leaves out known ones of the same time.
        source = source.where(F.col("_metadata.file_modification_time") >= F.timestamp_micros(F.lit(first))) \
            .select("*", *file).join(files, ["path", "landed"], "left_semi").drop("path", "landed")
    store.replace(last + 1, {name: merge(store, last + 1, source, anew), "files": (files, files.select("path"))}, anew)
    return store, last + 1


def _store_folder(tables: Tables, name: str, version: str) -> str:
    """A folder for each landing table and parser, so a changed parser never reads old results."""
    return f"{work_root(tables.spark)}/parsed/{name}-{hashlib.sha256(f'{tables.folder} {version}'.encode()).hexdigest()[:16]}"


def current_parsed_exports(tables: Tables) -> DataFrame:
    """The current version of every export with ``doc`` and ``parsed``."""
    source = tables.process_exports
    store, last = _up_to_date(source, _store_folder(tables, "exports", STAGE_VERSION), "exports", newer_exports)
    return store.read("exports", parse_exports(source.select(VERSION).limit(0)).schema, last).drop("xml")


def stage_parsed_exports(process_exports: DataFrame, job: str) -> DataFrame:
    """The current version of every export of a log that is not kept parsed.

    Written before it is used: Spark moves a filter on parsed columns below the parse, and would parse each document once for
    every column that the filter names.
    """
    return stage_table(parse_exports(latest_exports(process_exports)).drop("xml"), job)


def current_parsed_documents(tables: Tables) -> DataFrame:
    """Every METS document, parsed."""
    store, last = _up_to_date(tables.meta_documents, _store_folder(tables, "documents", PARSE_VERSION), "documents", landed_documents)
    return store.read("documents", PARSED_TYPE, last)
