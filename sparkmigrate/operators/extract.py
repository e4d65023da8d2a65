"""Unnesting a parsed export into typed steps, properties, journal entries, project and file groups.

Steps stay nested (one array per export) while rules run on them, which needs no shuffle; the
``explode_*`` functions give the flat rows that are stored or reported.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmigrate.functions.columns import parse_bool, parse_exact_true, parse_int32, parse_ts
from sparkmigrate.sources.exports import STEP_FLAGS


def column_name(attribute: str) -> str:
    """``useMetsEditor`` as ``use_mets_editor``."""
    return re.sub("([A-Z])", r"_\1", attribute).lower()


# Step settings that no rule edits; they travel through the rules as one nested field.
SWITCHES = [flag for flag in STEP_FLAGS if flag != "isAutomatic"]
LATER_SCRIPTS = ["scriptName2", "scriptName3", "scriptName4", "scriptName5"]
HTTP_SWITCHES = ["httpCloseStep", "httpEscapeBodyJson"]
SETTINGS_TYPE = T.StructType(
    [T.StructField("processing_time", T.TimestampType()), T.StructField("use_home_directory", T.IntegerType()),
     T.StructField("validation_plugin", T.StringType())]
    + [T.StructField(column_name(a), T.BooleanType()) for a in SWITCHES]
    + [T.StructField(column_name(a), T.StringType()) for a in LATER_SCRIPTS]
    + [T.StructField(column_name(a), T.BooleanType()) for a in HTTP_SWITCHES])

# Field order and types of an in-flight step; every step built anywhere uses ``make_step``.
STEP_TYPES: list[tuple[str, T.DataType]] = [
    ("pos", T.IntegerType()),
    ("title", T.StringType()),
    ("priority", T.IntegerType()),
    ("step_order", T.IntegerType()),
    ("status", T.IntegerType()),
    ("edition_type", T.IntegerType()),
    ("started", T.TimestampType()),
    ("finished", T.TimestampType()),
    ("user_login", T.StringType()),
    ("user_text", T.StringType()),
    ("is_automatic", T.BooleanType()),
    ("step_plugin", T.StringType()),
    ("script_step", T.BooleanType()),
    ("script_name1", T.StringType()),
    ("script_path1", T.StringType()),
    ("http_step", T.BooleanType()),
    ("http_url", T.StringType()),
    ("http_method", T.StringType()),
    ("http_json_body", T.StringType()),
    ("groups", T.ArrayType(T.StringType())),
    ("settings", SETTINGS_TYPE),
    ("deleted", T.BooleanType()),
    ("inserted", T.BooleanType()),
    ("reopened", T.BooleanType()),
]
STEP_FIELDS = [n for n, _ in STEP_TYPES]
STEP_TYPE = T.StructType([T.StructField(n, t) for n, t in STEP_TYPES])


def empty_steps() -> Column:
    return F.array().cast(T.ArrayType(STEP_TYPE))


def make_step(**values: Column) -> Column:
    """A step struct with the fixed field order and types; missing fields are null."""
    cols = []
    for name, dtype in STEP_TYPES:
        v = values.get(name)
        cols.append((F.lit(None) if v is None else v).cast(dtype).alias(name))
    return F.struct(*cols)


def default_settings() -> Column:
    """Settings of a step that a rule creates: switches off, numbers 0, no texts."""
    start = {T.BooleanType(): False, T.IntegerType(): 0}
    return F.struct(*(F.lit(start.get(f.dataType)).cast(f.dataType).alias(f.name) for f in SETTINGS_TYPE))


def typed_settings(task: Column, script_on: Column, http_on: Column) -> Column:
    """A task's settings; those of a script or HTTP step count only while it is switched on."""
    own = task["configuration"]
    return F.struct(
        parse_ts(task["processingTime"]), parse_int32(own["_useHomeDirectory"]), own["_validationPlugin"],
        *(parse_bool(own[f"_{a}"]) for a in SWITCHES),
        *(F.when(script_on, task["scriptStep"][f"_{a}"]) for a in LATER_SCRIPTS),
        *(http_on & parse_bool(task["httpStep"][f"_{a}"]) for a in HTTP_SWITCHES)).cast(SETTINGS_TYPE)


def typed_steps(doc: Column, complete: bool = False) -> Column:
    """The export's tasks as an array of typed steps in list order (``pos`` from 1).

    ``complete`` reads the ``settings`` as well, which only stored steps need.
    """

    def one(t: Column, i: Column) -> Column:
        script_on = parse_exact_true(t["scriptStep"]["_scriptStep"])
        http_on = parse_exact_true(t["httpStep"]["_httpStep"])
        return make_step(
            pos=i + 1,
            title=t["name"],
            priority=parse_int32(t["priority"]),
            step_order=parse_int32(t["order"]),
            status=parse_int32(t["status"]),
            edition_type=parse_int32(t["editionType"]),
            started=parse_ts(t["processingStartTime"]),
            finished=parse_ts(t["processingEndTime"]),
            user_login=t["user"]["_login"],
            user_text=t["user"]["_VALUE"],
            is_automatic=parse_bool(t["configuration"]["_isAutomatic"]),
            step_plugin=t["configuration"]["_stepPlugin"],
            script_step=script_on,
            script_name1=F.when(script_on, t["scriptStep"]["_scriptName1"]),
            http_step=http_on,
            http_url=F.when(http_on, t["httpStep"]["_httpUrl"]),
            http_method=F.when(http_on, t["httpStep"]["_httpMethod"]),
            http_json_body=F.when(http_on, t["httpStep"]["_httpJsonBody"]),
            groups=F.coalesce(
                F.transform(t["assignedUserGroups"]["usergroup"], lambda g: g["_name"]),
                F.array().cast(T.ArrayType(T.StringType())),
            ),
            settings=typed_settings(t, script_on, http_on) if complete else None,
            deleted=F.lit(False),
            inserted=F.lit(False),
            reopened=F.lit(False),
        )

    return F.coalesce(F.transform(doc["tasks"]["task"], one), empty_steps())


def with_steps(parsed: DataFrame, complete: bool = False) -> DataFrame:
    """Add ``steps``, the typed step array, to parsed exports."""
    return parsed.withColumn("steps", typed_steps(F.col("doc"), complete))


STEP_OUTPUT = [
    "pos", "title", "priority", "step_order", "status", "edition_type", "started", "finished",
    "user_login", "is_automatic", "script_name1", "http_url",
]


def explode_steps(df: DataFrame, steps: str = "steps", keys: tuple[str, ...] = ("export_path",)) -> DataFrame:
    """One row per step of the array column ``steps``.

    Exports without steps are left out after the array is unnested: for a plain ``explode`` Spark first filters on the array's size,
    which would run all rules that compute the array again, several times for each export.
    """
    return df.select(*keys, F.posexplode_outer(steps).alias("_at", "s")).where("_at is not null").select(*keys, "s.*")


def extract_steps(parsed: DataFrame) -> DataFrame:
    """Typed step rows of parsed exports, list order kept, switched-off script/HTTP details dropped."""
    return explode_steps(with_steps(parsed)).select("export_path", *STEP_OUTPUT)


def extract_properties(parsed: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """Process properties: name, value and container as text, optional creation date.

    ``carried`` names columns of the process that each of its properties keeps.
    """
    return parsed.select(
        "export_path", *carried, F.posexplode(F.col("doc.properties.property")).alias("i", "p")
    ).select(
        "export_path",
        *carried,
        (F.col("i") + 1).alias("pos"),
        F.col("p.name").alias("name"),
        F.col("p.value").alias("value"),
        F.col("p._container").alias("container"),
        parse_ts(F.col("p.creationDate")).alias("created"),
    )


def extract_journal(parsed: DataFrame, run_ts: Column, carried: tuple[str, ...] = ()) -> DataFrame:
    """Journal entries; a missing or invalid date becomes the import time ``run_ts``.

    ``carried`` names columns of the process that each of its entries keeps.
    """
    return parsed.select(
        "export_path", *carried, F.posexplode(F.col("doc.log.entry")).alias("i", "e")
    ).select(
        "export_path",
        *carried,
        (F.col("i") + 1).alias("pos"),
        F.col("e.user").alias("user"),
        F.col("e.type").alias("type"),
        F.col("e.content").alias("content"),
        F.coalesce(parse_ts(F.col("e.creationDate")), run_ts.cast("timestamp")).alias("created"),
    )


def project_columns(p: Column) -> list[Column]:
    """Typed fields of an embedded project struct."""
    return [
        p["title"].alias("title"),
        parse_bool(p["_archived"]).alias("archived"),
        F.coalesce(p["fileFormatInternal"], F.lit("")).alias("file_format_internal"),
        F.coalesce(p["fileFormatDmsExport"], F.lit("")).alias("file_format_dms_export"),
        parse_int32(p["pages"]).alias("pages"),
        parse_int32(p["volumes"]).alias("volumes"),
        parse_int32(p["exportConfiguration"]["dmsImportTimeOut"]).alias("dms_import_timeout"),
        parse_ts(p["startDate"]).alias("start_date"),
        parse_ts(p["endDate"]).alias("end_date"),
        p["institution"]["_longName"].alias("institution"),
        F.coalesce(F.size(p["fileGroups"]["fileGroup"]), F.lit(0)).alias("file_groups"),
        F.coalesce(p["metsConfiguration"]["metsRightsOwner"], F.lit("")).alias("mets_rights_owner"),
    ]


def extract_projects(parsed: DataFrame) -> DataFrame:
    """The project embedded in each parsed export that has one."""
    return parsed.where(F.col("doc.project").isNotNull()).select(
        "export_path", *project_columns(F.col("doc.project"))
    )


def extract_file_groups(parsed: DataFrame) -> DataFrame:
    """File groups of each embedded project, attributes exactly as written."""
    return parsed.where(F.col("doc.project").isNotNull()).select(
        "export_path", F.posexplode(F.col("doc.project.fileGroups.fileGroup")).alias("i", "g")
    ).select(
        "export_path",
        (F.col("i") + 1).alias("pos"),
        F.col("g._name").alias("name"),
        F.col("g._folder").alias("folder"),
        F.col("g._mimetype").alias("mimetype"),
        F.col("g._path").alias("path"),
        F.col("g._suffix").alias("suffix"),
    )
