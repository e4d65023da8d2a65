"""Process exports: the landing log, its current versions and the typed parse of each document.

An export is one XML document per process (root element not checked, namespace
``urn:x-wfx:export:1``). It is parsed once with Spark's ``from_xml`` against a fixed schema whose
leaves are all strings, so blanks survive and every number, date and flag is parsed afterwards
with the strict rules of ``sparkmigrate.functions``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmigrate.functions.columns import parse_bool, parse_int32, parse_ts

EXPORT_NAMESPACE = "urn:x-wfx:export:1"

_S = T.StringType()


def _attrs(*names: str, extra: list[T.StructField] | None = None) -> T.StructType:
    return T.StructType([T.StructField(f"_{n}", _S) for n in names] + (extra or []))


def _elems(*names: str) -> list[T.StructField]:
    return [T.StructField(n, _S) for n in names]


def _list(child: str, element: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(child, T.ArrayType(element))])


INSTITUTION = _attrs(
    "longName", "shortName", "allowAllAuthentications", "allowAllDockets", "allowAllPlugins",
    "allowAllRulesets",
)

FILE_GROUP = _attrs("name", "folder", "mimetype", "path", "suffix")

# The 14 METS settings of a project, plus the rights owner that the exports also carry.
METS_SETTINGS = (
    "metsRightsOwner", "metsRightsOwnerLogo", "metsRightsOwnerSite", "metsRightsOwnerMail",
    "metsDigiprovReference", "metsDigiprovPresentation", "metsDigiprovReferenceAnchor",
    "metsPointerPath", "metsPointerPathAnchor", "metsPurl", "metsContentIDs", "metsRightsSponsor",
    "metsRightsSponsorLogo", "metsRightsSponsorSiteURL", "metsRightsLicense",
)

PROJECT = T.StructType(
    [T.StructField("_archived", _S)]
    + _elems("title", "fileFormatInternal", "fileFormatDmsExport", "startDate", "endDate", "pages", "volumes")
    + [
        T.StructField(
            "exportConfiguration",
            _attrs(
                "useDmsImport", "dmsImportCreateProcessFolder",
                extra=_elems("dmsImportTimeOut", "dmsImportRootPath", "dmsImportImagesPath",
                             "dmsImportSuccessPath", "dmsImportErrorPath"),
            ),
        ),
        T.StructField("metsConfiguration", T.StructType(_elems(*METS_SETTINGS))),
        T.StructField("fileGroups", _list("fileGroup", FILE_GROUP)),
        T.StructField("institution", INSTITUTION),
    ]
)

USER_GROUP = _attrs(
    "name", "accessLevel",
    extra=[T.StructField("role", T.ArrayType(_S)), T.StructField("institution", INSTITUTION)],
)

# The 11 boolean switches of a step configuration.
STEP_FLAGS = (
    "useMetsEditor", "isAutomatic", "readImages", "writeImages", "export", "verifyOnFinalize",
    "finalizeOnAccept", "delayStep", "updateMetadataIndex", "generateDocket", "batchStep",
)

TASK = T.StructType(
    _elems("name", "priority", "order", "status", "editionType", "processingTime",
           "processingStartTime", "processingEndTime")
    + [
        T.StructField("user", _attrs("login", extra=[T.StructField("_VALUE", _S),
                                                     T.StructField("institution", INSTITUTION)])),
        T.StructField("configuration", _attrs("useHomeDirectory", "stepPlugin", "validationPlugin", *STEP_FLAGS)),
        T.StructField("scriptStep", _attrs("scriptStep", "scriptName1", "scriptName2", "scriptName3",
                                           "scriptName4", "scriptName5")),
        T.StructField("httpStep", _attrs("httpStep", "httpUrl", "httpMethod", "httpJsonBody",
                                         "httpCloseStep", "httpEscapeBodyJson")),
        T.StructField("assignedUserGroups", _list("usergroup", USER_GROUP)),
    ]
)

EXPORT_SCHEMA = T.StructType(
    [T.StructField("_template", _S)]
    + _elems("id", "title", "creationDate")
    + [
        T.StructField("sorting", _attrs("articles", "docstructs", "images", "metadata",
                                        "mediaFolderExists", "status", extra=[T.StructField("_VALUE", _S)])),
        T.StructField("project", PROJECT),
        T.StructField("ruleset", _attrs("name", "filename", extra=[T.StructField("_VALUE", _S)])),
        T.StructField("docket", _attrs("name", "file", extra=[T.StructField("_VALUE", _S)])),
        T.StructField("batch", _attrs("id", "label", "name", "startDate", "endDate",
                                      extra=[T.StructField("_VALUE", _S)])),
        T.StructField("log", _list("entry", T.StructType(_elems("creationDate", "user", "type", "content")))),
        T.StructField("properties", _list("property", _attrs(
            "container", extra=_elems("name", "value", "creationDate")))),
        T.StructField("tasks", _list("task", TASK)),
        T.StructField("_corrupt_record", _S),
    ]
)

# The part of an export that decides whether and under which profile it is imported. A job that needs no more parses, writes and
# reads only this part, which takes a fraction of the time.
CHECKED_SCHEMA = T.StructType(
    [EXPORT_SCHEMA[n] for n in ("id", "title", "creationDate", "sorting", "ruleset", "docket", "batch")]
    + [
        T.StructField("project", T.StructType([PROJECT["title"]])),
        T.StructField("tasks", _list("task", T.StructType(
            [TASK[n] for n in ("priority", "order", "status", "editionType")]
            + [T.StructField("assignedUserGroups", _list("usergroup", _attrs("accessLevel")))]))),
        EXPORT_SCHEMA["_corrupt_record"],
    ]
)

XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
}


def latest_exports(process_exports: DataFrame, *dealt: str) -> DataFrame:
    """Reduce the landing log to one current row per ``export_path``, shuffling each document at most once.

    The current version has the latest ``modified``; ties go to the greatest ``xml`` by code point (UTF-8 byte order
    equals code point order). The maximum combines before the shuffle, so a path with very many landings does not
    concentrate rows in one task. ``dealt`` names columns that follow from the path and by which the rows already lie together.
    """
    latest = F.max(F.struct("modified", "xml", "folder")).alias("cur")
    return process_exports.groupBy(*dealt, "export_path").agg(latest).select(*dealt, "export_path", "cur.folder", "cur.modified", "cur.xml")


def current_exports(process_exports: DataFrame) -> DataFrame:
    """``latest_exports`` with ``versions``, the number of distinct ``(modified, xml)`` pairs of each path.

    Versions are counted in a scan of their own that shuffles digests instead of documents.
    """
    digests = process_exports.select("export_path", "modified", F.sha2("xml", 256).alias("digest")).distinct()
    versions = digests.groupBy("export_path").agg(F.count("*").alias("versions"))
    return latest_exports(process_exports).join(versions, "export_path").select("export_path", "folder", "modified", "xml", "versions")


#: The prefix of a document's root element, after a declaration and comments.
ROOT_PREFIX = r"\A[^<]*(?:<[?!][^>]*>[^<]*)*+<([\w.-]+):"


#: Lists of an export and the usual tag of their entries.
ENTRY_TAGS = {"tasks": "task", "properties": "property", "log": "entry", "fileGroups": "fileGroup", "assignedUserGroups": "usergroup"}


def has_unusual_entries(xml: Column) -> Column:
    """Whether a list of the document may hold entries under another tag than the usual one.

    The first such entry follows the start of its list or a usual entry. Comments between entries count as well.
    """
    signs = [rf"(?:{name}(?:\s[^>]*)?(?<!/)>|/{tag}\s*>|{tag}(?:\s[^>]*)?/>)\s*+<(?!/|{tag}[\s/>])" for name, tag in ENTRY_TAGS.items()]
    return F.coalesce(xml.rlike("<(?:" + "|".join(signs) + ")"), F.lit(False))


def with_usual_tags(xml: Column) -> Column:
    """The document with every entry of a list under its usual tag. Each entry begins where its list or the one before it left off."""
    attributes = r"""(?:[^>"'/]|"[^"]*"|'[^']*'|/(?!>))*+"""
    for name, tag in ENTRY_TAGS.items():
        entry = rf"(<{name}(?![\w.-]){attributes}>|\G(?!\A))((?:\s|<!--(?s:.*?)-->)*+)<([\w.-]++)({attributes})(?:/>|>((?s:.*?))</\3\s*>)"
        xml = F.regexp_replace(xml, F.lit(entry), F.lit(f"$1$2<{tag}$4>$5</{tag}>"))
    return xml


def parse_export_xml(xml: Column, schema: T.StructType = EXPORT_SCHEMA) -> Column:
    """The typed parse of one export document (``_corrupt_record`` set when it is not well-formed).

    Elements are matched by name, so the prefix of a root that has one is taken off all tags first. Every child of a list is
    an entry, whatever its tag; documents with other tags than usual get the usual ones.
    """
    prefix = F.regexp_extract(xml, ROOT_PREFIX, 1)
    plain = F.when(prefix != "", F.regexp_replace(xml, F.concat(F.lit("(</?)\\Q"), prefix, F.lit(":\\E")), F.lit("$1"))).otherwise(xml)
    return F.from_xml(F.when(has_unusual_entries(plain), with_usual_tags(plain)).otherwise(plain), schema, XML_OPTIONS)


def parse_exports(current: DataFrame, schema: T.StructType = EXPORT_SCHEMA) -> DataFrame:
    """Add ``doc`` (the parsed export, as far as ``schema`` goes) and ``parsed`` (well-formed and non-empty) to current exports."""
    parsed = current.withColumn("doc", parse_export_xml(F.col("xml"), schema))
    ok = (F.col("xml") != "") & F.col("doc").isNotNull() & F.col("doc._corrupt_record").isNull()
    return parsed.withColumn("parsed", F.coalesce(ok, F.lit(False)))


# Names the derivation of staged exports; change it whenever the parse or its schema changes.
STAGE_VERSION = "current-exports-4:" + EXPORT_SCHEMA.simpleString()


def header_fields() -> list[tuple[str, Column]]:
    """Typed header fields of a parsed export (``doc`` column), as (name, expression) pairs."""
    d = F.col("doc")
    return [
        ("id", parse_int32(d["id"]).cast("bigint")),
        ("title", d["title"]),
        ("template", parse_bool(d["_template"])),
        ("created", parse_ts(d["creationDate"])),
        ("project", d["project"]["title"]),
        ("ruleset", d["ruleset"]["_name"]),
        ("ruleset_file", d["ruleset"]["_filename"]),
        ("docket", d["docket"]["_name"]),
        ("tasks", F.coalesce(F.size(d["tasks"]["task"]), F.lit(0))),
        ("images", parse_int32(d["sorting"]["_images"])),
    ]


def read_process_exports(process_exports: DataFrame) -> DataFrame:
    """One typed header row per current export; ``parsed`` false (other fields null) for bad XML."""
    parsed = parse_exports(latest_exports(process_exports))
    cols = [F.when(F.col("parsed"), c).alias(n) for n, c in header_fields()]
    return parsed.select("export_path", "parsed", *cols)
