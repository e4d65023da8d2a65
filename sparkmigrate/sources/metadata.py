"""METS metadata documents: a namespace-aware parse into sections and fields.

Spark's XML reader treats namespace prefixes as part of element names, but METS files must be
matched by namespace URI, so each document is parsed in the Python workers with the standard
library's ElementTree inside ``mapInArrow`` (Arrow batches, one call per batch). The parse emits
one row per document with its sections and fields as nested arrays; everything after it is
plain Spark.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Namespace URIs of the METS wrapper, the MODS section and the workflow metadata fields.
METS_NS = "urn:x-wfx:mets"
MODS_NS = "urn:x-wfx:mods"
FIELDS_NS = "urn:x-wfx:meta:2"
PHYSICAL_SECTION = "DMDPHYS_0000"

FIELD_TYPE = T.StructType([
    T.StructField("pos", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("value", T.StringType()),
])
SECTION_TYPE = T.StructType([
    T.StructField("section_pos", T.IntegerType()),
    T.StructField("section_id", T.StringType()),
    T.StructField("has_container", T.BooleanType()),
    T.StructField("first_physical", T.BooleanType()),
    T.StructField("fields", T.ArrayType(FIELD_TYPE)),
])
PARSED_TYPE = T.StructType([
    T.StructField("process_id", T.LongType()),
    T.StructField("doc", T.StringType()),
    T.StructField("ok", T.BooleanType()),
    T.StructField("sections", T.ArrayType(SECTION_TYPE)),
])

_ARROW_FIELD = pa.struct([("pos", pa.int32()), ("name", pa.string()), ("value", pa.string())])
_ARROW_SECTION = pa.struct([
    ("section_pos", pa.int32()), ("section_id", pa.string()), ("has_container", pa.bool_()),
    ("first_physical", pa.bool_()), ("fields", pa.list_(_ARROW_FIELD)),
])
_ARROW_SCHEMA = pa.schema([
    ("process_id", pa.int64()), ("doc", pa.string()), ("ok", pa.bool_()),
    ("sections", pa.list_(_ARROW_SECTION)),
])


def declares_doctype(text: str) -> bool:
    """Whether a document declares a DOCTYPE, rather than quoting one in a comment or CDATA."""
    from xml.parsers import expat

    class Declared(Exception):
        pass

    def refuse(*_) -> None:
        raise Declared

    parser = expat.ParserCreate()
    parser.StartDoctypeDeclHandler = refuse
    try:
        parser.Parse(text, True)
    except Declared:
        return True
    except expat.ExpatError:
        return False
    return False


def parse_mets(xml: str | None, mets: str = METS_NS, mods: str = MODS_NS, fields: str = FIELDS_NS):
    """Parse one METS text; returns ``(ok, sections)``. DOCTYPEs are refused as unsafe."""
    import xml.etree.ElementTree as ET

    if xml is None:
        return False, None
    text = xml[1:] if xml.startswith("\ufeff") else xml
    if "<!DOCTYPE" in text and declares_doctype(text):
        return False, None
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return False, None
    m, o, w = "{%s}" % mets, "{%s}" % mods, "{%s}" % fields
    record_path = f"{m}mdWrap/{m}xmlData/{o}mods/{o}extension/{w}record"
    sections = []
    physical_seen = False
    for i, sec in enumerate(root.findall(f"{m}dmdSec"), start=1):
        records = sec.findall(record_path)
        out_fields = []
        for rec in records:
            for el in rec.findall(f"{w}metadata"):
                out_fields.append({"pos": len(out_fields) + 1, "name": el.get("name"),
                                   "value": "".join(el.itertext())})
        sid = sec.get("ID")
        first_phys = sid == PHYSICAL_SECTION and not physical_seen
        physical_seen = physical_seen or sid == PHYSICAL_SECTION
        sections.append({"section_pos": i, "section_id": sid, "has_container": bool(records),
                         "first_physical": first_phys, "fields": out_fields})
    return True, sections


#: Documents that a Python worker holds as Python objects at a time, however many Spark sends it in one batch.
DOCUMENTS_AT_ONCE = 64


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``DOCUMENTS_AT_ONCE``."""
    for batch in batches:
        for start in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
            yield batch.slice(start, DOCUMENTS_AT_ONCE)


def _parse_batches(mets: str, mods: str, fields: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            cols = batch.to_pydict()
            rows = []
            for pid, doc, xml in zip(cols["process_id"], cols["doc"], cols["xml"]):
                ok, sections = parse_mets(xml, mets, mods, fields)
                rows.append({"process_id": pid, "doc": doc, "ok": ok, "sections": sections})
            yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)

    return run


# Ship this module's parser to the Python workers by value, so executors need only pyarrow and
# the standard library, not an installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# Names the derivation of staged parsed documents; change it whenever the parser changes.
PARSE_VERSION = f"mets-2:{METS_NS}:{MODS_NS}:{FIELDS_NS}"


def parse_documents(documents: DataFrame, mets: str = METS_NS, mods: str = MODS_NS,
                    fields: str = FIELDS_NS) -> DataFrame:
    """One row per document: ``process_id``, ``doc``, ``ok`` (well-formed) and nested ``sections``."""
    return documents.select("process_id", "doc", "xml").mapInArrow(
        _parse_batches(mets, mods, fields), PARSED_TYPE
    )


def metadata_sections(parsed: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per ``dmdSec`` of each well-formed document, with its container flag and field count.

    ``carried`` names columns of the document that each of its sections keeps.
    """
    return parsed.where("ok").select("process_id", "doc", *carried, F.explode("sections").alias("s")).select(
        "process_id", "doc", *carried, "s.section_pos", "s.section_id", "s.has_container", "s.first_physical",
        F.size("s.fields").alias("fields"),
    )


def read_metadata(parsed: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per metadata field of each well-formed document, with the ``carried`` columns of the document."""
    secs = parsed.where("ok").select("process_id", "doc", *carried, F.explode("sections").alias("s"))
    return secs.select(
        "process_id", "doc", *carried, "s.section_pos", "s.section_id", F.explode("s.fields").alias("f")
    ).select("process_id", "doc", *carried, "section_pos", "section_id", "f.pos", "f.name", "f.value")
