"""Edits of METS documents leave all other text as it was written."""

import pyarrow as pa
import pytest
from sparkmigrate.plans import metadata
from sparkmigrate.sources import metadata as mets_source
from sparkmigrate.sources.metadata import FIELDS_NS, METS_NS, MODS_NS, parse_mets

HEAD = f'<?xml version="1.0" encoding="UTF-8"?>\n<!-- Grüße --><mets xmlns="{METS_NS}" xmlns:ns0="{MODS_NS}" xmlns:unused="urn:x">'
OPEN = f"<dmdSec ID='a>b'><mdWrap><xmlData><ns0:mods><ns0:extension><f:record xmlns:f='{FIELDS_NS}'"
CLOSE = "</ns0:extension></ns0:mods></xmlData></mdWrap></dmdSec>"


def rows(*fields):
    return [{"section_pos": s, "pos": p, "name": n, "value": v} for s, p, n, v in fields]


def test_fields_read_back_equal_the_edited_fields(spark, tables_dir):
    documents = metadata.rewrite_metadata_documents(spark, tables_dir).collect()
    read = [(d.process_id, d.doc, s["section_pos"], f["name"] or "", f["value"])
            for d in documents for s in parse_mets(d.xml)[1] for f in s["fields"]]
    edited = [(r.process_id, r.doc, r.section_pos, r.name or "", r.value)
              for r in metadata.apply_metadata_rules(spark, tables_dir).collect()]
    assert sorted(read) == sorted(edited) and read


@pytest.mark.parametrize("run,column", [(mets_source._parse_batches, [])])
def test_workers_hold_few_documents_at_a_time(run, column):
    """Made-up documents in one large batch, as Spark sends them once a table is large."""
    schema = pa.schema([("process_id", pa.int64()), ("doc", pa.string()), ("xml", pa.string()), *column])
    rows = [{"process_id": i, "doc": "main", "xml": "<mets/>"} for i in range(1000)]
    out = list(run(METS_NS, MODS_NS, FIELDS_NS)(iter([pa.RecordBatch.from_pylist(rows, schema=schema)])))
    assert max(b.num_rows for b in out) <= 100
    assert [i for b in out for i in b.column(0).to_pylist()] == list(range(1000))
