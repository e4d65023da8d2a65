"""Relocation plans and transfer volumes agree with a direct reading of the folder listing."""

import sequential_model as M

ROOT = "/data/transfer"


def _finished_folders(tables_dir):
    return {f: o[0] for f, o in M.outcomes(tables_dir).items() if o[1] == "FINISH"}


def _files(tables_dir):
    listing = M.load(tables_dir, "export_listing")
    out = {}
    for path, is_dir, length in listing[["path", "is_dir", "length"]].itertuples(index=False):
        if is_dir or not path.startswith(ROOT + "/"):
            continue
        rest = path[len(ROOT) + 1:]
        if "/" in rest:
            folder, rel = rest.split("/", 1)
            out.setdefault(folder, []).append((path, rel, int(length)))
    return out


def test_orphan_metadata_documents(spark, tables_dir):
    import re

    from sparkmigrate.plans import metadata

    docs = M.load(tables_dir, "meta_documents")
    by_id = {}
    for pid, doc, xml in docs[["process_id", "doc", "xml"]].itertuples(index=False):
        by_id.setdefault(int(pid), {})[doc] = M.parse(xml) is not None
    listing = M.load(tables_dir, "export_listing")
    for path, is_dir in listing[["path", "is_dir"]].itertuples(index=False):
        m = re.fullmatch(re.escape(ROOT) + r"/([0-9]+)", path)
        if m and is_dir:
            by_id.setdefault(int(m.group(1)), {})
    want = {}
    for pid, mine in by_id.items():
        if not mine:
            want[pid] = "no_metadata"
        elif "main" not in mine:
            want[pid] = "no_main"
        elif not mine["main"]:
            want[pid] = "main_unparsable"
        elif "anchor" in mine and not mine["anchor"]:
            want[pid] = "anchor_unparsable"
    got = {r.process_id: r.reason for r in metadata.orphan_metadata_documents(spark, tables_dir).collect()}
    assert got == want
