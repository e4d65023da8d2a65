"""METS field rows and the metadata index agree with a direct ElementTree walk of each document."""

import re
import xml.etree.ElementTree as ET

import pandas as pd

from sparkmigrate.plans import metadata

METS = "{urn:x-wfx:mets}"
MODS = "{urn:x-wfx:mods}"
FIELDS = "{urn:x-wfx:meta:2}"


def _fields(xml):
    try:
        root = ET.fromstring(xml[1:] if xml.startswith("\ufeff") else xml)
    except ET.ParseError:
        return None
    rows = []
    for spos, sec in enumerate(root.findall(f"{METS}dmdSec"), start=1):
        pos = 0
        path = f"{METS}mdWrap/{METS}xmlData/{MODS}mods/{MODS}extension/{FIELDS}record/{FIELDS}metadata"
        for el in sec.findall(path):
            pos += 1
            rows.append((spos, sec.get("ID"), pos, el.get("name"), el.text or ""))
    return rows


def _expected(tables_dir):
    docs = pd.read_parquet(f"{tables_dir}/meta_documents.parquet").drop_duplicates(["process_id", "doc"])
    out = {}
    for pid, doc, xml in docs[["process_id", "doc", "xml"]].itertuples(index=False):
        for spos, sid, pos, name, value in _fields(xml) or []:
            out[(pid, doc, spos, pos)] = (sid, name, value)
    return out


def test_read_metadata(spark, tables_dir):
    got = {(r.process_id, r.doc, r.section_pos, r.pos): (r.section_id, r.name, r.value)
           for r in metadata.read_metadata(spark, tables_dir).collect()}
    assert got == _expected(tables_dir)


def test_build_metadata_index(spark, tables_dir):
    want = {}
    for (pid, doc, spos, pos), (_, name, value) in sorted(_expected(tables_dir).items(),
                                                           key=lambda kv: (kv[0][0], kv[0][1] != "main", kv[0][2:])):
        want.setdefault(pid, {}).setdefault(name, []).append(value)
    got = {r.process_id: r["index"] for r in metadata.build_metadata_index(spark, tables_dir).collect()}
    assert got == want


def _sections(xml):
    """(section_pos, ID, has field container) of every dmdSec of a well-formed document."""
    try:
        root = ET.fromstring(xml[1:] if xml.startswith("\ufeff") else xml)
    except ET.ParseError:
        return None
    rec = f"{METS}mdWrap/{METS}xmlData/{MODS}mods/{MODS}extension/{FIELDS}record"
    return [(i, s.get("ID"), s.find(rec) is not None) for i, s in enumerate(root.findall(f"{METS}dmdSec"), start=1)]


def _in_scope(position, doc, spos, sid):
    return {
        "top": doc == "main" and spos == 1,
        "anchor": doc == "anchor" and spos == 1,
        "physical": doc == "main" and sid == "DMDPHYS_0000",
        "all": doc == "main" or (doc == "anchor" and spos == 1),
    }.get(position, False)


def _java_regex(p):
    try:
        return re.compile(p, re.ASCII)
    except re.error:
        return None


def _apply_rules(fields, sections, rules, read_counts):
    """One process: fields [(doc, spos, sid, pos, name, value, added)], sections
    {(doc, spos): (sid, container)}, read_counts {(doc, spos): fields as read}."""
    fields = [list(f) for f in fields]
    added = {}
    for r in rules:
        act = (r["action"] or "change").lower()
        act = act if act in ("change", "delete", "add") else "change"
        position = (r["position"] or "all").lower()
        if act == "delete":
            fields = [f for f in fields if not (f[4] == r["name"] and _in_scope(position, f[0], f[1], f[2]))]
        elif act == "add":
            phys = [k for k, (sid, _) in sorted(sections.items()) if k[0] == "main" and sid == "DMDPHYS_0000"]
            target = {"top": ("main", 1), "anchor": ("anchor", 1), "physical": phys[0] if phys else None}.get(position)
            if target in sections and sections[target][1]:
                added[target] = added.get(target, 0) + 1
                fields.append([target[0], target[1], sections[target][0], read_counts[target] + added[target],
                               r["name"], r["value"], True])
        else:
            cond = r["condition"]
            if cond is not None and len(cond) >= 2 and cond.startswith("/") and cond.endswith("/"):
                cond = cond[1:-1]
            c = None if cond is None or cond.strip() == "" else _java_regex(cond)
            p = _java_regex(r["pattern"]) if r["pattern"] is not None else None
            repl = r["replacement"]
            if p is None or repl is None or (cond is not None and cond.strip() != "" and c is None):
                continue
            refs = [int(g) for g in re.findall(r"\$(\d)", repl)]
            if any(g > p.groups for g in refs):
                continue
            py = re.sub(r"\$(\d)", r"\\g<\1>", repl)
            for f in fields:
                if f[4] == r["name"] and _in_scope(position, f[0], f[1], f[2]) and (c is None or c.search(f[5])):
                    f[5] = p.sub(py, f[5])
    return fields


def _model(tables_dir, rule_name, only=None):
    """Final fields by key; with ``only``, after the rules of that action alone, on every process."""
    docs = pd.read_parquet(f"{tables_dir}/meta_documents.parquet").drop_duplicates(["process_id", "doc"])
    rules = pd.read_parquet(f"{tables_dir}/metadata_rules.parquet").drop_duplicates(["rule_name", "seq"])
    rules = [{k: (v if isinstance(v, str) else None) if k != "seq" else v for k, v in r.items()}
             for r in rules[rules["rule_name"] == rule_name].sort_values("seq").to_dict("records")]
    if only:
        rules = [r for r in rules if ((r["action"] or "change").lower() if (r["action"] or "").lower() in ("delete", "add") else "change") == only]
    by_process = {}
    for pid, doc, xml in docs[["process_id", "doc", "xml"]].itertuples(index=False):
        by_process.setdefault(pid, {})[doc] = xml
    out = {}
    for pid, mine in by_process.items():
        fields, sections = [], {}
        for doc, xml in mine.items():
            for spos, sid, container in _sections(xml) or []:
                sections[(doc, spos)] = (sid, container)
            for spos, sid, pos, name, value in _fields(xml) or []:
                fields.append((doc, spos, sid, pos, name, value, False))
        main_ok = "main" in mine and _sections(mine["main"]) is not None
        counts = {k: 0 for k in sections}
        for f in fields:
            counts[(f[0], f[1])] = counts.get((f[0], f[1]), 0) + 1
        final = _apply_rules(fields, sections, rules, counts) if main_ok or only else fields
        for f in final:
            out[(pid, f[0], f[1], f[3])] = (f[4], f[5])
    return out


def test_apply_metadata_rules_every_profile(spark, tables_dir):
    names = sorted(set(pd.read_parquet(f"{tables_dir}/metadata_rules.parquet")["rule_name"]))
    for rule_name in names:
        got = {(r.process_id, r.doc, r.section_pos, r.pos): (r.name, r.value)
               for r in metadata.apply_metadata_rules(spark, tables_dir, rule_name).collect()}
        assert got == _model(tables_dir, rule_name), rule_name


def test_metadata_sections(spark, tables_dir):
    docs = pd.read_parquet(f"{tables_dir}/meta_documents.parquet").drop_duplicates(["process_id", "doc"])
    fields = _expected(tables_dir)
    want = {}
    for pid, doc, xml in docs[["process_id", "doc", "xml"]].itertuples(index=False):
        for spos, sid, container in _sections(xml) or []:
            n = sum(1 for (p, d, s, _) in fields if (p, d, s) == (pid, doc, spos))
            want[(pid, doc, spos)] = (sid, container, n)
    got = {(r.process_id, r.doc, r.section_pos): (r.section_id, r.has_container, r.fields)
           for r in metadata.metadata_sections(spark, tables_dir).collect()}
    assert got == want


def test_metadata_field_profile(spark, tables_dir):
    rows = {}
    for (pid, _, _, _), (_, name, value) in _expected(tables_dir).items():
        r = rows.setdefault(name, [0, set(), set(), 0])
        r[0] += 1
        r[1].add(pid)
        r[2].add(value)
        r[3] += value.strip() == ""
    want = {k: (v[0], len(v[1]), len(v[2]), v[3]) for k, v in rows.items()}
    got = {r.name: (r.fields, r.processes, r.distinct_values, r.blank_values)
           for r in metadata.metadata_field_profile(spark, tables_dir).collect()}
    assert got == want


def test_single_actions_every_profile(spark, tables_dir):
    names = sorted(set(pd.read_parquet(f"{tables_dir}/metadata_rules.parquet")["rule_name"]))
    read = _expected(tables_dir)
    changed = 0
    for rule_name in names:
        for action, job in (("change", metadata.change_metadata), ("delete", metadata.delete_metadata), ("add", metadata.add_metadata)):
            want = _model(tables_dir, rule_name, action)
            if action == "add":
                want = {k: v for k, v in want.items() if k not in read}
            got = {(r.process_id, r.doc, r.section_pos, r.pos): (r.name, r.value) for r in job(spark, tables_dir, rule_name).collect()}
            assert got == want, (rule_name, action)
            changed += got != {k: v[1:] for k, v in read.items()}
    assert changed


def test_select_metadata(spark, tables_dir):
    fields = _expected(tables_dir)
    name = next(iter(fields.values()))[1]
    for position in (None, "TOP", "anchor", "Physical", "all", "elsewhere"):
        want = {k: v for k, (sid, own, v) in fields.items() if own == name and _in_scope((position or "all").lower(), k[1], k[2], sid)}
        got = {(r.process_id, r.doc, r.section_pos, r.pos): r.value for r in metadata.select_metadata(spark, tables_dir, name, position).collect()}
        assert got == want
