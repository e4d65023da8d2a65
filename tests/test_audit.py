"""The list of rule changes, against the one-export-at-a-time model and the documents that an import writes."""

import sequential_model as M
from test_catalog import _finished, _profiles

from sparkmigrate.plans import audit, metadata, migrate
from sparkmigrate.sinks.tables import read_table
from sparkmigrate.sources import metadata as S


def plain_changes(tables_dir):
    profiles, names, out = _profiles(tables_dir), M.load(tables_dir, "name_rules"), {}
    steps = M.step_rules_by_profile(M.load(tables_dir, "step_rules"))
    properties = M.load(tables_dir, "property_rules").drop_duplicates(["rule_name", "seq"]).sort_values("seq")

    def put(process, item, pos, old, new):
        if old != new:
            out[process, item, 0, pos] = tuple(None if v is None else str(int(v)) if isinstance(v, float) else str(v) for v in (old, new))

    for doc in _finished(tables_dir).values():
        process, profile = M.int32(M.text(M.child(doc, "id"))), M.profile_of(doc, profiles)
        title = M.text(M.child(M.child(doc, "project"), "title"))
        put(process, "project", 0, title, M.renamed(M.first_name_rule(names, "project", profile, title), title, None)[0])
        for kind, file_name, default in (("ruleset", "filename", None), ("docket", "file", ("Default docket", "docket.xsl"))):
            element = M.child(doc, kind)
            old = (None, None) if element is None else (element.get("name"), element.get(file_name))
            name, file = old if element is not None else default
            new = M.renamed(M.first_name_rule(names, kind, profile, name), name, file)
            put(process, kind, 0, old[0], new[0])
            put(process, f"{kind}_file", 0, old[1], new[1])
        own = properties[properties["rule_name"] == profile].to_dict("records")
        for p in M.properties_of(doc):
            name, value = M.rewrite_property(p["name"], p["value"], own)
            put(process, "property_name", p["pos"], p["name"], name)
            put(process, "property_value", p["pos"], p["value"], value)
        before = {s["pos"]: s for s in M.steps_of(doc)}
        after = {s["pos"]: s for s in M.reopen(M.fold(M.steps_of(doc), steps.get(profile, [])))}
        for pos in before.keys() | after.keys():
            for item, field in (("step_title", "title"), ("step_order", "step_order"), ("step_status", "status")):
                put(process, item, pos, before.get(pos, {}).get(field), after.get(pos, {}).get(field))
    return out


def test_changes_equal_the_model(spark, tables_dir, tmp_path):
    rows = audit.audit_rule_changes(spark, tables_dir).collect()
    got = {(r.process_id, r.item, r.section, r.pos): (r.old_value, r.new_value) for r in rows}
    assert len(got) == len(rows)
    assert {k: v for k, v in got.items() if "metadata" not in k[1]} == plain_changes(tables_dir)

    # Applying the metadata changes to the original fields gives the fields of the documents that the import writes.
    fields = {}
    folders = {process: int(folder) for folder, (process, status, _) in M.outcomes(tables_dir).items() if status == "FINISH"}
    for r in metadata.read_metadata(spark, tables_dir).collect():
        fields.setdefault((r.process_id, r.doc, r.section_pos), {})[r.pos] = r.value
    target = str(tmp_path / "run")
    migrate.migrate_metadata(spark, tables_dir, target)
    written = {}
    for r in S.read_metadata(S.parse_documents(read_table(spark, target, "metadata_documents"))).collect():
        written.setdefault((r.process_id, r.doc, r.section_pos), []).append((r.pos, r.value))
    changes = {}
    for (process, item, section, pos), (old, new) in got.items():
        if "metadata" in item:
            changes.setdefault((process, item.split("_")[0], section), {})[pos] = old, new
    assert changes
    for key in written.keys() | changes.keys():
        own = dict(fields.get((folders[key[0]], *key[1:]), {}))
        for pos, (old, new) in changes.get(key, {}).items():
            assert own.get(pos) == old
            own.pop(pos, None)
            if new is not None:
                own[pos] = new
        # An added field without a value differs in nothing that the list could show, and is written as an empty one.
        assert [own[pos] for pos in sorted(own) if own[pos]] == [value for _, value in sorted(written.get(key, [])) if value]
