"""Merged installations, complete process records and object moves, against the one-export-at-a-time model."""

import re

import pandas as pd
import sequential_model as M
from test_catalog import _finished, _profiles

from sparkmigrate.plans import installations, migrate, processes
from sparkmigrate.sinks.tables import read_table


def test_two_installations_in_one_target(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    names, profiles = M.load(tables, "name_rules"), _profiles(tables)
    rules = M.step_rules_by_profile(M.load(tables, "step_rules"))
    target = M.load(tables, "target_processes")
    partner = []
    for path, (_, xml) in M.current_exports(M.load(tables, "partner_exports")).items():
        doc = M.parse(xml)
        if M.check(doc) is None:
            partner.append((M.int32(M.text(M.child(doc, "id"))), path, doc))
    source = [(M.int32(M.text(M.child(doc, "id"))), path, doc) for path, doc in _finished(tables).items()]
    top = max([int(target["process_id"].max()), *(s[0] for s in source)])
    expected = {(int(r.process_id), "target", None, r.title, r.project_title, None) for r in target.itertuples()}
    numbered = [(s[0], "source", *s) for s in source]
    numbered += [(top + i, "partner", *s) for i, s in enumerate(sorted(partner, key=lambda s: s[:2]), start=1)]
    for process, installation, source_id, _, doc in numbered:
        profile, title = M.profile_of(doc, profiles), M.text(M.child(M.child(doc, "project"), "title"))
        expected.add((process, installation, source_id, M.text(M.child(doc, "title")), M.remap_project(title, profile, names),
                      len(M.fold(M.steps_of(doc), rules.get(profile, [])))))
    run = str(tmp_path / "run")
    got = installations.merge_installations(spark, tables, run).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected and partner
    entities = [(r.kind, r.name) for r in read_table(spark, run, "catalog").where(f"entity_id > {M.load(tables, 'target_catalog')['entity_id'].max()}").collect()]
    assert len(entities) == len(set(entities))
    steps = read_table(spark, run, "steps").groupBy("process_id").count().collect()
    assert {r.process_id: r["count"] for r in steps} == {r.process_id: r.steps for r in got if r.steps}


def test_complete_process_records(spark, data_root):
    tables = f"{data_root}/sf0.001"
    profiles, paths = _profiles(tables), {M.int32(M.text(M.child(doc, "id"))): (path, doc) for path, doc in _finished(tables).items()}
    properties, journal = {}, {}
    for r in sorted(processes.rewrite_properties(spark, tables).collect(), key=lambda r: r.pos):
        properties.setdefault(r.export_path, []).append((r.name, r.value))
    skipped = set(pd.read_parquet(f"{tables}/profiles.parquet").query("skip_journal == True")["rule_name"])
    got = migrate.migrate_process_records(spark, tables).collect()
    assert {r.process_id for r in got} == paths.keys() and len(got) == len(paths)
    ids = {}
    for r in got:
        path, doc = paths[r.process_id]
        sorting = M.child(doc, "sorting")
        assert (r.title, r.articles, r.images, r.sort_status) == (
            M.text(M.child(doc, "title")), int(sorting.get("articles")), int(sorting.get("images")), sorting.get("status"))
        assert [(p.name, p.value) for p in r.properties] == properties.get(path, [])
        entries = [] if M.profile_of(doc, profiles) in skipped else M.children(doc, "log")
        assert [j.content for j in r.journal] == [M.text(M.child(e, "content")) for e in entries]
        for kind in ("project", "ruleset", "docket"):
            assert ids.setdefault((kind, r[kind]), r[f"{kind}_id"]) == r[f"{kind}_id"] is not None
    assert len(set(ids.values())) == len(ids)
