"""Catalog reconciliation agrees with the one-export-at-a-time model."""

import pandas as pd

import sequential_model as M
from sparkmigrate.plans import processes

ROOT = "/data/transfer"


def _finished(tables_dir):
    """export_path -> parsed document of every FINISH export."""
    docs = M.parsed_exports(tables_dir)
    paths = [f"{ROOT}/{f}/{f}_db_export.xml" for f, o in M.outcomes(tables_dir).items() if o[1] == "FINISH"]
    return {p: docs[p] for p in paths}


def _profiles(tables_dir):
    prof = M.load(tables_dir, "profiles")
    return {r["rule_name"]: bool(r["skip_users"]) if r["skip_users"] is not None and not pd.isna(r["skip_users"])
            else False for r in prof.to_dict("records")}


def needed_keys(tables_dir, users_of_skipped=False):
    profiles = _profiles(tables_dir)
    rules = M.load(tables_dir, "name_rules")
    keys = set()
    for doc in _finished(tables_dir).values():
        prof = M.profile_of(doc, profiles)
        project = M.text(M.child(M.child(doc, "project"), "title"))
        keys.add(("project", M.renamed(M.first_name_rule(rules, "project", prof, project), project, None)[0]))
        rs = M.child(doc, "ruleset").get("name")
        keys.add(("ruleset", M.renamed(M.first_name_rule(rules, "ruleset", prof, rs), rs, None)[0]))
        dk = M.child(doc, "docket")
        dk = "Default docket" if dk is None else dk.get("name")
        keys.add(("docket", M.renamed(M.first_name_rule(rules, "docket", prof, dk), dk, None)[0]))
        batch = M.child(doc, "batch")
        if batch is not None and not M.blank(batch.get("id")) and batch.get("id") != "0":
            keys.add(("batch", str(M.int32(batch.get("id")))))
        for task in M.children(doc, "tasks"):
            user = M.child(task, "user")
            if user is not None and not M.blank(user.get("login")) and (users_of_skipped or not profiles.get(prof, False)):
                keys.add(("user", user.get("login")))
            for g in M.children(task, "assignedUserGroups"):
                keys.add(("usergroup", g.get("name")))
    return {k for k in keys if k[1] is not None}


def test_split_id_conflicts(spark, tables_dir):
    target = set(M.load(tables_dir, "target_processes")["process_id"].tolist())
    rows = {}
    for path, doc in M.parsed_exports(tables_dir).items():
        pid = M.int32(M.text(M.child(doc, "id")))
        if pid is not None:
            rows[path] = pid
    want = {}
    for path, pid in rows.items():
        if pid in target:
            reason = "in_target"
        elif any(q < path and i == pid for q, i in rows.items()):
            reason = "taken"
        else:
            reason = None
        want[path] = (pid, reason is None, reason)
    got = {r.export_path: (r.id, r.accepted, r.reason) for r in processes.split_id_conflicts(spark, tables_dir).collect()}
    assert got == want


def test_assign_new_ids_are_dense_and_ordered(spark, tables_dir):
    top = int(M.load(tables_dir, "target_processes")["process_id"].max())
    rows = processes.assign_process_ids(spark, tables_dir, new_ids=True).collect()
    ordered = sorted(rows, key=lambda r: (r.source_id, r.export_path))
    assert [r.process_id for r in ordered] == list(range(top + 1, top + 1 + len(rows)))
    ok = {f"{ROOT}/{f}/{f}_db_export.xml" for f, o in M.outcomes(tables_dir).items() if o[2] in (None, "id_in_use")}
    assert {r.export_path for r in rows} == ok
