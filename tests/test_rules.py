"""Property, name and step rules agree with the one-export-at-a-time model."""

import sequential_model as M
from sparkmigrate.plans import processes


def _profiles(tables_dir):
    return set(M.load(tables_dir, "profiles")["rule_name"].tolist())


def test_extract_properties(spark, tables_dir):
    want = {(p, r["pos"]): (r["name"], r["value"], r["container"])
            for p, doc in M.parsed_exports(tables_dir).items() for r in M.properties_of(doc)}
    got = {(r.export_path, r.pos): (r.name, r.value, r.container)
           for r in processes.extract_properties(spark, tables_dir).collect()}
    assert got == want


def test_rewrite_properties(spark, tables_dir):
    profiles = _profiles(tables_dir)
    rules = M.load(tables_dir, "property_rules").drop_duplicates(["rule_name", "seq"]).sort_values("seq")
    want = {}
    for p, doc in M.parsed_exports(tables_dir).items():
        prof = M.profile_of(doc, profiles)
        mine = rules[rules["rule_name"] == prof].to_dict("records")
        for r in M.properties_of(doc):
            want[(p, r["pos"])] = M.rewrite_property(r["name"], r["value"], mine)
    got = {(r.export_path, r.pos): (r.name, r.value)
           for r in processes.rewrite_properties(spark, tables_dir).collect()}
    assert got == want


def test_remap_rulesets_and_dockets(spark, tables_dir):
    profiles = _profiles(tables_dir)
    rules = M.load(tables_dir, "name_rules")
    want_rs, want_dk = {}, {}
    for p, doc in M.parsed_exports(tables_dir).items():
        prof = M.profile_of(doc, profiles)
        rs = M.child(doc, "ruleset")
        name, file = (rs.get("name"), rs.get("filename")) if rs is not None else (None, None)
        want_rs[p] = (name, file, *M.renamed(M.first_name_rule(rules, "ruleset", prof, name), name, file))
        dk = M.child(doc, "docket")
        name, file = (dk.get("name"), dk.get("file")) if dk is not None else ("Default docket", "docket.xsl")
        want_dk[p] = (name, file, *M.renamed(M.first_name_rule(rules, "docket", prof, name), name, file))
    got_rs = {r.export_path: (r.ruleset, r.file, r.new_ruleset, r.new_file)
              for r in processes.remap_rulesets(spark, tables_dir).collect()}
    got_dk = {r.export_path: (r.docket, r.file, r.new_docket, r.new_file)
              for r in processes.remap_dockets(spark, tables_dir).collect()}
    assert got_rs == want_rs
    assert got_dk == want_dk


def test_classify_workflows(spark, tables_dir):
    want = {}
    for p, doc in M.parsed_exports(tables_dir).items():
        st = [s["status"] for s in M.steps_of(doc)]
        closed = sum(x in (3, 5) for x in st)
        busy = sum(x in (1, 2, 4) for x in st)
        locked = sum(x == 0 for x in st)
        want[p] = (closed, busy, locked, busy == 0 and locked >= 1)
    got = {r.export_path: (r.closed, r.in_progress, r.locked, r.stalled)
           for r in processes.classify_workflows(spark, tables_dir).collect()}
    assert got == want


def _single_action(tables_dir, action):
    profiles = _profiles(tables_dir)
    rules = M.step_rules_by_profile(M.load(tables_dir, "step_rules"))
    out = {}
    for p, doc in M.parsed_exports(tables_dir).items():
        mine = [r for r in rules.get(M.profile_of(doc, profiles), []) if r["act"] == action]
        out[p] = M.fold(M.steps_of(doc), mine)
    return out


def test_change_steps(spark, tables_dir):
    want = {(p, s["pos"]): (s["title"], s["priority"], s["step_order"], s["status"])
            for p, steps in _single_action(tables_dir, "change").items() for s in steps}
    got = {(r.export_path, r.pos): (r.title, r.priority, r.step_order, r.status)
           for r in processes.change_steps(spark, tables_dir).collect()}
    assert got == want


def test_insert_steps(spark, tables_dir):
    for action, job in (("insertbefore", processes.insert_steps_before), ("insertafter", processes.insert_steps_after)):
        want = {(p, s["pos"]): (s["title"], s["priority"], s["step_order"], s["status"])
                for p, steps in _single_action(tables_dir, action).items() for s in steps}
        got = {(r.export_path, r.pos): (r.title, r.priority, r.step_order, r.status)
               for r in job(spark, tables_dir).collect()}
        assert got == want, action


def test_delete_steps(spark, tables_dir):
    want = {(p, s["pos"]): (s["title"], s["status"])
            for p, steps in _single_action(tables_dir, "delete").items() for s in steps}
    got = {(r.export_path, r.pos): (r.title, r.status) for r in processes.delete_steps(spark, tables_dir).collect()}
    assert got == want


def test_step_rule_match_counts(spark, tables_dir):
    profiles = _profiles(tables_dir)
    rules = M.step_rules_by_profile(M.load(tables_dir, "step_rules"))
    want = {(name, r["seq"]): 0 for name, rs in rules.items() if name in profiles for r in rs}
    for doc in M.parsed_exports(tables_dir).values():
        prof = M.profile_of(doc, profiles)
        fired = set()
        M.fold(M.steps_of(doc), rules.get(prof, []), fired)
        for seq in fired:
            want[(prof, seq)] += 1
    got = {(r.rule_name, r.seq): r.exports for r in processes.step_rule_match_counts(spark, tables_dir).collect()}
    assert got == want


def test_stalled_workflows_by_project(spark, tables_dir):
    profiles = _profiles(tables_dir)
    rules = M.step_rules_by_profile(M.load(tables_dir, "step_rules"))
    names = M.load(tables_dir, "name_rules")
    finished = {f"/data/transfer/{f}/{f}_db_export.xml" for f, o in M.outcomes(tables_dir).items() if o[1] == "FINISH"}
    docs = M.parsed_exports(tables_dir)

    def stalled(steps):
        st = [s["status"] for s in steps]
        return not any(x in (1, 2, 4) for x in st) and 0 in st

    want = {}
    for path in finished:
        doc = docs[path]
        prof = M.profile_of(doc, profiles)
        project = M.remap_project(M.text(M.child(M.child(doc, "project"), "title")), prof, names)
        before = M.steps_of(doc)
        after = M.fold(before, rules.get(prof, []))
        row = want.setdefault(project, [0, 0, 0, 0])
        row[0] += 1
        row[1] += stalled(before)
        row[2] += stalled(after)
        row[3] += any(s["reopened"] for s in M.reopen(after))
    got = {r.project: [r.processes, r.stalled_before, r.stalled_after, r.reopened]
           for r in processes.stalled_workflows_by_project(spark, tables_dir).collect()}
    assert got == want


def test_extract_projects(spark, tables_dir):
    want = {}
    for path, doc in M.parsed_exports(tables_dir).items():
        p = M.child(doc, "project")
        if p is None:
            continue
        inst = M.child(p, "institution")
        fgs = M.child(p, "fileGroups")
        want[path] = (
            M.text(M.child(p, "title")),
            (p.get("archived") or "").lower() == "true",
            M.text(M.child(p, "fileFormatInternal")) or "",
            M.int32(M.text(M.child(p, "pages"))),
            M.int32(M.text(M.child(p, "volumes"))),
            M.int32(M.text(M.child(M.child(p, "exportConfiguration"), "dmsImportTimeOut")))
            if M.child(p, "exportConfiguration") is not None else None,
            None if inst is None else inst.get("longName"),
            0 if fgs is None else len(list(fgs)),
        )
    got = {r.export_path: (r.title, r.archived, r.file_format_internal, r.pages, r.volumes, r.dms_import_timeout,
                           r.institution, r.file_groups)
           for r in processes.extract_projects(spark, tables_dir).collect()}
    assert got == want


def test_import_error_summary(spark, tables_dir):
    docs = M.parsed_exports(tables_dir)
    want = {}
    for f, (_, status, reason) in M.outcomes(tables_dir).items():
        doc = docs.get(f"/data/transfer/{f}/{f}_db_export.xml")
        p = None if doc is None else M.child(doc, "project")
        project = None if p is None else M.text(M.child(p, "title"))
        want[(project, status, reason)] = want.get((project, status, reason), 0) + 1
    got = {(r.project, r.status, r.reason): r.folders for r in processes.import_error_summary(spark, tables_dir).collect()}
    assert got == want


def _ts(text):
    """The export date format: exactly yyyy-MM-ddTHH:mm:ss.SSS and a +hhmm offset, as UTC."""
    import datetime as dt
    import re

    if text is None or not re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}[+-]\d{4}", text):
        return None
    try:
        t = dt.datetime.strptime(text, "%Y-%m-%dT%H:%M:%S.%f%z")
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_extract_journal_with_fixed_run_time(spark, tables_dir):
    import datetime as dt

    run = dt.datetime(2026, 7, 1, 12, 0, 0)
    want = {}
    for path, doc in M.parsed_exports(tables_dir).items():
        for i, e in enumerate(M.children(doc, "log"), start=1):
            created = _ts(M.text(M.child(e, "creationDate")))
            want[(path, i)] = (M.text(M.child(e, "user")), M.text(M.child(e, "type")),
                               M.text(M.child(e, "content")), created or run)
    got = {(r.export_path, r.pos): (r.user, r.type, r.content, r.created)
           for r in processes.extract_journal(spark, tables_dir, run_ts="2026-07-01 12:00:00").collect()}
    assert got == want


def test_extract_file_groups(spark, tables_dir):
    want = {}
    for path, doc in M.parsed_exports(tables_dir).items():
        p = M.child(doc, "project")
        if p is None:
            continue
        for i, g in enumerate(M.children(p, "fileGroups"), start=1):
            want[(path, i)] = tuple(g.get(a) for a in ("name", "folder", "mimetype", "path", "suffix"))
    got = {(r.export_path, r.pos): (r.name, r.folder, r.mimetype, r.path, r.suffix)
           for r in processes.extract_file_groups(spark, tables_dir).collect()}
    assert got == want


def test_privacy_flags_profiles_and_project_renames(spark, tables_dir):
    prof = M.load(tables_dir, "profiles")
    flags = {r["rule_name"]: (r["skip_journal"] is True, r["skip_users"] is True) for r in prof.to_dict("records")}
    names = M.load(tables_dir, "name_rules")
    want_flags, want_prof, want_proj = {}, {}, {}
    for path, doc in M.parsed_exports(tables_dir).items():
        p = M.child(doc, "project")
        title = None if p is None else M.text(M.child(p, "title"))
        rule = title if title in flags else None
        skip_j, skip_u = flags.get(rule, (False, False))
        users = sum(1 for t in M.children(doc, "tasks")
                    if M.child(t, "user") is not None and not M.blank(M.child(t, "user").get("login")))
        want_flags[path] = (rule, 0 if skip_j else len(M.children(doc, "log")), 0 if skip_u else users)
        if title is not None:
            want_prof[path] = (title, rule)
            want_proj[path] = (title, M.remap_project(title, rule, names))
    got_flags = {r.export_path: (r.rule_name, r.journal_entries, r.step_users)
                 for r in processes.apply_privacy_flags(spark, tables_dir).collect()}
    got_prof = {r.export_path: (r.project, r.rule_name) for r in processes.resolve_profile(spark, tables_dir).collect()}
    got_proj = {r.export_path: (r.project, r.new_project) for r in processes.remap_projects(spark, tables_dir).collect()}
    assert got_flags == want_flags
    assert got_prof == want_prof
    assert got_proj == want_proj
