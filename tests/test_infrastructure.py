"""Infrastructure sections and new-entity decisions agree with a direct walk of each upload."""

import xml.etree.ElementTree as ET

import pandas as pd

from sequential_model import blank
from sparkmigrate.plans import infrastructure
from sparkmigrate.sinks.tables import read_table

SECTIONS = {"ldaps": "ldap", "projects": "project", "rulesets": "ruleset", "dockets": "docket",
            "userGroups": "usergroup", "users": "user"}


def _local(tag):
    return tag.rsplit("}", 1)[-1]


def _rows(tables_dir):
    up = pd.read_parquet(f"{tables_dir}/infra_exports.parquet")
    out = {}
    for path, xml in up[["upload_path", "xml"]].itertuples(index=False):
        try:
            root = ET.fromstring(xml[1:] if xml.startswith("\ufeff") else xml)
        except ET.ParseError:
            continue
        for sec in root:
            kind = SECTIONS.get(_local(sec.tag))
            if kind is None:
                continue
            for pos, e in enumerate(sec, start=1):
                if kind == "project":
                    t = next((c for c in e if _local(c.tag) == "title"), None)
                    name = None if t is None else (t.text or "")
                else:
                    name = e.get({"ldap": "title", "user": "login"}.get(kind, "name"))
                file = e.get("file") if kind in ("ruleset", "docket") else e.get("dn") if kind == "ldap" else None
                out[(path, kind, pos)] = (name, file)
    return out


def _first(rules, name):
    for r in rules:
        old = r["old_name"] if isinstance(r["old_name"], str) else None
        if blank(old) or (name is not None and old.lower() == name.lower()):
            return r
    return None


def test_read_infrastructure(spark, tables_dir):
    got = {(r.upload_path, r.kind, r.pos): (r.name, r.file)
           for r in infrastructure.read_infrastructure(spark, tables_dir).collect()}
    assert got == _rows(tables_dir)


def test_find_new_entities(spark, tables_dir):
    nr = pd.read_parquet(f"{tables_dir}/name_rules.parquet")
    nr = nr[nr["rule_name"] == "infrastructure"].drop_duplicates(["kind", "seq"]).sort_values("seq")
    ir = pd.read_parquet(f"{tables_dir}/infra_rules.parquet").sort_values("seq")
    cat = pd.read_parquet(f"{tables_dir}/target_catalog.parquet")
    keys = set()
    for (_, kind, _), (name, file) in _rows(tables_dir).items():
        if kind in ("project", "ruleset", "docket"):
            r = _first(nr[nr["kind"] == kind].to_dict("records"), name)
            if r is not None and not blank(r["new_name"]):
                name = r["new_name"]
            if r is not None and not blank(r["new_file"]):
                file = r["new_file"]
        elif kind in ("usergroup", "ldap"):
            r = _first(ir[ir["kind"] == kind].to_dict("records"), name)
            if r is not None:
                if not blank(r["new_name"]):
                    name = r["new_name"]
                dn = (r["settings"] or {}).get("dn")
                if kind == "ldap" and not blank(dn):
                    file = dn
        keys.add((kind, name, file if kind in ("ruleset", "docket", "ldap") else None))
    want = {}
    for kind, name, file in keys:
        same = cat[(cat["kind"] == kind) & (cat["name"] == name)]
        if kind in ("ruleset", "docket", "ldap"):
            same = same[same["file"] == file]
        want[(kind, name, file)] = same.empty
    got = {(r.kind, r.name, r.file): r.new for r in infrastructure.find_new_entities(spark, tables_dir).collect()}
    assert got == want


def test_preview_counts_match_merge(spark, tables_dir):
    created = infrastructure.migrate_infrastructure(spark, tables_dir).collect()
    flagged = {(r.kind, r.name, r.file) for r in infrastructure.find_new_entities(spark, tables_dir).collect() if r.new}
    assert {(r.kind, r.name, r.file) for r in created} == flagged
    preview = {r.kind: (r.total, r.new) for r in infrastructure.preview_infrastructure(spark, tables_dir).collect()}
    assert set(preview) == {"project", "user", "usergroup", "ruleset", "docket", "ldap"}
    totals = {}
    for (_, kind, _) in _rows(tables_dir):
        totals[kind] = totals.get(kind, 0) + 1
    for kind, (total, new) in preview.items():
        assert total == totals.get(kind, 0)
        assert new == sum(1 for r in created if r.kind == kind)


def _groups_and_users(tables_dir):
    """Uploaded groups (upload, pos, name, roles, members) and user logins of parsable uploads."""
    up = pd.read_parquet(f"{tables_dir}/infra_exports.parquet").sort_values("upload_path")
    groups, users = [], set()
    for path, xml in up[["upload_path", "xml"]].itertuples(index=False):
        try:
            root = ET.fromstring(xml[1:] if xml.startswith("\ufeff") else xml)
        except ET.ParseError:
            continue
        for sec in root:
            if _local(sec.tag) == "userGroups":
                for pos, g in enumerate(sec, start=1):
                    roles = [c.text or "" for c in g if _local(c.tag) == "role"]
                    members = [u.get("login") for c in g if _local(c.tag) == "assignedUsers" for u in c]
                    groups.append((path, pos, g.get("name"), roles, members))
            if _local(sec.tag) == "users":
                users.update(u.get("login") for u in sec)
    return groups, users


def test_edit_usergroups_and_members(spark, tables_dir):
    ir = pd.read_parquet(f"{tables_dir}/infra_rules.parquet").sort_values("seq")
    rules = ir[ir["kind"] == "usergroup"].to_dict("records")
    cat = pd.read_parquet(f"{tables_dir}/target_catalog.parquet")
    known_groups = set(cat[cat["kind"] == "usergroup"]["name"])
    groups, uploaded_users = _groups_and_users(tables_dir)
    known_users = set(cat[cat["kind"] == "user"]["name"]) | uploaded_users
    firsts = {}
    for path, pos, name, roles, members in groups:
        r = _first(rules, name)
        final = r["new_name"] if r is not None and not blank(r["new_name"]) else name
        if final not in firsts:
            firsts[final] = (name, roles, members, r)
    want_groups, want_members = {}, set()
    for final, (name, roles, members, r) in firsts.items():
        if final in known_groups:
            continue
        add = list(r["add_items"]) if r is not None else []
        remove = set(r["remove_items"]) if r is not None else set()
        seen = []
        for x in roles + add:
            if x not in seen:
                seen.append(x)
        want_groups[final] = (name, [x for x in seen if x not in remove])
        add_m = set(r["add_members"]) if r is not None else set()
        rem_m = set(r["remove_members"]) if r is not None else set()
        for login in (set(members) | add_m) - rem_m:
            if login in known_users:
                want_members.add((final, login))
    got_groups = {r.name: (r.old_name, list(r.roles)) for r in infrastructure.edit_usergroups(spark, tables_dir).collect()}
    got_members = {(r.group_name, r.login) for r in infrastructure.edit_group_members(spark, tables_dir).collect()}
    assert got_groups == want_groups
    assert got_members == want_members


def _uploaded_users(tables_dir):
    """First occurrence per login of uploaded users: login -> assigned project titles."""
    up = pd.read_parquet(f"{tables_dir}/infra_exports.parquet").sort_values("upload_path")
    out = {}
    for path, xml in up[["upload_path", "xml"]].itertuples(index=False):
        try:
            root = ET.fromstring(xml[1:] if xml.startswith("\ufeff") else xml)
        except ET.ParseError:
            continue
        for sec in root:
            if _local(sec.tag) == "users":
                for u in sec:
                    titles = [p.get("title") for c in u if _local(c.tag) == "assignedProjects" for p in c]
                    out.setdefault(u.get("login"), titles)
    return out


def test_user_project_links(spark, tables_dir):
    nr = pd.read_parquet(f"{tables_dir}/name_rules.parquet")
    nr = nr[(nr["rule_name"] == "infrastructure") & (nr["kind"] == "project")].drop_duplicates(["seq"]).sort_values("seq")
    ir = pd.read_parquet(f"{tables_dir}/infra_rules.parquet").sort_values("seq")
    user_rules = ir[ir["kind"] == "user"].to_dict("records")
    cat = pd.read_parquet(f"{tables_dir}/target_catalog.parquet")
    known_users = set(cat[cat["kind"] == "user"]["name"])
    projects = set(cat[cat["kind"] == "project"]["name"])
    renamed_titles = set()
    for (_, kind, _), (name, _) in _rows(tables_dir).items():
        if kind == "project":
            r = _first(nr.to_dict("records"), name)
            final = r["new_name"] if r is not None and not blank(r["new_name"]) else name
            projects.add(final)
            if final != name:
                renamed_titles.add(name)
    kept, dropped = set(), {}
    for login, titles in _uploaded_users(tables_dir).items():
        if login in known_users:
            continue
        r = _first(user_rules, login)
        add = set(r["add_items"]) if r is not None else set()
        remove = set(r["remove_items"]) if r is not None else set()
        for title in (set(titles) | add) - remove:
            if title in projects:
                kept.add((login, title))
            else:
                dropped[(login, title)] = title in renamed_titles
    got_kept = {(r.login, r.project) for r in infrastructure.edit_user_projects(spark, tables_dir).collect()}
    got_dropped = {(r.login, r.project): r.renamed
                   for r in infrastructure.dropped_user_project_links(spark, tables_dir).collect()}
    assert got_kept == kept
    assert got_dropped == dropped


def test_merging_again_adds_nothing(spark, tables_dir, tmp_path):
    target = str(tmp_path / "merge")
    before = pd.read_parquet(f"{tables_dir}/target_catalog.parquet")
    merged = infrastructure.write_infrastructure(spark, tables_dir, target_dir=target).collect()
    ids = {r.entity_id: (r.kind, r.name) for r in merged}
    assert len(ids) == len(merged) and set(before["entity_id"]) <= ids.keys()
    new = {i: ids[i] for i in ids.keys() - set(before["entity_id"])}
    assert min(new) > before["entity_id"].max()
    kinds = [new[i][0] for i in sorted(new)]
    assert kinds == sorted(kinds, key=infrastructure.WRITE_ORDER.index)

    links = {(ids[r.user_id][1], ids[r.project_id][1]) for r in read_table(spark, target, "user_projects").collect()}
    assert links == {(r.login, r.project) for r in infrastructure.edit_user_projects(spark, tables_dir).collect()} and links
    members = {(ids[r.usergroup_id][1], ids[r.user_id][1]) for r in read_table(spark, target, "group_members").collect()}
    assert members == {(r.group_name, r.login) for r in infrastructure.edit_group_members(spark, tables_dir).collect()}
    uploads = read_table(spark, target, "uploads")
    assert 0 < uploads.where("not parsed").count() < uploads.count() == len(pd.read_parquet(f"{tables_dir}/infra_exports.parquet"))

    again = tmp_path / "again"
    again.mkdir()
    for table in ("infra_exports", "infra_rules", "name_rules"):
        (again / f"{table}.parquet").symlink_to(f"{tables_dir}/{table}.parquet")
    (again / "target_catalog.parquet").symlink_to(f"{target}/catalog")
    assert infrastructure.migrate_infrastructure(spark, str(again)).count() == 0


def test_a_merge_creates_only_the_chosen_kinds(spark, data_root):
    tables = f"{data_root}/sf0.001"
    everything = {tuple(r) for r in infrastructure.migrate_infrastructure(spark, tables).collect()}
    groups = {tuple(r) for r in infrastructure.migrate_infrastructure(spark, tables, kinds=["usergroup"]).collect()}
    assert groups == {r for r in everything if r[0] == "usergroup"} and groups


def test_institutions_of_new_entities(spark, tables_dir):
    catalog = pd.read_parquet(f"{tables_dir}/target_catalog.parquet")
    known = catalog[catalog["kind"] == "institution"].sort_values("entity_id")
    named = {}
    for xml in pd.read_parquet(f"{tables_dir}/infra_exports.parquet").sort_values("upload_path")["xml"]:
        try:
            root = ET.fromstring(xml.removeprefix("\ufeff"))
        except ET.ParseError:
            continue
        for user in root.iterfind("{*}users/{*}user"):
            place = user.find("{*}institution")
            named.setdefault(user.get("login"), None if place is None else place.get("longName"))
    got = {r.name: (r.institution, r.existing, r.entity_id)
           for r in infrastructure.assign_institutions(spark, tables_dir).where("kind = 'user'").collect()}
    assert got
    for login, row in got.items():
        same = known[known["name"] == named[login]]
        if named[login] is None:
            assert row == (known.iloc[0]["name"], True, known.iloc[0]["entity_id"])
        else:
            assert row == (named[login], not same.empty, None if same.empty else same["entity_id"].max())


def _texts(element, out):
    """Attributes and childless elements without attributes, the first of each name, in document order."""
    left_out = ("fileGroups", "institution", "assignedProjects", "assignedUsers", "role")
    for name, value in element.attrib.items():
        out.setdefault(name, value)
    for part in element:
        if _local(part.tag) in left_out:
            continue
        if not part.attrib and not len(part):
            out.setdefault(_local(part.tag), part.text or "")
        _texts(part, out)
    return out


def test_records_hold_every_setting_after_the_overrides(spark, tables_dir, tmp_path):
    rules = pd.read_parquet(f"{tables_dir}/infra_rules.parquet").sort_values("seq").to_dict("records")
    names = pd.read_parquet(f"{tables_dir}/name_rules.parquet").drop_duplicates(["rule_name", "kind", "seq"]).sort_values("seq")
    names = names[(names["rule_name"] == "infrastructure") & (names["kind"] == "project")].to_dict("records")
    replaced = {"user": {"place": "place", "email": "email", "tablesize": "table_size", "ldapgroup": "ldap_title",
                         "displayFinishedProcesses": "display_finished_processes"},
                "project": {"fileFormatInternal": "file_format_internal", "metsRightsOwner": "mets_rights_owner"}}
    expected = {}
    for xml in pd.read_parquet(f"{tables_dir}/infra_exports.parquet").sort_values("upload_path")["xml"]:
        try:
            root = ET.fromstring(xml.removeprefix("\ufeff"))
        except ET.ParseError:
            continue
        for element in (e for section in root for e in section):
            kind = _local(element.tag)
            key = {"user": "login", "usergroup": "name", "ldap": "title", "project": "title"}.get(kind)
            if key is None:
                continue
            texts = _texts(element, {})
            rule = _first([r for r in rules if r["kind"] == kind], texts[key])
            new = _first(names, texts[key]) if kind == "project" else rule if kind != "user" else None
            if new is not None and not blank(new["new_name"]):
                texts[key] = new["new_name"]
            settings = (rule or {}).get("settings") or {}
            if kind == "ldap" and not blank(settings.get("dn")):
                texts["dn"] = settings["dn"]
            for name, setting in replaced.get(kind, {}).items():
                value = settings.get(setting)
                if value is not None and not pd.isna(value) and str(value).strip():
                    texts[name] = str(value).lower() if isinstance(value, bool) else str(int(value)) if isinstance(value, float) else str(value)
            expected.setdefault((kind, texts[key], texts.get("dn") if kind == "ldap" else None), texts)
    new = {(r.kind, r.name, r.file) for r in infrastructure.find_new_entities(spark, tables_dir).where("new").collect()}
    target = str(tmp_path / "run")
    got = {(r.kind, r.name, r.file): r.settings for r in infrastructure.create_infrastructure_records(spark, tables_dir, target).collect()}
    assert got == {key: texts for key, texts in expected.items() if key in new} and got
    ids = [r.entity_id for r in read_table(spark, target, "catalog").collect()]
    assert len(ids) == len(set(ids))


def test_new_institutions_stay_in_the_catalog(spark, data_root, tmp_path):
    """The upload names an institution that is made up for this test; a second merge must not create it or use its id again."""
    tables, source = tmp_path / "tables", f"{data_root}/sf0.001"
    tables.mkdir()
    for table in ("infra_rules", "name_rules"):
        (tables / f"{table}.parquet").symlink_to(f"{source}/{table}.parquet")
    xml = '''<infrastructure xmlns="urn:x-wfx:export:1"><users><user login="%s"><institution longName="Made-up Library"/></user></users></infrastructure>'''

    def upload(login):
        rows = [("/a.xml", xml % login)]
        spark.createDataFrame(rows, "upload_path string, xml string").write.mode("overwrite").parquet(str(tables / "infra_exports.parquet"))

    upload("first.user")
    spark.read.parquet(f"{source}/target_catalog.parquet").write.parquet(str(tables / "target_catalog.parquet"))
    returned = infrastructure.write_infrastructure(spark, str(tables), str(tmp_path / "one"))
    assert returned.where("kind = 'institution' and name = 'Made-up Library'").count() == 0
    read_table(spark, str(tmp_path / "one"), "catalog").write.mode("overwrite").parquet(str(tables / "target_catalog.parquet"))
    upload("second.user")
    infrastructure.write_infrastructure(spark, str(tables), str(tmp_path / "two"))
    rows = read_table(spark, str(tmp_path / "two"), "catalog").collect()
    assert len({r.entity_id for r in rows}) == len(rows)
    assert sum(r.name == "Made-up Library" for r in rows) == 1
    assert read_table(spark, str(tmp_path / "two"), "institutions").count() == 0
