"""Records that an import creates, against the one-export-at-a-time model."""

import os
import re
from collections import defaultdict

import sequential_model as M
from test_catalog import _finished, _profiles

from sparkmigrate.functions.columns import TS_FORMAT
from sparkmigrate.plans import creation, migrate
from sparkmigrate.sinks.tables import read_table
from pyspark.sql import functions as F


def place_of(element):
    institution = M.child(element, "institution") if element is not None else None
    return None if institution is None else institution.get("longName")


def plain_mentions(tables_dir):
    """(kind, name) -> details of the first element that names it."""
    profiles, rules, out = _profiles(tables_dir), M.load(tables_dir, "name_rules"), {}
    docs = _finished(tables_dir)
    for path in sorted(docs, key=lambda p: (M.int32(M.text(M.child(docs[p], "id"))), p)):
        doc = docs[path]
        profile = M.profile_of(doc, profiles)
        project = M.child(doc, "project")
        title = M.text(M.child(project, "title"))
        new = M.renamed(M.first_name_rule(rules, "project", profile, title), title, None)[0]
        out.setdefault(("project", new), {"institution": place_of(project), "path": path})
        for i, task in enumerate(M.children(doc, "tasks")):
            user = M.child(task, "user")
            if user is not None and not M.blank(user.get("login")) and not profiles.get(profile, False):
                last, comma, first = (user.text or "").partition(",")
                names = (last, first) if comma else (None, None)
                out.setdefault(("user", user.get("login")), {"institution": place_of(user), "names": names})
            for group in M.children(task, "assignedUserGroups"):
                out.setdefault(("usergroup", group.get("name")), {
                    "institution": place_of(group), "level": M.int32(group.get("accessLevel")),
                    "roles": [M.text(r) or "" for r in group if r.tag.endswith("role")]})
    return out


def home(tables_dir):
    known = M.load(tables_dir, "target_catalog")
    return known[known["kind"] == "institution"].sort_values("entity_id")["name"].iloc[0]


def test_project_records(spark, tables_dir, tmp_path):
    known = M.load(tables_dir, "target_catalog")
    taken = set(known[known["kind"] == "project"]["name"])
    docs, mentions = _finished(tables_dir), plain_mentions(tables_dir)
    target = str(tmp_path / "run")
    rows = creation.create_projects(spark, tables_dir, target)
    dates = [n for n, t in rows.dtypes if t == "timestamp"]
    got = {r.title: r.asDict() for r in rows.withColumns({d: F.date_format(d, TS_FORMAT) for d in dates}).collect()}
    assert got.keys() == {name for kind, name in mentions if kind == "project"} - taken
    for title, row in got.items():
        project, values = M.child(docs[mentions["project", title]["path"]], "project"), {}

        def collect(element):
            for name, value in element.attrib.items():
                values[name.lower()] = value
            for part in element:
                tag = part.tag.rpartition("}")[2]
                if tag not in ("fileGroups", "institution"):
                    values[tag.lower()] = part.text or ""
                    collect(part)

        collect(project)
        for name, kind in rows.dtypes:
            value = values.get(name.replace("_", ""))
            if name in ("title", "institution", "file_groups"):
                continue
            if kind == "boolean":
                assert row[name] == ((value or "").lower() == "true")
            elif kind == "int":
                assert row[name] == M.int32(value)
            elif kind == "string":
                assert row[name] == (value or "")
            else:
                assert (row[name] is None) == (not re.fullmatch(r"\d{4}-\d\d-\d\dT[\d:.]+[+-]\d{4}", value or ""))
        assert row["institution"] == (place_of(project) or home(tables_dir))
        assert [tuple(g) for g in row["file_groups"]] == [
            tuple(g.get(a) for a in ("name", "folder", "mimetype", "path", "suffix")) for g in M.children(project, "fileGroups")]
    stored = read_table(spark, target, "projects")
    assert stored.where("institution_id is null").count() == 0
    assert read_table(spark, target, "file_groups").count() == sum(len(r["file_groups"]) for r in got.values())


def test_steps_are_linked_by_id(spark, tables_dir):
    known, ids = M.load(tables_dir, "target_catalog"), defaultdict(set)
    lowest = known.sort_values("entity_id").drop_duplicates(["kind", "name"]).set_index(["kind", "name"])["entity_id"].to_dict()
    expected = set()
    for r in migrate.migrate_workflows(spark, tables_dir).collect():
        expected |= {(r.process_id, r.pos, "user", r.user_login)} if not M.blank(r.user_login) else set()
        expected |= {(r.process_id, r.pos, "usergroup", g) for g in r.groups or []}
    got = creation.link_steps(spark, tables_dir).collect()
    assert len(got) == len(expected) and {(r.process_id, r.pos, r.kind, r.name) for r in got} == expected
    for r in got:
        ids[r.kind, r.name].add(r.entity_id)
        assert r.existing == ((r.kind, r.name) in lowest)
        assert r.entity_id == lowest[r.kind, r.name] if r.existing else r.entity_id > known["entity_id"].max()
    assert all(len(own) == 1 for own in ids.values()) and len(set.union(*ids.values())) == len(ids)


def test_steps_of_one_login_are_split(spark):
    """A login that stands in every step is joined in parts where the ids are not broadcast."""
    steps = spark.range(20_000).selectExpr("id as process_id", "1 as pos", "'robot' as user_login", "array('Scan', 'Scan', null) as groups")
    ids = spark.createDataFrame([("user", "robot", True, 1), ("usergroup", "Scan", False, 9), ("project", "robot", True, 3)],
                                "kind string, name string, existing boolean, entity_id long")
    links = creation.linked_steps(steps, ids)
    assert links.count() == 40_000 and {r.entity_id for r in links.select("entity_id").distinct().collect()} == {1, 9}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = creation.linked_steps(steps, ids)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert re.search(r"hashpartitioning\(kind#\w+, name#\w+, part#\w+", plan)
