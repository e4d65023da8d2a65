"""Header rows and steps of exports, against a direct walk of each document."""

import sequential_model as M
from pyspark.sql import functions as F
from test_catalog import _finished

from sparkmigrate.plans import migrate, processes
from sparkmigrate.sinks.tables import read_table
from sparkmigrate.sources.export_files import read_export_files
from sparkmigrate.sources.exports import latest_exports, parse_exports, read_process_exports


def test_header_rows(spark, tables_dir):
    expected = {}
    for path, (_, xml) in M.current_exports(M.load(tables_dir, "process_exports")).items():
        doc = M.parse(xml)
        if doc is None:
            expected[path] = (False, *[None] * 9)
            continue
        project, ruleset, docket, sorting = (M.child(doc, name) for name in ("project", "ruleset", "docket", "sorting"))
        get = lambda element, name: None if element is None else element.get(name)
        expected[path] = (True, M.int32(M.text(M.child(doc, "id"))), M.text(M.child(doc, "title")), (doc.get("template") or "").lower() == "true",
                          None if project is None else M.text(M.child(project, "title")), get(ruleset, "name"), get(ruleset, "filename"),
                          get(docket, "name"), len(M.children(doc, "tasks")), M.int32(get(sorting, "images")))
    rows = processes.read_process_exports(spark, tables_dir).drop("created").collect()
    assert {r.export_path: tuple(r)[1:] for r in rows} == expected


def test_a_prefixed_root_is_read_like_any_other(spark):
    """The export is made up."""
    body = '<%sprocess xmlns%s="urn:x-wfx:export:1" template="TRUE"><%sid>7</%sid><%stitle>a &lt;p:b> c</%stitle></%sprocess>'
    rows = [(f"/{i}", "f", i, start + body % (p, x, p, p, p, p, p)) for i, (start, p, x) in enumerate([
        ("", "", ""), ("", "p:", ":p"), ('<?xml version="1.0"?><!-- <q:a> -->\n', "my-ns.1:", ":my-ns.1")])]
    got = read_process_exports(spark.createDataFrame(rows, "export_path string, folder string, modified int, xml string")).collect()
    assert [(r.parsed, r.id, r.title, r.template) for r in got] == [(True, 7, "a <p:b> c", True)] * 3


def test_entries_under_any_tag_are_read_in_order(spark):
    """The export is made up."""
    body = """<process xmlns="urn:x-wfx:export:1"><id>7</id><log><note><user>u</user></note></log>
        <properties><property container="1"><name>a</name></property><field container="2"><name>b &amp;lt; c</name></field></properties>
        <tasks><task><name>1</name></task><step><name> 2 </name><assignedUserGroups><group name="g"/></assignedUserGroups></step>
        <!-- x --><task><name>3</name></task></tasks></process>"""
    rows = [("/0", "0", 1, body), ("/1", "1", 1, "\ufeff" + body), ("/2", "2", 1, body[:-5]), ("/3", "3", 1, ""), ("/4", "4", 1, body.replace("note", "entry"))]
    docs = parse_exports(spark.createDataFrame(rows, "export_path string, folder string, modified int, xml string")).collect()
    assert {r.export_path: r.parsed for r in docs} == {"/0": True, "/1": True, "/2": False, "/3": False, "/4": True}
    for doc in (r.doc for r in docs if r.parsed):
        assert [t.name for t in doc.tasks.task] == ["1", " 2 ", "3"] and doc.tasks.task[1].assignedUserGroups.usergroup[0]._name == "g"
        assert [(p._container, p.name) for p in doc.properties.property] == [("1", "a"), ("2", "b &lt; c")] and doc.log.entry[0].user == "u"


def test_exports_are_read_from_files(spark, tables_dir, tmp_path):
    """The files hold what the landing log holds, one of them in another encoding and one with bytes that are no text."""
    current = [r for r in latest_exports(spark.read.parquet(f"{tables_dir}/process_exports.parquet")).collect() if r.export_path.startswith("/data/transfer/")]
    empty = [(r.export_path, False, 0, r.modified) for r in current if not r.xml]
    for r in current:
        path = tmp_path / r.export_path.removeprefix("/data/transfer/")
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(r.xml.encode())
    for name, data in (("l", '<?xml version="1.0" encoding="ISO-8859-1"?><a><title>ü</title></a>'.encode("latin-1")), ("b", b"<a><title>\xff</title></a>")):
        (tmp_path / name).mkdir()
        (tmp_path / name / f"{name}_db_export.xml").write_bytes(data)
    listing = spark.createDataFrame(empty, "path string, is_dir boolean, length long, modified timestamp")
    files = read_export_files(spark, f"file://{tmp_path}/", listing)
    got = {r.export_path: tuple(r)[1:] for r in read_process_exports(files).collect()}
    assert (got.pop("/data/transfer/l/l_db_export.xml")[2], got.pop("/data/transfer/b/b_db_export.xml")[0]) == ("ü", False)
    want = read_process_exports(spark.createDataFrame(current)).collect()
    assert got == {r.export_path: tuple(r)[1:] for r in want}
    assert {r.export_path: r.folder for r in files.collect() if len(r.folder) > 1} == {r.export_path: r.export_path.split("/")[-2] for r in current}


def test_stored_tables_are_joined_without_a_shuffle(spark, tables_dir, tmp_path):
    rows = migrate.report_stored_processes(spark, tables_dir, str(tmp_path / "it's"))
    assert "Exchange hashpartitioning" not in rows._jdf.queryExecution().executedPlan().toString()
    expected = {}
    for doc in _finished(tables_dir).values():
        status = [s["status"] for s in M.steps_of(doc)]
        expected[M.int32(M.text(M.child(doc, "id")))] = (
            len(status), sum(s in (1, 2) for s in status), len(M.children(doc, "properties")), len(M.children(doc, "log")))
    got = rows.collect()
    assert {r.process_id: (r.steps, r.open_steps, r.properties, r.entries) for r in got} == expected and len(got) == len(expected)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith("bucketed_")]
    assert read_table(spark, str(tmp_path / "it's"), "processes").count() == len(expected)


def test_extracted_steps(spark, tables_dir):
    expected = {}
    for path, doc in M.parsed_exports(tables_dir).items():
        for step, task in zip(M.steps_of(doc), M.children(doc, "tasks")):
            user, script, http, settings = (M.child(task, name) for name in ("user", "scriptStep", "httpStep", "configuration"))
            on = lambda element, switch, name: element.get(name) if element is not None and element.get(switch) == "true" else None
            expected[path, step["pos"]] = (
                step["title"], step["priority"], step["step_order"], step["status"], M.int32(M.text(M.child(task, "editionType"))),
                None if user is None else user.get("login"), settings is not None and (settings.get("isAutomatic") or "").lower() == "true",
                on(script, "scriptStep", "scriptName1"), on(http, "httpStep", "httpUrl"))
    rows = processes.extract_steps(spark, tables_dir).drop("started", "finished").collect()
    assert {(r.export_path, r.pos): tuple(r)[2:] for r in rows} == expected and len(rows) == len(expected)


def test_written_steps_and_groups(spark, tables_dir):
    steps, groups = {}, {}
    known = M.load(tables_dir, "target_catalog")
    known = known[known["kind"] == "usergroup"]["name"].drop_duplicates()
    for doc in _finished(tables_dir).values():
        for s in M.steps_of(doc):
            steps[M.int32(M.text(M.child(doc, "id"))), s["pos"]] = (s["title"], s["step_order"], s["status"], s["priority"])
    got = migrate.write_processes(spark, tables_dir).collect()
    assert {(r.process_id, r.pos): (r.title, r.step_order, r.status, r.priority) for r in got} == steps and len(got) == len(steps)

    rules, profiles = M.step_rules_by_profile(M.load(tables_dir, "step_rules")), set(M.load(tables_dir, "profiles")["rule_name"])
    for path, doc in M.parsed_exports(tables_dir).items():
        titles = [s["title"] for s in M.steps_of(doc)]
        own = [[g.get("name") for g in M.children(task, "assignedUserGroups")] for task in M.children(doc, "tasks")]
        for rule in rules.get(M.profile_of(doc, profiles), []):
            if rule["act"] != "change" or rule["groups"] is None or not len(rule["groups"]):
                continue
            if rule["match_title"] in titles:
                at = titles.index(rule["match_title"])
                own[at] = list(dict.fromkeys(name for listed in rule["groups"] for name in known if listed and name.lower() == listed.lower()))
                titles[at] = rule["title"] if rule["title"] is not None else titles[at]
        groups |= {(path, pos): names for pos, names in enumerate(own, start=1)}
    got = processes.replace_step_groups(spark, tables_dir).withColumn("groups", F.coalesce("groups", F.array())).collect()
    assert {(r.export_path, r.pos): r.groups for r in got} == groups
