"""Tables that a process import writes, and the reading rules of METS documents."""

import sequential_model as model
from pyspark.sql import functions as F

from sparkmigrate.plans import metadata, migrate
from sparkmigrate.sinks.tables import read_table
from sparkmigrate.sources.metadata import METS_NS, parse_mets


def test_quoted_doctype_is_text():
    root = f'<m:mets xmlns:m="{METS_NS}">%s<m:dmdSec ID="a"/></m:mets>'
    assert len(parse_mets(root % "<!-- <!DOCTYPE x> --><![CDATA[<!DOCTYPE y <!ENTITY]]>")[1]) == 1
    assert parse_mets("<!DOCTYPE m [<!ENTITY e 'x'>]>" + root % "&e;") == (False, None)
    assert parse_mets(root % "<!DOCTYPE x>") == (False, None)


def test_distinct_estimates_are_exact_for_few_values(spark, tables_dir):
    exact = {r.name: r.n for r in metadata.read_metadata(spark, tables_dir).groupBy("name").agg(
        F.count_distinct("value").alias("n")).collect()}
    got = {r.name: r.distinct_estimate for r in metadata.approx_metadata_distinct_values(spark, tables_dir).collect()}
    assert got.keys() == exact.keys()
    assert all(got[name] == n for name, n in exact.items() if n < 100)


def test_complete_step_records(spark, tables_dir):
    """Settings that no rule edits are those of the export; steps that a rule inserts start with defaults."""
    exports = {path: model.parse(xml) for path, (_, xml) in model.current_exports(model.load(tables_dir, "process_exports")).items()}
    documents = {int(model.text(model.child(exports[path], "id"))): exports[path] for path in model.final_steps(tables_dir, only_finished=True)}
    got = migrate.migrate_workflows(spark, tables_dir).collect()
    assert {r.process_id for r in got} <= documents.keys() and got

    def attribute(task, element, name):
        found = model.child(task, element)
        return None if found is None else found.get(name)

    for row in got:
        tasks = model.children(documents[row.process_id], "tasks")
        if row.pos > len(tasks):
            assert (row.edition_type, row.use_home_directory, row.export, row.http_close_step, row.script_name2) == (0, 0, False, False, None)
            continue
        task = tasks[row.pos - 1]
        assert row.use_home_directory == model.int32(attribute(task, "configuration", "useHomeDirectory"))
        assert row.validation_plugin == attribute(task, "configuration", "validationPlugin")
        for column, name in (("export", "export"), ("read_images", "readImages"), ("update_metadata_index", "updateMetadataIndex")):
            assert row[column] == ((attribute(task, "configuration", name) or "").lower() == "true")
        scripts = attribute(task, "scriptStep", "scriptStep") == "true"
        assert row.script_name3 == (attribute(task, "scriptStep", "scriptName3") if scripts else None)
        calls = attribute(task, "httpStep", "httpStep") == "true"
        assert row.http_close_step == (calls and (attribute(task, "httpStep", "httpCloseStep") or "").lower() == "true")


def test_replacing_removes_the_rows_of_replaced_processes(spark, data_root, tmp_path):
    """Made-up rows stand for what an earlier import left of a replaced and of an unknown process."""
    tables, before, after = f"{data_root}/sf0.001", str(tmp_path / "before"), str(tmp_path / "after")
    migrate.migrate_processes(spark, tables, target_dir=before)
    replaced = migrate.replace_processes(spark, tables, target_dir=str(tmp_path / "first"))
    freed = [r.process_id for r in read_table(spark, str(tmp_path / "first"), "removed").collect()]
    assert freed and len({r.process_id for r in replaced.collect()}) == replaced.count()
    old = spark.createDataFrame([(freed[0], 1, "old"), (-1, 1, "old")], "process_id long, pos int, name string")
    properties = read_table(spark, before, "properties")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in properties.schema if f.name not in old.columns]
    old.select("*", *missing).select(properties.columns).write.mode("append").parquet(f"{before}/properties")
    migrate.replace_processes(spark, tables, target_dir=after, current_dir=before)
    assert [r.process_id for r in read_table(spark, after, "properties").where("name = 'old'").collect()] == [-1]
    steps = read_table(spark, after, "steps")
    assert steps.count() == steps.select("process_id", "pos").distinct().count()
