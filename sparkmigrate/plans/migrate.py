"""The end-to-end process import: validate every export, apply the rules, reconcile with the
target catalog and write the related tables of one run, reporting one outcome per folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmigrate.functions.columns import not_blank, parse_bool, parse_int32, parse_ts
from sparkmigrate.operators import extract as X
from sparkmigrate.operators import metadata as M
from sparkmigrate.operators import reconcile as R
from sparkmigrate.operators import rules as RU
from sparkmigrate.operators import workflow as W
from sparkmigrate.operators.metadata_documents import rewrite_documents
from sparkmigrate.plans.catalog import batch_rows
from sparkmigrate.plans.context import ProcessRun
from sparkmigrate.plans.entities import catalog_ids, extended_catalog, new_entities
from sparkmigrate.plans.transfer import DEFAULT_TARGET_ROOT, relocation_plan
from sparkmigrate.session import new_run_folder, stage_table
from sparkmigrate.sinks.tables import read_bucketed, read_table, write_new_run
from sparkmigrate.sources import metadata as S
from sparkmigrate.sources.listing import DEFAULT_ROOT, folder_files
from sparkmigrate.sources.tables import Tables

STEP_COLUMNS = ["process_id", "pos", "title", "priority", "step_order", "status", "edition_type", "processing_start_time",
                "processing_end_time", "user_login", "groups", "is_automatic", "step_plugin", "script_step", "script_name1",
                "script_path1", "http_step", "http_url", "http_method", "http_json_body", "settings.*", "reopened"]


def _entity_id(df: DataFrame, merged: DataFrame, kind: str, name_col: str, out: str) -> DataFrame:
    """Look up the catalog id of each row's entity name. One project may hold a third of all processes;
    Spark broadcasts the names of one kind while they are small, and splits a hot name otherwise."""
    ids = merged.where(F.col("kind") == kind).select(F.col("name").alias(f"_{out}_n"), F.col("entity_id").alias(out))
    return df.join(ids, F.col(name_col) == F.col(f"_{out}_n"), "left").drop(f"_{out}_n")


def with_target_ids(run: ProcessRun) -> DataFrame:
    """The importable exports with ``process_id``, their id in the target."""
    if run.keep_ids:
        return run.finished.withColumn("process_id", F.col("source_id"))
    ids = R.assign_process_ids(run.judged, run.t.target_processes, True).select("export_path", "process_id")
    return run.finished.join(ids, "export_path")


def final_steps(t: Tables, fin: DataFrame) -> DataFrame:
    """Complete step records after the step rules and the repair of stalled workflows."""
    ruled = W.apply_step_rules(X.with_steps(fin, complete=True), t.step_rules, t.target_catalog)
    ruled = ruled.withColumn("final_steps", W.reopen_stalled(F.col("final_steps")))
    return X.explode_steps(ruled, "final_steps", ("process_id", "skip_users")).withColumn(
        "user_login", F.when(~F.col("skip_users"), F.col("user_login"))).withColumnsRenamed(
        {"started": "processing_start_time", "finished": "processing_end_time"}).select(*STEP_COLUMNS)


def final_properties(t: Tables, fin: DataFrame) -> DataFrame:
    """Process properties after the property rules of each process's profile."""
    properties = X.extract_properties(fin, ("process_id", "rule_name"))
    return RU.rewrite_properties(properties, t.property_rules).select("process_id", "pos", "name", "value", "container", "created")


def final_journal(fin: DataFrame, run_ts: Column) -> DataFrame:
    """Journal entries of processes whose profile keeps them."""
    return X.extract_journal(fin.where(~F.col("skip_journal")), run_ts, ("process_id",)).drop("export_path")


def owned_documents(parsed_documents: DataFrame, fin: DataFrame) -> DataFrame:
    """Parsed METS documents of imported processes with ``process_id`` and ``rule_name``.

    A document belongs to the folder it lies in, which an export's own id may differ from. Without a good main document a
    process's metadata cannot be edited, so ``rule_name`` is null and its fields stay as read.
    """
    parsed = parsed_documents.withColumnRenamed("process_id", "_source")
    mains = parsed.where((F.col("doc") == "main") & F.col("ok")).select("_source", F.lit(True).alias("_editable")).distinct()
    owners = fin.select(F.col("folder").try_cast("bigint").alias("_source"), "process_id", "rule_name").join(mains, "_source", "left")
    return parsed.join(owners.withColumn("rule_name", F.when(F.col("_editable"), F.col("rule_name"))).drop("_editable"), "_source")


def edited_fields(t: Tables, owned: DataFrame) -> DataFrame:
    """Metadata fields of imported processes after the rules of each one's profile."""
    return M.apply_metadata_rules(S.read_metadata(owned, ("rule_name",)), S.metadata_sections(owned, ("rule_name",)),
                                  M.normalized_rules(t.metadata_rules))


def edited_metadata(t: Tables, parsed_documents: DataFrame, fin: DataFrame) -> dict[str, DataFrame]:
    """METS documents and search index of imported processes, edited by each process's own profile."""
    owned = owned_documents(parsed_documents, fin)
    # Both tables need the edited fields, so the rules run once and not for each.
    final = stage_table(edited_fields(t, owned), "edited_fields")
    documents = t.meta_documents.withColumnRenamed("process_id", "_source").join(
        owned.select("_source", "process_id").distinct(), "_source").select("process_id", "doc", "xml")
    return {"metadata_documents": rewrite_documents(documents, final.select("process_id", "doc", "section_pos", "pos", "name", "value")),
            "metadata_index": M.build_metadata_index(final)}


def process_tables(run: ProcessRun, metadata_root: str = DEFAULT_TARGET_ROOT) -> dict[str, DataFrame]:
    """Every table a process import writes, for the FINISH exports of ``run``."""
    t = run.t
    fin = with_target_ids(run)
    created = new_entities(run)
    merged = stage_table(catalog_ids(t.target_catalog, created), "catalog_merge")

    d = F.col("doc")
    procs = fin.select(
        "process_id", "source_id", "export_path", "folder", "rule_name", "skip_journal", "skip_users",
        d["title"].alias("title"), parse_bool(d["_template"]).alias("template"),
        F.coalesce(parse_ts(d["creationDate"]), run.run_ts_col()).alias("created"),
        F.col("new_project").alias("project"), F.col("new_ruleset").alias("ruleset"),
        F.col("new_docket").alias("docket"),
        F.when(d["batch"].isNotNull() & (d["batch"]["_id"] != "0"), parse_int32(d["batch"]["_id"])).alias("batch"),
        *[parse_int32(d["sorting"][f"_{c}"]).alias(f"sorting_{c}") for c in ("articles", "docstructs", "images", "metadata")],
    )
    procs = _entity_id(procs, merged, "project", "project", "project_id")
    procs = _entity_id(procs, merged, "ruleset", "ruleset", "ruleset_id")
    procs = _entity_id(procs, merged, "docket", "docket", "docket_id")

    new_batches = batch_rows(fin).groupBy("batch_id").agg(
        F.min_by(F.struct("label", "name"), F.struct("source_id", "export_path")).alias("_f")) \
        .join(merged.where((F.col("kind") == "batch") & ~F.col("existing")).select(
            F.col("name").alias("_b"), "entity_id"), F.col("batch_id").cast("string") == F.col("_b")) \
        .select("batch_id", "entity_id", "_f.label", "_f.name")
    ids = fin.select("folder", "process_id")
    relocation = relocation_plan(folder_files(t.export_listing, run.root), ids, metadata_root)

    return {
        "processes": procs.drop("skip_journal", "skip_users", "rule_name"),
        "steps": final_steps(t, fin),
        "properties": final_properties(t, fin),
        "journal": final_journal(fin, run.run_ts_col()),
        "batches": new_batches,
        "catalog": extended_catalog(t.target_catalog, created),
        **edited_metadata(t, run.parsed_documents, fin),
        "relocation": relocation,
    }


def migrate_processes(spark: SparkSession, tables_dir: str, target_dir: str | None = None,
                      run_ts: str | None = None, chosen: str | None = None, keep_ids: bool = True,
                      root: str = DEFAULT_ROOT) -> DataFrame:
    """Import every listed export under the rules; returns one outcome row per manifest folder.

    All exports are judged before anything is written; only FINISH exports produce rows. The
    tables of the run go to ``target_dir`` (default: a new run folder under the session's work
    root) and are committed together.
    """
    run = ProcessRun(spark, tables_dir, root=root, chosen=chosen, keep_ids=keep_ids, run_ts=run_ts)
    folder = target_dir or new_run_folder(spark, "migrate_processes")
    # Every output table starts from the judged exports and the parsed METS documents; both
    # are written once as staged tables, so no output re-parses XML.
    judged = run.stage_judged()
    tables = {"outcomes": R.import_outcomes(judged)}
    tables.update(process_tables(run))
    write_new_run(spark, tables, folder)
    return read_table(spark, folder, "outcomes")


def write_processes(spark: SparkSession, tables_dir: str, target_dir: str | None = None,
                    run_ts: str | None = None, buckets: int | None = None) -> DataFrame:
    """Store FINISH exports without rules (processes, batches, steps, properties, journal) and
    return the written step table.

    The tables lie in ``buckets`` buckets of process ids, by default as many as Spark has shuffle partitions.
    """
    run = ProcessRun(spark, tables_dir, run_ts=run_ts)
    run.stage_judged()
    fin = run.finished
    d = F.col("doc")
    procs = fin.select(F.col("source_id").alias("process_id"), d["title"].alias("title"),
                       F.col("doc.project.title").alias("project"), d["ruleset"]["_name"].alias("ruleset"),
                       F.coalesce(parse_ts(d["creationDate"]), run.run_ts_col()).alias("created"))
    steps = X.explode_steps(X.with_steps(fin), "steps", ("source_id",)).select(
        F.col("source_id").alias("process_id"), "pos", "title", "step_order", "status", "priority")
    keyed = with_target_ids(run)
    props = X.extract_properties(keyed, ("process_id",)).drop("export_path")
    journal = X.extract_journal(keyed, run.run_ts_col(), ("process_id",)).drop("export_path")
    batches = batch_rows(fin).groupBy("batch_id").agg(
        F.min_by(F.struct("label", "name"), F.struct("source_id", "export_path")).alias("_f")).select(
        "batch_id", "_f.label", "_f.name")
    folder = target_dir or new_run_folder(spark, "write_processes")
    write_new_run(spark, {"processes": procs, "batches": batches, "steps": steps, "properties": props, "journal": journal}, folder,
                  buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
    return read_table(spark, folder, "steps")


def stored_contents(spark: SparkSession, folder: str) -> DataFrame:
    """What the target holds of every process: its steps, open steps, properties and journal entries with the time of the last.

    Reads the tables that ``write_processes`` left in ``folder``. They are bucketed alike, so nothing is shuffled.
    """
    processes, steps, properties, journal = read_bucketed(spark, folder, "processes", "steps", "properties", "journal")
    counts = [steps.groupBy("process_id").agg(F.count("*").alias("steps"), F.count_if(F.col("status").isin(1, 2)).alias("open_steps")),
              properties.groupBy("process_id").agg(F.count("*").alias("properties")),
              journal.groupBy("process_id").agg(F.count("*").alias("entries"), F.max("created").alias("last_entry"))]
    rows = processes.select("process_id", "title", "project")
    for own in counts:
        rows = rows.join(own, "process_id", "left")
    return rows.fillna(0, ["steps", "open_steps", "properties", "entries"])


def report_stored_processes(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Store the processes of all good exports, and report what the target then holds of each, to compare with the source."""
    folder = target_dir or new_run_folder(spark, "report_stored_processes")
    write_processes(spark, tables_dir, folder)
    return stored_contents(spark, folder)


def process_records(run: ProcessRun, ids: DataFrame) -> DataFrame:
    """Each imported process as one record: header, counters, references by id, properties and journal after all rules.

    Properties and journal are edited as arrays of their process, so they are never shuffled. ``ids`` holds the catalog id
    of every entity (``catalog_ids``).
    """
    d = F.col("doc")
    fin = RU.with_property_rules(with_target_ids(run), run.t.property_rules)
    properties = F.transform(F.coalesce(d["properties"]["property"], F.array()), lambda p: F.struct(
        RU.fold_properties(F.col("_prop_rules"), p["name"], p["value"]).alias("r"), p["_container"].alias("container"), parse_ts(p["creationDate"]).alias("created")))
    properties = F.transform(properties, lambda p: F.struct(
        p["r"]["name"].alias("name"), p["r"]["value"].alias("value"), p["container"].alias("container"), p["created"].alias("created")))
    journal = F.transform(F.coalesce(d["log"]["entry"], F.array()), lambda e: F.struct(
        e["user"].alias("user"), e["type"].alias("type"), e["content"].alias("content"),
        F.coalesce(parse_ts(e["creationDate"]), run.run_ts_col()).alias("created")))
    batch = d["batch"]["_id"]
    records = fin.select(
        "process_id", d["title"].alias("title"), parse_bool(d["_template"]).alias("template"),
        F.coalesce(parse_ts(d["creationDate"]), run.run_ts_col()).alias("created"),
        *(parse_int32(d["sorting"][f"_{c}"]).alias(c) for c in ("articles", "docstructs", "images", "metadata")),
        parse_bool(d["sorting"]["_mediaFolderExists"]).alias("media_folder_exists"), d["sorting"]["_status"].alias("sort_status"),
        F.col("new_project").alias("project"), F.col("new_ruleset").alias("ruleset"), F.col("new_docket").alias("docket"),
        F.when(not_blank(batch) & (batch != "0"), parse_int32(batch)).alias("batch"), properties.alias("properties"),
        F.when(F.col("skip_journal"), F.slice(journal, 1, 0)).otherwise(journal).alias("journal"))
    for kind in ("project", "ruleset", "docket"):
        records = _entity_id(records, ids, kind, kind, f"{kind}_id")
    return records.select(
        "process_id", "title", "template", "created", "articles", "docstructs", "images", "metadata", "media_folder_exists", "sort_status",
        "project", "project_id", "ruleset", "ruleset_id", "docket", "docket_id", "batch", "properties", "journal")


def migrate_process_records(spark: SparkSession, tables_dir: str, target_dir: str | None = None,
                            run_ts: str = "2026-07-01 00:00:00Z") -> DataFrame:
    """Write all imported processes with their properties, journal and new catalog entities, and return complete records."""
    run = ProcessRun(spark, tables_dir, run_ts=run_ts)
    run.stage_judged()
    created = new_entities(run)
    records = stage_table(process_records(run, catalog_ids(run.t.target_catalog, created)), "process_records")

    def rows(column: str) -> DataFrame:
        return records.select("process_id", F.posexplode(column).alias("i", "row")).select("process_id", (F.col("i") + 1).alias("pos"), "row.*")

    write_new_run(spark, {"processes": records.drop("properties", "journal"), "properties": rows("properties"), "journal": rows("journal"),
                          "catalog": extended_catalog(run.t.target_catalog, created)}, target_dir or new_run_folder(spark, "migrate_process_records"))
    return records


def migrate_workflows(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the complete step records of all imported processes, and return them."""
    run = ProcessRun(spark, tables_dir)
    folder = target_dir or new_run_folder(spark, "migrate_workflows")
    write_new_run(spark, {"steps": final_steps(run.t, with_target_ids(run))}, folder)
    return read_table(spark, folder, "steps").drop("reopened")


def migrate_metadata(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the edited METS documents of all imported processes, and return their search index."""
    run = ProcessRun(spark, tables_dir)
    run.stage_judged()
    folder = target_dir or new_run_folder(spark, "migrate_metadata")
    write_new_run(spark, edited_metadata(run.t, run.parsed_documents, with_target_ids(run)), folder)
    return read_table(spark, folder, "metadata_index")


def replace_processes(spark: SparkSession, tables_dir: str, target_dir: str | None = None,
                      run_ts: str | None = None, current_dir: str | None = None) -> DataFrame:
    """Import processes again that the target already has, and return its process table afterwards.

    A target process is replaced when its id is the name of a folder whose export is valid apart from the id check.
    ``current_dir`` holds the target's tables as an earlier import wrote them. The run writes all of them
    anew to ``target_dir``: rows of replaced processes are left out, imported ones are added.
    """
    run = ProcessRun(spark, tables_dir, run_ts=run_ts, replace=True)
    run.stage_judged()
    existing = run.t.target_processes
    valid = run.judged.where(F.col("reason").isNull() | (F.col("reason") == "id_in_use"))
    freed = valid.select(F.col("folder").try_cast("bigint").alias("process_id")).where("process_id is not null").distinct()
    imported = run.finished.select(F.col("source_id").alias("process_id"), F.col("doc.title").alias("title"),
                                   F.col("new_project").alias("project_title"), F.lit(True).alias("imported"))
    tables = process_tables(run)
    if current_dir:
        for name in ("processes", "steps", "properties", "journal", "metadata_documents", "metadata_index"):
            tables[name] = read_table(spark, current_dir, name).join(freed, "process_id", "left_anti").unionByName(tables[name])
        tables["batches"] = read_table(spark, current_dir, "batches").unionByName(tables["batches"]).dropDuplicates(["batch_id"])
    tables["target_processes"] = existing.join(freed, "process_id", "left_anti").select(
        "process_id", "title", "project_title", F.lit(False).alias("imported")).unionByName(imported)
    tables["removed"] = existing.join(freed, "process_id", "left_semi").select("process_id")
    folder = target_dir or new_run_folder(spark, "replace_processes")
    write_new_run(spark, tables, folder)
    return read_table(spark, folder, "target_processes")
