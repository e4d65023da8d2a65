"""Complete records of the catalog entities that a process import creates, and links to them by id."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmigrate.functions.columns import not_blank, parse_bool, parse_int32, parse_ts
from sparkmigrate.operators.reconcile import catalog_kind
from sparkmigrate.plans.context import ProcessRun
from sparkmigrate.plans.entities import ENTITY_COLUMNS, catalog_ids, extended_catalog, new_entities
from sparkmigrate.plans.migrate import final_steps, with_target_ids
from sparkmigrate.session import new_run_folder, stage_table
from sparkmigrate.sinks.tables import read_table, write_new_run

#: Parts into which the steps of one login or group are split when they are joined with its id.
LINK_PARTS = 16
#: Columns of a project record in order, with the export element or attribute each is read from.
PROJECT_FIELDS = {
    "archived": ("_archived", parse_bool),
    "file_format_internal": ("fileFormatInternal", None),
    "file_format_dms_export": ("fileFormatDmsExport", None),
    "start_date": ("startDate", parse_ts),
    "end_date": ("endDate", parse_ts),
    "pages": ("pages", parse_int32),
    "volumes": ("volumes", parse_int32),
    "use_dms_import": ("exportConfiguration._useDmsImport", parse_bool),
    "dms_import_create_process_folder": ("exportConfiguration._dmsImportCreateProcessFolder", parse_bool),
    "dms_import_time_out": ("exportConfiguration.dmsImportTimeOut", parse_int32),
    "dms_import_root_path": ("exportConfiguration.dmsImportRootPath", None),
    "dms_import_images_path": ("exportConfiguration.dmsImportImagesPath", None),
    "dms_import_success_path": ("exportConfiguration.dmsImportSuccessPath", None),
    "dms_import_error_path": ("exportConfiguration.dmsImportErrorPath", None),
    "mets_rights_owner_logo": ("metsConfiguration.metsRightsOwnerLogo", None),
    "mets_rights_owner_site": ("metsConfiguration.metsRightsOwnerSite", None),
    "mets_rights_owner_mail": ("metsConfiguration.metsRightsOwnerMail", None),
    "mets_digiprov_reference": ("metsConfiguration.metsDigiprovReference", None),
    "mets_digiprov_presentation": ("metsConfiguration.metsDigiprovPresentation", None),
    "mets_digiprov_reference_anchor": ("metsConfiguration.metsDigiprovReferenceAnchor", None),
    "mets_pointer_path": ("metsConfiguration.metsPointerPath", None),
    "mets_pointer_path_anchor": ("metsConfiguration.metsPointerPathAnchor", None),
    "mets_purl": ("metsConfiguration.metsPurl", None),
    "mets_content_ids": ("metsConfiguration.metsContentIDs", None),
    "mets_rights_sponsor": ("metsConfiguration.metsRightsSponsor", None),
    "mets_rights_sponsor_logo": ("metsConfiguration.metsRightsSponsorLogo", None),
    "mets_rights_sponsor_site_url": ("metsConfiguration.metsRightsSponsorSiteURL", None),
    "mets_rights_license": ("metsConfiguration.metsRightsLicense", None),
}


def create_catalog_entities(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the catalog extended by everything that the import creates, and return the new entities."""
    run = ProcessRun(spark, tables_dir)
    run.stage_judged()
    created = new_entities(run)
    write_new_run(spark, {"catalog": extended_catalog(run.t.target_catalog, created)}, target_dir or new_run_folder(spark, "create_catalog_entities"))
    return created.select(*ENTITY_COLUMNS)


def project_records(run: ProcessRun, created: DataFrame) -> DataFrame:
    """The complete record of every new project, from the first export that names it."""
    projects = created.where("kind = 'project'").select("entity_id", "export_path", F.col("name").alias("title"), "institution")
    p = F.col("doc.project")

    def value(path: str, parse) -> Column:
        field = p
        for part in path.split("."):
            field = field[part]
        return F.coalesce(field, F.lit("")) if parse is None else parse(field)

    groups = F.transform(F.coalesce(p["fileGroups"]["fileGroup"], F.array()), lambda g: F.struct(
        *(g[f"_{name}"].alias(name) for name in ("name", "folder", "mimetype", "path", "suffix"))))
    return run.finished.select("export_path", "doc").join(projects, "export_path").select(
        "entity_id", "title", *(value(path, parse).alias(name) for name, (path, parse) in PROJECT_FIELDS.items()),
        "institution", groups.alias("file_groups"))


def create_projects(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write new projects with their file groups and institutions, linked by id, and return the project records."""
    run = ProcessRun(spark, tables_dir)
    run.stage_judged()
    created = new_entities(run)
    records = stage_table(project_records(run, created), "project_records")
    # Of target institutions that share a name the last one is taken.
    latest = catalog_kind(run.t.target_catalog, "institution").groupBy("name").agg(F.max("entity_id").alias("institution_id"))
    new = created.where("kind = 'institution'")
    places = latest.union(new.select("name", "entity_id")).withColumnRenamed("name", "institution")
    write_new_run(spark, {
        "projects": records.drop("file_groups").join(places, "institution", "left").withColumnRenamed("entity_id", "project_id"),
        "file_groups": records.select(F.col("entity_id").alias("project_id"), F.posexplode("file_groups").alias("i", "g"))
        .select("project_id", (F.col("i") + 1).alias("pos"), "g.*"),
        "institutions": new.join(records.select(F.col("institution").alias("name")).distinct(), "name", "left_semi")
        .select("entity_id", "name", "short_name", "permissions.*"),
    }, target_dir or new_run_folder(spark, "create_projects"))
    return records.drop("entity_id")


def linked_steps(steps: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per step and user or user group of it, with the catalog id.

    One login may stand in a third of all steps. Its steps are split into ``LINK_PARTS`` parts, and the short list of
    ids is repeated for each, so that no task gets them all.
    """
    names = F.array_distinct(F.concat(
        F.when(not_blank("user_login"), F.array(F.struct(F.lit("user").alias("kind"), F.col("user_login").alias("name")))).otherwise(F.array()),
        F.transform(F.filter(F.coalesce("groups", F.array()), lambda g: g.isNotNull()), lambda g: F.struct(F.lit("usergroup").alias("kind"), g.alias("name")))))
    links = steps.select("process_id", "pos", F.explode(names).alias("n")).select("process_id", "pos", "n.kind", "n.name") \
        .withColumn("part", F.pmod(F.xxhash64("process_id", "pos"), F.lit(LINK_PARTS)).cast("int"))
    parts = ids.where(F.col("kind").isin("user", "usergroup")).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(LINK_PARTS - 1))))
    return links.join(parts, ["kind", "name", "part"]).select("process_id", "pos", "kind", "name", "existing", "entity_id")


def link_steps(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the links of migrated steps to users and user groups with the accounts they need, and return the links."""
    run = ProcessRun(spark, tables_dir)
    run.stage_judged()
    created = new_entities(run)
    links = stage_table(linked_steps(final_steps(run.t, with_target_ids(run)), catalog_ids(run.t.target_catalog, created)), "step_links")
    write_new_run(spark, {
        "step_users": links.where("kind = 'user'").select("process_id", "pos", F.col("entity_id").alias("user_id")),
        "step_groups": links.where("kind = 'usergroup'").select("process_id", "pos", F.col("entity_id").alias("usergroup_id")),
        "users": created.where("kind = 'user'").select(
            "entity_id", F.col("name").alias("login"), "last_name", "first_name", "institution", F.lit(False).alias("active")),
        "usergroups": created.where("kind = 'usergroup'").select("entity_id", "name", "access_level", "roles", "institution"),
    }, target_dir or new_run_folder(spark, "link_steps"))
    return links
