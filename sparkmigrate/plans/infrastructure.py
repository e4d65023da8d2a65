"""Infrastructure merge jobs: what an upload holds, what is new, and how new entities look."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmigrate.functions.columns import is_blank, not_blank
from sparkmigrate.functions.ids import dense_rank_ids
from sparkmigrate.operators import infrastructure as I
from sparkmigrate.sources import infrastructure as S
from sparkmigrate.session import new_run_folder, stage_table
from sparkmigrate.sinks.tables import read_table, write_new_run
from sparkmigrate.sources.tables import Tables

#: Kinds in the order in which a merge creates them, so that links find their ends.
WRITE_ORDER = ("docket", "ruleset", "ldap", "project", "user", "usergroup")
#: Kinds that belong to an institution, with the institution element of an uploaded entity.
PLACED_KINDS = ("project", "user", "usergroup")
#: Kinds that have settings of their own.
RECORD_KINDS = ("ldap", "project", "user", "usergroup")


class InfraRun:
    """Frames of one infrastructure merge over the tables in ``tables_dir``.

    ``kinds`` names the kinds of entities that the merge may create. ``file_group_rules`` may override the file groups of
    new projects; without them file groups are stored as uploaded.
    """

    def __init__(self, spark: SparkSession, tables_dir: str, kinds: Sequence[str] = WRITE_ORDER, file_group_rules: DataFrame | None = None):
        self.t = Tables(spark, tables_dir)
        self.file_group_rules = file_group_rules if file_group_rules is not None else spark.createDataFrame([], I.FILE_GROUP_RULES)
        self.kinds = kinds

    @cached_property
    def parsed(self) -> DataFrame:
        """The uploads, parsed once and written, since every kind of entity reads them."""
        return stage_table(S.parse_uploads(self.t.infra_exports), "infrastructure_uploads")

    def incoming(self, kind: str) -> DataFrame:
        return I.incoming(self.parsed, kind, self.t.name_rules, self.t.infra_rules)

    def firsts(self, kind: str) -> DataFrame:
        return I.mark_new(I.first_per_key(self.incoming(kind)), self.t.target_catalog)

    @cached_property
    def entities(self) -> DataFrame:
        """One row per distinct final key of every kind, with ``new``."""
        parts = [self.firsts(k).select("kind", "name", "file", "new") for k in S.KINDS]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def catalog_names(self, kind: str) -> DataFrame:
        return self.t.target_catalog.where(F.col("kind") == kind).select("name").distinct()

    def new_users(self) -> DataFrame:
        users = self.incoming("user")
        known = self.catalog_names("user").withColumnRenamed("name", "_u")
        fresh = users.join(known, F.col("name") == F.col("_u"), "left_anti")
        return fresh.groupBy("name").agg(F.min_by(F.struct("upload_path", "pos", "e", "rule"),
                                                  F.struct("upload_path", "pos")).alias("_f")) \
            .select(F.col("name").alias("login"), "_f.*")

    def new_groups(self) -> DataFrame:
        groups = I.first_per_key(self.incoming("usergroup"))
        known = self.catalog_names("usergroup").withColumnRenamed("name", "_g")
        return groups.join(known, F.col("name") == F.col("_g"), "left_anti")

    def project_names(self) -> DataFrame:
        """Titles that name an existing target project or a new uploaded one (final names)."""
        new = self.entities.where((F.col("kind") == "project") & F.col("new")).select("name")
        return self.catalog_names("project").unionByName(new).distinct().withColumnRenamed("name", "_p")

    def user_links(self) -> DataFrame:
        """(uploaded ∪ added) − removed project titles of every new user, as distinct rows."""
        users = self.new_users()
        titles = F.transform(F.coalesce(F.col("e.assignedProjects.project"), F.array()), lambda p: p["_title"])
        edited = I.set_edit(titles, F.col("rule.add_items"), F.col("rule.remove_items"))
        return users.select("login", F.explode(edited).alias("project")).distinct()


def read_infrastructure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per element of the six sections of every upload that parses."""
    return S.read_infrastructure(InfraRun(spark, tables_dir).parsed)


def find_new_entities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct uploaded key after renaming, flagged new when the target lacks it."""
    return InfraRun(spark, tables_dir).entities


def migrate_infrastructure(spark: SparkSession, tables_dir: str, target_dir: str | None = None,
                           kinds: Sequence[str] = WRITE_ORDER, file_group_rules: DataFrame | None = None) -> DataFrame:
    """Merge the uploads into the target catalog and return the entities that were created.

    Only entities of ``kinds`` that the target lacks are created. See ``infrastructure_tables`` for what is written.
    """
    folder = target_dir or new_run_folder(spark, "migrate_infrastructure")
    write_new_run(spark, infrastructure_tables(InfraRun(spark, tables_dir, kinds, file_group_rules)), folder)
    return read_table(spark, folder, "created").select("kind", "name", "file")


def preview_infrastructure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run: per kind, elements in the upload and distinct keys that would be new."""
    run = InfraRun(spark, tables_dir)
    totals = S.read_infrastructure(run.parsed).groupBy("kind").agg(F.count(F.lit(1)).alias("total"))
    news = run.entities.groupBy("kind").agg(F.count_if("new").alias("new"))
    kinds = spark.createDataFrame([(k,) for k in S.KINDS], "kind string")
    zero = F.lit(0).cast("bigint")
    return kinds.join(totals, "kind", "left").join(news, "kind", "left").select(
        "kind", F.coalesce("total", zero).alias("total"), F.coalesce("new", zero).alias("new"))


def override_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New projects with the first matching project rule's non-blank settings overlaid."""
    run = InfraRun(spark, tables_dir)
    return run.firsts("project").where("new").select("name", *I.override_project(F.col("e"), F.col("rule")))


def override_file_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """File groups of new projects with the settings of each project's file-group rule overlaid."""
    run = InfraRun(spark, tables_dir)
    return I.override_file_groups(run.firsts("project").where("new"), run.t.file_group_rules)


def override_ldaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """LDAP profiles after renaming and overrides, flagged new by final (title, dn)."""
    return InfraRun(spark, tables_dir).firsts("ldap").select(
        F.col("name").alias("title"), F.col("file").alias("dn"), "new")


def override_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New user accounts with rule settings overlaid and a password-reset flag."""
    users = InfraRun(spark, tables_dir).new_users()
    return users.select("login", *I.override_user(F.col("e"), F.col("rule")))


def link_user_ldaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each new user's LDAP profile: existing target profiles first, then new uploaded ones."""
    run = InfraRun(spark, tables_dir)
    users = run.new_users().select(
        "login",
        F.when(not_blank(F.col("rule.settings.ldap_title")), F.col("rule.settings.ldap_title"))
        .otherwise(F.col("e._ldapgroup")).alias("wanted"))
    existing = run.catalog_names("ldap").select(F.col("name").alias("_l"), F.lit(0).alias("_rank"))
    new = run.firsts("ldap").where("new").select(F.col("name").alias("_l"), F.lit(1).alias("_rank"))
    cands = existing.unionByName(new).groupBy("_l").agg(F.min("_rank").alias("_rank"))
    out = users.join(cands, F.col("wanted") == F.col("_l"), "left")
    source = F.when(F.col("_rank") == 0, F.lit("existing")).when(F.col("_rank") == 1, F.lit("new"))
    return out.select("login", F.when(source.isNotNull(), F.col("wanted")).alias("ldap_title"), source.alias("source"))


def kept_user_projects(run: InfraRun) -> DataFrame:
    return run.user_links().join(run.project_names(), F.col("project") == F.col("_p"), "left_semi")


def edit_user_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project links of new users kept because the title names an existing or new project."""
    return kept_user_projects(InfraRun(spark, tables_dir))


def dropped_user_project_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project links of new users that the merge drops, and whether the title was renamed."""
    run = InfraRun(spark, tables_dir)
    dropped = run.user_links().join(run.project_names(), F.col("project") == F.col("_p"), "left_anti")
    renamed = run.incoming("project").where(~F.col("orig").eqNullSafe(F.col("name"))).select(
        F.col("orig").alias("_o")).distinct()
    return dropped.join(renamed, F.col("project") == F.col("_o"), "left").select(
        "login", "project", F.col("_o").isNotNull().alias("renamed"))


def edit_usergroups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New user groups: renamed by their first rule, roles edited as an ordered set."""
    groups = InfraRun(spark, tables_dir).new_groups()
    roles = I.set_edit(F.col("e.role"), F.col("rule.add_items"), F.col("rule.remove_items"))
    return groups.select("name", F.col("orig").alias("old_name"), roles.alias("roles"))


def kept_group_members(run: InfraRun) -> DataFrame:
    groups = run.new_groups()
    logins = F.transform(F.coalesce(F.col("e.assignedUsers.user"), F.array()), lambda u: u["_login"])
    members = groups.select(F.col("name").alias("group_name"), F.explode(
        I.set_edit(logins, F.col("rule.add_members"), F.col("rule.remove_members"))).alias("login")).distinct()
    known = run.catalog_names("user").unionByName(run.incoming("user").select("name")).distinct() \
        .withColumnRenamed("name", "_u")
    return members.join(known, F.col("login") == F.col("_u"), "left_semi")


def edit_group_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of new groups: (uploaded ∪ added) − removed, kept for existing or new logins."""
    return kept_group_members(InfraRun(spark, tables_dir))


def placed_entities(run: InfraRun) -> DataFrame:
    """The institution of every new project, user and user group.

    It is the one that the entity names, with the largest id of that name in the target, null if the target lacks
    it. An entity that names none gets the target's first institution.
    """
    named = None
    for kind in PLACED_KINDS:
        place = F.col("e.institution")
        rows = run.firsts(kind).where("new").select("kind", "name", place.isNotNull().alias("placed"), place["_longName"].alias("institution"))
        named = rows if named is None else named.unionByName(rows)
    known = run.t.target_catalog.where("kind = 'institution'")
    latest = known.groupBy(F.col("name").alias("_name")).agg(F.max("entity_id").alias("_id"))
    first = known.agg(F.min_by(F.struct("name", "entity_id"), "entity_id").alias("first")).scalar()
    found = named.join(latest, F.col("institution") == F.col("_name"), "left").withColumn("_first", first)
    placed = F.col("placed")
    return found.select(
        "kind", "name", F.when(placed, F.col("institution")).otherwise(F.col("_first.name")).alias("institution"),
        F.when(placed, F.col("_id").isNotNull()).otherwise(F.col("_first").isNotNull()).alias("existing"),
        F.when(placed, F.col("_id")).otherwise(F.col("_first.entity_id")).alias("entity_id"))


def assign_institutions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The institution of every project, user and user group that a merge creates; see ``placed_entities``."""
    return placed_entities(InfraRun(spark, tables_dir))


def entity_records(run: InfraRun) -> DataFrame:
    """``settings`` of every new project, user, user group and LDAP profile after the overrides, with the roles of
    groups and whether a user needs a new password."""
    out = None
    for kind in RECORD_KINDS:
        new = run.firsts(kind).where("new")
        roles = I.set_edit(F.col("e.role"), F.col("rule.add_items"), F.col("rule.remove_items")) if kind == "usergroup" else F.lit(None)
        reset = is_blank(F.col("e._password")) if kind == "user" else F.lit(None)
        rows = new.select("kind", "name", "file", I.entity_settings(new, kind).alias("settings"), roles.cast("array<string>").alias("roles"),
                          reset.cast("boolean").alias("needs_password_reset"))
        out = rows if out is None else out.unionByName(rows)
    return out


def create_infrastructure_records(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Store a merge like ``migrate_infrastructure`` and return the complete records of the entities that have settings."""
    folder = target_dir or new_run_folder(spark, "create_infrastructure_records")
    write_new_run(spark, infrastructure_tables(InfraRun(spark, tables_dir)), folder)
    return read_table(spark, folder, "records").select("kind", "name", "file", "settings")


def infrastructure_tables(run: InfraRun) -> dict[str, DataFrame]:
    """Every table of a merge.

    ``created`` holds the new entities with their ids, in ``WRITE_ORDER``; ``catalog`` the target catalog with them;
    ``institutions`` new institutions, which are in the catalog too; ``placements`` the institution of each new entity;
    ``records`` the settings of each after the overrides; ``file_groups`` those of new projects; ``user_projects`` and
    ``group_members`` links by id, where both ends exist; ``uploads`` whether each upload could be read.
    Files of dockets and rulesets are copied by the plan of ``plan_asset_copies``.
    """
    catalog = run.t.target_catalog
    top = int(catalog.agg(F.max("entity_id")).first()[0] or 0)
    place = F.array_position(F.array(*map(F.lit, WRITE_ORDER)), F.col("kind"))
    new = run.entities.where(F.col("new") & F.col("kind").isin(*run.kinds)).select("kind", "name", "file")
    created = stage_table(dense_rank_ids(new, [place, "name", "file"], top, "entity_id"), "infrastructure_created")
    merged = catalog.select("entity_id", "kind", "name", "file").unionByName(created)

    placements = stage_table(placed_entities(run).join(created.select("kind", "name"), ["kind", "name"], "left_semi"), "infrastructure_places")
    missing = placements.where("not existing and institution is not null").select(F.col("institution").alias("name")).distinct()
    institutions = stage_table(dense_rank_ids(missing, ["name"], top + created.count(), "entity_id"), "infrastructure_institutions")
    added = institutions.select(F.col("name").alias("institution"), F.col("entity_id").alias("_id"))
    placements = placements.join(added, "institution", "left").select(
        "kind", "name", "institution", F.coalesce("entity_id", "_id").alias("institution_id"))

    def ids(kind: str, name: str) -> DataFrame:
        return merged.where(F.col("kind") == kind).groupBy(F.col("name").alias(name)).agg(F.min("entity_id").alias(f"{kind}_id"))

    projects = kept_user_projects(run).join(ids("user", "login"), "login").join(ids("project", "project"), "project")
    members = kept_group_members(run).join(ids("user", "login"), "login").join(ids("usergroup", "group_name"), "group_name")
    records = entity_records(run).withColumn("_file", F.coalesce("file", F.lit(""))).join(
        created.select("kind", "name", F.coalesce("file", F.lit("")).alias("_file"), "entity_id"), ["kind", "name", "_file"]).drop("_file")
    file_groups = I.override_file_groups(run.firsts("project").where("new"), run.file_group_rules)
    catalog = merged.unionByName(institutions.select("entity_id", F.lit("institution").alias("kind"), "name"), allowMissingColumns=True)
    return {"created": created, "catalog": catalog, "records": records, "file_groups": file_groups, "institutions": institutions, "placements": placements,
            "user_projects": projects.select("user_id", "project_id"), "group_members": members.select("usergroup_id", "user_id"),
            "uploads": run.parsed.select("upload_path", "parsed")}


def write_infrastructure(spark: SparkSession, tables_dir: str, target_dir: str | None = None,
                         kinds: Sequence[str] = WRITE_ORDER) -> DataFrame:
    """Store a merge like ``migrate_infrastructure`` and return the target catalog after it, without new institutions."""
    folder = target_dir or new_run_folder(spark, "write_infrastructure")
    write_new_run(spark, infrastructure_tables(InfraRun(spark, tables_dir, kinds)), folder)
    return read_table(spark, folder, "catalog").join(read_table(spark, folder, "institutions"), "entity_id", "left_anti")
