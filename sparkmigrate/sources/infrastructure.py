"""Infrastructure uploads: LDAP profiles, projects, rulesets, dockets, user groups and users.

Each upload is one XML document (namespace ``urn:x-wfx:export:1``, root ``infrastructure``),
parsed with ``from_xml`` against a fixed all-string schema; each of the six optional sections is
then unnested with its 1-based position, so "first occurrence" means lowest (upload, position).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmigrate.sources.exports import INSTITUTION, PROJECT, XML_OPTIONS

_S = T.StringType()

# The 18 attributes of an LDAP profile besides its title.
LDAP_ATTRIBUTES = (
    "dn", "homeDirectory", "gidNumber", "objectClass", "sambaSID", "sn", "uid", "description",
    "displayName", "gecos", "loginShell", "sambaAcctFlags", "sambaLogonScript", "sambaPwdMustChange",
    "sambaPasswordHistory", "sambaLogonHours", "sambaKickoffTime", "sambaPrimaryGroupSID",
)

# Text, integer and boolean attributes of a user account, and its 22 display preferences.
USER_TEXT = ("login", "firstname", "lastname", "ldaplogin", "ldapgroup", "place", "metadatalanguage", "css",
             "email", "shortcut", "password", "salt", "customColumns", "customCss")
USER_INT = ("tablesize", "sessionlength", "metsEditorTime")
USER_BOOL = ("active", "massdownload")
USER_PREFERENCES = (
    "displayDeactivatedProjects", "displayFinishedProcesses", "displaySelectBoxes", "displayIdColumn",
    "displayBatchColumn", "displayProcessDateColumn", "displayLocksColumn", "displaySwappingColumn",
    "displayModulesColumn", "displayMetadataColumn", "displayThumbColumn", "displayGridView",
    "displayAutomaticTasks", "hideCorrectionTasks", "displayOnlySelectedTasks", "displayOnlyOpenTasks",
    "displayOtherTasks", "metsDisplayTitle", "metsLinkImage", "metsDisplayPageAssignments",
    "metsDisplayHierarchy", "metsDisplayProcessID",
)


def _attrs(names, extra=None) -> T.StructType:
    return T.StructType([T.StructField(f"_{n}", _S) for n in names] + (extra or []))


def _list(child: str, element: T.DataType) -> T.StructType:
    return T.StructType([T.StructField(child, T.ArrayType(element))])


LDAP = _attrs(("title",) + LDAP_ATTRIBUTES)
NAMED_FILE = _attrs(("name", "file"))
USER_GROUP = _attrs(("name", "accessLevel"), [
    T.StructField("role", T.ArrayType(_S)),
    T.StructField("assignedUsers", _list("user", _attrs(("login",)))),
    T.StructField("institution", INSTITUTION),
])
USER = _attrs(USER_TEXT + USER_INT + USER_BOOL + USER_PREFERENCES, [
    T.StructField("assignedProjects", _list("project", _attrs(("title",)))),
    T.StructField("institution", INSTITUTION),
])

INFRASTRUCTURE_SCHEMA = T.StructType([
    T.StructField("ldaps", _list("ldap", LDAP)),
    T.StructField("projects", _list("project", PROJECT)),
    T.StructField("rulesets", _list("ruleset", NAMED_FILE)),
    T.StructField("dockets", _list("docket", NAMED_FILE)),
    T.StructField("userGroups", _list("usergroup", USER_GROUP)),
    T.StructField("users", _list("user", USER)),
    T.StructField("_corrupt_record", _S),
])

KINDS = ("ldap", "project", "ruleset", "docket", "usergroup", "user")


def parse_uploads(infra_exports: DataFrame) -> DataFrame:
    """Uploads with ``doc`` (parsed) and ``parsed`` (well-formed, non-empty)."""
    df = infra_exports.withColumn("doc", F.from_xml(F.col("xml"), INFRASTRUCTURE_SCHEMA, XML_OPTIONS))
    ok = (F.length("xml") > 0) & F.col("doc").isNotNull() & F.col("doc._corrupt_record").isNull()
    return df.withColumn("parsed", F.coalesce(ok, F.lit(False))).drop("xml")


#: Where the parsed document lists each kind of entity.
SECTIONS = {
    "ldap": "doc.ldaps.ldap", "project": "doc.projects.project", "ruleset": "doc.rulesets.ruleset",
    "docket": "doc.dockets.docket", "usergroup": "doc.userGroups.usergroup", "user": "doc.users.user",
}


def section(parsed: DataFrame, kind: str) -> DataFrame:
    """One row per element of a section of the parsed uploads: ``upload_path``, ``pos``, ``e``."""
    return parsed.where("parsed").select("upload_path", F.posexplode(SECTIONS[kind]).alias("i", "e")).select(
        "upload_path", (F.col("i") + 1).alias("pos"), "e")


def entity_key(kind: str) -> tuple[Column, Column]:
    """(name, file) of a section element ``e`` as written."""
    e = F.col("e")
    none = F.lit(None).cast("string")
    return {
        "ldap": (e["_title"], e["_dn"]),
        "project": (e["title"], none),
        "ruleset": (e["_name"], e["_file"]),
        "docket": (e["_name"], e["_file"]),
        "usergroup": (e["_name"], none),
        "user": (e["_login"], none),
    }[kind]


def read_infrastructure(parsed: DataFrame) -> DataFrame:
    """One row per element of the six sections: kind, position, name and file as written."""
    parts = []
    for kind in KINDS:
        name, file = entity_key(kind)
        parts.append(section(parsed, kind).select("upload_path", F.lit(kind).alias("kind"), "pos",
                                                  name.alias("name"), file.alias("file")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
