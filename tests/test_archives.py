"""Bundle reading, asset copy plans and file-group overrides on small inputs built here."""

import io
import os
import tempfile
import zipfile

from sparkmigrate.operators.assets import plan_asset_copies
from sparkmigrate.operators.infrastructure import override_file_groups


def _bundle(folder):
    # A made-up upload: two top-level XML files (the one whose name comes last counts), assets and a stray file.
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr("an-old.xml", "<infrastructure>old</infrastructure>")
        zf.writestr("dockets/", "")
        zf.writestr("dockets/barcode.xsl", "<xsl/>")
        zf.writestr("rulesets/maps.xml", "<ruleset/>")
        zf.writestr("notes/readme.txt", "ignored")
        zf.writestr("infrastructure.xml", "<infrastructure>new</infrastructure>")
    with open(os.path.join(folder, "bundle.zip"), "wb") as f:
        f.write(buf.getvalue())
    with open(os.path.join(folder, "plain.xml"), "wb") as f:
        f.write("\ufeff<infrastructure>plain</infrastructure>".encode())


def test_assets_are_copied_from_the_first_bundle_that_holds_them(spark):
    entries = spark.createDataFrame(
        [("/a", "dockets/barcode.xsl", "docket"), ("/b", "dockets/barcode.xsl", "docket"), ("/a", "rulesets/sub/maps.xml", "ruleset"),
         ("/a", "rulesets/known.xml", "ruleset"), ("/b", "rulesets/elsewhere.xml", "ruleset"), ("/a", "rulesets/there.xml", "ruleset")],
        "archive_path string, entry string, kind string")
    named = spark.createDataFrame(
        [("/a", 2, "docket", "Barcode", "barcode.xsl"), ("/b", 1, "docket", "Other", "barcode.xsl"), ("/a", 2, "ruleset", "Maps", "sub/maps.xml"),
         ("/a", 2, "ruleset", "Known", "known.xml"), ("/a", 2, "ruleset", "Elsewhere", "elsewhere.xml"), ("/a", 2, "ruleset", "There", "there.xml"),
         ("/a", 2, "ruleset", "None", None)],
        "bundle_path string, uploaded int, kind string, name string, file string")
    catalog = spark.createDataFrame([("ruleset", "Known", "known.xml"), ("ruleset", "Maps", "maps.xml")], "kind string, name string, file string")
    present = spark.createDataFrame([("/r/there.xml",)], "path string")
    got = {tuple(r) for r in plan_asset_copies(named, entries, catalog, present, {"docket": "/d/", "ruleset": "/r/"}).collect()}
    assert got == {("/d/barcode.xsl", "docket", "barcode.xsl", "/b", "dockets/barcode.xsl"),
                   ("/r/sub/maps.xml", "ruleset", "sub/maps.xml", "/a", "rulesets/sub/maps.xml")}


def test_file_groups_take_the_first_exact_item_of_their_projects_rule(spark):
    group = "struct<_name:string,_path:string,_suffix:string,_mimetype:string,_folder:string>"
    projects = spark.createDataFrame(
        [("New", "old", (([("MASTER", "/a", "tif", "image/tiff", None), ("master", "/b", "png", "image/png", "x")],),)),
         ("Q", "Q", (([("MASTER", "/c", "jpg", "image/jpeg", "media")],),))],
        f"name string, orig string, e struct<fileGroups:struct<fileGroup:array<{group}>>>")
    item = "old_name:string,new_name:string,path:string,suffix:string,mimetype:string,folder:string"
    rules = spark.createDataFrame(
        [(3, None, [("MASTER", "ALL", None, None, None, None)]),
         (1, "OLD", [(" ", "x", "x", "x", "x", "x"), ("MASTER", None, "/new", " ", "", "f"), ("MASTER", "late", "x", "x", "x", "x")])],
        f"seq int, project string, file_groups array<struct<{item}>>")
    got = {tuple(r) for r in override_file_groups(projects, rules).collect()}
    assert got == {("New", 1, "MASTER", "/new", "tif", "image/tiff", "f"), ("New", 2, "master", "/b", "png", "image/png", "x"),
                   ("Q", 1, "ALL", "/c", "jpg", "image/jpeg", "media")}
