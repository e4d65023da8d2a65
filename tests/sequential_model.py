"""A deliberately simple, one-export-at-a-time model of the process import, used as a test
oracle: plain ElementTree parsing and Python loops over rules, written independently of the
Spark jobs so that both can be compared row by row."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET

import pandas as pd

ROOT = "/data/transfer"
SUFFIX = "_db_export.xml"
_INT = re.compile(r"[+-]?[0-9]+")


def int32(text):
    if text is None or not _INT.fullmatch(text):
        return None
    v = int(text)
    return v if -(2**31) <= v < 2**31 else None


def blank(text):
    return text is None or text.strip() == ""


def local(tag):
    return tag.rsplit("}", 1)[-1]


def child(el, name):
    for c in el:
        if local(c.tag) == name:
            return c
    return None


def children(el, name):
    c = child(el, name)
    return [] if c is None else list(c)


def text(el):
    return None if el is None else (el.text or "")


def load(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def current_exports(pe):
    """export_path -> (folder, xml) of the latest landing, ties to the greatest text."""
    out = {}
    for path, folder, modified, xml in pe[["export_path", "folder", "modified", "xml"]].itertuples(index=False):
        key = (modified, xml)
        if path not in out or key > out[path][0]:
            out[path] = (key, folder, xml)
    return {p: (v[1], v[2]) for p, v in out.items()}


def parse(xml):
    if not xml:
        return None
    if xml.startswith("\ufeff"):
        xml = xml[1:]
    try:
        return ET.fromstring(xml)
    except ET.ParseError:
        return None


def manifest_folders(listing):
    pat = re.compile(re.escape(ROOT + "/") + r"([^/]+)/(?:[^/]+/)?[^/]*" + re.escape(SUFFIX))
    out = set()
    for path, is_dir in listing[["path", "is_dir"]].itertuples(index=False):
        m = pat.fullmatch(path)
        if m and not is_dir:
            out.add(m.group(1))
    return out


def check(doc):
    """First failing reason before the id check, or None."""
    if doc is None:
        return "unparsable"
    for name in ("id", "title", "creationDate", "ruleset", "sorting"):
        if child(doc, name) is None:
            return "missing_field"
    project = child(doc, "project")
    if project is None or child(project, "title") is None:
        return "missing_field"
    numbers = [text(child(doc, "id"))]
    sorting = child(doc, "sorting")
    numbers += [sorting.get(a) for a in ("articles", "docstructs", "images", "metadata")]
    for task in children(doc, "tasks"):
        numbers += [text(child(task, n)) for n in ("priority", "order", "status", "editionType")]
        numbers += [g.get("accessLevel") for g in children(task, "assignedUserGroups")]
    if any(int32(n) is None for n in numbers):
        return "bad_number"
    batch = child(doc, "batch")
    if batch is not None:
        b = batch.get("id")
        if not blank(b) and b != "0" and int32(b) is None:
            return "bad_number"
    return None


def outcomes(folder):
    """folder -> (process_id, status, reason), ids kept."""
    listing = load(folder, "export_listing")
    current = current_exports(load(folder, "process_exports"))
    target = set(load(folder, "target_processes")["process_id"].tolist())
    rows = {}
    for f in manifest_folders(listing):
        path = f"{ROOT}/{f}/{f}{SUFFIX}"
        if path not in current:
            rows[f] = [None, "no_export", path]
            continue
        doc = parse(current[path][1])
        pid = int32(text(child(doc, "id"))) if doc is not None else None
        rows[f] = [pid, check(doc), path]
    holder = {}
    for f, (pid, reason, path) in rows.items():
        if reason is None and pid not in target:
            holder[pid] = min(holder.get(pid, path), path)
    out = {}
    for f, (pid, reason, path) in rows.items():
        if reason is None and (pid in target or holder[pid] != path):
            reason = "id_in_use"
        out[f] = (pid, "FINISH" if reason is None else "ERROR", reason)
    return out


def steps_of(doc):
    steps = []
    for i, task in enumerate(children(doc, "tasks"), start=1):
        steps.append({
            "pos": i,
            "title": text(child(task, "name")),
            "priority": int32(text(child(task, "priority"))),
            "step_order": int32(text(child(task, "order"))),
            "status": int32(text(child(task, "status"))),
            "deleted": False,
            "reopened": False,
        })
    return steps


def step_rules_by_profile(step_rules):
    rules = step_rules.drop_duplicates(["rule_name", "seq"]).sort_values("seq")
    out = {}
    for r in rules.to_dict("records"):
        if blank(r["match_title"]):
            continue
        act = (r["action"] or "").lower()
        r["act"] = act if act in ("change", "insertbefore", "insertafter", "delete") else "change"
        for k in ("title", "priority", "step_order", "status"):
            if not isinstance(r[k], str) and pd.isna(r[k]):
                r[k] = None
        out.setdefault(r["rule_name"], []).append(r)
    return out


def fold(steps, rules, fired=None):
    """Steps after the rules; the seq of every rule that finds its title is added to ``fired``."""
    steps = [dict(s) for s in steps]
    for r in rules:
        idx = next((i for i, s in enumerate(steps) if s["title"] == r["match_title"]), None)
        if idx is None:
            continue
        if fired is not None:
            fired.add(r["seq"])
        s = steps[idx]
        if r["act"] == "delete":
            s["deleted"] = True
        elif r["act"] in ("insertbefore", "insertafter"):
            order = r["step_order"] if r["step_order"] is not None else 0
            if order == 0:
                delta = -1 if r["act"] == "insertbefore" else 1
                order = None if s["step_order"] is None else s["step_order"] + delta
            steps.append({
                "pos": len(steps) + 1, "title": r["title"],
                "priority": r["priority"] if r["priority"] is not None else 0,
                "step_order": order, "status": r["status"] if r["status"] is not None else 0,
                "deleted": False, "reopened": False,
            })
        else:
            for k in ("title", "priority", "step_order", "status"):
                if r[k] is not None:
                    s[k] = int(r[k]) if k != "title" else r[k]
    return [s for s in steps if not s["deleted"]]


def reopen(steps):
    statuses = [s["status"] for s in steps]
    if any(x in (1, 2, 4) for x in statuses) or 0 not in statuses:
        return steps
    i = statuses.index(0)
    steps[i] = dict(steps[i], status=1, reopened=True)
    return steps


def final_steps(folder, only_finished=False):
    """export_path -> (target project title, final steps after rules and repair)."""
    current = current_exports(load(folder, "process_exports"))
    profiles = set(load(folder, "profiles")["rule_name"].tolist())
    rules = step_rules_by_profile(load(folder, "step_rules"))
    name_rules = load(folder, "name_rules")
    finished_paths = None
    if only_finished:
        finished_paths = {f"{ROOT}/{f}/{f}{SUFFIX}" for f, o in outcomes(folder).items() if o[1] == "FINISH"}
    out = {}
    for path, (_, xml) in current.items():
        if finished_paths is not None and path not in finished_paths:
            continue
        doc = parse(xml)
        if doc is None:
            continue
        project = text(child(child(doc, "project"), "title")) if child(doc, "project") is not None else None
        profile = project if project in profiles else None
        out[path] = (remap_project(project, profile, name_rules), reopen(fold(steps_of(doc), rules.get(profile, []))))
    return out


def remap_project(title, profile, name_rules):
    """First project rule of the profile whose old name is blank or equals the title ignoring case."""
    rules = name_rules[(name_rules["kind"] == "project") & (name_rules["rule_name"] == profile)]
    for r in rules.drop_duplicates(["rule_name", "seq"]).sort_values("seq").to_dict("records"):
        old = r["old_name"] if isinstance(r["old_name"], str) else None
        if blank(old) or (title is not None and old.lower() == title.lower()):
            new = r["new_name"] if isinstance(r["new_name"], str) else None
            return title if blank(new) else new
    return title


def parsed_exports(folder):
    """export_path -> parsed root element of every well-formed current export."""
    out = {}
    for path, (_, xml) in current_exports(load(folder, "process_exports")).items():
        doc = parse(xml)
        if doc is not None:
            out[path] = doc
    return out


def profile_of(doc, profiles):
    project = child(doc, "project")
    title = text(child(project, "title")) if project is not None else None
    return title if title in profiles else None


def properties_of(doc):
    return [
        {"pos": i, "name": text(child(p, "name")), "value": text(child(p, "value")), "container": p.get("container")}
        for i, p in enumerate(children(doc, "properties"), start=1)
    ]


def _s(v):
    return v if isinstance(v, str) else None


def rewrite_property(name, value, rules):
    """Every rule in seq order on the result so far; Python's re stands in for Java's here,
    which holds for the plain patterns of the test tables."""
    for r in rules:
        old, pat = _s(r["old_name"]), _s(r["value_pattern"])
        name_ok = blank(old) or (name is not None and old.lower() == name.lower())
        if blank(pat):
            value_ok = True
        else:
            try:
                value_ok = value is not None and re.fullmatch(pat, value) is not None
            except re.error:
                value_ok = False
        if name_ok and value_ok:
            if not blank(_s(r["new_name"])):
                name = r["new_name"]
            if not blank(_s(r["new_value"])):
                value = r["new_value"]
    return name, value


def first_name_rule(rules, kind, profile, name):
    rows = rules[(rules["kind"] == kind) & (rules["rule_name"] == profile)]
    for r in rows.drop_duplicates(["rule_name", "seq"]).sort_values("seq").to_dict("records"):
        old = _s(r["old_name"])
        if blank(old) or (name is not None and old.lower() == name.lower()):
            return r
    return None


def renamed(rule, name, file):
    if rule is None:
        return name, file
    new, new_file = _s(rule["new_name"]), _s(rule["new_file"])
    return (name if blank(new) else new), (file if blank(new_file) else new_file)
