"""Workflow editing: ordered step rules, workflow classification and the stalled-workflow repair.

A process's steps are one array column. The profile's step rules, sorted by ``seq``, are folded
over that array with ``aggregate``: each rule finds the first step in the *current* list whose
title equals its match title (case-sensitive) and changes it, inserts a new step before or after
it (appended to the list, nothing renumbered), or marks it deleted. Marked steps keep matching
later rules and are removed when the fold finishes. The fold runs per row, so rules need no
shuffle however the processes are distributed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkmigrate.functions.columns import is_blank
from sparkmigrate.operators.extract import default_settings, make_step

ACTIONS = ("change", "insertbefore", "insertafter", "delete")
IN_PROGRESS = (1, 2, 4)
CLOSED = (3, 5)
LOCKED = 0
OPEN = 1

_RULE_FIELDS = [
    "match_title", "act", "title", "priority", "step_order", "status", "groups", "is_automatic",
    "step_plugin", "script_step", "script_name1", "script_path1", "http_step", "http_url",
    "http_method", "http_json_body",
]


def normalized_action(c: Column) -> Column:
    """Action in lower case; blank, null or unknown actions mean ``change``."""
    a = F.lower(c)
    return F.when(a.isin(*ACTIONS), a).otherwise(F.lit("change"))


def resolve_rule_groups(step_rules: DataFrame, catalog: DataFrame | None) -> DataFrame:
    """Replace each rule's listed group names by the existing target groups equal ignoring case.

    Listed order is kept, repeats removed, names spelled as in the catalog; unknown names drop
    out, so a list of only unknown names gives an empty array. Rules without names get null,
    which keeps a step's groups.
    """
    rules = step_rules.dropDuplicates(["rule_name", "seq"])
    has_groups = F.coalesce(F.size("groups") > 0, F.lit(False))
    if catalog is None:
        return rules.withColumn("groups", F.lit(None).cast(T.ArrayType(T.StringType())))
    listed = rules.where(has_groups).select(
        "rule_name", "seq", F.posexplode("groups").alias("gi", "gname")
    )
    groups = catalog.where(F.col("kind") == "usergroup").select(
        F.col("entity_id").alias("gid"), F.col("name").alias("cname"), F.lower("name").alias("lname")
    )
    found = (
        listed.join(groups, F.lower("gname") == F.col("lname"), "left")
        .groupBy("rule_name", "seq")
        .agg(F.array_sort(F.collect_list(F.when(F.col("cname").isNotNull(),
                                                F.struct("gi", "gid", "cname")))).alias("_found"))
        .select("rule_name", "seq", F.array_distinct(F.transform("_found", lambda x: x["cname"])).alias("_resolved"))
    )
    return (
        rules.join(found, ["rule_name", "seq"], "left")
        .withColumn("groups", F.when(has_groups, F.coalesce("_resolved", F.array().cast("array<string>"))))
        .drop("_resolved")
    )


def step_rule_arrays(step_rules: DataFrame, catalog: DataFrame | None = None,
                     actions: tuple[str, ...] | None = None) -> DataFrame:
    """``rule_name`` → its usable step rules sorted by ``seq``.

    Rules with a blank match title are dropped. ``actions`` keeps only rules of those actions.
    """
    rules = resolve_rule_groups(step_rules, catalog).where(~is_blank("match_title"))
    rules = rules.withColumn("act", normalized_action(F.col("action")))
    if actions is not None:
        rules = rules.where(F.col("act").isin(*actions))
    arrays = rules.groupBy("rule_name").agg(
        F.array_sort(F.collect_list(F.struct("seq", *_RULE_FIELDS))).alias("_step_rules")
    )
    return (arrays.withColumnRenamed("rule_name", "_rn"))


def _patched(s: Column, r: Column) -> Column:
    """A step changed by a rule: non-null values replace, an empty text clears."""
    script_on = F.coalesce(r["script_step"], F.lit(False))
    http_on = F.coalesce(r["http_step"], F.lit(False))
    keep = {n: s[n] for n in ("pos", "edition_type", "started", "finished", "user_login", "user_text",
                             "settings", "deleted", "inserted", "reopened")}
    return make_step(
        **keep,
        title=F.coalesce(r["title"], s["title"]),
        priority=F.coalesce(r["priority"], s["priority"]),
        step_order=F.coalesce(r["step_order"], s["step_order"]),
        status=F.coalesce(r["status"], s["status"]),
        is_automatic=F.coalesce(r["is_automatic"], s["is_automatic"]),
        step_plugin=F.coalesce(r["step_plugin"], s["step_plugin"]),
        script_step=F.coalesce(r["script_step"], s["script_step"]),
        script_name1=F.when(script_on, F.coalesce(r["script_name1"], s["script_name1"])).otherwise(s["script_name1"]),
        script_path1=F.when(script_on, F.coalesce(r["script_path1"], s["script_path1"])).otherwise(s["script_path1"]),
        http_step=F.coalesce(r["http_step"], s["http_step"]),
        http_url=F.when(http_on, F.coalesce(r["http_url"], s["http_url"])).otherwise(s["http_url"]),
        http_method=F.when(http_on, F.coalesce(r["http_method"], s["http_method"])).otherwise(s["http_method"]),
        http_json_body=F.when(http_on, F.coalesce(r["http_json_body"], s["http_json_body"])).otherwise(
            s["http_json_body"]),
        groups=F.coalesce(r["groups"], s["groups"]),
    )


def _inserted(r: Column, anchor: Column, pos: Column, delta: int) -> Column:
    """A new step from defaults (priority, order and status 0) plus the rule's values.

    If its order is then 0 or null it takes the anchor's order ``delta`` (minus or plus one).
    """
    order = F.coalesce(r["step_order"], F.lit(0))
    script_on = F.coalesce(r["script_step"], F.lit(False))
    http_on = F.coalesce(r["http_step"], F.lit(False))
    return make_step(
        pos=pos,
        title=r["title"],
        priority=F.coalesce(r["priority"], F.lit(0)),
        step_order=F.when(order == 0, F.try_add(anchor["step_order"], F.lit(delta))).otherwise(order),
        status=F.coalesce(r["status"], F.lit(LOCKED)),
        edition_type=F.lit(0),
        is_automatic=F.coalesce(r["is_automatic"], F.lit(False)),
        step_plugin=r["step_plugin"],
        script_step=script_on,
        script_name1=F.when(script_on, r["script_name1"]),
        script_path1=F.when(script_on, r["script_path1"]),
        http_step=http_on,
        http_url=F.when(http_on, r["http_url"]),
        http_method=F.when(http_on, r["http_method"]),
        http_json_body=F.when(http_on, r["http_json_body"]),
        groups=F.coalesce(r["groups"], F.array().cast("array<string>")),
        settings=default_settings(),
        deleted=F.lit(False),
        inserted=F.lit(True),
        reopened=F.lit(False),
    )


def fold_step_rules(rules: Column, steps: Column) -> Column:
    """Apply sorted step rules to a step array; returns ``struct(steps, fired)``.

    ``steps`` still holds the delete-marked steps; ``fired`` lists the ``seq`` of every rule that
    found its match title when the fold reached it.
    """
    start = F.struct(steps.alias("steps"), F.array().cast("array<int>").alias("fired"))

    def merge(acc: Column, r: Column) -> Column:
        cur = acc["steps"]
        idx = F.array_position(F.transform(cur, lambda s: s["title"]), r["match_title"])
        found = F.coalesce(idx > 0, F.lit(False))
        anchor = F.get(cur, (idx - 1).cast("int"))
        pos = F.size(cur) + 1
        act = r["act"]
        new_steps = (
            F.when(~found, cur)
            .when(act == "delete",
                  F.transform(cur, lambda s, i: F.when(i + 1 == idx, s.withField("deleted", F.lit(True))).otherwise(s)))
            .when(act == "insertbefore", F.concat(cur, F.array(_inserted(r, anchor, pos, -1))))
            .when(act == "insertafter", F.concat(cur, F.array(_inserted(r, anchor, pos, 1))))
            .otherwise(F.transform(cur, lambda s, i: F.when(i + 1 == idx, _patched(s, r)).otherwise(s)))
        )
        fired = F.when(found, F.concat(acc["fired"], F.array(r["seq"]))).otherwise(acc["fired"])
        return F.struct(new_steps.alias("steps"), fired.alias("fired"))

    return F.when(rules.isNull(), start).otherwise(F.aggregate(rules, start, merge))


def drop_deleted(steps: Column) -> Column:
    return F.filter(steps, lambda s: ~F.coalesce(s["deleted"], F.lit(False)))


def apply_step_rules(df: DataFrame, step_rules: DataFrame, catalog: DataFrame | None = None,
                     actions: tuple[str, ...] | None = None, rule_col: str = "rule_name",
                     steps_col: str = "steps") -> DataFrame:
    """Run each row's profile step rules over ``steps_col``.

    Adds ``final_steps`` (delete-marked steps removed) and ``fired_rules`` (seq of rules that
    matched when reached).
    """
    arrays = step_rule_arrays(step_rules, catalog, actions)
    out = df.join(arrays, F.col(rule_col) == F.col("_rn"), "left").drop("_rn")
    out = out.withColumn("_fold", fold_step_rules(F.col("_step_rules"), F.col(steps_col)))
    return out.withColumn("final_steps", drop_deleted(F.col("_fold.steps"))) \
        .withColumn("fired_rules", F.col("_fold.fired")).drop("_fold", "_step_rules")


def _count(steps: Column, pred) -> Column:
    return F.size(F.filter(steps, lambda s: F.coalesce(pred(s), F.lit(False))))


def workflow_counts(steps: Column) -> list[Column]:
    """Closed, in-progress and locked step counts and the stalled flag of a step array."""
    closed = _count(steps, lambda s: s["status"].isin(*CLOSED))
    in_progress = _count(steps, lambda s: s["status"].isin(*IN_PROGRESS))
    locked = _count(steps, lambda s: s["status"] == LOCKED)
    return [
        closed.alias("closed"),
        in_progress.alias("in_progress"),
        locked.alias("locked"),
        ((in_progress == 0) & (locked >= 1)).alias("stalled"),
    ]


def is_stalled(steps: Column) -> Column:
    in_progress = _count(steps, lambda s: s["status"].isin(*IN_PROGRESS))
    locked = _count(steps, lambda s: s["status"] == LOCKED)
    return (in_progress == 0) & (locked >= 1)


def reopen_stalled(steps: Column) -> Column:
    """Open the first locked step, in list order, of a stalled workflow and flag it reopened."""
    first_locked = F.array_position(
        F.transform(steps, lambda s: F.coalesce(s["status"] == LOCKED, F.lit(False))), F.lit(True)
    )
    reopened = F.transform(
        steps,
        lambda s, i: F.when(i + 1 == first_locked,
                            s.withField("status", F.lit(OPEN)).withField("reopened", F.lit(True))).otherwise(s),
    )
    return F.when(is_stalled(steps), reopened).otherwise(steps)
