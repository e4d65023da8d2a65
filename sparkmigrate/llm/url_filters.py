"""Web captures judged by the list entries that were active when they were fetched.

Lists of hosts and paths change over time. Their dated changes become validity intervals per entry, and
every capture is joined, as of its fetch time, with the entries that cover its address. Only DataFrame
functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(changes: DataFrame) -> DataFrame:
    """One row per entry with the sorted intervals in which it was active.

    ``changes`` has ``entry`` (a host, which covers its subdomains, or a host and the start of a path),
    ``effect`` (``block`` or ``allow``), ``action`` (``add`` or ``remove``) and ``changed_at``. An entry is
    active from an ``add`` until the next ``remove``; further adds change nothing, and of several changes at
    one time a ``remove`` counts last. Rows with a null are left out. Returns ``entry``, ``effect`` and
    ``intervals`` (``since``, ``until``, the latter null while the entry is active).
    """
    own = Window.partitionBy("entry", "effect").orderBy("changed_at", "action")
    entry = F.regexp_replace(F.lower(F.trim("entry")), "/+$", "")
    steps = changes.select(entry.alias("entry"), "effect", "action", "changed_at").dropna() \
        .where(F.col("action").isin("add", "remove")).distinct() \
        .withColumn("before", F.lag("action").over(own)) \
        .where("action <> coalesce(before, 'remove')") \
        .withColumn("until", F.lead("changed_at").over(own)) \
        .where("action = 'add' and (until is null or until > changed_at)")
    return steps.groupBy("entry", "effect").agg(F.sort_array(F.collect_list(
        F.struct(F.col("changed_at").alias("since"), "until"))).alias("intervals"))


def covering_entries(url: Column, depth: int, labels_from: int = 1) -> Column:
    """Every entry that would cover an address: each parent domain, alone and with each start of the path.

    Starts of more than ``depth`` path segments and domains of fewer than ``labels_from`` labels are left out.
    """
    host = F.regexp_replace(F.lower(F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#\s]+)", 1)), r"\.+$", "")
    path = F.regexp_extract(F.lower(url), r"://[^/?#]*([^?#\s]*)", 1)
    labels, segments = F.split(host, r"\."), F.filter(F.split(path, "/"), lambda s: s != "")
    long_enough = F.filter(F.sequence(F.lit(1), F.size(labels)), lambda i: F.size(labels) - i + 1 >= labels_from)
    domains = F.transform(long_enough, lambda i: F.array_join(F.slice(labels, i, 256), "."))
    starts = F.transform(F.sequence(F.lit(0), F.least(F.size(segments), F.lit(depth))), lambda n: F.when(
        n == 0, "").otherwise(F.concat(F.lit("/"), F.array_join(F.slice(segments, F.lit(1), F.greatest(n, F.lit(1))), "/"))))
    return F.when(host != "", F.array_distinct(F.flatten(
        F.transform(domains, lambda d: F.transform(starts, lambda s: F.concat(d, s))))))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Whether each capture was blocked at its fetch time, and by which entry.

    ``captures`` has ``page_id``, ``url`` and ``fetched_at``. The longest active entry decides; at equal length
    ``block`` does. Returns per input row ``page_id``, ``url``, ``fetched_at``, ``blocked``, ``entry`` and
    ``active`` (how many entries applied). Captures without a host or time, or that no active entry covers,
    are not blocked. Repeated rows give repeated results. Other columns are not read.

    Entries are looked up once for each distinct address and time, so a host with many captures is spread over
    its addresses, and each entry is one row, whatever its history. Domains shorter than any listed one, such as a
    bare ``com`` that most captures would share, are not looked up.
    """
    captures = captures.select("page_id", "url", "fetched_at")
    asked = captures.dropna(subset=["url", "fetched_at"]).select("url", "fetched_at").distinct()
    # Of the deepest path and the shortest domain in the lists.
    depth, labels = changes.agg(F.max(F.size(F.split("entry", "/")) - 1), F.min(F.size(F.split(F.split("entry", "/")[0], r"\.")))).first()
    covered = asked.select("url", "fetched_at", F.explode(covering_entries(F.col("url"), depth or 0, labels or 1)).alias("entry"))
    active = covered.join(validity_intervals(changes), "entry").where(F.exists("intervals", lambda i: (
        i["since"] <= F.col("fetched_at")) & (i["until"].isNull() | (F.col("fetched_at") < i["until"]))))
    decided = active.groupBy("url", "fetched_at").agg(
        F.max(F.struct(F.length("entry").alias("length"), "effect", "entry")).alias("by"), F.count("*").alias("active"))
    return captures.join(decided, ["url", "fetched_at"], "left").select(
        "page_id", "url", "fetched_at", F.coalesce(F.col("by.effect") == "block", F.lit(False)).alias("blocked"),
        "by.entry", F.coalesce("active", F.lit(0)).alias("active"))
