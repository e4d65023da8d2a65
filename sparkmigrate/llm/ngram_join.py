"""Exact similarity join of documents on word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. The join
is size-aware. A set of n shingles can only reach the threshold with a partner that shares an
element of its *prefix*, its rarest n - ceil(t * n) + 1 shingles. *Large* sets are found by scanning
the inverted lists of their prefix. *Small* sets, where single shingles say little, are found by
enumerating the two-element subsets of a prefix one longer, since two of its elements must then be
shared. The boundary is where the subsets of a set begin to outnumber the list entries it would meet.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmigrate.llm.graph import connected_components
from sparkmigrate.llm.text import mix, shingle_sets
from sparkmigrate.session import stage_table

#: Buckets of the table that tells frequent shingles from rare ones; one byte each is sent to tasks.
FREQUENCY_BUCKETS = 1 << 22
#: Shingles that a task reports of every 2,000 texts, those that most of them share.
REPORTED = 8_192
#: Entries of the frequency table; it only orders shingles, so results do not depend on it.
FREQUENT_SHINGLES = 1 << 18
#: Limits of the boundary between small and large sets.
SMALL_SETS = (12, 48)
#: Sets in an inverted list beyond which its sets are compared in blocks, and the shingles of a block.
LONG_LIST, BLOCK_SHINGLES = 24, 1 << 20
#: Distinct sets a task remembers so that copies are not indexed again; the rest are merged later.
REMEMBERED_SETS = 200_000


def _set_id(tokens: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(tokens.tobytes(), digest_size=8).digest(), "little", signed=True)


def _scan(width: int):
    """Per text its set's size and id; per task the shingles that many of its texts hold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, int] = {}
        names = ["doc_id", "text_key", "n_shingles", "set_id", "token", "texts"]
        for batch in batches:
            sets = list(shingle_sets(batch.column(2), width))
            sizes = np.array([len(s) for s in sets], np.int64)
            none = pa.nulls(len(sets), pa.int64())
            ids = pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(sizes), ids, none, none], names)
            for first in range(0, len(sets), 2000):
                tokens, times = np.unique(np.concatenate(sets[first : first + 2000]), return_counts=True)
                often = np.flatnonzero(times > 1)
                if len(often) > REPORTED:
                    often = often[np.argpartition(-times[often], REPORTED)[:REPORTED]]
                for token, n in zip(tokens[often].view(np.int64).tolist(), times[often].tolist()):
                    counts[token] = counts.get(token, 0) + n
        none = pa.nulls(len(counts), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [none, none, none, none, pa.array(counts.keys(), pa.int64()), pa.array(counts.values(), pa.int64())], names)

    return run


def _prefix(size: int, shared: int, threshold: float) -> int:
    """How many of the rarest shingles hold ``shared`` common ones with any partner."""
    return size - math.ceil(threshold * size - 1e-9) + shared


def _postings(width: int, threshold: float, small: int, classes):
    """The index entries of each distinct set: prefix shingles, pairs of them, or both."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, seen = classes.value, set()
        for batch in batches:
            keys, ids, sizes = [], [], []
            for tokens in shingle_sets(batch.column(0), width):
                n = len(tokens)
                if not n or (set_id := _set_id(tokens)) in seen:
                    continue
                if len(seen) < REMEMBERED_SETS:
                    seen.add(set_id)
                order = rank[(tokens & np.uint64(FREQUENCY_BUCKETS - 1)).view(np.int64)].astype(np.uint64)
                tokens = (order << np.uint64(59)) | (tokens >> np.uint64(5))
                long = min(_prefix(n, 2, threshold), n)
                rarest = np.sort(np.partition(tokens, long - 1)[:long])
                own = []
                if n <= small:
                    i, j = np.triu_indices(long, 1)
                    own.append(mix(rarest[i] * np.uint64(3) + mix(rarest[j])) | np.uint64(1))
                if n > small * threshold:
                    own.append(rarest[: _prefix(n, 1, threshold)] << np.uint64(1))
                for part in own:
                    keys.append(part.view(np.int64))
                    ids.append(np.full(len(part), set_id))
                    sizes.append(np.full(len(part), n))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in (keys, ids, sizes)], ["token", "set_id", "size"])

    return run


def _lists(threshold: float):
    """Keep the inverted lists of two sets or more, and give each entry the leader it is first
    compared with: the middle one of the sets whose sizes may still link with the smallest.

    Reads entries sorted by token and size. Between batches only the last list's first entry, leader and last
    entry are carried over; they may be listed twice, which changes no result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carried = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            token, ids, size = (np.concatenate([c, batch.column(i).to_numpy()]) for i, c in enumerate(carried))
            new = np.ones(len(token), bool)
            new[1:] = (token[1:] != token[:-1]) | (ids[1:] != ids[:-1])
            token, ids, size = token[new], ids[new], size[new]
            if not len(token):
                continue
            starts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
            stops = np.append(starts[1:], len(token))
            leader = ids[np.repeat((starts + stops) // 2, stops - starts)]
            for i in np.flatnonzero(size[starts] < threshold * size[stops - 1] - 1e-9).tolist():
                start, stop = starts[i], stops[i]
                while start < stop:
                    end = start + np.searchsorted(size[start:stop], (size[start] + 1e-9) / threshold, "right")
                    leader[start:end] = ids[(start + end) // 2]
                    start = end
            kept = np.repeat(stops - starts > 1, stops - starts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x[kept]) for x in (token, ids, size, leader)], ["token", "set_id", "size", "leader"])
            tail = np.unique([np.searchsorted(token, token[-1]), np.flatnonzero(ids == leader[-1])[-1], len(token) - 1])
            tail = tail[token[tail] == token[-1]]
            carried = [token[tail], ids[tail], size[tail]]

    return run


def _verified(width: int, threshold: float):
    """The pairs whose texts reach the threshold, judged on whole shingle sets."""
    over, under = (round(threshold * 10_000), 10_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[int, np.ndarray] = {}
        for batch in batches:
            for ids, texts in ((0, 2), (1, 3)):
                new = {}
                for row, set_id in enumerate(batch.column(ids).to_pylist()):
                    if set_id not in known and set_id not in new:
                        new[set_id] = row
                rows = pa.array(new.values(), pa.int64())
                known.update(zip(new, shingle_sets(batch.column(texts).take(rows), width)))
            linked = []
            for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                x, y = known[a], known[b]
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(under * shared >= over * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))
            if sum(map(len, known.values())) > 4_000_000:
                known.clear()

    return run


def _least_shared(x: Column, y: Column, threshold: float, small: int) -> Column:
    """How many index entries two sets of sizes x and y share at least if they link; null if they cannot."""
    longer, shorter = F.greatest(x, y), F.least(x, y)
    needed = F.ceil(threshold / (1 + threshold) * (x + y) - 1e-9)
    outside = F.ceil(threshold * longer - 1e-9) - 1  # of the longer prefix
    return F.when(shorter >= threshold * longer - 1e-9, F.when(longer > small, F.greatest(needed - outside, F.lit(1))).otherwise(1))


def _joining(width: int, threshold: float):
    """Links between sets of different groups in two blocks of texts, no more than join the groups."""
    over, under = (round(threshold * 10_000), 10_000)

    def run(block: pa.Table) -> pa.Table:
        ids, links = block["set_id"].to_numpy(), []
        groups, part = np.unique(block["part"].to_numpy(), return_inverse=True)
        if len(groups) > 1:
            sets = list(shingle_sets(block["text"].combine_chunks(), width))
            sizes = np.array([len(own) for own in sets])
            stops = np.cumsum(sizes)
            _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
            holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(token, kind="stable")]
            first = np.cumsum(times) - times
            for x in np.flatnonzero(part != np.bincount(part).argmax()).tolist():
                own = token[stops[x] - sizes[x] : stops[x]]
                lengths = times[own]
                places = np.arange(lengths.sum()) + np.repeat(first[own] - np.cumsum(lengths) + lengths, lengths)
                shared = np.bincount(holders[places], minlength=len(sets))
                near = under * shared >= over * (sizes[x] + sizes - shared)
                for y in np.flatnonzero(near & (part != part[x])).tolist():
                    if part[y] != part[x]:
                        links.append((ids[x], ids[y]))
                        part[part == part[y]] = part[x]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def link_documents(docs: DataFrame, width: int = 5, threshold: float = 0.75,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others, by similar shingle sets.

    Words are split at ASCII white space, A-Z lower-cased. Returns one row per input row:
    ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (the smallest id of its group),
    ``text_key`` (a hash of the text) and ``is_first`` (whether it is the row to keep of its group).
    A null or blank text has an empty set and stays alone. Rows that repeat an id or text are linked
    like any others; a null id is ignored when the smallest id is chosen, so it is the group's id
    only where no member has one. Other columns are not read.

    Copies share one set and are indexed once. Each set is first compared with the leader it meets most
    often in the inverted lists, which joins most near copies. Lists that still hold several groups are scanned: in short
    ones, sets that share as much of their prefixes as the threshold asks for are compared. Long ones are gathered by a
    member that many of them have in common, and tasks compare the sets of two blocks at a time and return only the links
    that join groups. No link between groups is lost, and no list becomes a table of its pairs.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    scanned = stage_table(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        _scan(width), "doc_id long, text_key long, n_shingles long, set_id long, token long, texts long"), "shingle_sets")
    found = scanned.where("token is null").select("doc_id", "text_key", "n_shingles", "set_id")
    total = found.agg(F.coalesce(F.sum("n_shingles"), F.lit(1))).first()[0] or 1
    frequent = (scanned.where("token is not null").groupBy("token").agg(F.sum("texts").alias("texts"))
                .orderBy(F.desc("texts"), "token").limit(FREQUENT_SHINGLES).toArrow())
    classes = np.zeros(FREQUENCY_BUCKETS, np.uint8)
    texts = frequent["texts"].to_numpy()
    if len(texts):
        buckets = frequent["token"].to_numpy() & (FREQUENCY_BUCKETS - 1)
        np.maximum.at(classes, buckets, np.minimum(np.log2(texts).astype(np.uint8), 15))
    entries = 1 + float((texts.astype(float) ** 2).sum()) / total
    small = max([n for n in range(*SMALL_SETS)
                 if math.comb(_prefix(n, 2, threshold), 2) <= _prefix(n, 1, threshold) * entries] or [SMALL_SETS[0]])

    shared = spark.sparkContext.broadcast(classes)
    lists = stage_table(
        docs.select("text").mapInArrow(_postings(width, threshold, small, shared), "token long, set_id long, size long")
        .repartition("token").sortWithinPartitions("token", "size", "set_id")
        .mapInArrow(_lists(threshold), "token long, set_id long, size long, leader long"), "shingle_lists")

    chosen = found.join(lists.select("set_id").distinct(), "set_id", "left_semi") \
        .groupBy("set_id").agg(F.min(F.struct("doc_id", "text_key")).alias("row"))
    same = (F.xxhash64("text") == F.col("row.text_key")) & F.col("doc_id").eqNullSafe(F.col("row.doc_id"))
    texts = stage_table(docs.join(chosen, same).select("set_id", "text"), "shingle_texts")

    def verify(pairs: DataFrame) -> DataFrame:
        left, right = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
        return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b") \
            .mapInArrow(_verified(width, threshold), "a long, b long")

    def most_often(pairs: DataFrame) -> DataFrame:
        """For each set the one it is paired with in most lists."""
        return pairs.where("a <> b").groupBy("a", "b").agg(F.count("*").alias("n")) \
            .groupBy("a").agg(F.max_by("b", F.struct("n", "b")).alias("b"))

    led = lists.select(F.col("set_id").alias("a"), F.col("leader").alias("b"))
    links = stage_table(verify(most_often(led)), "shingle_links")

    placed = lists.join(connected_components(links), F.col("set_id") == F.col("id"), "left") \
        .select("token", "set_id", "size", F.coalesce("component", "set_id").alias("part"))
    mixed = placed.groupBy("token").agg(
        F.count("*").alias("length"), F.min(F.struct(F.xxhash64("set_id"), "set_id"))["set_id"].alias("member"),
        F.min("part").alias("x"), F.max("part").alias("y")).where("x <> y")
    several = stage_table(placed.join(mixed.select("token", "length", "member"), "token"), "shingle_lists_open")

    short = several.where(F.col("length") <= LONG_LIST)
    a, b = short.alias("a"), short.alias("b")
    rest = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.part") < F.col("b.part"))) \
        .select(F.col("a.set_id").alias("a"), F.col("b.set_id").alias("b"),
                _least_shared(F.col("a.size"), F.col("b.size"), threshold, small).alias("least")) \
        .where("least is not null").groupBy("a", "b", "least").count().where("count >= least").select("a", "b")

    long = several.where(F.col("length") > LONG_LIST).select("member", "set_id", "size", "part").distinct()
    blocks = long.groupBy("member").agg(F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    own, other = F.pmod(F.xxhash64("set_id"), "blocks"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    cells = long.join(blocks, "member").select("member", "set_id", "part", own.alias("own"), other.alias("other")) \
        .select("member", "set_id", "part", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
    joining = cells.join(texts, "set_id").groupBy("member", "i", "j").applyInArrow(_joining(width, threshold), "a long, b long")
    links = links.union(stage_table(verify(rest), "shingle_links")).union(stage_table(joining, "shingle_links"))
    groups = connected_components(links)

    named = found.join(groups, F.col("set_id") == F.col("id"), "left") \
        .withColumn("part", F.coalesce("component", "set_id"))
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    first = named.where("part is not null").groupBy("part").agg(F.min(row).alias("first"))
    return named.join(first, "part", "left").select(
        "doc_id", "n_shingles", F.coalesce("first.doc_id", "doc_id").alias("component_id"), "text_key",
        F.coalesce(row == F.col("first"), F.lit(True)).alias("is_first"))


def keep_one_per_group(docs: DataFrame, width: int = 5, threshold: float = 0.75) -> DataFrame:
    """The first document of every group of linked ones, with all its columns.

    Documents without words all stay. Where the first one's row is repeated, one of them stays.
    """
    first = link_documents(docs, width, threshold).where("is_first").groupBy(
        F.col("doc_id").alias("__id"), F.col("text_key").alias("__key")).agg(
        ((F.count("*") > 1) & (F.max("n_shingles") > 0)).alias("__repeated"))
    keyed = docs.withColumn("__text", F.xxhash64("text"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col("__id")) & (F.col("__text") == F.col("__key"))
    once = keyed.join(first.where("not __repeated"), same, "left_semi")
    repeated = keyed.join(first.where("__repeated"), same, "left_semi").dropDuplicates(["doc_id", "__text"])
    return once.union(repeated).select(docs.columns)
