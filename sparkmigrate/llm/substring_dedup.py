"""Removal of long byte strings that occur more than once in a corpus.

Every ``length``-byte window of a text has an *anchor*, the run of a third as many bytes in it with the
smallest hash. Equal windows have equal anchors, at equal distance from their start. So a text is cut into
*stretches*, the windows of one anchor, and only stretches around the same anchor are compared.

A stretch that occurs twice as a whole is repeated throughout. Stretches that differ are aligned at the
anchor and kept in Burrows-Wheeler order, sorted by what follows the current column. Extending them
backwards by one column sorts them by the new byte, all anchors of a task at once, and lengthens the common
prefix of neighbours by one or ends it. Prefixes are followed only up to ``length``; neighbours that reach
it begin a repeated window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmigrate.llm.text import RangeHashes, mix, row_blocks, text_bytes
from sparkmigrate.session import stage_table

#: Different stretches that are sorted together; anchors with more are judged window by window.
SORTED_STRETCHES = 20_000


def _anchors(length: int):
    """The stretches of each text: its windows of one anchor, with the hashes of anchor and stretch."""

    core, bits = length // 3, np.uint64(32)  # the same precision in every block, so equal windows have equal anchors

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(1))
            keys = batch.column(0).to_numpy()
            for a, b in row_blocks(offsets):
                own, ends = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                if len(own) < length:
                    continue
                hashes = RangeHashes(own)
                cores = hashes.all_of_width(core)
                least = (cores >> bits << bits) | np.arange(len(cores), dtype=np.uint64)
                done, width = 1, length - core + 1
                while done < width:
                    step = min(done, width - done)
                    least, done = np.minimum(least[:-step], least[step:]), done + step
                anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
                row = np.searchsorted(ends, np.arange(len(anchor)), "right") - 1
                whole = np.arange(len(anchor)) + length <= ends[row + 1]
                new = np.ones(len(anchor), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
                first = np.flatnonzero(new & whole)
                last = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True))
                stop = last + length
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[a + row[first]]), pa.array((first - ends[row[first]]).astype(np.int32)),
                     pa.array((stop - ends[row[first]]).astype(np.int32)), pa.array((anchor[first] - first).astype(np.int32)),
                     pa.array(cores[anchor[first]].view(np.int64)),
                     pa.array((hashes.of(first, stop) ^ mix((anchor[first] - first).astype(np.uint64))).view(np.int64))],
                    ["row_key", "start", "stop", "before", "core", "stretch"])

    return run


def repeated_windows(texts: list[bytes], before: np.ndarray, groups: np.ndarray, length: int) -> np.ndarray:
    """Which windows of each text occur in another text of its group.

    ``before`` is the distance of the anchor from the start of each text; ``groups`` is ascending. Returns a
    matrix (text, window start).
    """
    left = int(before.max(initial=0))
    columns = left + max((len(t) - b for t, b in zip(texts, before.tolist())), default=0)
    aligned = np.zeros((columns, len(texts)), np.int16)  # 0 where a text has no byte
    for i, (text, b) in enumerate(zip(texts, before.tolist())):
        aligned[left - b : left - b + len(text), i] = np.frombuffer(text, np.uint8)
        aligned[left - b : left - b + len(text), i] += 1
    order, common = np.arange(len(texts)), np.zeros(len(texts) + 1, np.int64)
    found = np.zeros((len(texts), columns), bool)
    keys = groups.astype(np.int64) * 512
    for column in reversed(range(columns)):
        byte = aligned[column, order]
        sorting = keys[order] + byte
        by = np.argsort(sorting, kind="stable")
        sorting, last, own = sorting[by], by[:-1], by[1:]
        same = (sorting[1:] == sorting[:-1]) & (byte[own] > 0)
        shared = common[own]
        if len(far := np.flatnonzero(same & (own > last + 1))):  # the least of all prefixes passed over
            ranges = np.stack([last[far] + 1, own[far] + 1], 1).ravel()
            shared[far] = np.minimum.reduceat(common, ranges)[::2]
        order = order[by]
        common[1:-1] = np.where(same, np.minimum(shared + 1, length), 0)
        common[0] = 0
        full = np.flatnonzero(common[:-1] == length)
        found[order[full], column] = found[order[full - 1], column] = True
    starts = np.arange(columns)[None, :] + (left - before)[:, None]
    return np.take_along_axis(np.pad(found, ((0, 0), (0, columns))), starts, 1)


def _compared(length: int):
    """The repeated ranges of different stretches around one anchor; reads them sorted by anchor."""

    def ranges(rows: list[tuple]) -> pa.RecordBatch:
        core, stretch, before, texts = zip(*rows)
        groups = np.cumsum(np.array([0, *(a != b for a, b in zip(core[1:], core))]))
        found = np.pad(repeated_windows(list(texts), np.array(before), groups, length), ((0, 0), (1, 1))).astype(np.int8)
        text, first = np.nonzero(np.diff(found, axis=1) == 1)
        _, stop = np.nonzero(np.diff(found, axis=1) == -1)
        return pa.RecordBatch.from_arrays(
            [pa.array(core, pa.int64()).take(pa.array(text)), pa.array(stretch, pa.int64()).take(pa.array(text)),
             pa.array(first.astype(np.int32)), pa.array((stop - 1 + length).astype(np.int32))],
            ["core", "stretch", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if rows and row[:2] == rows[-1][:2]:
                    continue
                if len(rows) >= 2_000 and row[0] != rows[-1][0]:
                    yield ranges(rows)
                    rows = []
                rows.append(row)
        if rows:
            yield ranges(rows)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the stretches wanted of each text."""
    for batch in batches:
        out = []
        for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
            data = text.as_py().encode()
            out += [(w["core"], w["stretch"], w["before"], data[w["start"] : w["stop"]]) for w in wanted]
        if out:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                ["core", "stretch", "before", "bytes"])


def _single_windows(length: int):
    """Every window of a stretch with its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for core, stretch, _, data in zip(*(column.to_pylist() for column in batch.columns)):
                hashes = RangeHashes(np.frombuffer(data, np.uint8)).all_of_width(length).view(np.int64)
                same = [pa.array(np.full(len(hashes), x)) for x in (core, stretch)]
                yield pa.RecordBatch.from_arrays(
                    [*same, pa.array(np.arange(len(hashes), dtype=np.int32)), pa.array(hashes)],
                    ["core", "stretch", "first", "window"])

    return run


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without its repeated ranges."""
    for batch in batches:
        rows = []
        for doc_id, text, ranges in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            data = (text.as_py() or "").encode()
            kept, spans, done, end = hashlib.sha256(), 0, 0, -1
            removed = 0
            for first, last in sorted((r["first"], r["last"]) for r in ranges or ()):
                if first > end:
                    kept.update(data[done:first])
                    spans += 1
                    end = first
                removed += max(last - end, 0)
                done = end = max(end, last)
            kept.update(data[done:])
            rows.append((doc_id, len(data), removed, spans, kept.hexdigest()))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(),) * 4 + (pa.string(),))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def repeated_ranges(docs: DataFrame, length: int, sorted_stretches: int = SORTED_STRETCHES) -> DataFrame:
    """Byte ranges ``first`` to ``last`` of each ``row_key`` that repeated windows cover; they may overlap.

    ``docs`` has ``row_key``, different for rows that differ, and ``text``.
    """
    anchors = stage_table(docs.select("row_key", "text").mapInArrow(
        _anchors(length), "row_key long, start int, stop int, before int, core long, stretch long"), "text_stretches")
    counted = anchors.groupBy("core", "stretch").agg(
        F.count("*").alias("times"), F.min(F.struct("row_key", "start", "stop", "before")).alias("one"))
    around = counted.groupBy("core").agg(F.count("*").alias("forms"), F.sum("times").alias("all")).where("all > 1")
    shared = stage_table(counted.join(around.drop("all"), "core"), "shared_stretches")

    wanted = shared.where("forms > 1").groupBy("one.row_key").agg(F.collect_list(
        F.struct("core", "stretch", "one.start", "one.stop", "one.before")).alias("wanted"))
    # All columns of docs are read, so that this join and the last one share one shuffle of the texts.
    cut = docs.join(wanted, "row_key").select("wanted", *docs.columns).mapInArrow(
        _cut, "core long, stretch long, before int, bytes binary")
    many = shared.where(F.col("forms") > sorted_stretches).select("core").distinct()
    found = [shared.where("times > 1").select("core", "stretch", F.lit(0).alias("first"), F.expr("one.stop - one.start").alias("last"))]
    if many.isEmpty():
        few = cut
    else:
        cut = stage_table(cut, "cut_stretches")
        few = cut.join(many, "core", "left_anti")
        windows = stage_table(cut.join(many, "core").dropDuplicates(["core", "stretch"]).mapInArrow(
            _single_windows(length), "core long, stretch long, first int, window long"), "stretch_windows")
        twice = windows.groupBy("window").count().where("count > 1").select("window")
        found.append(windows.join(twice, "window").select("core", "stretch", "first", (F.col("first") + length).alias("last")))
    found.append(few.repartition("core").sortWithinPartitions("core", "stretch").mapInArrow(
        _compared(length), "core long, stretch long, first int, last int"))
    hits = found[0]
    for other in found[1:]:
        hits = hits.union(other)
    return anchors.join(hits, ["core", "stretch"]).select(
        "row_key", (F.col("start") + F.col("first")).alias("first"), (F.col("start") + F.col("last")).alias("last"))


def remove_repeats(docs: DataFrame, length: int = 200, sorted_stretches: int = SORTED_STRETCHES) -> DataFrame:
    """Remove every byte that lies in a ``length``-byte string which also starts elsewhere.

    Texts are taken as UTF-8; strings do not cross texts, overlapping ones count, and all are judged on the
    input. Returns per input row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept_sha256``, the digest of the bytes left. A null text is empty; a repeated row repeats its text, so
    both lose it. Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").withColumn("row_key", F.xxhash64("doc_id", "text"))
    ranges = repeated_ranges(docs, length, sorted_stretches).groupBy("row_key").agg(
        F.collect_list(F.struct("first", "last")).alias("ranges"))
    return docs.join(ranges, "row_key", "left").select("doc_id", "text", "ranges").mapInArrow(
        _without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
