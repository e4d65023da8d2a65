"""Packing of documents into training sequences of a fixed length.

Documents are cut into pieces of the sequence length; what is left of each is packed by
shortest-pack-first over the histogram of lengths. Longest lengths are placed first, each into the
packs that are shortest so far, and packs of equal content are one pattern with a count. The work
depends on the histogram alone, at most one entry per length; the patterns are then joined back to the
pieces by each piece's rank among those of its length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmigrate.llm.tokens import word_encoder
from sparkmigrate.session import stage_table

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, task long, place long"


def pack_lengths(histogram: dict[int, int], size: int) -> list[tuple[int, list[tuple[int, int]]]]:
    """Patterns ``(packs, [(length, copies), ...])`` that place every length of the histogram."""
    open_packs: list[list[tuple[int, tuple]]] = [[] for _ in range(size + 1)]  # by free space
    widest = 0
    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            while widest >= length and not open_packs[widest]:
                widest -= 1
            if widest < length:
                copies = min(size // length, left)
                packs, content, free = left // copies, (), size
            else:
                count, content = open_packs[widest].pop()
                packs, copies, free = min(count, left), 1, widest
                if count > packs:
                    open_packs[widest].append((count - packs, content))
            left -= packs * copies
            if content and content[-1][0] == length:
                content = content[:-1] + ((length, content[-1][1] + copies),)
            else:
                content += ((length, copies),)
            free -= length * copies
            open_packs[free].append((packs, content))
            widest = max(widest, free)
    return [(packs, list(content)) for same in open_packs for packs, content in same]


def _pieces(definition: str, size: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = word_encoder(definition), TaskContext.get().partitionId()
        seen: Counter[int] = Counter()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py() or ""), np.uint32(end_id))
                for start in range(0, len(ids), size):
                    piece = ids[start : start + size]
                    rows.append((doc_id, start, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), len(ids),
                                 task, seen[len(piece)]))
                    seen[len(piece)] += 1
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows)],
                    ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "place"])

    return run


def _placed(keys: np.ndarray, slots: np.ndarray):
    """Look up the slot of each piece by its length and rank."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = batch.column(2).to_numpy(), batch.column(5).to_numpy()
            first, copies, sequence, offset = slots[np.searchsorted(keys, (length << 44) | rank, "right") - 1].T
            rank = rank - first
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence + rank // copies), pa.array(offset + rank % copies * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, definition: str, size: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize ``docs`` and place every token in a sequence of at most ``size`` tokens.

    ``end_id`` closes each document, so a null or empty text is a piece of one token. Returns one
    row per piece: ``doc_id``, ``start`` (the document's ids before it), ``length``, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` (from 0 without gaps) and ``offset`` within the sequence. Rows that
    repeat an id are packed separately. Other columns are not read.

    Ranks are unique without a sort: a task numbers its pieces of each length, and the tasks' counts
    give where each begins.
    """
    spark = docs.sparkSession
    pieces = stage_table(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pieces(definition, size, end_id), PIECES), "token_pieces")
    counts = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    counts = stage_table(counts.withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))), "piece_counts")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    taken: Counter[int] = Counter()
    slots, sequence = [], 0
    for packs, content in pack_lengths(histogram, size):
        offset = 0
        for length, copies in content:
            slots.append((length << 44 | taken[length], taken[length], copies, sequence, offset))
            taken[length] += packs * copies
            offset += length * copies
        sequence += packs
    table = np.array(sorted(slots), np.int64).reshape(-1, 5)
    ranked = pieces.join(counts.select("task", "length", "base"), ["task", "length"]).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", (F.col("base") + F.col("place")).alias("rank"))
    return ranked.mapInArrow(
        _placed(table[:, 0], table[:, 1:]),
        "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
