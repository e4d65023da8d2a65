"""Ranked full-text search with bit-sliced Bloom signatures.

The index holds no inverted lists. Documents of similar size form blocks, and each document sets a few bits per term in
its block's signature, which is stored by bit: one *slice* per bit, with a row of one bit per document. The slices
of a term, combined by AND, show every document that holds it and a few that do not. Terms that stand twice, four times and so
on are entered again under other names, so slices also bound how often a term occurs. Weighted sums of
these bits bound each document's score from above. Only documents whose bound reaches the best exact scores known so far
are read again and scored exactly.

A term of a document with n terms, tf of them this one, scores
``w * (10^9 * tf div (1000 * tf + 8 * m))``, where ``m = 25 + 75 * n * N div L``, N documents hold L terms in all, and
``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))`` for a term that df documents hold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sparkmigrate.llm.text import mix, row_blocks, text_bytes, word_hashes
from sparkmigrate.session import stage_table

#: Slices a term sets, and slices per entry of the largest document of a block. Together one in 50 is set by chance.
HASHES, SLICES_PER_TERM = 3, 10
#: Bits of a block's signature, and the most documents in it.
BLOCK_BITS, BLOCK_DOCUMENTS = 1 << 25, 1 << 13
#: Terms are entered once for each of these numbers of occurrences that they reach.
OCCURRENCES = (1, 2, 3, 4, 6, 8, 12, 16, 32, 64)
#: Queries answered in one pass over the index.
QUERIES_AT_ONCE = 1_000
#: Different terms a task counts before it reports them.
COUNTED_TERMS = 1_000_000


def _separators() -> np.ndarray:
    """Bytes that end a term: all ASCII but letters and digits."""
    table = np.ones(256, bool)
    table[48:58] = table[65:91] = table[97:123] = table[128:] = False
    return table


_SEPARATORS = _separators()


def text_terms(column: pa.Array) -> Iterator[np.ndarray]:
    """The term hashes of each text, in order, with repeats."""
    data, offsets = text_bytes(column)
    for a, b in row_blocks(offsets):
        words, ends = word_hashes(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], _SEPARATORS)
        for i in range(b - a):
            yield words[ends[i] : ends[i + 1]]


def _slices(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The slices of each term's entry for a number of occurrences, one column per hash."""
    hashes = mix(terms + np.uint64(level * 0x5851F42D4C957F2D % 2**64))
    return np.stack([(hashes >> np.uint64(21 * i)) % np.uint64(width) for i in range(HASHES)], -1).astype(np.int64)


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of signatures, and how many documents hold each term."""
    waiting: dict[int, list] = {}
    terms, held = [], 0
    names = ["doc_ids", "n_terms", "width", "slices", "terms", "documents"]
    types = [pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]

    def row(*values) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

    def block(size: int) -> pa.RecordBatch:
        documents, width = waiting.pop(size), SLICES_PER_TERM << size
        bits = np.zeros((width, -(-len(documents) // 8) * 8), bool)
        for place, (_, _, own, counts) in enumerate(documents):
            for level, least in enumerate(OCCURRENCES):
                if level and not len(own := own[counts >= least]):
                    break
                counts = counts[counts >= least]
                bits[_slices(own, level, width), place] = True
        return row([d[0] for d in documents], [d[1] for d in documents], width, np.packbits(bits, axis=1).tobytes(), None, None)

    def counted() -> tuple[np.ndarray, np.ndarray]:
        every, inverse = np.unique(np.concatenate([t for t, _ in terms]), return_inverse=True)
        return every, np.bincount(inverse, np.concatenate([n for _, n in terms])).astype(np.int64)

    for batch in batches:
        for doc_id, words in zip(batch.column(0).to_pylist(), text_terms(batch.column(1))):
            if not len(words):
                continue
            own, counts = np.unique(words, return_counts=True)
            entries = sum(int((counts >= least).sum()) for least in OCCURRENCES)
            size = max(int(entries - 1).bit_length(), 4)
            waiting.setdefault(size, []).append((doc_id, len(words), own, counts))
            if len(waiting[size]) >= min(BLOCK_DOCUMENTS, max(BLOCK_BITS // (SLICES_PER_TERM << size), 8)):
                yield block(size)
            terms.append((own, np.ones(len(own), np.int64)))
            held += len(own)
            if held > 2 * COUNTED_TERMS:
                terms = [counted()]
                held = len(terms[0][0])
                if held > COUNTED_TERMS:
                    yield row(None, None, None, None, terms[0][0].view(np.int64), terms[0][1])
                    terms, held = [], 0
    for size in list(waiting):
        yield block(size)
    if terms:
        every, documents = counted()
        yield row(None, None, None, None, every.view(np.int64), documents)


@dataclass
class SearchIndex:
    """Signature blocks, the number of documents that hold each term, and the corpus totals N and L."""

    blocks: DataFrame
    terms: DataFrame
    documents: int
    length: int


def build_index(docs: DataFrame) -> SearchIndex:
    """Index every whole text. Null texts and texts without terms are in no block and count nowhere."""
    built = stage_table(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _index, "doc_ids array<long>, n_terms array<long>, width long, slices binary, terms array<long>, documents array<long>"),
        "search_index")
    terms = stage_table(built.where("terms is not null").select(F.inline(F.arrays_zip("terms", "documents")))
                        .groupBy(F.col("terms").alias("term")).agg(F.sum("documents").alias("documents")), "search_terms")
    blocks = built.where("terms is null").select("doc_ids", "n_terms", "width", "slices")
    total = blocks.agg(F.sum(F.size("n_terms")), F.sum(F.aggregate("n_terms", F.lit(0).cast("long"), lambda a, b: a + b))).first()
    return SearchIndex(blocks, terms, total[0] or 0, total[1] or 0)


@dataclass
class _Queries:
    """Terms of each query with the number of times they stand in it times their weight; and the corpus totals."""

    terms: list[np.ndarray]
    weights: list[np.ndarray]
    documents: int
    length: int

    def scale(self, n_terms: np.ndarray) -> np.ndarray:
        """8 * m of documents with so many terms."""
        return np.array([8 * (25 + 75 * n * self.documents // self.length) for n in n_terms.tolist()], np.int64)


def _gain(occurrences: np.ndarray | int, scale: np.ndarray | int) -> np.ndarray:
    return 1_000_000_000 * occurrences // (1000 * occurrences + scale)


def _bounds(queries: _Queries, n_terms: np.ndarray, width: int, data: bytes) -> Iterator[np.ndarray]:
    """For each query a bound on the score of every document of a block."""
    slices = np.frombuffer(data, np.uint8).reshape(width, -1)
    scale, count = queries.scale(n_terms), len(n_terms)
    most = [np.minimum(least - 1, n_terms) for least in OCCURRENCES[1:]] + [n_terms]
    gains = [_gain(n, scale) for n in most]
    steps = [gains[0]] + [b - a for a, b in zip(gains, gains[1:])]
    for terms, weights in zip(queries.terms, queries.weights):
        bound, present = np.zeros(count), None
        for level, step in enumerate(steps):
            found = np.bitwise_and.reduce(slices[_slices(terms, level, width)], axis=1)
            present = found if present is None else present & found
            held = present.any(axis=1)
            if not held.any():
                break
            terms, present = terms[held], present[held]
            weights = weights[held]
            bits = np.unpackbits(present, axis=1, count=count)
            bound += (weights.astype(np.float32) @ bits.astype(np.float32)) * step
        yield bound * (1 + 1e-5)  # single precision sums may fall short by less than this


def _highest(queries: _Queries, limit: int):
    """The documents of a task with the highest bounds, for each query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0), np.zeros(0, np.int64), np.zeros(0, bool)) for _ in queries.terms]
        for batch in batches:
            for ids, n_terms, width, data in zip(*(batch.column(i) for i in range(4))):
                ids = ids.values
                missing, ids = ids.is_null().to_numpy(False), ids.fill_null(0).to_numpy()
                for query, bound in enumerate(_bounds(queries, n_terms.values.to_numpy(), width.as_py(), data.as_py())):
                    near = np.argpartition(-bound, limit)[:limit] if len(bound) > limit else np.arange(len(bound))
                    joined = [np.concatenate([x, y[near]]) for x, y in zip(best[query], (bound, ids, missing))]
                    top = np.lexsort((joined[1], -joined[0]))[:limit]
                    best[query] = tuple(x[top] for x in joined)
        bound, ids, missing = (np.concatenate([b[i] for b in best]) for i in range(3))
        query = np.repeat(np.arange(len(best)), [len(b[0]) for b in best])
        held = bound > 0
        yield pa.RecordBatch.from_arrays(
            [pa.array(query[held]), pa.array(ids[held], mask=missing[held]), pa.array(bound[held])], ["query", "doc_id", "bound"])

    return run


def _reaching(queries: _Queries, least: np.ndarray):
    """Every document whose bound for a query is above 0 and reaches that query's least score."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, n_terms, width, data in zip(*(batch.column(i) for i in range(4))):
                ids = ids.values
                found = [np.flatnonzero((bound >= least[query]) & (bound > 0)) for query, bound in
                         enumerate(_bounds(queries, n_terms.values.to_numpy(), width.as_py(), data.as_py()))]
                query = np.repeat(np.arange(len(found)), [len(f) for f in found])
                yield pa.RecordBatch.from_arrays([pa.array(query), ids.take(pa.array(np.concatenate(found)))], ["query", "doc_id"])

    return run


def _score(queries: _Queries):
    """Exact scores of whole texts for the queries listed with them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            asked = batch.column(2).to_pylist()
            for doc_id, words, own in zip(batch.column(0).to_pylist(), text_terms(batch.column(1)), asked):
                if not len(words):
                    continue
                terms, counts = np.unique(words, return_counts=True)
                scale = queries.scale(np.array([len(words)]))
                for query in own:
                    place = np.minimum(np.searchsorted(terms, queries.terms[query]), len(terms) - 1)
                    held = terms[place] == queries.terms[query]
                    score = int((queries.weights[query][held] * _gain(counts[place[held]], scale)).sum())
                    if score > 0:
                        rows.append({"query": query, "doc_id": doc_id, "score": score})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("query", pa.int64()), ("doc_id", pa.int64()), ("score", pa.int64())]))

    return run


def _best(scored: DataFrame, by: str, limit: int) -> DataFrame:
    """The ``limit`` highest rows of each query with their rank; equal ones by ascending ``doc_id``."""
    order = Window.partitionBy("query").orderBy(F.desc(by), F.col("doc_id").asc_nulls_last())
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)


def _prepared(index: SearchIndex, texts: pa.Array) -> _Queries:
    """Terms and weights of queries; terms that no document holds are left out."""
    terms = [np.unique(words, return_counts=True) for words in text_terms(texts)]
    every = np.unique(np.concatenate([t for t, _ in terms] or [np.zeros(0, np.uint64)]))
    spark = index.terms.sparkSession
    asked = spark.createDataFrame(pa.table({"term": every.view(np.int64)}))
    known = index.terms.join(asked, "term").toArrow()
    order = np.argsort(known["term"].to_numpy().view(np.uint64))
    found, documents = known["term"].to_numpy().view(np.uint64)[order], known["documents"].to_numpy()[order].tolist()
    weight = np.array([math.floor(1000 * math.log((2 * index.documents + 2) / (2 * df + 1))) for df in documents], np.int64)
    prepared = _Queries([], [], index.documents, index.length)
    for own, times in terms:
        held = np.isin(own, found)
        prepared.terms.append(own[held])
        prepared.weights.append(weight[np.searchsorted(found, own[held])] * times[held])
    return prepared


def search(index: SearchIndex, docs: DataFrame, items: DataFrame, limit: int = 10) -> DataFrame:
    """The ``limit`` best documents for each row of ``items`` (``item_id``, ``text``).

    ``docs`` are the indexed documents. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``; equal scores are ranked
    by ascending ``doc_id``, a null id last, and documents that score 0 are left out. Items without text or known
    terms find nothing; rows that repeat an item are answered one by one, and rows that repeat a document are ranked one by one.
    Other columns are not read. Items are answered ``QUERIES_AT_ONCE`` at a time, so only their texts are ever on the driver.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    schema = f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    items = items.select("item_id", "text").where("text is not null")
    passes = -(-items.count() // QUERIES_AT_ONCE)
    found = spark.createDataFrame([], schema)

    def scored(pairs: DataFrame, queries: _Queries) -> DataFrame:
        asked = pairs.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set("query").alias("queries"))
        return docs.join(asked, F.col("doc_id").eqNullSafe(F.col("id"))).select("doc_id", "text", "queries") \
            .mapInArrow(_score(queries), "query long, doc_id long, score long")

    for part in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == part).toArrow()
        queries = _prepared(index, own["text"].combine_chunks())
        near = _best(index.blocks.mapInArrow(_highest(queries, limit), "query long, doc_id long, bound double"), "bound", limit)
        known = _best(scored(stage_table(near.select("query", "doc_id"), "search_near"), queries), "score", limit)
        least = np.ones(len(own), np.int64)
        for query, score in known.where(F.col("rank") == limit).select("query", "score").collect():
            least[query] = score
        reaching = index.blocks.mapInArrow(_reaching(queries, least), "query long, doc_id long")
        best = _best(scored(stage_table(reaching, "search_reaching"), queries), "score", limit)
        names = spark.createDataFrame(pa.table({"query": np.arange(len(own)), "item_id": own["item_id"]}))
        found = found.union(stage_table(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"), "search_found"))
    return found
