"""Toxicity scores from a factorization machine over hashed terms.

The score of a text is a bias, a weight for each of its distinct terms and, for every pair of terms,
the inner product of their factors. The pairs let the model learn that, say, an insult next to the
mention of a group weighs more than both alone, which additive weights miss.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkmigrate.llm.text import letters_only, row_blocks, text_bytes, word_hashes
from sparkmigrate.session import stage_table

#: Labelled texts the model is fitted on, chosen by a hash of their id.
TRAINING_TEXTS = 6_000
#: Terms are words and their first bytes, which inflected forms share.
BEGINNINGS = (4, 6)
#: Terms with weights of their own: those that tell the classes apart best. Others weigh nothing.
TERMS = 1 << 14
#: Training texts that must hold a term, and the least chi-square of its texts against the label.
LEAST_TEXTS, LEAST_CHI_SQUARE = 4, 15.0
FACTORS = 4


@dataclass
class FactorizationMachine:
    """Sorted term hashes with their weights, factors and the bias."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def scores(self, rows: np.ndarray, places: np.ndarray, count: int) -> np.ndarray:
        """Probabilities of ``count`` texts, given the text and the term of each distinct occurrence."""
        v = self.factors[places]
        linear = np.bincount(rows, self.weights[places] - 0.5 * (v * v).sum(1), count)
        pairs = sum(np.bincount(rows, v[:, f], count) ** 2 for f in range(v.shape[1]))
        return 1 / (1 + np.exp(-np.clip(self.bias + linear + 0.5 * pairs, -30, 30)))


def text_terms(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of texts: how many, and the row and hash of every term in them."""
    data, offsets = text_bytes(column)
    for a, b in row_blocks(offsets):
        words, ends = word_hashes(
            data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], letters_only(), BEGINNINGS)
        yield b - a, np.repeat(np.arange(b - a), np.diff(ends)), words


def _distinct(rows: np.ndarray, places: np.ndarray, terms: int) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique(rows * terms + places)
    return keys // terms, keys % terms


def _lookup(terms: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which words are terms of the model, and their places in it."""
    places = np.minimum(np.searchsorted(terms, words), max(len(terms) - 1, 0))
    return (terms[places] == words if len(terms) else np.zeros(len(words), bool)), places


def fit(terms: np.ndarray, rows: np.ndarray, places: np.ndarray, labels: np.ndarray, epochs: int = 12, rate: float = 0.02,
        decay: float = 2e-3, seed: int = 7) -> FactorizationMachine:
    """Fit the model by Adam on mini-batches with decaying weights; the same input gives the same model.

    ``terms`` are sorted hashes; ``rows`` (ascending) and ``places`` say which text of ``labels`` holds which of them.
    """
    share = np.clip(labels.mean() if len(labels) else 0.5, 1e-3, 1 - 1e-3)
    rng = np.random.default_rng(seed)
    model = FactorizationMachine(terms, np.zeros(len(terms)), rng.normal(0, 0.01, (len(terms), FACTORS)),
                                 float(np.log(share / (1 - share))))
    if not len(terms):
        return model
    starts = np.searchsorted(rows, np.arange(len(labels) + 1))
    parameters = [model.weights, model.factors]
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    step = 0
    for _ in range(epochs):
        for batch in np.array_split(rng.permutation(len(labels)), max(len(labels) // 256, 1)):
            own = np.concatenate([places[starts[i] : starts[i + 1]] for i in batch])
            row = np.repeat(np.arange(len(batch)), starts[batch + 1] - starts[batch])
            error = (model.scores(row, own, len(batch)) - labels[batch]) / len(batch)
            v = model.factors[own]
            sums = np.stack([np.bincount(row, v[:, f], len(batch)) for f in range(FACTORS)], 1)
            by_factor = error[row, None] * (sums[row] - v)
            gradients = [np.bincount(own, error[row], len(terms)), np.stack(
                [np.bincount(own, by_factor[:, f], len(terms)) for f in range(FACTORS)], 1)]
            step += 1
            for p, g, m, s in zip(parameters, gradients, means, squares):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                p -= rate * (m / (1 - 0.9**step) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8) + decay * p)
            model.bias -= rate * float(error.sum())
    return model


class Scorer:
    """Scores text columns; a table of hash ends skips most words that are no terms."""

    def __init__(self, model: FactorizationMachine):
        self.model, self.maybe = model, np.zeros(1 << 20, bool)
        self.maybe[(model.terms & np.uint64(len(self.maybe) - 1)).view(np.int64)] = True

    def __call__(self, column: pa.Array) -> np.ndarray:
        terms, scores = self.model.terms, [np.zeros(0)]
        for count, rows, words in text_terms(column):
            near = self.maybe[(words & np.uint64(len(self.maybe) - 1)).view(np.int64)]
            rows, words = rows[near], words[near]
            known, places = _lookup(terms, words)
            scores.append(self.model.scores(*_distinct(rows[known], places[known], max(len(terms), 1)), count))
        return np.concatenate(scores)


def _score(model: FactorizationMachine):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = Scorer(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(batch.column(1)))], ["doc_id", "score"])

    return run


def _clean(model: FactorizationMachine):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = Scorer(model)
        for batch in batches:
            yield batch.filter(pa.array(score(batch.column("text")) < 0.5))

    return run


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: one in five, by a checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts hold each term, and how many of those are labelled 1."""
    for batch in batches:
        labels, done = batch.column(1).to_numpy(), 0
        for count, rows, words in text_terms(batch.column(0)):
            order = np.lexsort((rows, words))
            rows, words = rows[order], words[order]
            new = np.ones(len(rows), bool)
            new[1:] = (rows[1:] != rows[:-1]) | (words[1:] != words[:-1])
            terms, own, texts = np.unique(words[new], return_inverse=True, return_counts=True)
            hits = np.bincount(own, labels[done + rows[new]], len(terms))
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(texts), pa.array(hits)], ["term", "texts", "hits"])
            done += count


def _known_terms(terms: np.ndarray):
    """The places of each text's distinct terms among those of the model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = []
            for count, rows, words in text_terms(batch.column(0)):
                known, places = _lookup(terms, words)
                rows, places = _distinct(rows[known], places[known], max(len(terms), 1))
                held += np.split(places.astype(np.int32), np.searchsorted(rows, np.arange(1, count)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(held, pa.list_(pa.int32())), batch.column(1), batch.column(2)], ["places", "toxic", "key"])

    return run


def train(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Fit on at most ``TRAINING_TEXTS`` labelled documents, none of them held out.

    ``labels`` has ``doc_id`` and ``toxic``; rows with a null in either, or without a text, are left out. Copies count
    once, as toxic if one of them is. Terms are counted and chosen by Spark; only the chosen terms of each training text are collected.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").where(~held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.max("toxic").alias("toxic")) \
        .orderBy(F.xxhash64("doc_id")).limit(TRAINING_TEXTS)
    texts = stage_table(docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
                        .groupBy("text").agg(F.max("toxic").cast("double").alias("toxic")), "toxicity_training")
    total, share = texts.agg(F.count("*"), F.avg("toxic")).first()
    share = min(max(share if total else 0.5, 1e-3), 1 - 1e-3)
    n = F.col("texts")
    telling = texts.mapInArrow(_term_counts, "term long, texts long, hits double") \
        .groupBy("term").agg(F.sum("texts").alias("texts"), F.sum("hits").alias("hits")).where(n >= LEAST_TEXTS) \
        .withColumn("chi_square", F.pow(F.col("hits") - n * share, 2) / (n * share * (1 - share))) \
        .where(F.col("chi_square") >= LEAST_CHI_SQUARE).orderBy(F.desc("chi_square"), "term").limit(TERMS)
    terms = np.sort(telling.select("term").toArrow()["term"].to_numpy().view(np.uint64))
    rows = texts.select("text", "toxic", F.xxhash64("text").alias("key")) \
        .mapInArrow(_known_terms(terms), "places array<int>, toxic double, key long").orderBy("key").toArrow()
    places = rows["places"].combine_chunks()
    return fit(terms, np.repeat(np.arange(len(rows)), places.value_lengths().to_numpy()),
               places.flatten().to_numpy().astype(np.int64), rows["toxic"].to_numpy())


def score_documents(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """Score every whole text.

    Returns per input row ``doc_id``, ``held_out`` (never used for training), ``score`` (0 to 1) and
    ``predicted`` (1 from 0.5). A null or empty text gets the score of a text without terms; a null
    id counts as not held out. Other columns are not read.
    """
    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_score(model), "doc_id long, score double")
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, model: FactorizationMachine) -> DataFrame:
    """The rows whose text scores below 0.5, with all their columns."""
    return docs.mapInArrow(_clean(model), docs.schema)
