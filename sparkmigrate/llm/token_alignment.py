"""Alignment of two tokenizers' ids over the same text.

Both tokenizers cut a text's bytes into tokens. *Groups* are the shortest byte ranges that both cut out: all
tokens of both are sorted by start, a running maximum of their ends is kept, and a group breaks where a
token starts at that maximum. Within a group every id of one tokenizer is linked with every id of the other.

The tables that carry weights from one vocabulary to another need to know how common a link is, so the
documents that hold each pair of ids are counted over the whole corpus.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from sparkmigrate.session import stage_table

#: Bytes of text whose alignment a worker keeps (about ten times as much memory); beyond it, it starts anew.
KEPT_BYTES = 8 << 20
#: Different pairs of ids, summed over documents, that a task holds before it writes them as one chunk.
CHUNK_PAIRS = 3_000_000
#: White space of the byte-level splitting rule. Neither tokenizer joins what stands before a run of it with the run.
_SPACE = "\t-\r \x85\xa0  -     　"
_UNIT = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: The piece vocabulary joins a carriage return with what stands before it, so such texts are cut at spaces alone.
_AT_SPACES = re.compile(f"(?<=[^{_SPACE}])(?= )")
_DOCUMENT = "n_a long, n_b long, n_groups long, n_links long, groups string"


def token_groups(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The group of every token, numbered from 0 in the order of the text.

    ``starts`` and ``ends`` hold the tokens of both tokenizers in any order.
    """
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    groups = np.empty(len(order), np.int64)
    groups[order] = np.concatenate([[0], np.cumsum(starts[order][1:] >= reached[:-1])])
    return groups


def _counted(groups: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each group's different ids and how often they stand in it."""
    keys, times = np.unique(groups << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


class Aligner:
    """Aligns texts, each preceded by a space, and remembers the alignment of their words.

    ``byte_level`` is the JSON text of a byte-level BPE tokenizer, ``pieces`` the bytes of a piece model
    with byte fallback that puts a space before a text. Strings of special tokens are ordinary text.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._a = Tokenizer.from_str(byte_level)
        self._a.encode_special_tokens = True
        vocabulary = self._a.get_vocab()
        self._a_sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():  # a token's letters stand for one byte each
            self._a_sizes[i] = len(token)
        self._b = SentencePieceProcessor(model_proto=pieces)
        self._b_bytes = []
        for i in range(self._b.get_piece_size()):
            piece = self._b.id_to_piece(i)
            self._b_bytes.append(bytes([int(piece[3:5], 16)]) if self._b.is_byte(i) else piece.replace("▁", " ").encode())
        self._b_sizes = np.array([len(piece) for piece in self._b_bytes])
        self.pieces = len(self._b_bytes)
        self._known: dict[str, tuple[str, bytes, bytes] | None] = {}
        self._held = 0

    def _learn(self, units: list[str]) -> None:
        """Align units that begin with white space and, but for the last one, end without."""
        units = [" x", *units]  # the piece model adds the first space itself
        text = "".join(units)
        a = np.array(self._a.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.int64)
        b = np.array(self._b.encode(text[1:]), np.int64)
        if b"".join(map(self._b_bytes.__getitem__, b.tolist())) != text.encode():
            if len(units) == 2:
                self._known[units[1]] = None
            else:
                for unit in units[1:]:
                    self._learn([unit])
            return
        a_ends, b_ends = np.cumsum(self._a_sizes[a]), np.cumsum(self._b_sizes[b])
        ends = np.concatenate([a_ends, b_ends])
        starts = ends - np.concatenate([self._a_sizes[a], self._b_sizes[b]])
        groups = token_groups(starts, ends)
        a_groups, b_groups = groups[: len(a)], groups[len(a) :]
        count = int(groups.max()) + 1
        a_first, b_first = (np.searchsorted(g, np.arange(count + 1)) for g in (a_groups, b_groups))
        stops = np.searchsorted(a_ends[a_first[1:] - 1], np.cumsum([len(unit.encode()) for unit in units])) + 1

        ga, ia, ta = _counted(a_groups, a)
        gb, ib, tb = _counted(b_groups, b)
        first, last = np.searchsorted(gb, ga), np.searchsorted(gb, ga, "right")
        own = np.repeat(np.arange(len(ga)), last - first)
        other = np.arange(len(own)) - np.repeat(np.cumsum(last - first) - (last - first), last - first) + first[own]
        links = np.stack([ia[own] * self.pieces + ib[other], ta[own] * tb[other]], 1)
        link_stops = (16 * np.searchsorted(ga[own], stops)).tolist()
        links = links.tobytes()

        a_text, b_text = list(map(str, a.tolist())), list(map(str, b.tolist()))
        a_cut, b_cut = a_first.tolist(), b_first.tolist()
        shown = [",".join(a_text[i:j]) + "|" + ",".join(b_text[k:m])
                 for i, j, k, m in zip(a_cut, a_cut[1:], b_cut, b_cut[1:])]
        bounds = np.concatenate([[0], stops])
        sizes = np.stack([np.diff(a_first[bounds]), np.diff(b_first[bounds]), np.diff(bounds)], 1)
        link_start = start = 0
        for unit, stop, link_stop, size in zip(units, stops.tolist(), link_stops, sizes):
            self._known[unit] = ";".join(shown[start:stop]), links[link_start:link_stop], size.tobytes()
            start, link_start = stop, link_stop
        self._held += len(text)

    def __call__(self, text: str | None) -> tuple[np.ndarray, np.ndarray, str] | None:
        """Numbers of A tokens, B tokens and groups; rows of id pair and links; and the groups as text.

        None if the text is null or empty or the tokens do not spell it.
        """
        if not text:
            return None
        text = " " + text
        units = _AT_SPACES.split(text) if "\r" in text else _UNIT.findall(text)
        try:
            found = list(map(self._known.__getitem__, units))
        except KeyError:
            if self._held > KEPT_BYTES:
                self._known, self._held = {}, 0
            new = list(set(units).difference(self._known))
            inner = [unit for unit in new if not unit[-1].isspace()]
            if inner:
                self._learn(inner)
            for unit in set(new).difference(inner):
                self._learn([unit])
            found = list(map(self._known.__getitem__, units))
        if None in found:
            return None
        groups, links, sizes = zip(*found)
        return (np.frombuffer(b"".join(sizes), np.int64).reshape(-1, 3).sum(0),
                np.frombuffer(b"".join(links), np.int64).reshape(-1, 2), ";".join(groups))


def _narrow(values: np.ndarray) -> bytes:
    """Small non-negative numbers in a byte each; larger ones follow in eight."""
    large = values >= 255
    return np.where(large, 255, values).astype(np.uint8).tobytes() + values[large].astype("<i8").tobytes()


def _widen(data: bytes, count: int) -> np.ndarray:
    values = np.frombuffer(data, np.uint8, count).astype(np.int64)
    values[values == 255] = np.frombuffer(data, "<i8", offset=count)
    return values


def _align(byte_level: str, pieces: bytes, digest: bool):
    """Per text its numbers and groups; per chunk of texts the pairs of ids in it and how many texts hold each.

    A text lists its pairs by their places in its chunk's list.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align, nothing = Aligner(byte_level, pieces), np.zeros(0, np.int64)
        chunk, held = TaskContext.get().partitionId() << 32, 0
        rows, pairs, times = [], [], []

        def flush() -> pa.RecordBatch:
            every, place, texts = np.unique(np.concatenate([nothing, *pairs]), return_inverse=True, return_counts=True)
            stop = 0
            for row, own, often in zip(rows, pairs, times):
                start, stop = stop, stop + len(own)
                row |= {"chunk": chunk, "places": _narrow(np.diff(place[start:stop], prepend=0)), "times": _narrow(often)}
            rows.append({"chunk": chunk, "pairs": every, "texts": texts})
            return pa.RecordBatch.from_pylist(rows, schema)

        schema = pa.schema([("chunk", pa.int64()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                            ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string()), ("n_pairs", pa.int64()),
                            ("places", pa.binary()), ("times", pa.binary()), ("pairs", pa.list_(pa.int64())), ("texts", pa.list_(pa.int64()))])
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                sizes, links, groups = align(text.as_py()) or (np.zeros(3, np.int64), np.zeros((0, 2), np.int64), "")
                own, place = np.unique(links[:, 0], return_inverse=True)
                often = np.bincount(place, links[:, 1], len(own)).astype(np.int64)
                if digest and groups:
                    groups = hashlib.sha256(groups.encode()).hexdigest()
                rows.append({"doc_id": doc_id, "n_a": int(sizes[0]), "n_b": int(sizes[1]), "n_groups": int(sizes[2]),
                             "n_links": int(often.sum()), "groups": groups, "n_pairs": len(own)})
                pairs.append(own)
                times.append(often)
                held += len(own) + 100
                if held >= CHUNK_PAIRS:
                    yield flush()
                    chunk, held, rows, pairs, times = chunk + 1, 0, [], [], []
        if rows:
            yield flush()

    return run


def _weigh(texts: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum the corpus-wide counts over the links of each text of a chunk."""
    place = counts["place"].to_numpy()
    documents, best = np.zeros(len(place), np.int64), np.zeros(len(place), np.int64)
    documents[place], best[place] = counts["documents"].to_numpy(), counts["is_best"].to_numpy().astype(np.int64)
    sums, n_best = [], []
    for n, places, times in zip(texts["n_pairs"].to_pylist(), texts["places"].to_pylist(), texts["times"].to_pylist()):
        own, often = np.cumsum(_widen(places, n)), _widen(times, n)
        sums.append(int(documents[own] @ often))
        n_best.append(int(best[own] @ often))
    kept = texts.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"])
    return kept.append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(sums, pa.int64()))


def align_documents(docs: DataFrame, byte_level: str, pieces: bytes, digest: bool = False) -> DataFrame:
    """Align every whole text between tokenizer A (``byte_level``) and tokenizer B (``pieces``).

    Returns per input row ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links`` (pairs of an A and a B
    token in one group), ``groups`` (``a1,a2|b1;a3|b2,b3``: the ids of each group in order), ``n_best`` (links to a
    partner that no other partner of the same A id exceeds in documents) and ``count_sum`` (over the links, the documents that
    hold the linked ids). With ``digest``, ``groups`` is its lowercase SHA-256 instead, where there are any.

    A null or empty text, and one that either tokenizer does not spell byte for byte, has no tokens: zeros
    and an empty string. Rows that repeat an id or text each count as a document; a null id is kept. Other columns are not read.
    Memory of a task is bounded by a chunk of texts, and within one group by its different ids, not its tokens.
    """
    aligned = stage_table(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _align(byte_level, pieces, digest),
        f"chunk long, doc_id long, {_DOCUMENT}, n_pairs long, places binary, times binary, pairs array<long>, texts array<long>"),
        "token_alignment")
    size = SentencePieceProcessor(model_proto=pieces).get_piece_size()
    listed = aligned.where("pairs is not null").select("chunk", F.posexplode(F.arrays_zip("pairs", "texts")).alias("place", "entry")) \
        .select("chunk", "place", F.col("entry.pairs").alias("pair"), F.col("entry.texts").alias("texts"))
    # An id of A has at most as many partners as B has pieces, so its window is bounded by the vocabulary.
    partners = Window.partitionBy(F.expr(f"pair div {size}"))
    counts = listed.groupBy("pair").agg(F.sum("texts").alias("documents")) \
        .withColumn("is_best", F.col("documents") == F.max("documents").over(partners))
    placed = listed.join(counts, "pair").select("chunk", "place", "documents", "is_best").toDF("part", "place", "documents", "is_best")
    texts = aligned.where("pairs is null").drop("pairs", "texts")
    return texts.groupBy("chunk").cogroup(placed.groupBy("part")).applyInArrow(
        _weigh, f"doc_id long, {_DOCUMENT}, n_best long, count_sum long")
