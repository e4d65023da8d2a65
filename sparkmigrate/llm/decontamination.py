"""Documents that repeat passages of a benchmark, exactly or with a few edits.

Benchmark items are cut into overlapping segments, one from every word on. By the q-gram lemma a text region
within e edits of a segment of m characters still shares m - q + 1 - q * e of its q-grams, and all of them lie
within e diagonals of each other. So shared q-grams are counted in overlapping bands of diagonals, segments below
the bound are dropped, and the rest is verified by an alignment. Characters are those of the decoded text, without
regard to case, with every run of white space as one blank.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmigrate.llm.text import RangeHashes, mix, row_blocks, text_bytes

GRAM = 10
#: Length of a segment, and edits allowed in one.
SEGMENT, EDITS = 80, 4
#: So many words are a segment too where they are shorter.
WORDS = 13
#: In a longer stretch without blanks, as in Chinese or in addresses, a segment starts at every character.
LONG_WORD = 20
#: Longest part that makes up a run by repetition, such as a line of dashes.
PERIOD = 32
#: Characters that a region with its edits, one more period and a q-gram fit in.
REACH = SEGMENT + 4 * EDITS + PERIOD + GRAM
#: Shared q-grams that are counted at once.
SHARED = 1 << 20
#: Characters of benchmark text compared with the documents in one pass.
PASS_BYTES = 4 << 20
_CODES = mix(np.arange(1, 0x110001, dtype=np.uint64)) | np.uint64(1)


def normalized(text: str) -> str:
    return " ".join(text.casefold().split())


def _grams(text: str) -> np.ndarray:
    """One hash for every run of ``GRAM`` characters, by its first."""
    return RangeHashes(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32), _CODES).all_of_width(GRAM)


def inside_runs(grams: np.ndarray) -> np.ndarray:
    """Which q-grams lie over ``REACH`` inside a run of one short part, whose ends hold every region that its middle does."""
    inside, step = np.zeros(len(grams), bool), REACH // 2
    for period in range(1, PERIOD + 1):
        # A long run shows at several probes in a row; only what lies around those is compared in full.
        same = grams[: len(grams) - period : step] == grams[period::step]
        edges = np.flatnonzero(np.diff(np.concatenate([[0], same, [0]]))).tolist()
        for first, last in zip(edges[::2], edges[1::2]):
            if last - first < 2:
                continue
            low, high = max(first - 1, 0) * step, min(last * step, len(grams) - period)
            stops = np.append(np.flatnonzero(grams[low + period : high + period] != grams[low:high]), high - low) + low
            starts = np.append(low, stops[:-1] + 1)
            long = stops + period - starts > 2 * REACH
            for start, stop in zip(starts[long].tolist(), stops[long].tolist()):
                inside[start + REACH : stop + period - REACH] = True
    return inside


def shared_parts(near: np.ndarray, count: np.ndarray) -> Iterator[slice]:
    """Cut the places ``near`` into parts of about ``SHARED`` shared q-grams that overlap by ``REACH`` characters."""
    sums, start = np.append(0, np.cumsum(count)), 0
    while start < len(near):
        stop = max(int(np.searchsorted(sums, sums[start] + SHARED, "right")) - 1, int(np.searchsorted(near, near[start] + 2 * REACH, "right")))
        yield slice(start, stop)
        if stop >= len(near):
            return
        start = int(np.searchsorted(near, near[stop] - REACH))


@dataclass
class SegmentIndex:
    """The joined text of benchmark items, its sorted q-gram hashes with their places, and its segments by their start."""

    text: str
    grams: np.ndarray
    places: np.ndarray
    items: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def _segments(text: str) -> list[tuple[int, int]]:
    """Start and length of an item's segments; an item shorter than one is a segment by itself."""
    last = max(len(text) - SEGMENT, 0)
    found = {(last, len(text) - last)}
    words = [m.span() for m in re.finditer("[^ ]+", text)]
    for n, (start, stop) in enumerate(words):
        found.update((s, SEGMENT) for s in range(start, stop if stop - start > LONG_WORD else start + 1) if s < last)
        if n + WORDS <= len(words) and words[n + WORDS - 1][1] - start < SEGMENT:
            found.add((start, words[n + WORDS - 1][1] - start))
    return sorted(found)


def index_items(items: list[tuple[int, str]]) -> SegmentIndex:
    """Join items and cut them into segments; an item without a q-gram has none."""
    texts, rows, at = [], [], 0
    for item_id, text in items:
        text = normalized(text)
        if len(text) >= GRAM:
            rows += [(item_id, at + start, length) for start, length in _segments(text)]
            texts.append(text)
            at += len(text) + 1
    joined = "\n".join(texts)
    grams = _grams(joined)
    places = np.argsort(grams, kind="stable")
    return SegmentIndex(joined, grams[places], places, *np.array(rows, np.int64).reshape(-1, 3).T)


def edits_between(segment: str | bytes, region: str | bytes) -> int:
    """Least edits that turn ``segment`` into some part of ``region``; a column of the alignment is held in two integers."""
    places: dict = {}
    for i, char in enumerate(segment):
        places[char] = places.get(char, 0) | 1 << i
    every, last = (1 << len(segment)) - 1, 1 << len(segment) - 1
    up, down, edits = every, 0, len(segment)
    least = edits
    for char in region:
        same = places.get(char, 0)
        across = (((same & up) + up) ^ up) | same
        more, less = down | ~(across | up) & every, up & across
        edits += bool(more & last) - bool(less & last)
        least = min(least, edits)
        more, less, same = more << 1, less << 1, same | down
        up, down = (less | ~(same | more)) & every, more & same & every
    return least


class Searcher:
    """Finds an index's segments in text columns."""

    def __init__(self, index: SegmentIndex):
        self.index, self.mask = index, np.uint64((1 << 22) - 1)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(index.grams & self.mask).view(np.int64)] = True
        self.allowed = index.lengths * EDITS // SEGMENT
        self.needed = np.maximum(index.lengths - GRAM + 1 - GRAM * self.allowed, 1)
        #: The fewest q-grams that a segment around each place needs.
        self.fewest = np.full(len(index.text) + 1, SEGMENT)
        for place in range(SEGMENT - GRAM + 1):
            inside = index.lengths - GRAM >= place
            np.minimum.at(self.fewest, index.starts[inside] + place, self.needed[inside])

    def __call__(self, column: pa.Array) -> dict[tuple[int, int], int]:
        """The edits of every (row, segment) found."""
        data, offsets = text_bytes(column)
        best: dict[tuple[int, int], int] = {}
        for a, b in row_blocks(offsets):
            texts = [normalized(data[offsets[i] : offsets[i + 1]].tobytes().decode("utf-8", "replace")) for i in range(a, b)]
            joined, starts = "\n".join(texts), np.cumsum([0] + [len(t) + 1 for t in texts])
            for row, segment, region in self._regions(joined, starts):
                key = a + row, segment
                if best.get(key) == 0:
                    continue
                start, length = self.index.starts[segment], self.index.lengths[segment]
                text = self.index.text[start : start + length]
                edits = 0 if text in region else edits_between(text, region)
                if edits <= self.allowed[segment]:
                    best[key] = min(edits, best.get(key, edits))
        return best

    def _regions(self, joined: str, starts: np.ndarray) -> Iterator[tuple[int, int, str]]:
        """Row, segment and text of each region that shares enough q-grams with a segment."""
        grams = _grams(joined)
        near = np.flatnonzero(self.maybe[(grams & self.mask).view(np.int64)] & ~inside_runs(grams))
        first = np.searchsorted(self.index.grams, grams[near], "left")
        count = np.searchsorted(self.index.grams, grams[near], "right") - first
        for part in shared_parts(near, count):
            yield from self._regions_near(joined, starts, near[part], first[part], count[part])

    def _regions_near(self, joined: str, starts: np.ndarray, near: np.ndarray, first: np.ndarray,
                      count: np.ndarray) -> Iterator[tuple[int, int, str]]:
        """The regions around the q-grams at ``near``, each shared with ``count`` places of the index from ``first`` on."""
        index, reach = self.index, SEGMENT - GRAM
        place = index.places[np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())]
        diagonal, width = np.repeat(near, count) - place, len(index.text) + SEGMENT
        for shift in (0, EDITS):  # bands of 2 * EDITS diagonals overlap by half
            keys = ((diagonal + width + shift) // (2 * EDITS)) * width + place
            order = np.argsort(keys)
            keys = keys[order]
            ends = np.arange(len(keys)) + self.fewest[place[order]] - 1
            hits = np.flatnonzero(ends < len(keys))
            hits = hits[keys[ends[hits]] - keys[hits] <= reach]
            # Segments whose first shared q-gram is this one start after the one before it.
            at, before = place[order[hits]], np.where(hits > 0, keys[hits] - keys[hits - 1], width)
            low = np.searchsorted(index.starts, at - np.minimum(reach, before - 1))
            count = np.searchsorted(index.starts, at, "right") - low
            segment = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            hit = np.repeat(hits, count)
            stop = keys[hit] - place[order[hit]] + index.starts[segment] + index.lengths[segment] - GRAM
            enough = np.searchsorted(keys, stop, "right") - hit >= self.needed[segment]
            for s, d in zip(segment[enough].tolist(), diagonal[order[hit[enough]]].tolist()):
                start, length = d + int(index.starts[s]), int(index.lengths[s])
                row = int(np.searchsorted(starts, max(start + length // 2, 0), "right")) - 1
                if row < len(starts) - 1:
                    yield row, s, joined[max(start - 2 * EDITS, starts[row]) : min(start + length + 2 * EDITS, starts[row + 1] - 1)]


def _matches(index: SegmentIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Searcher(index)
        for batch in batches:
            if found := search(batch.column(1)):
                rows, segments = (np.array(x, np.int64) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows)), pa.array(index.items[segments]), pa.array(segments),
                     pa.array(found.values(), pa.int64())], ["doc_id", "item_id", "segment", "edits"])

    return run


def _unmatched(index: SegmentIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Searcher(index)
        for batch in batches:
            keep = np.ones(len(batch), bool)
            keep[[row for row, _ in search(batch.column("text"))]] = False
            yield batch.filter(pa.array(keep))

    return run


def _passes(benchmark: DataFrame) -> Iterator[SegmentIndex]:
    """Indexes of ``PASS_BYTES`` of the benchmark each, so that what tasks are sent is bounded."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").dropDuplicates()
    waiting, size = [], 0
    for item in items.orderBy("item_id", "text").toLocalIterator():
        waiting.append(tuple(item))
        size += len(item.text)
        if size > PASS_BYTES:
            yield index_items(waiting)
            waiting, size = [], 0
    yield index_items(waiting)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item whose text it repeats.

    Returns ``doc_id``, ``item_id``, ``segments`` (how many of the item's segments were found) and
    ``edits`` (the fewest in one of them). Null or short texts, and items shorter than ``GRAM``
    characters, match nothing; rows that repeat an id are reported together; a null id stays null.
    Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = reduce(DataFrame.union, [docs.mapInArrow(
        _matches(index), "doc_id long, item_id long, segment long, edits long") for index in _passes(benchmark)])
    return found.groupBy("doc_id", "item_id").agg(
        F.count_distinct("segment").alias("segments"), F.min("edits").alias("edits"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows whose text repeats no benchmark passage, with all their columns."""
    for index in _passes(benchmark):
        docs = docs.mapInArrow(_unmatched(index), docs.schema)
    return docs
