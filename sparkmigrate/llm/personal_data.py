"""E-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

Fixed patterns find the well-formed ones. A character-level tagger, trained from labelled spans, adds
those that the patterns miss, such as phone numbers without a country code. It reads the surroundings
of every digit and at sign in overlapping windows; each character takes its scores from the window in
which it lies deepest, and the tags of a whole surrounding are then decoded together.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmigrate.llm.sequence_tagger import Tagger
from sparkmigrate.llm.text import text_bytes

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGITS = re.compile("[0-9]")
_TRIGGER = re.compile("[0-9@]+")

#: Characters around a digit or at sign that the tagger reads, and its windows over them.
MARGIN, WINDOW, STRIDE = 24, 64, 32
#: Windows the tagger is trained on, chosen by a hash of their text.
TRAINING_WINDOWS = 3_000
#: Characters the tagger tells apart; all others count by their class.
_SYMBOLS = "0123456789@.+-_%() ,:;/=\"'\n"


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost, non-overlapping matches, found from each at sign so that long words cost no more."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (match := _EMAIL.match(text, start)):
            done = match.end()
            yield match.span()
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of every well-formed item, in order; positions count characters."""
    found = [(start, 0, end) for start, end in _emails(text)]
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) <= 255 for part in match.group().split(".")):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 10 <= len(_DIGITS.findall(match.group())) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def write_spans(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


#: What a tagged span must look like at least: its characters and how many digits it holds.
_SHAPES = ((re.compile(r"[^\s@]+@[^\s@]{3,}"), 0, 99), (re.compile(r"[0-9]+(\.[0-9]+){3}"), 4, 12),
           (re.compile(r"[0-9][0-9 -]+[0-9]"), 13, 19), (re.compile(r"[+(]*[0-9][0-9 ()./-]+[0-9]"), 9, 15))


def _plausible(kind: int, text: str, start: int, end: int) -> bool:
    """Whether a tagged span has the shape of its kind and does not cut a word or number."""
    shape, least, most = _SHAPES[kind]
    own = text[start:end]
    return (shape.fullmatch(own) is not None and least <= len(_DIGITS.findall(own)) <= most
            and not text[end : end + 1].isalnum() and not (start and text[start - 1].isalnum()))


def symbol_codes(text: str) -> np.ndarray:
    """One small number per character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    table = np.full(129, len(_SYMBOLS) + 3, np.int64)
    table[97:123], table[65:91], table[128] = len(_SYMBOLS), len(_SYMBOLS) + 1, len(_SYMBOLS) + 2
    table[[ord(c) for c in _SYMBOLS]] = np.arange(len(_SYMBOLS))
    return table[np.minimum(codes, 128)]


def surroundings(text: str) -> list[tuple[int, int]]:
    """Merged ranges of text around digits and at signs."""
    out: list[tuple[int, int]] = []
    for match in _TRIGGER.finditer(text):
        start, end = max(match.start() - MARGIN, 0), min(match.end() + MARGIN, len(text))
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], end)
        else:
            out.append((start, end))
    return out


def _windows(start: int, end: int) -> list[int]:
    return [start] if end - start <= WINDOW else [*range(start, end - WINDOW, STRIDE), end - WINDOW]


def _padded(codes: np.ndarray, start: int, fill: int) -> np.ndarray:
    own = codes[start : start + WINDOW]
    return np.concatenate([own, np.full(WINDOW - len(own), fill)])


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Training windows of labelled texts; numbers with a country code are also shown without it."""
    for batch in batches:
        symbols, tags = [], []
        for text, spans in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            spans = [(int(a), KINDS.index(kind), int(b)) for kind, a, b in (s.split(":") for s in spans.split(",") if s)]
            variants = [(text, spans)]
            for start, kind, end in spans:
                if kind == 3 and (code := re.match(r"\+[0-9]+ ", text[start:end])):
                    left, cut = max(start - WINDOW // 2, 0), code.end()
                    short = text[left:start] + text[start + cut : end + WINDOW // 2]
                    inside = [(a - left, k, b - left) for a, k, b in spans if left <= a and b <= start]
                    variants.append((short, [*inside, (start - left, 3, end - cut - left)]))
            for own, marked in variants:
                codes, truth = symbol_codes(own), np.zeros(len(own), np.int64)
                for start, kind, end in marked:
                    truth[start:end] = 2 * kind + 2
                    truth[start] = 2 * kind + 1
                for a, b in surroundings(own):
                    for start in _windows(a, b):
                        symbols.append(_padded(codes, start, SYMBOL_COUNT - 1).astype(np.uint8).tobytes())
                        tags.append(_padded(truth, start, 0).astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(symbols, pa.binary()), pa.array(tags, pa.binary())], ["symbols", "tags"])


SYMBOL_COUNT = len(_SYMBOLS) + 5


def train(labelled: DataFrame) -> Tagger | None:
    """Train on ``text`` and ``spans`` (``kind:start:end`` joined by commas) of labelled rows.

    At most ``TRAINING_WINDOWS`` distinct windows are used; rows with a null are left out. Without any window there
    is nothing to learn from and no tagger: the fixed patterns then work alone.
    """
    windows = labelled.select("text", "spans").dropna().mapInArrow(_labelled, "symbols binary, tags binary") \
        .distinct().orderBy(F.xxhash64("symbols"), "tags").limit(TRAINING_WINDOWS).toArrow()
    if not len(windows):
        return None
    tagger = Tagger(SYMBOL_COUNT, 2 * len(KINDS) + 1)
    tagger.fit(*(np.stack([np.frombuffer(x, np.uint8).astype(np.int64) for x in windows[c].to_pylist()])
                 for c in ("symbols", "tags")))
    return tagger


def tagged_spans(tagger: Tagger | None, texts: list[str]) -> list[list[tuple[int, int, int]]]:
    """The tagger's spans of each text."""
    places, codes = [], []
    for row, text in enumerate(texts if tagger else []):
        own = symbol_codes(text)
        for a, b in surroundings(text):
            starts = _windows(a, b)
            places.append((row, a, b, starts))
            codes += [_padded(own, start, SYMBOL_COUNT - 1) for start in starts]
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not codes:
        return out
    scores = np.concatenate([tagger.emissions(np.stack(codes[i : i + 1024])) for i in range(0, len(codes), 1024)], 1)
    window = 0
    for row, a, b, starts in places:
        middle = np.array(starts) + WINDOW / 2
        chars = np.arange(a, b)
        deepest = np.searchsorted((middle[1:] + middle[:-1]) / 2, chars, "right")
        tags = tagger.decode(scores[chars - np.array(starts)[deepest], window + deepest])
        window += len(starts)
        inside = np.flatnonzero(tags)
        first = inside[(tags[inside] % 2 == 1) | (inside == 0) | (tags[inside - 1] == 0)]
        for start in first.tolist():
            kind, end = (int(tags[start]) - 1) // 2, start + 1
            while end < len(tags) and tags[end] == 2 * kind + 2:
                end += 1
            if _plausible(kind, texts[row], a + start, a + end):
                out[row].append((a + start, kind, a + end))
    return out


def _find(tagger: Tagger | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trigger = np.zeros(256, bool)
        trigger[[*range(48, 58), 64]] = True
        nothing = hashlib.sha256(b"").hexdigest()
        for batch in batches:
            n = len(batch)
            data, offsets = text_bytes(batch.column(1))
            rows = np.unique(np.searchsorted(offsets, np.flatnonzero(trigger[data]), "right") - 1)
            texts = batch.column(1).take(pa.array(rows)).to_pylist()
            counts, digests, spans = np.zeros((n, len(KINDS)), np.int64), [nothing] * n, [""] * n
            for row, text, more in zip(rows.tolist(), texts, tagged_spans(tagger, texts)):
                base = pattern_spans(text)
                for _, kind, _ in base:
                    counts[row, kind] += 1
                digests[row] = hashlib.sha256(write_spans(base).encode()).hexdigest()
                added = [s for s in more if all(s[2] <= start or end <= s[0] for start, _, end in base)]
                spans[row] = write_spans(sorted(base + added))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c) for c in counts.T), pa.array(digests), pa.array(spans)],
                ["doc_id", *("n_" + k for k in KINDS), "base_sha256", "spans"])

    return run


FOUND = "doc_id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string"


def match_patterns(docs: DataFrame) -> DataFrame:
    """``find_personal_data`` by the fixed patterns alone."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_find(None), FOUND)


def find_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Personal data in every whole text, one row per input row.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the well-formed items and ``base_sha256`` is
    the digest of their list; ``spans`` lists them together with what the tagger adds where no
    well-formed item lies, as ``kind:start:end`` by start, counting characters. A null or empty text has
    none. Rows are judged one by one, so repeated rows give repeated results. Other columns are not read.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_find(tagger), FOUND)


def _redact(tagger: Tagger | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.schema.get_field_index("text")
            texts = batch.column(place).to_pylist()
            marked = [i for i, text in enumerate(texts) if text and _TRIGGER.search(text)]
            for i, more in zip(marked, tagged_spans(tagger, [texts[i] for i in marked])):
                parts, done = [], 0
                for start, kind, end in sorted(pattern_spans(texts[i]) + more):
                    if end > done:
                        parts += [texts[i][done:start], f"[{KINDS[kind].upper()}]"] if start >= done else []
                        done = end
                texts[i] = "".join(parts) + texts[i][done:]
            yield batch.set_column(place, batch.schema.field(place), pa.array(texts, batch.schema.field(place).type))

    return run


def redact_personal_data(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Replace every item found in ``text`` by its kind in brackets; overlapping items give one mark.

    All rows and all other columns stay as they are.
    """
    return docs.mapInArrow(_redact(tagger), docs.schema)
