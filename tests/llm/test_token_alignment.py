"""Alignments of two tokenizers against one worked out text by text from the libraries' own output."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from sparkmigrate.llm import token_alignment

FOLDER = os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def files():
    with open(os.path.join(FOLDER, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def letter_bytes():
    """The byte that each letter of a byte-level vocabulary stands for."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def plain_groups(text, a, b):
    letters = letter_bytes()
    ids_a = a.encode(" " + text, add_special_tokens=False).ids
    ids_b = b.encode(text)
    bytes_a = [bytes(letters[c] for c in a.id_to_token(i)) for i in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
    whole = (" " + text).encode()
    if not text or b"".join(bytes_a) != whole or b"".join(bytes_b) != whole:
        return []
    ends = []
    for pieces in (bytes_a, bytes_b):
        at, own = 0, []
        for piece in pieces:
            at += len(piece)
            own.append(at)
        ends.append(own)
    groups, start = [], 0
    for end in sorted(set(ends[0]) & set(ends[1])):
        groups.append(tuple([i for i, e in zip(ids, own) if start < e <= end] for ids, own in zip((ids_a, ids_b), ends)))
        start = end
    return groups


TEXTS = ["the unbelievable cat", "the unbelievable cat", "The cat\n\nsat  on\tthe   mat.  ", " leading", "\n", "", None, "a▁b is no text of pieces",
         "x\r\ny {\r\n  return;\r\n}\r", "naïve café 你好世界 こんにちは。 🙂🙂 \x00\x1c \x1d!", "<|endoftext|> <s> </s>", "a　b\xa0c   d \x85e",
         "a" * 5000, "ab" * 3000 + " " + "9" * 700, "don't  we'll", "word " * 3000, " ", "   ", "▁", "Ünïcödé İstanbul ﬁ"]


def test_alignment_equals_the_plain_one(spark, files):
    a, b = Tokenizer.from_str(files[0]), sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a.encode_special_tokens = True
    expected, held = {}, Counter()
    for i, text in enumerate(TEXTS):
        groups = plain_groups(text or "", a, b)
        links = Counter((x, y) for ids_a, ids_b in groups for x in ids_a for y in ids_b)
        held.update(links.keys())
        expected[i] = groups, links
    best = defaultdict(int)
    for (x, _), n in held.items():
        best[x] = max(best[x], n)
    docs = spark.createDataFrame([(i, t, "z", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, groups string, chunk int")
    for digest in (False, True):
        got = token_alignment.align_documents(docs.repartition(3), *files, digest=digest).collect()
        assert len(got) == len(TEXTS)
        for r in got:
            groups, links = expected[r.doc_id]
            shown = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
            assert r.groups == (hashlib.sha256(shown.encode()).hexdigest() if digest and shown else shown)
            assert (r.n_a, r.n_b, r.n_groups) == (sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups))
            assert r.n_links == links.total()
            assert r.count_sum == sum(n * held[k] for k, n in links.items())
            assert r.n_best == sum(n for k, n in links.items() if held[k] == best[k[0]])


def test_small_chunks_and_caches_change_nothing(spark, files, monkeypatch):
    docs = spark.createDataFrame([(i % 7, f"{t} number {i}") for i, t in enumerate(TEXTS * 3)] + [(None, "no id")], "doc_id long, text string").coalesce(1)
    whole = sorted(map(tuple, token_alignment.align_documents(docs, *files).collect()), key=repr)
    assert len(whole) == len(TEXTS) * 3 + 1
    align = token_alignment._align

    def small(*args):
        run = align(*args)

        def limited(batches):
            from sparkmigrate.llm import token_alignment as module
            module.CHUNK_PAIRS, module.KEPT_BYTES = 300, 200
            return run(batches)
        return limited

    monkeypatch.setattr(token_alignment, "_align", small)
    assert sorted(map(tuple, token_alignment.align_documents(docs, *files).collect()), key=repr) == whole
    assert token_alignment.align_documents(docs.limit(0), *files).count() == 0
