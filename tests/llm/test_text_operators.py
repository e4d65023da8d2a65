"""Corpus operators on small made-up texts, against plain Python versions of what they return."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sparkmigrate.llm import decontamination, ngram_join, packing, personal_data, substring_dedup, token_files, toxicity
from sparkmigrate.llm.tokens import read_definition, word_encoder

SCHEMA = "doc_id long, text string, lang string, n_shingles long, token string, part string"


def words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n)]


def texts():
    """Copies, near copies, shared passages, short, blank, null and very long texts."""
    base, passage = words(120, 1), " ".join(words(70, 2))
    rows = [" ".join(base), " ".join(base), " ".join(base[:-3]).upper(), " ".join(base[:60] + words(8, 3) + base[60:])]
    rows += [f"{' '.join(words(30, s))} {passage} {' '.join(words(20, s + 50))}" for s in range(4, 9)]
    rows += ["", None, " \n ", "one two", "One  two", "one", "ü" * 300, "ü" * 300 + "x", " ".join(words(6000, 9)), "a" * 5000]
    rows += [" ".join(words(25, 10) + words(1, s)) for s in range(30, 42)]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with ids that start at 0; one id is null, one row and one id are repeated."""
    rows = [(i, t, "xx", 7, "t", "p") for i, t in enumerate(texts())]
    rows += [rows[0], (None, texts()[3], "xx", 7, "t", "p"), (4, "another text under an id that exists", "xx", 7, "t", "p")]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def definition():
    return read_definition(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def ordered(rows):
    return sorted(rows, key=repr)


def test_linked_documents_equal_all_pairs(docs, empty):
    rows = [(r.doc_id, r.text or "") for r in docs.collect()]
    lower = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
    split = [re.findall(rb"[^\x20\x09-\x0d]+", t.encode().translate(lower)) for _, t in rows]
    sets = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set() for w in split]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = [(r[0], len(s), first[g]) for r, s, g in zip(rows, sets, group)]
    got = ngram_join.link_documents(docs).select("doc_id", "n_shingles", "component_id").collect()
    assert ordered(map(tuple, got)) == ordered(expected)
    kept = ngram_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)
    assert ngram_join.link_documents(empty).count() == 0


def test_links_depend_on_rows_without_or_with_repeated_ids(spark):
    a, b, c = (words(60, seed) for seed in (201, 202, 203))
    near = lambda text: " ".join(text[:-1] + ["other"])
    rows = [(5, " ".join(a)), (None, near(a)), (7, " ".join(b)), (7, " ".join(c)), (8, near(b)), (9, near(c)), (None, "alone")]
    got = ngram_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert ordered((r.doc_id, r.component_id) for r in got) == ordered(
        [(5, 5), (None, 5), (7, 7), (7, 7), (8, 7), (9, 7), (None, None)])


@pytest.mark.parametrize("block", [1 << 20, 3_000])
def test_links_in_a_large_group_at_the_threshold(spark, monkeypatch, block):
    """Variants of one text of which only some pairs link, and texts that share a passage but do not link."""
    rng, base, passage = random.Random(77), words(100, 400), words(30, 401)
    rows = []
    for i in range(150):
        text = list(base)
        for place in rng.sample(range(100), rng.choice([1, 2, 3, 3])):
            text[place] = f"v{i}x{place}"
        rows.append((i, " ".join(text)))
    rows += [(1000 + i, " ".join(words(22, 500 + i) + passage)) for i in range(40)]
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(len(t.split()) - 4)} for i, t in rows}
    group, linked, pairs = {i: i for i in sets}, 0, 0
    for i in sets:
        for j in sets:
            if j < i:
                pairs += i < 1000
                if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                    linked += 1
                    old, new = max(group[i], group[j]), min(group[i], group[j])
                    group = {k: new if g == old else g for k, g in group.items()}
    assert 0.05 * pairs < linked < 0.9 * pairs and len(set(group.values())) > 41
    monkeypatch.setattr(ngram_join, "BLOCK_SHINGLES", block)
    got = ngram_join.link_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert {r.doc_id: r.component_id for r in got} == group


@pytest.mark.parametrize("sorted_stretches", [20_000, 1])
def test_repeats_equal_all_windows(docs, empty, sorted_stretches):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    seen = {}
    for _, data in rows:
        for i in range(len(data) - 199):
            seen[data[i : i + 200]] = seen.get(data[i : i + 200], 0) + 1
    expected = []
    for doc_id, data in rows:
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - 199):
            if seen[data[i : i + 200]] > 1:
                gone[i : i + 200] = True
        spans = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        left = np.frombuffer(data, np.uint8)[~gone].tobytes()
        expected.append((doc_id, len(data), int(gone.sum()), spans, hashlib.sha256(left).hexdigest()))
    got = substring_dedup.remove_repeats(docs, sorted_stretches=sorted_stretches).collect()
    assert ordered(map(tuple, got)) == ordered(expected)
    assert substring_dedup.remove_repeats(empty).count() == 0


def test_token_files_return_every_id(docs, empty, definition):
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    encode = lambda t: np.array(plain.encode(t or "", add_special_tokens=False).ids + [0], "<u4")
    rows = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] or ""))
    expected, start = [], 0
    for doc_id, text in rows:
        ids = encode(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    files = token_files.write_token_files(docs, definition)
    assert [tuple(r) for r in token_files.read_digests(files).orderBy("start").collect()] == expected
    file = token_files.TokenFile(files.orderBy("start").first().path)
    every = np.concatenate([ids for _, ids in file.documents()])
    assert np.array_equal(file.read(3, min(70, len(every))), every[3:70])
    assert token_files.read_digests(token_files.write_token_files(empty, definition)).count() == 0


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2**bits, 1001).astype(np.uint32)
    assert np.array_equal(token_files.unpack_ids(token_files.pack_ids(ids, bits), bits, len(ids)), ids)


def test_words_encode_like_whole_texts(definition):
    plain = Tokenizer.from_str(definition)
    plain.encode_special_tokens = True
    for text in ["  a  b\n\n c\t\td ", "it's we'll  x", "a\x1cb \x1d c", "<|endoftext|> a", "\n", "", "日本 45a!!  \r\n x"]:
        assert word_encoder(definition)(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_packing_places_every_token_once(docs, empty, definition):
    size = 64
    rows = packing.pack_documents(docs, definition, size=size).toPandas()
    assert rows.sequence_id.nunique() == rows.sequence_id.max() + 1
    for _, own in rows.sort_values("offset").groupby("sequence_id"):
        assert (own.offset.to_numpy() == np.cumsum(own.length) - own.length).all() and own.length.sum() <= size
    whole = rows.drop_duplicates(["doc_id", "doc_tokens"]).doc_tokens
    assert rows.length.sum() >= whole.sum()
    assert rows.length.sum() / (rows.sequence_id.nunique() * size) > 0.95
    assert packing.pack_documents(empty, definition).count() == 0


def test_packing_fills_patterns():
    histogram = {2048: 3, 1500: 7, 700: 2, 548: 9, 10: 1000, 1: 5}
    placed = {}
    for packs, content in packing.pack_lengths(histogram, 2048):
        assert sum(length * copies for length, copies in content) <= 2048
        for length, copies in content:
            placed[length] = placed.get(length, 0) + packs * copies
    assert placed == histogram


def test_benchmark_passages_survive_edits(spark, empty):
    item = " ".join(words(40, 77))
    changed = item[:50].upper() + "  " + item[51:90] + "zz" + item[92:]
    rows = [(1, f"x {item} y"), (2, f"{changed}"), (3, " ".join(words(300, 78))), (4, None), (5, ""), (6, item[:40]), (None, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, item), (10, None), (11, "tiny")], "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 9), (2, 9), (None, 9)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {3, 4, 5, 6}
    assert decontamination.find_benchmark_passages(empty, benchmark).count() == 0
    assert decontamination.find_benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_every_short_excerpt_is_found():
    own, other = words(60, 90), words(30, 91)
    search = decontamination.Searcher(decontamination.index_items([(1, " ".join(own)), (2, "天地玄黃宇宙洪荒" + "".join(map(chr, range(0x4E00, 0x4EA0))))]))
    excerpts = [" ".join(other + own[i : i + 13] + other) for i in range(48)] + ["x" + "".join(map(chr, range(0x4E05, 0x4E55)))]
    assert {row for row, _ in search(pa.array([*excerpts, " ".join(other)]))} == set(range(49))


def test_case_and_edits_count_by_character():
    item = "Größe über Ärger, ñandú está aquí; Ελλάδα και θάλασσα, Москва и река, être où ça commence déjà"
    search = decontamination.Searcher(decontamination.index_items([(1, item)]))
    assert set(search(pa.array([item.upper()])).values()) == {0}
    changed = item.replace("Москва", "Минсва").replace("река", "рука")
    assert {row for row, _ in search(pa.array([changed, item[:20]]))} == {0}


@pytest.mark.parametrize("part", ["-", "=-", "| 0.0 ", "abcdefghijklmnopqrstuvwxyz 01234"])
def test_long_runs_match_like_short_ones(monkeypatch, part):
    """What a run of one part holds does not depend on its length, nor on how many shared q-grams are counted at once."""
    before, after = " ".join(words(12, 91)), " ".join(words(12, 92))
    run = part * (160 // len(part))
    search = decontamination.Searcher(decontamination.index_items([(1, f"{before} {run} {after}"), (2, run)]))
    texts = lambda times: [part * times, f"{before} {part * times}", f"{part * times} {after}", f"{before} {part * times} {after}"]
    short = search(pa.array(texts(400 // len(part))))
    assert {row for row, _ in short} == {0, 1, 2, 3}
    long = search(pa.array(texts(40_000 // len(part))))
    assert long == {key: edits for key, edits in short.items() if key in long} and {row for row, _ in long} == {0, 1, 2, 3}
    monkeypatch.setattr(decontamination, "inside_runs", lambda grams: np.zeros(len(grams), bool))
    few = pa.array(texts(500 // len(part))[:2])
    whole = search(few)
    monkeypatch.undo()
    monkeypatch.setattr(decontamination, "SHARED", 1000)
    assert search(few) == whole


def test_edits_between_is_the_best_alignment():
    assert decontamination.edits_between(b"abcdef", b"xxabcdefyy") == 0
    assert decontamination.edits_between(b"abcdef", b"xxabdefyy") == 1
    assert decontamination.edits_between(b"abcdef", b"") == 6


def test_toxic_words_are_learned(spark, empty):
    """Made-up insults among made-up words; a fifth of the rows is never used for training."""
    rng = random.Random(4)
    rows = []
    for i in range(900):
        bad = i % 4 == 0
        own = words(40, 1000 + i) + (["zorgface", "blimphead"] if bad else [])
        rng.shuffle(own)
        rows.append((i, " ".join(own), int(bad)))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (5000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scored = {r.doc_id: r for r in toxicity.score_documents(docs, model).collect()}
    assert len(scored) == 902 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored.values())
    held = [i for i in range(900) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert {i for i, r in scored.items() if r.held_out} - {5000} == set(held)
    assert np.mean([scored[i].predicted == rows[i][2] for i in held]) > 0.97
    assert toxicity.drop_toxic(docs, model).count() == sum(r.predicted == 0 for r in scored.values())
    assert toxicity.score_documents(empty, toxicity.train(empty, labels)).count() == 0


def test_copies_with_different_labels_count_as_toxic(spark):
    docs = spark.createDataFrame([(i, f"{'zorgface' if i % 2 else 'kind'} words here") for i in range(100)], "doc_id long, text string")
    rows = [(i, i % 2 if i > 10 else 0) for i in range(100)]
    models = [toxicity.train(docs.repartition(n), spark.createDataFrame(rows[::step], "doc_id long, toxic int")) for n, step in ((1, 1), (5, -1))]
    assert models[0].bias == models[1].bias and (models[0].weights == models[1].weights).all()


#: Made-up addresses and numbers in the formats that are looked for.
PERSONAL = "a.b@c-d.example.org x@y, 10.0.0.255 10.0.0.256; 4111 1111 1111 1111, 4111111111111112, +1 (555) 010-0199 +12 3"


def test_personal_data_patterns(spark):
    found = [(personal_data.KINDS[k], PERSONAL[a:b]) for a, k, b in personal_data.pattern_spans(PERSONAL)]
    assert found == [("email", "a.b@c-d.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"),
                     ("phone", "+1 (555) 010-0199")]
    email = re.compile(personal_data._EMAIL.pattern)
    for text in ["a@b@c.de", "@x.yz a@@b.cd", "a@b.c.d@e.fg", "x" * 50 + "@", "%@a-.b"]:
        assert list(personal_data._emails(text)) == [m.span() for m in email.finditer(text)]


def test_tagger_adds_numbers_without_a_country_code(spark, empty):
    """Phone numbers are invented; the tagger sees them with a country code and finds them without."""
    rng = random.Random(2)
    phone = lambda: f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
    rows = [(i, f"{' '.join(words(6, i))} +1 {phone()} {' '.join(words(6, i + 999))} v{i % 9}.{i % 7}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    tagger = personal_data.train(docs.join(personal_data.match_patterns(docs).select("doc_id", "spans"), "doc_id"))
    new = spark.createDataFrame([(1, f"call me {phone()} or not"), (2, None), (3, ""), (4, "no numbers"), (None, "a@b.cd")],
                                "doc_id long, text string")
    found = {r.doc_id: r for r in personal_data.find_personal_data(new, tagger).collect()}
    assert found[1].spans.startswith("phone:8:") and found[1].n_phone == 0
    assert found[2].spans == found[3].spans == found[4].spans == "" and found[None].n_email == 1
    assert found[None].base_sha256 == hashlib.sha256(b"email:0:6").hexdigest()
    assert [r.text for r in personal_data.redact_personal_data(new, tagger).orderBy("doc_id").collect()][0] == "[EMAIL]"
    assert personal_data.find_personal_data(empty, tagger).count() == 0
