"""Vector search, list filters and secret scans on small made-up rows."""

import datetime as dt
import random

import numpy as np
import pytest

from sparkmigrate.llm import graph, secret_scan, url_filters, vector_search


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (-5, 200), (200, -5)]
    found = {r.id: r.component for r in graph.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(31)} | {i: 100 for i in range(100, 140)} | {-5: -5, 200: -5}


def test_search_equals_all_products(spark):
    rng = np.random.default_rng(3)
    values = rng.normal(0, 0.4, (700, 8)).round(2)
    values[300:500] = values[300]  # ties
    rows = [(i, v.tolist(), 1) for i, v in enumerate(values)]
    odd = [(None, [0.1] * 8, 1), (1000, None, 1), (1020, [0.1] * 7 + [None], 1), (1040, [float("nan")] * 8, 1), (3, rows[3][1], 2)]
    schema = "vec_id long, embedding array<double>, score int"
    got = vector_search.top_inner_products(spark.createDataFrame(rows + odd, schema)).collect()
    whole = np.floor(64 * values).astype(int)
    expected = []
    for q in range(0, 700, 20):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:20]
        expected += [(q, rank + 1, int(i), int(scores[i])) for rank, i in enumerate(order)]
    assert sorted(map(tuple, got)) == expected
    assert vector_search.top_inner_products(spark.createDataFrame([], schema)).count() == 0
    assert vector_search.top_inner_products(spark.createDataFrame(rows[:3], schema)).count() == 2


def test_large_values_are_exact_or_refused(spark):
    rng = np.random.default_rng(5)
    whole = rng.integers(-(2**21), 2**21, (60, 4))
    rows = [(i, (v / 64).tolist()) for i, v in enumerate(whole)]
    schema = "vec_id long, embedding array<double>"
    got = vector_search.top_inner_products(spark.createDataFrame(rows, schema), k=59).collect()
    assert {(r.query_id, r.vec_id): r.score for r in got} == {(q, i): int(whole[q] @ whole[i]) for q in (0, 20, 40) for i in range(60) if i != q}
    with pytest.raises(ValueError, match="not exact"):
        vector_search.top_inner_products(spark.createDataFrame([*rows, (60, [1e9] * 4)], schema))


@pytest.fixture
def changes(spark):
    at = lambda day: dt.datetime(2025, 1, day)
    rows = [("bad.example", "block", "add", at(2)), ("bad.example", "block", "add", at(3)), ("bad.example", "block", "remove", at(5)),
            ("bad.example", "block", "add", at(9)), ("bad.example/ok", "allow", "add", at(1)), (None, "block", "add", at(1)),
            ("Other.example/", "block", "add", at(4)), ("gone.example", "block", "remove", at(4))]
    return spark.createDataFrame(rows, "entry string, effect string, action string, changed_at timestamp")


def test_captures_follow_the_list_of_their_day(spark, changes):
    ask = [("http://www.BAD.example/x", 1, False), ("http://www.bad.example/x", 2, True), ("https://u@bad.example:8080", 4, True),
           ("http://bad.example./x?y#z", 5, False), ("http://bad.example/", 9, True), ("http://bad.example/ok/page", 9, False),
           ("http://bad.example/okay", 9, True), ("http://notbad.example/", 9, False), ("http://a.other.example", 4, True),
           ("http://gone.example/", 9, False), (None, 9, False), ("no address", 9, False), ("", 9, False)]
    rows = [(i, url, dt.datetime(2025, 1, day), "z") for i, (url, day, _) in enumerate(ask)] + [(99, "http://bad.example/", None, "z")]
    captures = spark.createDataFrame(rows + rows[:1], "page_id long, url string, fetched_at timestamp, entry string")
    got = url_filters.judge_captures(captures, changes).collect()
    assert len(got) == len(rows) + 1
    assert {r.page_id: r.blocked for r in got} == {i: blocked for i, (_, _, blocked) in enumerate(ask)} | {99: False}
    assert url_filters.judge_captures(captures, changes.limit(0)).where("blocked").count() == 0
    plan = url_filters.judge_captures(captures, changes)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_domains_shorter_than_any_listed_one_are_not_looked_up(spark, changes):
    url = spark.createDataFrame([("http://a.b.example/x",), ("http://localhost/x",)], "url string")
    found = url.select(url_filters.covering_entries(url.url, 0, 2)).collect()
    assert [r[0] for r in found] == [["a.b.example", "b.example"], []]
    top = spark.createDataFrame([("example", "block", "add", dt.datetime(2025, 1, 1))], changes.schema)
    captures = spark.createDataFrame([(1, "http://a.b.example/x", dt.datetime(2025, 1, 1))], "page_id long, url string, fetched_at timestamp")
    assert [r.entry for r in url_filters.judge_captures(captures, changes.union(top)).collect()] == ["example"]


def test_entries_may_name_deep_paths(spark):
    day = dt.datetime(2025, 1, 1)
    changes = spark.createDataFrame([("bad.example/a/b/c/d/e/", "block", "add", day)], "entry string, effect string, action string, changed_at timestamp")
    rows = [(1, "http://www.bad.example/a/b/c/d/e/f?g", day), (2, "http://bad.example/a/b/c/d/e", day), (3, "http://bad.example/a/b/c/d", day)]
    got = url_filters.judge_captures(spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp"), changes).collect()
    assert {r.page_id: r.blocked for r in got} == {1: True, 2: True, 3: False}


def test_secrets_are_told_from_paths_and_words(spark):
    """All credentials are random strings made for this test."""
    rng = random.Random(8)
    key = lambda: "".join(rng.choices("abcdef0123456789", k=32))
    path = lambda i: f"usr/share/module-{i}/readme-{i}"
    labelled = [(key(), "the password=", " and", 1) for _ in range(150)] + [(path(i), "see the file ", " there", 0) for i in range(150)]
    model = secret_scan.train(spark.createDataFrame(labelled + [(None, "", "", 1)], "candidate string, before string, after string, label int"))
    secret = key()
    rows = [(1, f"my password={secret} and {secret}"), (2, "see the file usr/share/module-9/readme-77 there"), (3, None), (4, ""), (None, f"the password={secret} and")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_scan.scan_secrets(docs, model).collect()
    assert {(r.doc_id, r.start, r.length) for r in found} == {(1, 12, 32), (1, 49, 32), (None, 13, 32)}
    assert secret_scan.scan_secrets(docs.limit(0), model).count() == 0


def test_nothing_is_found_without_both_kinds_of_findings(spark):
    """The credential is made up."""
    schema = "candidate string, before string, after string, label int"
    docs = spark.createDataFrame([(1, "password=0a1b2c3d4e5f6a7b8c9d")], "doc_id long, text string")
    for rows in ([], [("0a1b2c3d4e5f6a7b", "password=", "", 1)] * 3, [("usr/share/doc-1/a", "see ", "", 0)], [(None, "", "", 1)]):
        assert secret_scan.scan_secrets(docs, secret_scan.train(spark.createDataFrame(rows, schema))).collect() == []


def test_candidates_are_found_at_every_place(spark):
    """The repeated string is made up; it first stands in a longer run and in a path."""
    run = "0a1b2c3d4e5f6a7b8c9d"
    text = f"ü𝄞 {run}-x see /{run}/ then {run} password={run}"
    docs = spark.createDataFrame([(1, text), (2, run), (3, f"{run} {run}\n"), (4, "none"), (5, None)], "doc_id long, text string")
    found = secret_scan.candidates(docs).collect()
    assert len(found) == 7
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in found:
        whole, end = texts[r.doc_id], r.start + len(r.candidate)
        assert (whole[r.start : end], whole[max(r.start - 32, 0) : r.start], whole[end : end + 32]) == (r.candidate, r.before, r.after)
    assert sorted(r.start for r in found if r.doc_id == 1 and r.candidate == run) == [text.index(f" {run} ") + 1, text.rindex(run)]


def test_candidates_of_any_length(spark):
    """All credentials are made up."""
    long = "a1B2" * 5000
    rows = [(1, f"x {long} y"), (2, "password=hunter2, pwd: 'a' and \"api_key\": \"s3cr3t\""), (3, "size=12 or short1 or note: abc"),
            (4, "my_long_password_name=correcthorse"), (5, f"token={long}"), (6, "secret: --- none")]
    found = secret_scan.candidates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.start, r.candidate) for r in found) == [
        (1, 2, long), (2, 9, "hunter2"), (2, 24, "a"), (2, 43, "s3cr3t"), (4, 22, "correcthorse"), (5, 6, long)]
