"""Ranked search against a scorer that reads every document for every item."""

import math
import random
import re
from collections import Counter

from sparkmigrate.llm import ranked_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def plain_search(docs, items, limit):
    words = [(i, Counter(terms(t)), len(terms(t))) for i, t in docs]
    words = [w for w in words if w[2]]
    n_docs, length, df = len(words), sum(w[2] for w in words), Counter(t for _, own, _ in words for t in own)
    out = []
    for item, text in items:
        scored = []
        for doc_id, own, n in words:
            m = 25 + 75 * n * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                        for t in terms(text) if own[t])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id or 0, doc_id))
        out += [(item, rank + 1, s[3], -s[0]) for rank, s in enumerate(sorted(scored)[:limit])]
    return sorted(out, key=repr)


def made_up_docs():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["Élan", "élan", "9lives", "l'eau"]
    pick = lambda n: " ".join(rng.choices(vocabulary, weights=[1 / (i + 1) for i in range(len(vocabulary))], k=n))
    docs = [(i, pick(rng.choice([1, 5, 40, 300]))) for i in range(900)]
    docs += [(1000 + i, docs[3][1]) for i in range(60)]  # ties
    docs += [(2000, pick(30_000)), (2001, None), (2002, ""), (2003, " -- "), (None, docs[5][1]), (7, docs[9][1]), (7, docs[9][1])]
    items = [(i, pick(rng.choice([1, 8, 40]))) for i in range(40)] + [(50, docs[3][1]), (51, None), (52, "unheard"), (53, ""), (5, "W1 w1 w1"), (5, "W1 w1 w1")]
    return docs, items


def test_search_equals_scoring_every_document(spark, monkeypatch):
    docs, items = made_up_docs()
    table = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    asked = spark.createDataFrame([(i, t, 0) for i, t in items], "item_id int, text string, rank int")
    index = ranked_search.build_index(table)
    expected = plain_search(docs, items, 10)
    assert sorted(map(tuple, ranked_search.search(index, table, asked).collect()), key=repr) == expected
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", 9)
    assert sorted(map(tuple, ranked_search.search(index, table, asked).collect()), key=repr) == expected


def test_few_documents_are_scored_exactly(spark, monkeypatch):
    """The signatures exclude most documents: few are read for the exact scores."""
    docs, items = made_up_docs()
    table = spark.createDataFrame(docs, "doc_id long, text string")
    index, read = ranked_search.build_index(table), []
    stage = ranked_search.stage_table

    def watched(df, job):
        out = stage(df, job)
        if job == "search_reaching":
            read.append(out.count())
        return out

    monkeypatch.setattr(ranked_search, "stage_table", watched)
    longer = [(i, t) for i, t in items if t and len(terms(t)) == 40]
    ranked_search.search(index, table, spark.createDataFrame(longer, "item_id int, text string"))
    assert sum(read) < 0.1 * len(docs) * len(longer)


def test_search_in_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.search(ranked_search.build_index(docs), docs, items).count() == 0
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert ranked_search.search(ranked_search.build_index(docs), docs, items.limit(0)).count() == 0
    assert ranked_search.search(ranked_search.build_index(docs), docs, items).collect()[0].score == plain_search([(1, "a")], [(1, "a b")], 10)[0][3]
