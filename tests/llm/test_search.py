"""Ranked search against scores worked out for every document."""

from __future__ import annotations

import math
import random
import re

import pytest

from neighbourly.llm import ranked_search

DOCUMENTS = "doc_id long, text string, item_id int, score string, terms int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def _expected(documents, items, top):
    rows = [(i, _terms(t)) for i, t in documents]
    rows = [(i, t) for i, t in rows if t]
    total = sum(len(t) for _, t in rows)
    found = []
    for item, text in items:
        scores = []
        for doc_id, terms in rows:
            m, score = 100 - 90 + (90 * len(terms) * len(rows)) // total, 0
            for term in set(_terms(text)) & set(terms):
                held = sum(term in t for _, t in rows)
                tf = terms.count(term)
                score += math.floor(1000 * math.log((2 * len(rows) + 2) / (2 * held + 1))) * ((1_000_000_000 * tf) // (1000 * tf + 8 * m))
            scores.append((-score, doc_id))
        best = [s for s in sorted(scores) if s[0] < 0][:top]
        found += [(item, rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(best)]
    return sorted(found)


@pytest.mark.parametrize("postings", [ranked_search.BLOCK_POSTINGS, 300])
def test_search_equals_scoring_every_document(spark, postings):
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "x_y", "O'Neil", "中文"]
    text = lambda n: " ".join(words[min(int(rng.expovariate(0.08)), 64)] for _ in range(n))
    documents = [(i, text(rng.choice([3, 20, 20, 90]))) for i in range(400)]
    documents += [(400 + i, documents[7][1]) for i in range(15)] + [documents[3]] * 3  # ties and repeated rows
    documents += [(500, None), (501, ""), (502, " .,!\0"), (503, "w3 " * 9000)]
    items = [(i, text(12)) for i in range(12)] + [(20, None), (21, ""), (22, "unseen"), (23, documents[7][1]), (24, "w1"), (24, "w1")]
    table = spark.createDataFrame([(i, t, 1, "s", 2) for i, t in documents], DOCUMENTS).repartition(3)
    asked = spark.createDataFrame([(i, t, 7) for i, t in items], "item_id int, text string, doc_id int")
    got = ranked_search.best_documents(table, asked, block_postings=postings).collect()
    assert sorted(map(tuple, got)) == _expected(documents, items[:-1], 10)


def test_queries_in_several_passes_give_the_same(spark, monkeypatch):
    documents = spark.createDataFrame([(i, f"a{i % 7} b{i % 5} c", None, None, None) for i in range(50)], DOCUMENTS)
    items = spark.createDataFrame([(i, f"a{i} b{i}") for i in range(9)], "item_id long, text string")
    whole = ranked_search.best_documents(documents, items, 3).collect()
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 20)
    assert sorted(ranked_search.best_documents(documents, items, 3).collect()) == sorted(whole)
    assert len(whole) > 20


def test_empty_tables(spark):
    nothing = spark.createDataFrame([], DOCUMENTS)
    items = spark.createDataFrame([(1, "one"), (None, "two")], "item_id long, text string")
    assert ranked_search.best_documents(nothing, items).count() == 0
    assert ranked_search.best_documents(nothing, items.limit(0)).count() == 0
