"""The signature tree join against comparing every two sets of shingles."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from neighbourly.llm import signature_trees

SCHEMA = "doc_id long, text string, id int, n string, group int, set string"


def _sets(texts, width):
    sets = []
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append((doc_id, {tuple(words[k : k + width]) for k in range(len(words) - width + 1)} or ({tuple(words)} if words else set())))
    return sets


def _expected(texts, width, percent):
    """doc_id, set size and component of every row."""
    sets = _sets(texts, width)
    links = [(a, b) for a, s in sets for b, t in sets if s and 100 * len(s & t) >= percent * len(s | t)]
    root = {a: a for a, _ in sets}
    before = None
    while before != root:
        before = dict(root)
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return sorted((a, len(s), root[a]) for a, s in sets)


def _texts():
    """Made-up texts: chains of light edits around the threshold, pages that
    share a passage, copies, and odd ones."""
    rng = random.Random(11)
    words = [f"{a}{b}" for a in "bcdfghklmnprst" for b in ("a", "e", "io", "u", "ath", "ost", "ing", "Er")]
    make = lambda n: rng.choices(words, k=n)
    passage, texts = make(50), []
    for family in range(6):
        text = make(rng.choice([30, 60, 120, 200]))
        for _ in range(25):
            text = list(text)
            for at in rng.sample(range(len(text)), rng.randint(0, max(1, len(text) // 50))):
                text[at] = f"w{rng.randrange(10**6)}"
            texts.append(" ".join(text))
    texts += [" ".join(make(60) + passage + make(rng.randint(5, 60))) for _ in range(60)]
    texts += [None, "", " \t\n", "one", "One", "two words", "TWO  words", "a b c d", "a b c d e", " ".join(make(9000)), "é \0 ß x"]
    rng.shuffle(texts)
    return [*enumerate(texts), (3, texts[3]), (3, texts[3])]


@pytest.mark.parametrize("block_sets", [signature_trees.BLOCK_SETS, 6])
def test_join_equals_comparing_all_pairs(spark, block_sets):
    texts = _texts()
    table = spark.createDataFrame([(i, t, 1, "x", 2, "y") for i, t in texts], SCHEMA).repartition(4)
    got = signature_trees.similar_sets(table, 4, 0.85, block_sets).collect()
    assert sorted(map(tuple, got)) == _expected(texts, 4, 85)


def test_texts_under_one_id_are_judged_one_by_one(spark):
    first, second = "a b c d e f g", "p q r s t u v"
    rows = [(1, first), (5, first), (5, second), (9, second), (5, None), (7, "other words entirely here")]
    got = signature_trees.similar_sets(spark.createDataFrame(rows, "doc_id long, text string"), 4, 0.85).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(1, 1), (5, 1), (5, 5), (9, 5), (7, 7)} and len(got) == 6
    assert signature_trees.similar_sets(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tree_finds_every_connection():
    rng = np.random.default_rng(8)
    base = [np.unique(rng.integers(1 << 60, size=n, dtype=np.uint64)) for n in (40, 44, 300)]
    sets = [np.unique(np.append(rng.permutation(b)[len(b) // 15 :], rng.integers(1 << 60, size=i % 4, dtype=np.uint64))) for i in range(150) for b in base]
    tree = signature_trees.SignatureTree(sets, np.arange(len(sets)), 0.8)
    links = list(tree.links())
    labels = np.arange(len(sets))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            shared = len(np.intersect1d(a, b))
            if 5 * shared >= 4 * (len(a) + len(b) - shared):
                labels[labels == labels[j]] = labels[i]
    same = lambda x: (x[:, None] == x[None, :])
    assert (same(tree.labels) == same(labels)).all()
    assert len(links) == len(sets) - len(set(labels))
