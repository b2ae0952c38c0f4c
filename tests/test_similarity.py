"""Pearson similarity, neighbours and the user graph on small hand-made
ratings, including the classic worked examples."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import ratings_frame
from neighbourly.operators import neighbours, similarity


def _sim_of(spark, a: dict, b: dict, **kw):
    rows = [("A", str(i), float(r)) for i, r in a.items()] + [("B", str(i), float(r)) for i, r in b.items()]
    out = similarity.pearson_similarity(ratings_frame(spark, rows), **kw).collect()
    assert len(out) == 1
    return out[0]


@pytest.mark.parametrize(
    "a,b,expected",
    [
        ({2: 5, 3: 2, 4: 8, 5: 7, 6: 1}, {1: 2, 2: 3, 3: 4, 4: 5, 5: 6, 6: 1}, (0.793, 4.6, 3.8, 4.6, 3.5)),
        ({1: 2, 23: 5, 8: 8, 22: 1, 7: 7}, {1: 2, 23: 5, 8: 8, 22: 1, 7: 7}, (1.0, 4.6, 4.6, 4.6, 4.6)),
        ({1: 2, 2: 0}, {1: -1, 2: 6}, (-1.0, 1.0, 2.5, 1.0, 2.5)),
    ],
)
def test_keyed_similarity_values(spark, a, b, expected):
    row = _sim_of(spark, a, b)
    got = (row.similarity, row.shared_mean_a, row.shared_mean_b, row.mean_a, row.mean_b)
    assert got == pytest.approx(expected, abs=1e-9)


def test_dense_vectors_give_the_same_similarity(spark):
    vectors = spark.createDataFrame(
        [("A", [None, 2.0, 5.0, 7.0, 1.0, 8.0]), ("B", [2.0, 4.0, 3.0, 6.0, 1.0, 5.0])],
        "user_id string, ratings array<double>",
    )
    row = similarity.pearson_similarity_dense(vectors).collect()[0]
    got = (row.similarity, row.shared_mean_a, row.shared_mean_b, row.mean_a, row.mean_b)
    assert got == pytest.approx((0.793, 4.6, 3.8, 4.6, 3.5), abs=1e-9)


def test_undefined_similarity_is_null_not_nan(spark):
    constant = _sim_of(spark, {1: 3, 2: 3, 3: 3}, {1: 1, 2: 4, 3: 5})
    assert constant.similarity is None
    single = _sim_of(spark, {1: 3}, {1: 4})
    assert single.similarity is None and single.n_shared == 1


HAND_WORKED = [
    ("a", "1", 5.0), ("a", "2", 3.0), ("a", "3", 4.0),
    ("b", "1", 4.0), ("b", "2", 2.0), ("b", "3", 3.0), ("b", "4", 5.0),
    ("c", "1", 1.0), ("c", "2", 3.0), ("c", "3", 2.0), ("c", "4", 2.0), ("c", "5", 4.0),
    ("d", "1", 3.0), ("d", "2", 3.0), ("d", "3", 3.0), ("d", "6", 3.0),
    ("e", "7", 4.0),
    ("f", "1", 4.0), ("f", "2", 3.0), ("f", "3", 5.0), ("f", "5", 2.0),
]


def test_hand_worked_neighbours(spark):
    r = ratings_frame(spark, HAND_WORKED)
    sims = similarity.pearson_similarity(r)
    top = neighbours.top_neighbours(neighbours.neighbour_edges(sims), k=5)
    of_a = [(x.neighbour_id, x.similarity) for x in top.where("user_id = 'a'").orderBy("rank").collect()]
    assert of_a == [("b", 1.0), ("f", 0.5), ("c", -1.0)]


def test_similarity_is_symmetric_and_bounded(spark):
    r = ratings_frame(spark, HAND_WORKED)
    edges = neighbours.neighbour_edges(similarity.pearson_similarity(r))
    rows = {(e.user_id, e.neighbour_id): e.similarity for e in edges.collect()}
    for (u, v), s in rows.items():
        assert rows[(v, u)] == s
        assert s is None or -1.0 <= s <= 1.0


def test_blocked_join_equals_plain_join(spark):
    # A hot movie rated by everybody plus scattered ones; a tiny block size
    # forces the hot movie through the blocked path.
    rows = [(f"u{u:02d}", "hot", float(1 + (u * 7) % 9) / 2) for u in range(40)]
    rows += [(f"u{u:02d}", f"m{u % 5}", float(1 + (u * 3) % 9) / 2) for u in range(40)]
    r = ratings_frame(spark, rows)
    blocked = similarity.pearson_similarity(r, block_size=3)
    plain = similarity.pearson_similarity(r, block_size=10_000)
    cols = ["user_a", "user_b", "n_shared", "similarity", "shared_mean_a", "shared_mean_b", "mean_a", "mean_b"]
    assert blocked.select(cols).exceptAll(plain.select(cols)).count() == 0
    assert plain.select(cols).exceptAll(blocked.select(cols)).count() == 0
    # brute force: every pair sharing a movie appears exactly once
    by_user = {}
    for u, i, _ in rows:
        by_user.setdefault(u, set()).add(i)
    users = sorted(by_user)
    expected = {(a, b) for x, a in enumerate(users) for b in users[x + 1:] if by_user[a] & by_user[b]}
    assert {(x.user_a, x.user_b) for x in blocked.collect()} == expected


def test_all_pairs_include_pairs_without_overlap(spark):
    r = ratings_frame(spark, HAND_WORKED)
    allp = similarity.pearson_similarity_all_pairs(r)
    assert allp.count() == 15
    ae = allp.where("user_a = 'a' and user_b = 'e'").collect()[0]
    assert ae.n_shared == 0 and ae.similarity is None and ae.mean_b == 4.0


def test_user_pairs_compare_ids_as_text(spark):
    users = spark.createDataFrame([("3712",), ("89",), ("1",)], "user_id string")
    pairs = {(p.user_a, p.user_b) for p in similarity.user_pairs(users).collect()}
    assert pairs == {("1", "3712"), ("1", "89"), ("3712", "89")}


def test_no_cartesian_product_in_similarity_plan(spark):
    r = ratings_frame(spark, HAND_WORKED)
    plan = similarity.pearson_similarity(r)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_ratings_are_added_up_where_their_pair_is_gathered(spark):
    pairs = spark.createDataFrame([("a", "b", 1.0, 2.0), ("a", "b", 3.0, 2.5), ("a", "c", 1.0, 5.0)], "user_a string, user_b string, x double, y double")
    sums = similarity.pair_sums(pairs, ["user_a", "user_b"], [])
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan[plan.index("Exchange"):]
    assert {(r.user_b, r.n_shared, r.sx, r.sxy) for r in sums.collect()} == {("b", 2, 4.0, 9.5), ("c", 1, 1.0, 5.0)}
