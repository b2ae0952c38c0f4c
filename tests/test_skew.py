"""Joins on heavy keys give the rows of a plain join, spread over tasks."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from neighbourly.operators import predict, similarity
from neighbourly.operators.skew import split_join, with_parts


@pytest.fixture
def shuffled(spark):
    """Joins as on large tables: shuffled, and no partitions merged."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield spark
    for name, value in before.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _model(spark):
    """User 'bulk' rated everything and is everybody's neighbour."""
    ratings = [("bulk", f"m{i}", float(i % 5)) for i in range(400)] + [(f"u{i}", f"m{i}", 3.0) for i in range(60)]
    near = [(f"u{i}", 1, "bulk", 9, 0.5, 2.0, 2.0) for i in range(60)] + [(f"u{i}", 2, f"u{i - 1}", 9, 0.25, 3.0, 3.0) for i in range(1, 60)]
    neighbours = "user_id string, rank int, neighbour_id string, n_shared long, similarity double, neighbour_shared_mean double, neighbour_mean double"
    means = [(u, 1, 3.0) for u in {r[0] for r in ratings}]
    return (
        spark.createDataFrame(near, neighbours),
        spark.createDataFrame(ratings, "user_id string, item_id string, rating double"),
        spark.createDataFrame(means, "user_id string, n_ratings long, mean_rating double"),
    )


def test_a_heavy_neighbours_evidence_spreads_over_tasks(shuffled):
    neighbours, ratings, means = _model(shuffled)
    evidence = predict.neighbour_ratings(neighbours, ratings, means, joined_rows=500)
    got = Counter((r.user_id, r.neighbour_id, r.item_id, r.rating) for r in evidence.collect())
    rated = Counter((f"u{i}", f"u{i - 1}", f"m{i - 1}", 3.0) for i in range(1, 60))
    rated.update((f"u{i}", "bulk", f"m{j}", float(j % 5)) for i in range(60) for j in range(400))
    assert got == rated
    sizes = [r["count"] for r in evidence.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < sum(sizes) / 3


def test_split_join_equals_a_plain_join_for_any_block_size(shuffled):
    left = shuffled.range(300).select((F.col("id") % 7 % 3).alias("k"), F.col("id").alias("a"))
    right = shuffled.range(50).select((F.col("id") % 4).alias("k"), F.col("id").alias("b"))
    plain = Counter(map(tuple, left.join(right, "k").select("k", "a", "b").collect()))
    for limit in (1, 40, 10**6):
        assert Counter(map(tuple, split_join(left, right, ["k"], "a", "b", limit).select("k", "a", "b").collect())) == plain


def test_raters_of_a_hot_movie_meet_once_in_many_tasks(shuffled):
    ratings = shuffled.range(120).select(F.col("id").cast("string").alias("user_id"), F.lit("hit").alias("item_id"), F.lit(4.0).alias("rating"))
    pairs = similarity.co_ratings(ratings, block_size=10)
    assert pairs.count() == pairs.distinct().count() == 120 * 119 // 2
    sizes = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 8 and max(sizes) < sum(sizes) / 3


def test_rows_do_not_move_to_learn_the_parts_of_their_key(shuffled):
    rows = shuffled.range(100).select((F.col("id") % 5).alias("k"), "id")
    heavy = shuffled.createDataFrame([(3, 4)], "k long, _parts int")
    found = with_parts(rows, heavy, ["k"])
    assert Counter((r.k, r["_parts"]) for r in found.collect()) == {(k, 4 if k == 3 else 1): 20 for k in range(5)}
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()
