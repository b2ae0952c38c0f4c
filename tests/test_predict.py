"""Predictions, recommendations and the fitted model on small hand-made
ratings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import ratings_frame
from neighbourly.operators import predict
from neighbourly.operators.model import FittedNeighbourhoodModel, NeighbourhoodModel
from test_similarity import HAND_WORKED

EVIDENCE_SCHEMA = (
    "user_id string, item_id string, neighbour_id string, rank int, similarity double, rating double, "
    "neighbour_shared_mean double, neighbour_mean double, user_mean double"
)


def _evidence(spark, rows):
    return spark.createDataFrame(
        [("u", "i", f"n{r}", r, s, x, 0.0, m, 3.0) for r, (s, x, m) in enumerate(rows, 1)], EVIDENCE_SCHEMA
    )


def test_weighted_with_a_single_rater(spark):
    # Only one neighbour (similarity 0.22713, rounded to 0.227) rated the item.
    out = predict.predict(_evidence(spark, [(0.227, 5.0, 4.0)]), "weighted").collect()[0]
    assert out.prediction == pytest.approx(5.0)


def test_weighted_ignores_neighbours_without_the_rating(spark):
    ev = _evidence(spark, [(0.5, 3.0, 3.0), (1.0, 4.0, 3.0), (0.5, 3.0, 3.0)])
    assert predict.predict(ev, "weighted").collect()[0].prediction == pytest.approx(3.5)


def test_weights_that_cancel_give_null(spark):
    ev = _evidence(spark, [(0.1, 4.0, 3.0), (0.2, 2.0, 3.0), (-0.3, 5.0, 3.0)])
    row = predict.predict_both(ev).collect()[0]
    assert row.weighted is None and row.centered is None


EXPECTED_A = {
    "1": (10.0, 8.3),
    "2": (1.0, -0.7),
    "3": (7.0, 5.3),
    "4": (None, None),
    "5": (6.0, 8.7),
}


def test_hand_worked_predictions(spark):
    model = NeighbourhoodModel(k=5).fit(ratings_frame(spark, HAND_WORKED))
    both = predict.predict_both(model.evidence()).where("user_id = 'a'").collect()
    got = {r.item_id: (r.weighted, r.centered) for r in both}
    assert set(got) == set(EXPECTED_A)
    for item, (w, c) in EXPECTED_A.items():
        if w is None:
            assert got[item] == (None, None)
        else:
            assert got[item][0] == pytest.approx(w, abs=1e-9)
            assert got[item][1] == pytest.approx(c, abs=1e-9)


def test_hand_worked_top_three(spark):
    model = NeighbourhoodModel(k=5).fit(ratings_frame(spark, HAND_WORKED))
    for method, expected in [("weighted", ["1", "3", "5"]), ("centered", ["5", "1", "3"])]:
        top = model.recommend(top=3, method=method).where("user_id = 'a'").orderBy("rank").collect()
        assert [r.item_id for r in top] == expected
        assert [r.rank for r in top] == [1, 2, 3]


def test_requested_pairs_always_get_a_row(spark):
    model = NeighbourhoodModel(k=5).fit(ratings_frame(spark, HAND_WORKED))
    pairs = spark.createDataFrame(
        [("a", "1"), ("a", "7"), ("zz", "1"), ("a", "4")], "user_id string, item_id string"
    )
    out = {(r.user_id, r.item_id): r.prediction for r in model.predict(pairs).collect()}
    assert out[("a", "1")] == pytest.approx(8.3)
    assert out[("a", "7")] is None and out[("zz", "1")] is None and out[("a", "4")] is None


def test_custom_formula_is_used(spark):
    model = NeighbourhoodModel(k=5).fit(ratings_frame(spark, HAND_WORKED))
    counted = model.predict_all(method=lambda: F.count(F.lit(1)).cast("double"))
    row = counted.where("user_id = 'a' and item_id = '1'").collect()[0]
    assert row.prediction == 3.0


def test_model_round_trip(spark, tmp_path):
    model = NeighbourhoodModel(k=5).fit(ratings_frame(spark, HAND_WORKED))
    model.save(str(tmp_path / "model"))
    loaded = FittedNeighbourhoodModel.load(spark, str(tmp_path / "model"))
    cols = ["user_id", "item_id", "prediction"]
    a = model.predict_all().select(cols)
    b = loaded.predict_all().select(cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_recommend_can_exclude_rated_items(spark):
    r = ratings_frame(spark, HAND_WORKED)
    model = NeighbourhoodModel(k=5).fit(r)
    top = predict.recommend(model.predict_all(), top=3, exclude=r).where("user_id = 'a'").collect()
    assert {x.item_id for x in top} == {"5"}


def test_rank_bounded_sum_equals_collected_sum(spark):
    # Terms chosen so that floating-point addition order matters.
    rows = [("u", "i", f"n{r}", r, s, x, 0.0, m, 3.0) for r, s, x, m in
            [(1, 0.9, 5.0, 3.3333333333333335), (2, 0.7, 1.0, 2.1), (4, -0.3, 4.5, 4.7), (5, 0.1, 0.5, 1.05)]]
    ev = spark.createDataFrame(rows, EVIDENCE_SCHEMA)
    generic = predict.predict(ev, "centered").collect()[0].prediction
    bounded = predict.predict(ev, "centered", max_rank=5).collect()[0].prediction
    assert generic == bounded
    plan = predict.predict(ev, "centered", max_rank=5)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("exclude_rated", [False, True])
def test_top_lists_need_few_ratings_of_a_bulk_rater(spark, exclude_rated):
    # Everybody's neighbour "all" rated 300 movies; the others rated 12 each. Ratings are made up for the test.
    rows = [("all", str(i), 0.5 + i * 7 % 10 / 2) for i in range(300)]
    rows += [(f"u{u}", str((u * 37 + i * i) % 320), 0.5 + (u + i * 3) % 10 / 2) for u in range(12) for i in range(12)]
    ratings = ratings_frame(spark, rows).dropDuplicates(["user_id", "item_id"]).cache()
    users = [f"u{u}" for u in range(12)]
    near = [(u, 1, "all", 5, 0.9 if n % 3 else -0.4, 3.0, 2.7) for n, u in enumerate(users)]
    near += [(u, r, users[(n + r) % 12], 4, 0.9 - r / 7, 3.0, 2.9) for n, u in enumerate(users) for r in (2, 3)]
    near = spark.createDataFrame(
        near, "user_id string, rank int, neighbour_id string, n_shared long, similarity double, neighbour_shared_mean double, neighbour_mean double"
    )
    means = ratings.groupBy("user_id").agg(F.avg("rating").alias("mean_rating"))
    exclude = ratings if exclude_rated else None
    some = predict.top_list_evidence(near, ratings, means, 3, exclude=exclude, bulk=100)
    every = predict.neighbour_ratings(near, ratings, means)
    assert some.where("neighbour_id = 'all'").count() < every.where("neighbour_id = 'all'").count() / 5
    for method in ("weighted", "centered"):
        lists = [
            sorted(predict.recommend(predict.predict(e, method, max_rank=3), 3, exclude=exclude).collect()) for e in (some, every)
        ]
        assert len(lists[0]) == 36 and lists[0] == lists[1]
