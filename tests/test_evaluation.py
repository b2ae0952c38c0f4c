"""Cross-validation: folds, hold-out, training sets, RMSE, and the one-plan
refit of all folds checked against fitting each fold separately."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import ratings_frame
from neighbourly.functions.columns import fold_of
from neighbourly.operators import evaluation, predict
from neighbourly.operators.model import NeighbourhoodModel


def _generated_ratings(spark, n_users=30, n_items=20):
    # Deterministic made-up ratings: every user rates most movies, so most
    # users have more than ten ratings and keep some for training.
    rows = []
    for u in range(n_users):
        for i in range(n_items):
            if (u * 7 + i * 3) % 5 == 0:
                continue
            rows.append((f"u{u}", str(i), float(1 + (u * i + u + 2 * i) % 9) / 2))
    return ratings_frame(spark, rows)


def test_rmse_of_partial_predictions(spark):
    requests = spark.createDataFrame(
        [(0, "u", "1", 3.0), (0, "u", "3", 4.0), (0, "u", "5", 2.0)],
        "fold int, user_id string, item_id string, rating double",
    )
    preds = spark.createDataFrame(
        [("u", "1", 3.0), ("u", "3", 2.0), ("u", "5", 3.0)], "user_id string, item_id string, prediction double"
    )
    row = evaluation.user_rmse(requests, preds).collect()[0]
    assert row.rmse == pytest.approx(1.2909944487358056, abs=1e-12)


def test_missing_predictions_count_in_the_divisor(spark):
    requests = spark.createDataFrame(
        [(0, "u", "1", 3.0), (0, "u", "2", 5.0)], "fold int, user_id string, item_id string, rating double"
    )
    preds = spark.createDataFrame([("u", "1", 1.0)], "user_id string, item_id string, prediction double")
    row = evaluation.user_rmse(requests, preds).collect()[0]
    assert (row.n_requested, row.n_predicted) == (2, 1)
    assert row.rmse == pytest.approx(math.sqrt(4 / 2))
    assert row.rmse_predicted == pytest.approx(2.0)


def test_folds_partition_the_users(spark):
    users = spark.createDataFrame([(str(u),) for u in range(1, 1001)], "user_id string")
    splits = evaluation.kfold_splits(users, k=5, seed=1)
    rows = splits.collect()
    assert {r.fold for r in rows} == set(range(5))
    tests = {}
    for r in rows:
        if r.is_test:
            assert r.user_id not in tests
            tests[r.user_id] = r.fold
    assert len(tests) == 1000
    sizes = [sum(1 for f in tests.values() if f == k) for k in range(5)]
    assert min(sizes) > 150
    with pytest.raises(ValueError):
        evaluation.kfold_splits(users, k=1)


def test_holdout_keeps_the_first_ratings_in_catalogue_order(spark):
    rows = [("u", str(i), 3.0) for i in [1, 2, 10, 3, 20, 4, 5, 6, 7, 8, 9, 11]] + [("v", "1", 4.0)]
    split = evaluation.holdout_split(ratings_frame(spark, rows)).collect()
    held_u = sorted((r.position, r.item_id) for r in split if r.user_id == "u" and r.held_out)
    assert [i for _, i in held_u] == ["3", "4", "5", "6", "7", "8", "9", "10", "11", "20"]
    assert [r.held_out for r in split if r.user_id == "v"] == [True]


def test_two_thirds_rule_keeps_more_training(spark):
    rows = [("u", str(i), 3.0) for i in range(12)]
    split = evaluation.holdout_split(ratings_frame(spark, rows), rule="two_thirds").collect()
    assert sum(r.held_out for r in split) == 4


def test_training_set_and_holdout_partition_each_fold(spark):
    r = _generated_ratings(spark)
    flagged = evaluation.holdout_flags(r)
    train = evaluation.training_set(flagged)
    total = r.count()
    n_held = flagged.where("held_out").count()
    per_fold = {x.fold: x["count"] for x in train.groupBy("fold").count().collect()}
    # each user is a test user in exactly one fold, so the held-out ratings
    # leave the training data exactly once over all folds
    assert sum(per_fold.values()) == 5 * total - n_held


def _brute_force_errors(spark, ratings, method="centered"):
    """Fit a model on each fold's training set separately and score the
    held-out ratings of that fold's test users."""
    flagged = evaluation.holdout_flags(ratings)
    train = evaluation.training_set(flagged)
    splits = evaluation.kfold_splits(ratings.select("user_id"))
    out = {}
    for fold in range(5):
        fold_train = train.where(F.col("fold") == fold).drop("fold")
        model = NeighbourhoodModel(k=5).fit(fold_train)
        tests = splits.where((F.col("fold") == fold) & F.col("is_test")).select("user_id")
        requests = flagged.where("held_out").join(tests, "user_id").select("user_id", "item_id", "rating")
        predicted = model.predict(requests.select("user_id", "item_id"), method=method)
        errs = evaluation.user_rmse(requests.withColumn("fold", F.lit(fold)), predicted).collect()
        for e in errs:
            out[(fold, e.user_id)] = (e.n_requested, e.n_predicted, e.rmse)
    return out


def test_one_plan_refit_equals_separate_fits(spark):
    r = _generated_ratings(spark)
    expected = _brute_force_errors(spark, r)
    got = {
        (e.fold, e.user_id): (e.n_requested, e.n_predicted, e.rmse)
        for e in evaluation.cross_validated_user_errors(r).collect()
    }
    assert set(got) == set(expected)
    for key, (n_req, n_pred, rmse) in expected.items():
        assert got[key][:2] == (n_req, n_pred)
        assert got[key][2] == pytest.approx(rmse, abs=1e-9)


def test_held_out_ratings_do_not_leak_into_their_fold(spark):
    """Other values for all held-out ratings of one fold change none of its predictions."""
    r = _generated_ratings(spark)
    flagged = evaluation.holdout_flags(r).withColumn("fold", fold_of(F.col("user_id"), 5, 1))
    fold = flagged.where("held_out").first().fold
    other = F.when(F.col("rating") < 3, 5.0).otherwise(0.5)
    changed = flagged.withColumn("rating", F.when(F.col("held_out") & (F.col("fold") == fold), other).otherwise(F.col("rating")))

    def predictions(flagged):
        evidence = evaluation.fold_evidence(evaluation.refit_all_folds(flagged.drop("fold")))
        both = predict.predict_both(evidence).withColumn("fold", fold_of(F.col("user_id"), 5, 1))
        return {(x.fold, x.user_id, x.item_id): (x.weighted, x.centered) for x in both.collect()}

    before, after = predictions(flagged), predictions(changed)
    own = {key: value for key, value in before.items() if key[0] == fold}
    assert own and own == {key: value for key, value in after.items() if key[0] == fold}
    assert before != after


def test_cross_validate_is_a_mean_of_fold_means(spark):
    r = _generated_ratings(spark)
    errors = evaluation.cross_validated_user_errors(r).collect()
    folds = {}
    for e in errors:
        folds.setdefault(e.fold, []).append(e.rmse)
    expected = sum(sum(v) / len(v) for v in folds.values()) / len(folds)
    row = evaluation.cross_validate(r).collect()[0]
    assert row.n_folds == len(folds)
    assert row.error == pytest.approx(expected, abs=1e-12)


def test_refit_sends_one_mean_with_each_pair(spark, monkeypatch):
    carried = []
    sums = evaluation.pair_sums
    monkeypatch.setattr(evaluation, "pair_sums", lambda pairs, keys, carry: carried.append(carry) or sums(pairs, keys, carry))
    flagged = _generated_ratings(spark, 4, 5).withColumn("held_out", F.lit(False))
    evaluation.refit_all_folds(flagged)
    assert carried == [["mean_b"]]
