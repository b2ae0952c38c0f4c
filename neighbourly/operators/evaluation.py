"""Cross-validation of the neighbourhood recommender.

Users, not ratings, are assigned to k folds. In the fold where a user is a
test user, up to ten of that user's ratings are held out and predicted by a
model fitted on everything else. The error is a mean over folds of the mean
per-user RMSE.

Folds are a column, not a loop: every user is a test user exactly once, so
all folds are fitted in one plan by pairing each test user u with every
other user v over the ratings the fold of u may learn from (v's ratings,
minus v's held-out ones when v is a test user of the same fold). That is one
directed pass over the co-ratings instead of k full recomputations.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neighbourly.functions.columns import fold_of, item_order_key
from neighbourly.operators.predict import Formula, pair_evidence, predict
from neighbourly.operators.ranking import rank_within_groups
from neighbourly.operators.similarity import BLOCK_SIZE, blocked_item_join, pair_sums, similarity_from_sums
from neighbourly.operators.neighbours import top_neighbours

HOLD_OUT = 10


def kfold_splits(users: DataFrame, k: int = 5, seed: int = 1, by: list[str] | None = None) -> DataFrame:
    """(fold, user_id, is_test) for every user and every fold 0..k-1."""
    if k < 2:
        raise ValueError("k-fold cross-validation needs k >= 2")
    by = by or []
    distinct = users.select(*by, "user_id").distinct()
    return distinct.select(
        *by,
        "user_id",
        fold_of(F.col("user_id"), k, seed).alias("_own"),
        F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold"),
    ).select("fold", *by, "user_id", (F.col("fold") == F.col("_own")).alias("is_test"))


def order_key(order: str) -> Column:
    """Hold-out order: catalogue order of the movie, or time of rating with
    catalogue order breaking ties."""
    if order == "item":
        return F.struct(item_order_key(F.col("item_id")).alias("item"))
    if order == "time":
        return F.struct(F.col("rated_at").alias("time"), item_order_key(F.col("item_id")).alias("item"))
    raise ValueError(f"unknown hold-out order {order!r}")


def training_count(c: Column, rule: str, n: int = HOLD_OUT) -> Column:
    """How many of a user's c ratings train. 'last': the first max(c - n, 0)
    (two thirds of c in whole-number division is 0); 'two_thirds': the first
    max(c - n, floor(2c / 3))."""
    if rule == "last":
        return F.greatest(c - n, F.lit(0))
    if rule == "two_thirds":
        return F.greatest(c - n, F.floor(c * 2 / 3).cast("long"))
    raise ValueError(f"unknown hold-out rule {rule!r}")


def holdout_flags(
    ratings: DataFrame,
    order: str = "item",
    rule: str = "last",
    n: int = HOLD_OUT,
    by: list[str] | None = None,
) -> DataFrame:
    """The ratings with ``held_out``: true for the user's last ratings in
    hold-out order, as many as the rule leaves out of training.

    Either rule holds out at most n ratings, so only each user's last n rows
    are ranked; Spark limits them per map task before the shuffle, which
    keeps a user with a huge history from landing in one task.
    """
    by = by or []
    keyed = ratings.withColumn("_key", order_key(order))
    counts = ratings.groupBy(*by, "user_id").agg(F.count(F.lit(1)).alias("_c"))
    last = Window.partitionBy(*by, "user_id").orderBy(F.col("_key").desc())
    tail = keyed.withColumn("_from_end", F.row_number().over(last)).where(F.col("_from_end") <= n)
    held = (
        tail.join(counts, [*by, "user_id"])
        .where(F.col("_from_end") <= F.col("_c") - training_count(F.col("_c"), rule, n))
        .select(*by, "user_id", "item_id", F.lit(True).alias("held_out"))
    )
    return (
        ratings.join(held, [*by, "user_id", "item_id"], "left")
        .withColumn("held_out", F.coalesce(F.col("held_out"), F.lit(False)))
    )


def holdout_split(
    ratings: DataFrame,
    order: str = "item",
    rule: str = "last",
    n: int = HOLD_OUT,
) -> DataFrame:
    """Every rating with its 1-based position in hold-out order and whether
    it is held out (position after the training count)."""
    keyed = ratings.withColumn("_key", order_key(order))
    counts = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("_c"))
    placed = rank_within_groups(keyed, ["user_id"], [F.col("_key").asc()], "position")
    return placed.join(counts, "user_id").select(
        "user_id",
        "item_id",
        "rating",
        "position",
        (F.col("position") > training_count(F.col("_c"), rule, n)).alias("held_out"),
    )


def training_set(flagged: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Per fold, the ratings a model may learn from: all ratings of the other
    folds' users and the retained ratings of the fold's own users."""
    folds = F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold")
    return (
        flagged.withColumn("_own", fold_of(F.col("user_id"), k, seed))
        .select(folds, "user_id", "item_id", "rating", "_own", "held_out")
        .where(~((F.col("fold") == F.col("_own")) & F.col("held_out")))
        .select("fold", "user_id", "item_id", "rating")
    )


@dataclass(frozen=True)
class FoldModel:
    """What a fold's refitted model needs for scoring: neighbours of each
    test user, the ratings visible to it and the users' training means."""

    neighbours: DataFrame
    visible: DataFrame
    means: DataFrame
    requests: DataFrame


def refit_all_folds(
    flagged: DataFrame,
    k_neighbours: int = 5,
    folds: int = 5,
    seed: int = 1,
    by: list[str] | None = None,
    block_size: int = BLOCK_SIZE,
) -> FoldModel:
    """Fit one neighbourhood model per fold, all in one plan.

    ``flagged`` holds (by..., user_id, item_id, rating, held_out). Returns
    each test user's top neighbours in their own fold, the requests (held-out
    ratings) and the rating/mean tables the fold's predictions may use.
    """
    by = by or []
    rows = flagged.select(*by, "user_id", "item_id", "rating", "held_out").withColumn(
        "fold", fold_of(F.col("user_id"), folds, seed)
    )
    stats = rows.groupBy(*by, "user_id").agg(
        F.avg("rating").alias("mean_all"),
        F.avg(F.when(~F.col("held_out"), F.col("rating"))).alias("mean_kept"),
    )
    rows = rows.join(stats, [*by, "user_id"])
    left = rows.where(~F.col("held_out")).select(
        *by,
        "item_id",
        F.col("user_id").alias("user_a"),
        F.col("rating").alias("x"),
        F.col("fold").alias("fold_a"),
    )
    right = rows.select(
        *by,
        "item_id",
        F.col("user_id").alias("user_b"),
        F.col("rating").alias("y"),
        F.col("fold").alias("fold_b"),
        F.col("held_out").alias("held_b"),
        F.col("mean_all").alias("mean_all_b"),
        F.col("mean_kept").alias("mean_kept_b"),
    )
    joined = blocked_item_join(left, right, [*by, "item_id"], block_size=block_size)
    visible_pairs = joined.where(
        (F.col("user_a") != F.col("user_b"))
        & ~((F.col("fold_a") == F.col("fold_b")) & F.col("held_b"))
    )
    mean_b = F.when(F.col("fold_a") == F.col("fold_b"), F.col("mean_kept_b")).otherwise(F.col("mean_all_b"))
    sums = pair_sums(visible_pairs.withColumn("mean_b", mean_b), [*by, "user_a", "user_b"], ["mean_b"])
    edges = sums.select(
        *by,
        F.col("user_a").alias("user_id"),
        F.col("user_b").alias("neighbour_id"),
        "n_shared",
        similarity_from_sums().alias("similarity"),
        F.lit(None).cast("double").alias("neighbour_shared_mean"),
        F.col("mean_b").alias("neighbour_mean"),
    )
    neighbours = top_neighbours(edges, k_neighbours, by=by)
    requests = rows.where(F.col("held_out")).select(*by, "fold", "user_id", "item_id", "rating")
    visible = rows.select(*by, "user_id", "item_id", "rating", "fold", "held_out")
    means = stats.select(*by, "user_id", F.col("mean_kept").alias("mean_rating"))
    return FoldModel(neighbours=neighbours, visible=visible, means=means, requests=requests)


def fold_evidence(model: FoldModel, by: list[str] | None = None) -> DataFrame:
    """Evidence for each held-out rating from the test user's fold model:
    ratings of the user's neighbours on that movie which the fold may see."""
    by = by or []
    wanted = model.requests.select(*by, "user_id", "item_id", F.col("fold").alias("_fold"))
    candidates = model.neighbours.join(wanted, [*by, "user_id"])
    rated = model.visible.select(
        *by,
        F.col("user_id").alias("neighbour_id"),
        "item_id",
        "rating",
        F.col("fold").alias("_nfold"),
        F.col("held_out").alias("_nheld"),
    )
    user_mean = model.means.select(*by, "user_id", F.col("mean_rating").alias("user_mean"))
    return (
        candidates.join(rated, [*by, "neighbour_id", "item_id"])
        .where(~((F.col("_nfold") == F.col("_fold")) & F.col("_nheld")))
        .join(user_mean, [*by, "user_id"])
        .drop("_fold", "_nfold", "_nheld")
    )


def user_rmse(
    requests: DataFrame,
    predictions: DataFrame,
    by: list[str] | None = None,
) -> DataFrame:
    """Per (fold, test user): held-out ratings requested and predicted, the
    RMSE over the requested count (missing predictions add nothing but
    count) and the RMSE over the predicted count.

    ``requests`` holds (by..., fold, user_id, item_id, rating); predictions
    are matched on (by..., user_id, item_id), plus fold when they carry it.
    """
    by = by or []
    keys = [*by, "fold"] if "fold" in predictions.columns and "fold" not in by else list(by)
    err = F.col("rating") - F.col("prediction")
    joined = requests.join(
        predictions.select(*keys, "user_id", "item_id", "prediction"),
        [*keys, "user_id", "item_id"],
        "left",
    )
    group = by if "fold" in by else [*by, "fold"]
    sums = joined.groupBy(*group, "user_id").agg(
        F.count(F.lit(1)).alias("n_requested"),
        F.count("prediction").alias("n_predicted"),
        F.coalesce(F.sum(err * err), F.lit(0.0)).alias("_sse"),
    )
    return sums.select(
        *group,
        "user_id",
        "n_requested",
        "n_predicted",
        F.sqrt(F.col("_sse") / F.col("n_requested")).alias("rmse"),
        F.when(F.col("n_predicted") > 0, F.sqrt(F.col("_sse") / F.col("n_predicted"))).alias(
            "rmse_predicted"
        ),
    )


def fold_errors(user_errors: DataFrame, by: list[str] | None = None, column: str = "rmse") -> DataFrame:
    """Per fold with at least one scored user: the unweighted mean RMSE."""
    by = by or []
    scored = user_errors.where(F.col(column).isNotNull())
    return scored.groupBy(*by, "fold").agg(
        F.count(F.lit(1)).alias("n_users"), F.avg(column).alias("error")
    )


def overall_error(folds: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Mean of the fold errors (a mean of means) and the folds counted."""
    by = by or []
    return folds.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("n_folds"),
        F.sum("n_users").alias("n_users"),
        F.avg("error").alias("error"),
    )


def cross_validated_user_errors(
    ratings: DataFrame,
    method: str | Formula = "centered",
    k_neighbours: int = 5,
    order: str = "item",
    rule: str = "last",
    folds: int = 5,
    seed: int = 1,
    by: list[str] | None = None,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Per (fold, test user) errors of a model refitted on each fold."""
    by = by or []
    flagged = holdout_flags(ratings, order=order, rule=rule, by=by)
    model = refit_all_folds(flagged, k_neighbours, folds, seed, by=by, block_size=block_size)
    predictions = predict(fold_evidence(model, by), method, by=by, max_rank=k_neighbours)
    return user_rmse(model.requests, predictions, by=by)


def cross_validate(ratings: DataFrame, by: list[str] | None = None, **options) -> DataFrame:
    """One row (per ``by`` group): n_folds, n_users and the error."""
    errors = cross_validated_user_errors(ratings, by=by, **options)
    return overall_error(fold_errors(errors, by), by)


def cross_validate_methods(ratings: DataFrame, k_neighbours: int = 5, **options) -> DataFrame:
    """Errors of the weighted and the mean-centred formula under the same
    folds, hold-out and refitted neighbours."""
    flagged = holdout_flags(ratings, order=options.get("order", "item"), rule=options.get("rule", "last"))
    model = refit_all_folds(flagged, k_neighbours)
    evidence = fold_evidence(model)
    per_method = []
    for name, formula in (("centered", "centered"), ("weighted", "weighted")):
        predictions = predict(evidence, formula, max_rank=k_neighbours).withColumn("method", F.lit(name))
        per_method.append(predictions)
    predictions = per_method[0].unionByName(per_method[1])
    requests = model.requests.withColumn("method", F.explode(F.array(F.lit("centered"), F.lit("weighted"))))
    errors = user_rmse(requests, predictions, by=["method"])
    return overall_error(fold_errors(errors, ["method"]), ["method"]).select("method", "n_folds", "error")


def tune_neighbour_count(ratings: DataFrame, max_k: int = 10, **options) -> DataFrame:
    """Cross-validated mean-centred error for each neighbourhood size
    1..max_k, from one fit of the top max_k neighbours: evidence of the
    neighbour ranked r counts for every k >= r."""
    flagged = holdout_flags(ratings, order=options.get("order", "item"), rule=options.get("rule", "last"))
    model = refit_all_folds(flagged, max_k)
    evidence = fold_evidence(model).withColumn(
        "k", F.explode(F.sequence(F.col("rank"), F.lit(max_k)))
    )
    predictions = predict(evidence, "centered", by=["k"], max_rank=max_k)
    ks = F.explode(F.sequence(F.lit(1), F.lit(max_k))).alias("k")
    requests = model.requests.select(ks, "*")
    errors = user_rmse(requests, predictions, by=["k"])
    totals = overall_error(fold_errors(errors, ["k"]), ["k"])
    best = Window.orderBy(F.col("error").asc_nulls_last(), F.col("k").asc())
    return totals.withColumn("best", F.row_number().over(best) == 1).select("k", "n_folds", "error", "best")


def no_refit_user_errors(
    ratings: DataFrame,
    neighbours: DataFrame,
    means: DataFrame,
    method: str | Formula = "centered",
    folds: int = 5,
    seed: int = 1,
    max_rank: int | None = None,
) -> DataFrame:
    """Per-user errors when held-out ratings are scored by the model fitted
    on all ratings (which has seen them). ``max_rank``: the k of
    ``neighbours``, if known."""
    flagged = holdout_flags(ratings)
    requests = flagged.where(F.col("held_out")).select(
        fold_of(F.col("user_id"), folds, seed).alias("fold"), "user_id", "item_id", "rating"
    )
    evidence = pair_evidence(neighbours, ratings, means, requests)
    return user_rmse(requests, predict(evidence, method, max_rank=max_rank))


Splitter = Callable[[DataFrame], DataFrame]


def default_splitter(ratings: DataFrame, k: int = 5, seed: int = 1) -> DataFrame:
    """Five user folds (seed 1) and the last ten ratings in catalogue order
    held out: rows (fold, user_id, item_id, rating, role) with role 'train'
    or 'test'."""
    flagged = holdout_flags(ratings)
    with_fold = flagged.withColumn("_own", fold_of(F.col("user_id"), k, seed)).withColumn(
        "fold", F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    )
    role = F.when((F.col("fold") == F.col("_own")) & F.col("held_out"), F.lit("test")).otherwise(F.lit("train"))
    return with_fold.select("fold", "user_id", "item_id", "rating", role.alias("role"))


def evaluate_custom(ratings: DataFrame, splitter: Splitter, fit) -> DataFrame:
    """The cross-validation protocol for any splitter and any recommender.

    ``splitter(ratings)`` returns rows (fold, user_id, item_id, rating, role)
    with role 'train' or 'test'. ``fit(train)`` receives the training rows
    with a ``fold`` column and returns an object whose
    ``predict(pairs)`` maps (fold, user_id, item_id) rows to predictions
    with a ``prediction`` column. Folds are a column, so every fold is fitted
    and scored in one plan.
    """
    split = splitter(ratings)
    train = split.where(F.col("role") == "train").select("fold", "user_id", "item_id", "rating")
    test = split.where(F.col("role") == "test").select("fold", "user_id", "item_id", "rating")
    model = fit(train)
    predictions = model.predict(test.select("fold", "user_id", "item_id"))
    errors = user_rmse(test, predictions)
    return overall_error(fold_errors(errors))
