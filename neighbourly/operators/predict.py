"""Predicted ratings from neighbour evidence, and ranked recommendations.

Evidence is every rating by one of a user's neighbours, with the
neighbour's similarity and means attached. A prediction is an aggregate over
the evidence of one (user, movie). Similarities enter as integer thousandths,
so the divisor is exact and "the similarities cancel" is an exact test.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neighbourly.functions.columns import item_order_key, round3, similarity_weight
from neighbourly.operators.ranking import rank_within_groups
from neighbourly.operators.skew import JOINED_ROWS, split_join

#: Users with more ratings than this are bulk raters: for top lists, only those of
#: their ratings that can matter are looked up.
BULK_RATINGS = 2048

EVIDENCE_COLUMNS = [
    "user_id",
    "item_id",
    "neighbour_id",
    "rank",
    "similarity",
    "rating",
    "neighbour_shared_mean",
    "neighbour_mean",
    "user_mean",
]

Formula = Callable[[], Column]


def weighted_formula(max_rank: int | None = None) -> Column:
    """Similarity-weighted mean of the neighbours' ratings; null when the
    signed similarities sum to zero."""
    w = similarity_weight(F.col("similarity"))
    total = F.sum(w)
    return F.when(total != 0, F.sum(w * F.col("rating")) / total)


def rank_ordered_sum(term: Column, max_rank: int | None = None) -> Column:
    """Sum of ``term`` over a group's evidence rows, added in neighbour-rank
    order so that the floating-point result does not depend on row order.

    With ``max_rank`` (every rank is 1..max_rank, one row per rank, as in
    the evidence of a top-k model) the sum is max_rank conditional sums
    added in rank order, a plain hash aggregate; a missing rank adds 0.0,
    which changes nothing. Without it the terms are collected and sorted.
    """
    if max_rank is None:
        entries = F.array_sort(F.collect_list(F.struct(F.col("rank"), term.alias("term"))))
        return F.aggregate(entries, F.lit(0.0), lambda acc, x: acc + x["term"])
    total = F.lit(0.0)
    for r in range(1, max_rank + 1):
        total = total + F.coalesce(F.sum(F.when(F.col("rank") == r, term)), F.lit(0.0))
    return total


def centered_formula(max_rank: int | None = None) -> Column:
    """The user's mean plus the similarity-weighted deviation of each
    neighbour's rating from that neighbour's overall mean; null when the
    signed similarities sum to zero.

    The deviations are added in neighbour-rank order (at most k terms), so
    the floating-point result is the same whatever the partitioning.
    """
    w = similarity_weight(F.col("similarity"))
    total = F.sum(w)
    deviation = rank_ordered_sum(w * (F.col("rating") - F.col("neighbour_mean")), max_rank)
    return F.when(total != 0, F.max("user_mean") + deviation / total)


def absolute_weight_formula(max_rank: int | None = None) -> Column:
    """Mean-centred prediction normalised by the sum of absolute
    similarities (Resnick et al., 1994); null when no neighbour has a
    non-zero similarity. An example of a caller-supplied formula."""
    w = similarity_weight(F.col("similarity"))
    total = F.sum(F.abs(w))
    deviation = rank_ordered_sum(w * (F.col("rating") - F.col("neighbour_mean")), max_rank)
    return F.when(total != 0, F.max("user_mean") + deviation / total)


FORMULAS = {"weighted": weighted_formula, "centered": centered_formula}


def formula_of(method: str | Formula, max_rank: int | None = None) -> Formula:
    """A zero-argument formula: a built-in one by name (told the largest
    neighbour rank, when known) or the caller's own."""
    if isinstance(method, str):
        built_in = FORMULAS[method]
        return lambda: built_in(max_rank)
    return method


def neighbour_ratings(
    neighbours: DataFrame,
    ratings: DataFrame,
    means: DataFrame,
    by: list[str] | None = None,
    joined_rows: int = JOINED_ROWS,
) -> DataFrame:
    """Evidence: each rating of each of a user's neighbours, with rank,
    similarity, the neighbour's means and the user's own mean.

    The neighbour table has at most k rows per user, so the user's mean is
    attached there before the join with the ratings. The ratings of a neighbour
    whose followers and ratings would give more than ``joined_rows`` rows are
    dealt into parts, and only that neighbour's followers are copied to each.
    """
    by = by or []
    with_mean = neighbours.join(
        means.select(*by, "user_id", F.col("mean_rating").alias("user_mean")), [*by, "user_id"]
    )
    rated = ratings.select(*by, F.col("user_id").alias("neighbour_id"), "item_id", "rating")
    evidence = split_join(rated, with_mean, [*by, "neighbour_id"], "item_id", "user_id", joined_rows)
    return evidence.select(*by, *EVIDENCE_COLUMNS)


def top_list_evidence(
    neighbours: DataFrame,
    ratings: DataFrame,
    means: DataFrame,
    top: int,
    by: list[str] | None = None,
    exclude: DataFrame | None = None,
    bulk: int = BULK_RATINGS,
) -> DataFrame:
    """The evidence that decides each user's ``top`` movies by a built-in formula,
    without those in ``exclude`` (user_id, item_id).

    A user with thousands of ratings who is everybody's neighbour would give
    nearly all evidence. Where no other neighbour rated a movie, the prediction
    only rises with that user's rating, so the user's best ``top`` such movies
    are enough; they follow from the places that other movies take in the order
    of the ratings. Movies with more neighbours keep all their evidence, and so
    do users with several neighbours of this kind.
    """
    by = by or []
    of, rater = [*by, "user_id"], [*by, "neighbour_id"]
    rated = ratings.select(*by, F.col("user_id").alias("neighbour_id"), "item_id", "rating")
    raters = rated.groupBy(*rater).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > bulk).select(*rater)
    followers = neighbours.join(raters, rater, "left_semi").groupBy(*of).agg(
        F.count(F.lit(1)).alias("_n"), F.min("neighbour_id").alias("neighbour_id")
    )
    followers = followers.where(F.col("_n") == 1).drop("_n")
    follows = [*of, "neighbour_id"]
    evidence = neighbour_ratings(neighbours.join(followers, follows, "left_anti"), ratings, means, by)
    order = [F.desc("rating"), item_order_key(F.col("item_id")).desc()]
    best = rank_within_groups(rated.join(raters, rater, "left_semi"), rater, order, "place")

    taken = evidence.select(*of, "item_id")
    if exclude is not None:
        taken = taken.unionByName(exclude.select(*of, "item_id"))
    taken = taken.join(followers, of).distinct().join(best, [*rater, "item_id"])
    nth = F.row_number().over(Window.partitionBy(*follows).orderBy("place"))
    passed = taken.withColumn("_free", F.col("place") - nth).groupBy(*follows).agg(
        F.array(*[F.count_if(F.col("_free") < i) for i in range(1, top + 1)]).alias("_passed")
    )
    free = followers.join(passed, follows, "left").select(*follows, "_passed", F.explode(F.sequence(F.lit(1), F.lit(top))).alias("_i"))
    place = (F.col("_i") + F.coalesce(F.get("_passed", F.col("_i") - 1), F.lit(0))).cast("int")
    alone = free.select(*follows, place.alias("place")).join(best, [*rater, "place"])
    found = taken.select(*follows, "item_id", "rating").unionByName(alone.select(*follows, "item_id", "rating"))
    user_mean = means.select(*of, F.col("mean_rating").alias("user_mean"))
    found = found.join(neighbours, follows).join(user_mean, of)
    return evidence.unionByName(found.select(*by, *EVIDENCE_COLUMNS))


def predict(
    evidence: DataFrame,
    method: str | Formula = "centered",
    by: list[str] | None = None,
    max_rank: int | None = None,
) -> DataFrame:
    """One prediction per (user, movie) that some neighbour rated, with the
    number of neighbours behind it. Not rounded and not clamped.
    ``max_rank``: the largest neighbour rank in the evidence (k), if known."""
    by = by or []
    formula = formula_of(method, max_rank)
    return evidence.groupBy(*by, "user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_evidence"), formula().alias("prediction")
    )


def predict_both(evidence: DataFrame, by: list[str] | None = None, max_rank: int | None = None) -> DataFrame:
    """Both built-in predictions from one pass over the evidence."""
    by = by or []
    return evidence.groupBy(*by, "user_id", "item_id").agg(
        F.count(F.lit(1)).alias("n_evidence"),
        weighted_formula(max_rank).alias("weighted"),
        centered_formula(max_rank).alias("centered"),
    )


def pair_evidence(
    neighbours: DataFrame,
    ratings: DataFrame,
    means: DataFrame,
    pairs: DataFrame,
    by: list[str] | None = None,
) -> DataFrame:
    """Evidence restricted to requested (user, movie) pairs.

    The request is joined to the user's neighbours first and then to the
    ratings on (neighbour, movie), so only the ratings that can matter are
    touched and no neighbour becomes a hot key.
    """
    by = by or []
    wanted = pairs.select(*by, "user_id", "item_id").distinct()
    candidates = neighbours.join(wanted, [*by, "user_id"])
    rated = ratings.select(*by, F.col("user_id").alias("neighbour_id"), "item_id", "rating")
    user_mean = means.select(*by, "user_id", F.col("mean_rating").alias("user_mean"))
    return (
        candidates.join(rated, [*by, "neighbour_id", "item_id"])
        .join(user_mean, [*by, "user_id"])
        .select(*by, *EVIDENCE_COLUMNS)
    )


def predict_requests(
    requests: DataFrame,
    neighbours: DataFrame,
    ratings: DataFrame,
    means: DataFrame,
    max_rank: int | None = None,
) -> DataFrame:
    """Both predictions for every request row; null where none exists."""
    evidence = pair_evidence(neighbours, ratings, means, requests)
    predicted = predict_both(evidence, max_rank=max_rank).drop("n_evidence")
    return requests.select("request_id", "user_id", "item_id").join(
        predicted, ["user_id", "item_id"], "left"
    ).select("request_id", "user_id", "item_id", "weighted", "centered")


def recommend(
    predictions: DataFrame,
    top: int = 3,
    titles: DataFrame | None = None,
    exclude: DataFrame | None = None,
    by: list[str] | None = None,
) -> DataFrame:
    """Rank each user's movies with a defined prediction: prediction
    descending, ties later movie first in catalogue order; keep ranks
    1..top (all when top <= 0). score is the prediction to 3 decimals.

    ``exclude`` (user_id, item_id) rows, such as what the user already
    rated, are removed before ranking.
    """
    by = by or []
    candidates = predictions.where(F.col("prediction").isNotNull())
    if exclude is not None:
        candidates = candidates.join(
            exclude.select(*by, "user_id", "item_id"), [*by, "user_id", "item_id"], "left_anti"
        )
    order = [F.desc("prediction"), F.desc("_item_order")]
    keyed = candidates.withColumn("_item_order", item_order_key(F.col("item_id")))
    if top > 0:
        window = Window.partitionBy(*by, "user_id").orderBy(*order)
        ranked = keyed.withColumn("rank", F.row_number().over(window)).where(F.col("rank") <= top)
    else:
        ranked = rank_within_groups(
            keyed, [*by, "user_id"], [F.col("prediction").desc(), F.col("_item_order").desc()], "rank"
        )
    ranked = ranked.select(*by, "user_id", "rank", "item_id", round3(F.col("prediction")).alias("score"))
    if titles is None:
        return ranked
    return ranked.join(titles.select(*by, "item_id", "title"), [*by, "item_id"], "left").select(
        *by, "user_id", "rank", "item_id", "title", "score"
    )
