"""Per-user and per-movie aggregates over a ratings table.

Every function here is one grouped aggregate with partial (map-side)
aggregation, so a hot user or movie is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def user_means(ratings: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Each user's rating count and unrounded mean over all their ratings."""
    by = by or []
    return ratings.groupBy(*by, "user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")
    )


def user_profiles(ratings: DataFrame) -> DataFrame:
    """One row per user with all of that user's ratings, sorted by item_id.

    The row holds the whole profile by definition, so its size is that of
    the user's ratings; the bulk-import account makes one large row.
    """
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.sort_array(F.collect_list(F.struct("item_id", "rating"))).alias("ratings"),
    )


def item_profiles(ratings: DataFrame) -> DataFrame:
    """Inverted index: one row per movie with each rater and rating, sorted
    by user_id."""
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_raters"),
        F.sort_array(F.collect_list(F.struct("user_id", "rating"))).alias("raters"),
    )


def item_titles(current: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The smallest title, as text, among a movie's rows."""
    by = by or []
    return current.groupBy(*by, "item_id").agg(F.min("title").alias("title"))


def item_rating_stats(current: DataFrame) -> DataFrame:
    """Per movie: title, number of ratings and their mean, minimum and maximum."""
    return current.groupBy("item_id").agg(
        F.min("title").alias("title"),
        F.count(F.lit(1)).alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"),
    )


def co_rating_load(ratings: DataFrame) -> DataFrame:
    """Per movie, the number of rater pairs it adds to the similarity work
    and its share of the total; the largest rows are the hot movies."""
    counts = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_raters"))
    pairs = counts.withColumn("n_pairs", F.expr("n_raters * (n_raters - 1) div 2"))
    # The total is a scalar subquery: Spark runs it as its own small job and
    # inlines the value, so no row is joined against it.
    total = pairs.agg(F.sum("n_pairs")).scalar()
    return pairs.select(
        "item_id",
        "n_raters",
        "n_pairs",
        F.when(total > 0, F.col("n_pairs") / total).otherwise(F.lit(0.0)).alias("pair_share"),
    )


def user_rating_drift(submissions: DataFrame) -> DataFrame:
    """Per user: movies rated, movies rated more than once, and the mean and
    mean absolute change from the first to the current rating of the latter.

    ``submissions`` are valid feed rows, redelivered copies included: first and
    last do not depend on them, and a movie is re-rated when they differ.
    """
    when = F.struct("rated_at", "event_id", "rating")
    change = F.when(F.col("first.event_id") != F.col("last.event_id"), F.col("last.rating") - F.col("first.rating"))
    return (
        submissions.groupBy("user_id", "item_id")
        .agg(F.min(when).alias("first"), F.max(when).alias("last"))
        .select("user_id", change.alias("change"))
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("n_items"),
            F.count("change").alias("n_rerated"),
            F.avg("change").alias("mean_change"),
            F.avg(F.abs("change")).alias("mean_abs_change"),
        )
    )
