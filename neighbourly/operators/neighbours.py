"""The user graph: directed similarity edges, top-k neighbours and lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOUR_COLUMNS = [
    "user_id",
    "rank",
    "neighbour_id",
    "n_shared",
    "similarity",
    "neighbour_shared_mean",
    "neighbour_mean",
]


def neighbour_edges(similarities: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Each similarity pair in both directions. An edge carries the
    neighbour's shared and overall means. One pass, no join."""
    by = by or []
    forward = F.struct(
        F.col("user_a").alias("user_id"),
        F.col("user_b").alias("neighbour_id"),
        F.col("shared_mean_b").alias("neighbour_shared_mean"),
        F.col("mean_b").alias("neighbour_mean"),
    )
    backward = F.struct(
        F.col("user_b").alias("user_id"),
        F.col("user_a").alias("neighbour_id"),
        F.col("shared_mean_a").alias("neighbour_shared_mean"),
        F.col("mean_a").alias("neighbour_mean"),
    )
    return similarities.select(*by, "n_shared", "similarity", F.inline(F.array(forward, backward))).select(
        *by, "user_id", "neighbour_id", "n_shared", "similarity", "neighbour_shared_mean", "neighbour_mean"
    )


def top_neighbours(
    edges: DataFrame,
    k: int = 5,
    by: list[str] | None = None,
    min_shared: int | None = None,
) -> DataFrame:
    """The k most similar other users of each user, by signed similarity,
    ties by neighbour_id as text; rank is 1..k.

    Spark plans ``row_number() <= k`` as a window group limit that also runs
    before the shuffle, so a user who is similar to everybody sends at most
    k rows per map task.
    """
    by = by or []
    usable = edges.where(F.col("similarity").isNotNull())
    if min_shared is not None:
        usable = usable.where(F.col("n_shared") >= min_shared)
    order = Window.partitionBy(*by, "user_id").orderBy(F.desc("similarity"), F.asc("neighbour_id"))
    return (
        usable.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(*by, *NEIGHBOUR_COLUMNS)
    )


def neighbour_lists(edges: DataFrame) -> DataFrame:
    """Adjacency list per user over all defined similarities, most similar
    first, ties by neighbour_id. Not truncated."""
    usable = edges.where(F.col("similarity").isNotNull())
    entry = F.struct(
        (F.lit(0.0) - F.col("similarity")).alias("order"),
        F.col("neighbour_id"),
        F.col("similarity"),
    )
    return usable.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_neighbours"),
        F.transform(
            F.sort_array(F.collect_list(entry)),
            lambda e: F.struct(e["neighbour_id"].alias("neighbour_id"), e["similarity"].alias("similarity")),
        ).alias("neighbours"),
    )


def mutual_neighbours(top: DataFrame) -> DataFrame:
    """Pairs of users who are in each other's top list."""
    a = top.select(
        F.col("user_id").alias("user_a"),
        F.col("neighbour_id").alias("user_b"),
        "similarity",
        F.col("rank").alias("rank_a"),
    )
    b = top.select(
        F.col("neighbour_id").alias("user_a"),
        F.col("user_id").alias("user_b"),
        F.col("rank").alias("rank_b"),
    )
    return a.where(F.col("user_a") < F.col("user_b")).join(b, ["user_a", "user_b"]).select(
        "user_a", "user_b", "similarity", "rank_a", "rank_b"
    )


def cold_start_users(ratings: DataFrame, edges: DataFrame, top: DataFrame) -> DataFrame:
    """Users without neighbours, with why: 'no_overlap' when they share no
    movie with anyone, 'undefined' when every similarity is undefined."""
    counts = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    served = top.select("user_id").distinct()
    overlapping = edges.select("user_id").distinct().withColumn("overlaps", F.lit(True))
    return (
        counts.join(served, "user_id", "left_anti")
        .join(overlapping, "user_id", "left")
        .select(
            "user_id",
            "n_ratings",
            F.when(F.col("overlaps"), F.lit("undefined")).otherwise(F.lit("no_overlap")).alias("reason"),
        )
    )


def similarity_histogram(similarities: DataFrame) -> DataFrame:
    """Pairs per tenth of similarity (1.0 counts in 0.9; undefined pairs in
    the null bucket), with the pairs resting on at most two shared movies."""
    tenths = F.floor(F.col("similarity").cast("decimal(6,3)") * 10)
    bucket = F.when(tenths.isNotNull(), (F.least(tenths, F.lit(9)).cast("decimal(6,1)") / 10).cast("double"))
    return (
        similarities.withColumn("bucket", bucket)
        .groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("n_pairs"),
            F.count(F.when(F.col("n_shared") <= 2, F.lit(1))).alias("n_small"),
        )
    )
