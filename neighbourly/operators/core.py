"""The densest part of a ratings table.

Users and movies with too few ratings are removed in turn until none is left.
Each pass only looks for those that have too few now, and is checkpointed, so
that a lost executor never repeats earlier passes. The result does not depend
on the order: it is the largest subset that meets both limits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from neighbourly.sources.tables import checkpoint_dir


def dense_core(ratings: DataFrame, user_least: int = 11, item_least: int = 2) -> DataFrame:
    """The largest subset of ``ratings`` (one row per user_id and item_id) in which every
    user has ``user_least`` rows and every movie ``item_least``, possibly empty.
    All columns stay as they are."""
    checkpoint_dir(ratings.sparkSession)
    pairs = ratings.select("user_id", "item_id").checkpoint()
    limits, settled = [("user_id", user_least), ("item_id", item_least)], 0
    while settled < len(limits):
        key, least = limits[0]
        few = pairs.groupBy(key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < least).select(key).checkpoint()
        if few.isEmpty():
            settled += 1
        else:
            pairs, settled = pairs.join(few, key, "left_anti").checkpoint(), 1
        limits.reverse()
    return ratings.join(pairs, ["user_id", "item_id"], "left_semi")
