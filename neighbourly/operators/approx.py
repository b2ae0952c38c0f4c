"""Approximate operators: cheaper answers with a stated error.

- distinct raters per movie with HyperLogLog++ (approx_count_distinct),
- median rating per movie with Spark's percentile sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Base-2 logarithm of the buckets of the distinct-count sketch; small counts
# are exact and large ones within about 1%.
RATER_COUNT_BUCKETS = 14

# Rank accuracy of the median sketch: rank error at most n / accuracy.
MEDIAN_ACCURACY = 10000


def approx_item_raters(valid_rows: DataFrame, buckets: int = RATER_COUNT_BUCKETS) -> DataFrame:
    """Estimated distinct raters per movie in one aggregate pass over the
    raw valid rows (copies and re-ratings included)."""
    return valid_rows.groupBy("item_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(buckets))).cast("long").alias("n_raters")
    )


def approx_item_median(ratings: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Exact rating count and an approximate median (one of the movie's
    ratings) per movie."""
    return ratings.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.percentile_approx("rating", 0.5, accuracy).alias("median_rating"),
    )
