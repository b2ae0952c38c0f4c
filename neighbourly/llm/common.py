"""Helpers shared by the operators of this package."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from neighbourly.sources.tables import checkpoint_dir, write_parquet


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the session's shared checkpoint folder and read it
    back: later steps start from files that survive a lost executor, scan
    only the columns they use and see the table's true size."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    return write_parquet(df, path, compression="zstd")


def running_offsets(totals: DataFrame, key: str, amount: str, within: list[str] | None = None) -> DataFrame:
    """Add ``offset``: the sum of ``amount`` over all smaller values of the
    integer column ``key`` (per ``within`` group). ``totals`` has one row per
    key. The sum runs over stretches of 4096 keys first, so that no task
    sorts more than one stretch or the short list of stretches."""
    within = within or []
    staged = totals.withColumn("_stretch", F.floor(F.col(key) / 4096).cast("long"))
    stretches = staged.groupBy(*within, "_stretch").agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy(*within).orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = stretches.select(*within, "_stretch", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    inside = Window.partitionBy(*within, "_stretch").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    return (
        staged.join(stretches, [*within, "_stretch"])
        .withColumn("offset", F.col("_base") + F.coalesce(F.sum(amount).over(inside), F.lit(0)))
        .drop("_stretch", "_base")
    )
