"""Positions within groups that may be very large.

A ranking window partitioned by user puts all of a user's rows into one
task; the bulk-import account alone holds a tenth of the feed. Here rows are
range-partitioned on (group, order) instead, so one group spreads over many
tasks. Each task numbers its slice of a group, slice sizes are summed into
offsets (a table with one row per slice), and position = offset + local
number.

Range boundaries come from a sample of the input, and a recomputed input may
arrive in another order and give other boundaries. The numbered slices are
therefore checkpointed once to the shared checkpoint folder, and both the
slice sizes and the final rows are read from that one copy; the checkpoint
also keeps a lost executor from forcing a recomputation with new slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from neighbourly.sources.tables import checkpoint_dir


def rank_within_groups(
    df: DataFrame,
    group: list[str],
    order: list[Column],
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1-based position of each row in its group under
    ``order`` (sort-order columns, which must make rows unique within a
    group)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(g).asc() for g in group], *order).withColumn(
        "_slice", F.spark_partition_id()
    )
    local = Window.partitionBy("_slice", *group).orderBy(*order)
    checkpoint_dir(spark)
    numbered = ranged.withColumn("_local", F.row_number().over(local)).checkpoint(eager=True)
    sizes = numbered.groupBy(*group, "_slice").agg(F.max("_local").alias("_size"))
    before = Window.partitionBy(*group).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    return (
        numbered.join(offsets, [*group, "_slice"])
        .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
        .drop("_slice", "_local", "_offset")
    )
