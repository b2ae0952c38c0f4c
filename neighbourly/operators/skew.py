"""Joins on keys that may hold a large share of all rows.

A heavy key is dealt into parts: one side of the join spreads its rows over
them, the other is copied to each, so every pair of rows still meets exactly
once. How many parts a key gets is looked up in a table of heavy keys only. Each
of them stands for thousands of rows, so that table is small: it is sent to the
rows, which need not move for the look-up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that a part of a heavy key may join to, about.
JOINED_ROWS = 1 << 21


def with_parts(rows: DataFrame, heavy: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_parts``, the number of parts of each row's key: as in ``heavy``
    (``keys``, _parts), else 1."""
    known = F.broadcast(heavy.select(*keys, F.col("_parts").alias("_known")))
    return (
        rows.join(known, keys, "left")
        .withColumn("_parts", F.coalesce(F.col("_known"), F.lit(1)).cast("int"))
        .drop("_known")
    )


def part_of(spread: str) -> Column:
    """The part that a row with ``_parts`` belongs to."""
    return F.pmod(F.xxhash64(spread), F.col("_parts")).cast("int")


def every_part() -> Column:
    """A copy of the row for each of its ``_parts``."""
    return F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))


def split_join(
    rows: DataFrame,
    partners: DataFrame,
    keys: list[str],
    spread: str,
    partners_spread: str,
    joined_rows: int = JOINED_ROWS,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join on ``keys``. A key that gives more than ``joined_rows`` rows
    has its ``rows`` dealt into parts by ``spread`` and its ``partners`` copied
    to each part, so a task builds about that many rows of it at most (or all
    partners of one row, if those are more). ``partners_spread`` names a column that
    differs between the partners of a key."""
    n = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    m = partners.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    product = F.col("_n").cast("double") * F.col("_m")
    parts = F.least(F.col("_n"), F.ceil(product / joined_rows))
    heavy = n.join(m, keys).where(product > joined_rows).select(*keys, parts.alias("_parts"))
    split = with_parts(rows, heavy, keys).withColumn("_part", part_of(spread)).drop("_parts")
    copied = with_parts(partners, heavy, keys).withColumn("_part", every_part()).drop("_parts")
    return split.join(copied, [*keys, "_part"], how).drop("_part")
