"""Rating matrices as CSV files on any Spark-readable path.

The same two layouts as the survey tables: ``user_rows`` (a line per user,
a column per movie label) and ``item_rows`` (a line per movie label, a
column per user id, blank first header cell). Spark's CSV reader splits the
files in parallel; every cell is read as text, so ids such as ``007`` stay
verbatim and no column type is guessed. The wide frame is unpivoted without
naming its columns, so headers with dots, colons or quotes need no escaping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from neighbourly.functions.columns import clean_rating, label_item_id, label_title

USER_ROWS = "user_rows"
ITEM_ROWS = "item_rows"


def read_wide_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headered CSV with every cell as a string; ``""`` inside quotes is a
    quote, empty cells are null. The header of the first file names the
    columns, so the files under one path must share one header (one survey
    file, or copies of one layout)."""
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )


def unpivot_wide(wide: DataFrame) -> DataFrame:
    """(row_key, column_key, raw): the first column is the row key, every
    other cell is paired with its header; empty cells are kept as null."""
    key = wide.columns[0]
    renamed = wide.withColumnRenamed(key, "row_key")
    return renamed.unpivot(["row_key"], None, "column_key", "raw")


def read_matrix_csv(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Long rows (user_id, item_id, title, rating) of the CSV files at
    ``path``, unrated and unreadable cells kept as null ratings."""
    cells = unpivot_wide(read_wide_csv(spark, path))
    if layout == USER_ROWS:
        user, label = F.col("row_key"), F.col("column_key")
    elif layout == ITEM_ROWS:
        user, label = F.col("column_key"), F.col("row_key")
    else:
        raise ValueError(f"unknown layout {layout!r}")
    return cells.where(F.col("row_key").isNotNull()).select(
        user.alias("user_id"),
        label_item_id(label).alias("item_id"),
        label_title(label).alias("title"),
        clean_rating(F.col("raw")).alias("rating"),
    )


def read_user_matrix(spark: SparkSession, path: str) -> DataFrame:
    return read_matrix_csv(spark, path, USER_ROWS)


def read_item_matrix(spark: SparkSession, path: str) -> DataFrame:
    return read_matrix_csv(spark, path, ITEM_ROWS)
