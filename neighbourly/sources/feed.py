"""The rating feed: validation, redelivery removal and current ratings.

A feed row is a single rating submission. Copies of a row share its
``event_id``; a user may rate the same movie again, and the row with the
latest ``rated_at`` (ties: larger ``event_id``) is the current rating. The
current ratings form the table R that every feed-based job starts from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from neighbourly.functions.columns import clean_rating, label_item_id, label_title

FEED_COLUMNS = ["event_id", "user_id", "item_label", "rating_text", "rated_at", "received_at", "channel"]
RATINGS_COLUMNS = ["user_id", "item_id", "title", "rating", "rated_at", "event_id"]


def rejection_reason(events: DataFrame) -> Column:
    """Why a feed row is invalid, or null when it is valid; the first reason
    that applies wins."""
    return (
        F.when(F.col("user_id").isNull(), F.lit("no_user"))
        .when(F.col("item_label").isNull(), F.lit("no_label"))
        .when(F.instr(F.col("item_label"), ":") == 0, F.lit("no_item_id"))
        .when(clean_rating(F.col("rating_text")).isNull(), F.lit("bad_rating"))
    )


def dedupe_feed(events: DataFrame) -> DataFrame:
    """One row per submission: redelivered copies share an event_id and are
    identical, so any one of them stands for all."""
    return events.select(*FEED_COLUMNS).dropDuplicates(["event_id"])


def clean_ratings(events: DataFrame) -> DataFrame:
    """Each submission's rating text with its numeric value (null when
    unreadable)."""
    return (
        dedupe_feed(events)
        .select("event_id", "rating_text")
        .withColumn("rating", clean_rating(F.col("rating_text")))
    )


def feed_quarantine(events: DataFrame) -> DataFrame:
    """Invalid submissions, once each, with the reason for rejection. Copies are
    identical, so valid rows go before copies are brought together."""
    invalid = events.where(rejection_reason(events).isNotNull())
    return (
        dedupe_feed(invalid)
        .withColumn("reason", rejection_reason(invalid))
        .select("event_id", "user_id", "item_label", "rating_text", "received_at", "reason")
    )


def valid_submissions(events: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Valid feed rows parsed into ids, title and rating, with the feed columns
    named in ``keep``. Copies are kept: every later step is insensitive to
    them."""
    return events.where(rejection_reason(events).isNull()).select(
        "user_id",
        label_item_id(F.col("item_label")).alias("item_id"),
        label_title(F.col("item_label")).alias("title"),
        clean_rating(F.col("rating_text")).alias("rating"),
        "rated_at",
        "event_id",
        *(keep or []),
    )


def latest_per_pair(rows: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Keep, per (user_id, item_id), the row with the latest rated_at, ties by
    the larger event_id.

    A max over a struct is an ordinary aggregate, so Spark combines it
    map-side before the shuffle and the result does not depend on row order,
    copies or partitioning.
    """
    keys = keys or ["user_id", "item_id"]
    best = F.max(F.struct("rated_at", "event_id", "rating", "title")).alias("best")
    return rows.groupBy(*keys).agg(best).select(
        *keys,
        F.col("best.title").alias("title"),
        F.col("best.rating").alias("rating"),
        F.col("best.rated_at").alias("rated_at"),
        F.col("best.event_id").alias("event_id"),
    )


def ingest_rating_feed(events: DataFrame) -> DataFrame:
    """The current ratings table R: one row per (user_id, item_id) with its
    latest valid rating, title, rated_at and event_id."""
    return latest_per_pair(valid_submissions(events)).select(*RATINGS_COLUMNS)


def ratings_of(current: DataFrame) -> DataFrame:
    """The three columns the recommender works on."""
    return current.select("user_id", "item_id", "rating")
