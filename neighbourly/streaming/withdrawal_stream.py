"""Ratings and withdrawals, streaming in side by side, as one current table.

Two bucketed tables are kept: the latest valid rating of every user and movie,
with whether it is withdrawn, and the marks of all withdrawals so far. Both are
maxima over what has arrived, so neither the order of the two streams, nor
where batches end, nor a batch applied twice makes a difference. A withdrawal
that arrives first leaves its mark, and the rating it covers comes in withdrawn.
A batch rewrites only the buckets of the ratings it can change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from neighbourly.sources import feed
from neighbourly.sources.buckets import BUCKETS, BucketedTable
from neighbourly.sources.withdrawals import MARKS_SCHEMA, merge_marks, with_withdrawn

STANDING_SCHEMA = (
    "user_id string, item_id string, title string, rating double, rated_at timestamp, event_id bigint, withdrawn boolean"
)


class StandingRatings:
    """The stored state of the stream under ``root``."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.ratings = BucketedTable(spark, f"{root}/ratings", STANDING_SCHEMA, ["user_id", "item_id"], buckets)
        self.marks = BucketedTable(spark, f"{root}/marks", MARKS_SCHEMA, ["user_id", "item_id"], buckets)

    def current(self) -> DataFrame:
        """Every user's current ratings that are not withdrawn."""
        return self.ratings.read().where(~F.col("withdrawn")).drop("withdrawn")

    def apply(self, events: DataFrame, retractions: DataFrame) -> None:
        """Take in some rows of the feed and some withdrawals."""
        asked = retractions.select("user_id", "item_id", "retracted_at")
        self.marks.update(self.marks.touched(asked), lambda stored: merge_marks(stored, asked))
        incoming = feed.valid_submissions(events)
        buckets = self.ratings.touched(incoming, asked.where("item_id is not null"))
        everything = asked.where("item_id is null").select("user_id").distinct()
        if not everything.isEmpty():
            buckets |= self.ratings.touched(self.ratings.read().join(everything, "user_id", "left_semi"))
        marks = self.marks.read()

        def merge(stored: DataFrame) -> DataFrame:
            latest = feed.latest_per_pair(stored.select(*feed.RATINGS_COLUMNS).unionByName(incoming))
            return with_withdrawn(latest.select(*feed.RATINGS_COLUMNS), marks)

        self.ratings.update(buckets, merge)


def start_withdrawal_stream(
    events: DataFrame, retractions: DataFrame, state: StandingRatings, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Keep ``state`` current from two streaming tables. With
    ``available_now`` the query takes in what has landed and stops."""
    both = events.select(F.struct(*events.columns).alias("event")).unionByName(
        retractions.select(F.struct(*retractions.columns).alias("retraction")), allowMissingColumns=True
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        state.apply(
            batch.where("event is not null").select("event.*"), batch.where("retraction is not null").select("retraction.*")
        )
        batch.unpersist()

    writer = both.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
