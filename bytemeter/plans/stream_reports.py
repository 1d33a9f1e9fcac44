"""Audits of the streaming totals, computed in batch from the recorded feed.

They replay the stream's hourly micro-batches and watermark exactly (see
:mod:`bytemeter.operators.stream_replay`) to show what the published
5-minute totals left out and why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter import schemas
from bytemeter.functions.decode import with_decoded
from bytemeter.functions.time import HOUR_SECONDS, window_start
from bytemeter.operators.enrich import join_users
from bytemeter.operators.metrics import tagged_keys
from bytemeter.operators.stream_replay import StreamOutcome, replay
from bytemeter.sources.tables import Tables


def joined_feed(feed: DataFrame, users: DataFrame) -> DataFrame:
    """Decoded feed messages of known users, with the broker time of each."""
    accepted = with_decoded(feed, keep=["kafka_time"]).where(~F.col("rejected"))
    return join_users(accepted, users, keep=[*schemas.MESSAGE_FIELDS, "kafka_time"])


def stream_outcome(spark: SparkSession, root: str) -> StreamOutcome:
    t = Tables(spark, root)
    feed = t.device_feed()
    return replay(feed, joined_feed(feed, t.users()))


def stream_late_rows(spark: SparkSession, root: str) -> DataFrame:
    """Joined messages the streamed totals dropped as late, with broker time."""
    return stream_outcome(spark, root).late_rows()


def stream_open_windows(spark: SparkSession, root: str) -> DataFrame:
    """5-minute windows still pending when the feed ends, with partial totals."""
    return stream_outcome(spark, root).open_windows()


def stream_emitted_totals(spark: SparkSession, root: str) -> DataFrame:
    """The 5-minute totals the stream emits over the recorded feed."""
    return stream_outcome(spark, root).emitted_totals()


def hourly_vs_stream_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Hourly totals of all joined feed rows beside the streamed 5-minute sums.

    ``gap`` is what late rows and open windows left out of the stream (NULL
    counted as 0). Keys compare exactly and NULL is its own key.
    """
    rows = stream_outcome(spark, root).rows
    streamed = F.when(F.col("counted") & F.col("emitted"), F.col("bytes"))
    return (
        rows.select(
            window_start("timestamp", HOUR_SECONDS).alias("timestamp"), "bytes", streamed.alias("streamed"), F.inline(tagged_keys())
        )
        .groupBy("timestamp", "type", "id")
        .agg(F.sum("bytes").alias("hourly_value"), F.sum("streamed").alias("streamed_value"))
        .withColumn("gap", F.coalesce("hourly_value", F.lit(0)) - F.coalesce("streamed_value", F.lit(0)))
    )
