"""Every device message counted once, although it may be delivered many times.

Producers retry and offsets are read again, so the same message reaches the topic
more than once, at different offsets and any time apart. Deliveries are copies if
their record values are equal byte for byte; a SHA-256 digest stands for the value.

A table filed by event hour keeps one row for each message and micro-batch. Copies
share their event time, so a micro-batch is compared only with the hours it has
messages of, however old those are. What was seen thus lives in the table, not in
streaming state, and needs no time limit. The archive itself keeps every delivery.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bytemeter import schemas
from bytemeter.functions.decode import with_decoded
from bytemeter.functions.time import HOUR_SECONDS
from bytemeter.sources.streamed import StreamedTable
from bytemeter.streaming.jobs import start_query

# A micro-batch with messages of more hours than this is compared with all hours.
HOURS_LISTED = 2_000


def deliveries(records: DataFrame) -> DataFrame:
    """One row for each different message of ``records``, with how often it was delivered.

    Records that don't decode are left out; a message without event time has no hour.
    """
    digest = F.unhex(F.sha2("value", 256)).alias("digest")
    decoded = with_decoded(records.select("*", digest), keep=["digest"]).where(~F.col("rejected"))
    hour = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(HOUR_SECONDS))
    # Equal values have equal fields. Grouped by digest alone, rows lie as the comparison with known digests needs them.
    return (
        decoded.groupBy("digest")
        .agg(F.any_value(F.struct(*schemas.MESSAGE_FIELDS)).alias("message"), F.count(F.lit(1)).alias("deliveries"))
        .select("digest", "message.*", "deliveries")
        .withColumn("event_hour", hour)
    )


def stored_digest() -> F.Column:
    """The digest of a stored row; tables begun earlier hold some as hexadecimal text."""
    digest = F.col("digest")
    return F.when(F.length(digest) == 64, F.unhex(digest.cast("string"))).otherwise(digest)


def write_once(table: StreamedTable):
    """foreachBatch callback that adds a micro-batch's deliveries to ``table``, marking each message's first.

    ``table`` has the schema ``DELIVERIES`` and is partitioned by ``event_hour``.
    A repeated micro-batch isn't compared with what it wrote before, and replaces it.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        sent = deliveries(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            hours = [row["event_hour"] for row in sent.select("event_hour").distinct().limit(HOURS_LISTED + 1).collect()]
            known = table.read_before(batch_id)
            if len(hours) <= HOURS_LISTED:
                listed = F.col("event_hour").isin([hour for hour in hours if hour is not None])
                known = known.where(listed | F.col("event_hour").isNull() if None in hours else listed)
            seen = known.where("first").select(stored_digest().alias("digest"), F.lit(True).alias("seen"))
            marked = sent.join(seen, "digest", "left").withColumn("first", F.col("seen").isNull())
            table.write_micro_batch(marked, batch_id)
        finally:
            sent.unpersist()

    return sink


def start_deduplication(
    records: DataFrame, table: StreamedTable, checkpoint: str, *, trigger: dict | None = None
) -> StreamingQuery:
    """Start the query that keeps ``table`` up to date with the device topic."""
    writer = (
        records.writeStream.foreachBatch(write_once(table))
        .option("checkpointLocation", checkpoint)
        .queryName("deduplication")
    )
    return start_query(records.sparkSession, writer.trigger(**trigger) if trigger else writer, True)


def usage_without_repeats(table: StreamedTable, users: DataFrame) -> DataFrame:
    """Per hour and known user: messages and their bytes, each once, and what the repeats would have added."""
    first = F.col("first").cast("long")
    more = F.col("deliveries") - first
    return (
        table.read()
        .where(F.col("event_hour").isNotNull())
        .groupBy("event_hour", "id")
        .agg(
            F.sum(first).alias("messages"),
            F.sum(F.when(F.col("first"), F.col("bytes"))).alias("value"),
            F.sum(more).alias("repeats"),
            F.sum(F.coalesce("bytes", F.lit(0)) * more).alias("repeated_value"),
        )
        .join(users.select("id"), "id")
        .select(F.timestamp_seconds("event_hour").alias("timestamp"), "id", "messages", "value", "repeats", "repeated_value")
    )
