"""Batch reports over the recorded device feed.

The feed is the devices topic as a consumer receives it: one row per
delivered record, with its topic, partition, offset and broker time. These
reports decode it the way the streaming job does, so they show what the
stream saw, what it refused, and what the hourly job computes once the
stream has archived every record, however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter import schemas
from bytemeter.functions.decode import decode_messages, rejected_records, text_fields, with_decoded
from bytemeter.functions.time import HOUR_SECONDS, calendar_columns, parse_hour
from bytemeter.operators.enrich import join_users, unknown_user_rows
from bytemeter.operators.metrics import known_user_quota_violations, known_user_totals
from bytemeter.plans.reports import DEFAULT_HOUR
from bytemeter.sources.tables import Tables


def decode_feed(spark: SparkSession, root: str) -> DataFrame:
    """The five message fields of every feed record that decodes."""
    return decode_messages(Tables(spark, root).device_feed())


def decode_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Feed records that do not decode, with their topic position and payload."""
    return rejected_records(Tables(spark, root).device_feed())


def enrich_feed(spark: SparkSession, root: str) -> DataFrame:
    """Decoded feed messages of known users, with name, email and quota."""
    t = Tables(spark, root)
    return join_users(decode_messages(t.device_feed()), t.users(), keep=schemas.MESSAGE_FIELDS)


def feed_unknown_user_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Decoded feed messages of ids that match no user, with their broker time.

    The stream archives these but its totals and its watermark never see
    them; per broker hour they show how much traffic provisioning misses.
    """
    t = Tables(spark, root)
    accepted = with_decoded(t.device_feed(), keep=["kafka_time"]).where(~F.col("rejected"))
    return unknown_user_rows(accepted.select(*schemas.MESSAGE_FIELDS, "kafka_time"), t.users())


def feed_offset_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: offset range, offsets never seen, extra deliveries.

    Counted in two steps: deliveries per offset first (spread over all
    offsets, partially aggregated), then per partition, so no single task
    ever holds a whole topic partition's offsets.
    """
    feed = Tables(spark, root).device_feed()
    per_offset = feed.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("deliveries"))
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("records"),
            F.sum("deliveries").alias("rows"),
        )
        .select(
            "topic",
            "partition",
            "first_offset",
            "last_offset",
            "records",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
            (F.col("rows") - F.col("records")).alias("repeated"),
        )
    )


def _feed_hour(spark: SparkSession, root: str, hour: str) -> tuple[DataFrame, DataFrame]:
    """Decoded messages whose event time lies in one UTC hour, and the users."""
    h = parse_hour(hour)
    t = Tables(spark, root)
    messages = decode_messages(t.device_feed()).where(
        (F.col("timestamp") >= h.start_seconds) & (F.col("timestamp") < h.start_seconds + HOUR_SECONDS)
    )
    return messages, t.users()


def feed_hourly_usage(spark: SparkSession, root: str, hour: str = DEFAULT_HOUR) -> DataFrame:
    """Hourly totals per antenna, app and user for one hour, straight from the feed.

    Every record of the hour counts, however late it arrived: this is what
    the hourly job reads once the stream has archived the whole feed.
    """
    return known_user_totals(*_feed_hour(spark, root, hour), HOUR_SECONDS)


def feed_hourly_quota_violations(spark: SparkSession, root: str, hour: str = DEFAULT_HOUR) -> DataFrame:
    """Quota report for one hour, straight from the feed, late arrivals included."""
    return known_user_quota_violations(*_feed_hour(spark, root, hour), HOUR_SECONDS)


def archive_vs_feed_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC hour partition: rows the archive holds beside rows the feed decodes.

    A shortfall points at records lost between the topic and the archive, a
    surplus at re-delivered records archived twice. Rows with no event time
    form the NULL partition on both sides.
    """
    t = Tables(spark, root)
    keys = list(schemas.PARTITION_COLUMNS)
    archived = t.usage_archive().groupBy(*keys).agg(F.count(F.lit(1)).alias("archive_rows"))
    decoded = (
        decode_messages(t.device_feed())
        .select(*calendar_columns("timestamp"))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("feed_rows"))
    )
    feed_side = decoded.select(*[F.col(k).alias(f"feed_{k}") for k in keys], "feed_rows")
    cond = None
    for k in keys:
        term = archived[k].eqNullSafe(feed_side[f"feed_{k}"])
        cond = term if cond is None else cond & term
    both = archived.join(feed_side, cond, "full_outer")
    return both.select(
        *[F.coalesce(F.col(k), F.col(f"feed_{k}")).alias(k) for k in keys],
        F.coalesce("archive_rows", F.lit(0)).alias("archive_rows"),
        F.coalesce("feed_rows", F.lit(0)).alias("feed_rows"),
        (F.coalesce("archive_rows", F.lit(0)) - F.coalesce("feed_rows", F.lit(0))).alias("difference"),
    )


# Arrival-delay bands, upper bounds in seconds (exclusive), and their labels.
DELAY_BANDS = [
    (0, "early"),
    (60, "under 1 min"),
    (360, "1 to 6 min"),
    (3600, "6 to 60 min"),
    (86400, "1 to 24 h"),
]
LAST_BAND = "24 h or more"


def arrival_delay_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per broker hour, decoded messages counted by how late they arrived.

    Delay is broker time minus event time, in whole seconds; messages with
    no event time are left out. The profile shows how much traffic a
    watermark of a given delay would drop.
    """
    accepted = with_decoded(Tables(spark, root).device_feed(), keep=["kafka_time"]).where(
        ~F.col("rejected") & F.col("timestamp").isNotNull()
    )
    arrival = F.unix_seconds("kafka_time")
    delay = arrival - F.col("timestamp")
    band = F.lit(LAST_BAND)
    for bound, label in reversed(DELAY_BANDS):
        band = F.when(delay < bound, F.lit(label)).otherwise(band)
    return (
        accepted.select(
            F.timestamp_seconds(arrival - F.pmod(arrival, F.lit(HOUR_SECONDS))).alias("timestamp"),
            band.alias("delay_band"),
        )
        .groupBy("timestamp", "delay_band")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def message_errors_by_model(spark: SparkSession, root: str) -> DataFrame:
    """Per device model and version, feed records and how many of them do not decode.

    Records without a readable model or version count under NULL.
    """
    records = with_decoded(Tables(spark, root).device_feed(), keep=["value"])
    return (
        records.select(text_fields(F.col("value"), ["model", "version"]).alias("device"), "rejected")
        .groupBy("device.model", "device.version")
        .agg(F.count(F.lit(1)).alias("messages"), F.count_if("rejected").alias("rejected"))
    )
