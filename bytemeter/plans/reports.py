"""Batch reports over the archive, the historical store and the users.

Each function takes a session and the folder holding the tables (see
:class:`bytemeter.sources.tables.Tables`) and returns a lazy DataFrame.
Hour parameters are ISO-8601 instants with a UTC offset and name the UTC
hour that contains them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bytemeter import schemas
from bytemeter.functions.time import DAY_SECONDS, FIVE_MINUTES_SECONDS, HOUR_SECONDS
from bytemeter.operators.enrich import join_users, unknown_user_rows
from bytemeter.operators.history import quota_violations_in_force, user_periods
from bytemeter.operators.metrics import known_user_quota_violations, known_user_totals, known_user_usage
from bytemeter.operators.metrics import quota_usage_near_limit as near_limit
from bytemeter.operators.users import load_rejects
from bytemeter.sources.archive import filed_rows, hour_slice, unfiled_rows
from bytemeter.sources.tables import Tables

# Hour reported when none is given.
DEFAULT_HOUR = "2024-03-05T18:00:00Z"


def archive_hour_slice(spark: SparkSession, root: str, hour: str = DEFAULT_HOUR) -> DataFrame:
    """One UTC hour of the archive, read through its partition columns."""
    return hour_slice(Tables(spark, root).usage_archive(), hour)


def enrich_archive_hour(spark: SparkSession, root: str, hour: str = DEFAULT_HOUR) -> DataFrame:
    """One archived hour joined to the users, as the hourly job joins it."""
    t = Tables(spark, root)
    return join_users(hour_slice(t.usage_archive(), hour), t.users(), keep=schemas.ARCHIVE_COLUMNS)


def archive_unfiled_rows(spark: SparkSession, root: str) -> DataFrame:
    """Archived rows in no hour partition, which no hourly run reads."""
    return unfiled_rows(Tables(spark, root).usage_archive())


def unknown_user_traffic(spark: SparkSession, root: str) -> DataFrame:
    """Archived traffic of ids that match no user, left out of every total."""
    t = Tables(spark, root)
    return unknown_user_rows(t.usage_archive(), t.users())


def subscriber_load_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Provisioning rows the user load refuses: NULL or ambiguous ids."""
    return load_rejects(Tables(spark, root).subscribers())


def _hour_totals(spark: SparkSession, root: str, hour: str, metric: str) -> DataFrame:
    t = Tables(spark, root)
    return known_user_totals(hour_slice(t.usage_archive(), hour), t.users(), HOUR_SECONDS, [metric])


def hourly_bytes_by_antenna(spark: SparkSession, root: str, hour: str = DEFAULT_HOUR) -> DataFrame:
    """Hourly bytes per antenna for one archived hour, known users only."""
    return _hour_totals(spark, root, hour, schemas.ANTENNA_TOTAL)


def hourly_bytes_by_app(spark: SparkSession, root: str, hour: str = DEFAULT_HOUR) -> DataFrame:
    """Hourly bytes per app for one archived hour, known users only."""
    return _hour_totals(spark, root, hour, schemas.APP_TOTAL)


def hourly_bytes_by_user(spark: SparkSession, root: str, hour: str = DEFAULT_HOUR) -> DataFrame:
    """Hourly bytes per user id for one archived hour, known users only."""
    return _hour_totals(spark, root, hour, schemas.USER_TOTAL)


def hourly_quota_violations(spark: SparkSession, root: str, hour: str = DEFAULT_HOUR) -> DataFrame:
    """Emails and quotas whose pooled usage in one archived hour went over."""
    t = Tables(spark, root)
    return known_user_quota_violations(hour_slice(t.usage_archive(), hour), t.users(), HOUR_SECONDS)


def quota_violations_all_hours(spark: SparkSession, root: str) -> DataFrame:
    """The quota report of every archived hour in one pass."""
    t = Tables(spark, root)
    return known_user_quota_violations(filed_rows(t.usage_archive()), t.users(), HOUR_SECONDS)


def historical_quota_violations(spark: SparkSession, root: str) -> DataFrame:
    """Quota report of the historical store's hours, judged by today's users.

    Users have no history, so a past hour is judged by the current quotas.
    """
    t = Tables(spark, root)
    return known_user_quota_violations(filed_rows(t.historical_usage()), t.users(), HOUR_SECONDS)


def five_minute_metrics_batch(spark: SparkSession, root: str) -> DataFrame:
    """5-minute totals per antenna, app and user over the whole archive.

    Unlike the stream, nothing is late here, so these include every row the
    watermark dropped and every window the stream left open.
    """
    t = Tables(spark, root)
    return known_user_totals(t.usage_archive(), t.users(), FIVE_MINUTES_SECONDS)


def historical_hourly_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hourly totals per antenna, app and user rebuilt from the historical store."""
    t = Tables(spark, root)
    return known_user_totals(filed_rows(t.historical_usage()), t.users(), HOUR_SECONDS)


def all_hours_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hourly totals per antenna, app and user for every archived hour."""
    t = Tables(spark, root)
    return known_user_totals(filed_rows(t.usage_archive()), t.users(), HOUR_SECONDS)


# Share of the hourly quota from which usage is reported as near the limit.
NEAR_LIMIT_SHARE = 0.8


def quota_usage_near_limit(spark: SparkSession, root: str, share: float = NEAR_LIMIT_SHARE) -> DataFrame:
    """Per archived hour, emails and quotas at or above ``share`` of the quota but not over it."""
    t = Tables(spark, root)
    return near_limit(known_user_usage(filed_rows(t.usage_archive()), t.users()), share, HOUR_SECONDS)


def antenna_peak_windows(spark: SparkSession, root: str) -> DataFrame:
    """Per antenna and UTC day, the busiest 5-minute window of known users' traffic.

    ``day`` is the start of the UTC day. Ranked after the 5-minute totals are built, so each (day, antenna) group
    holds at most 288 windows however hot the antenna is. Windows whose
    bytes are all NULL are not ranked; ties go to the earliest window.
    """
    t = Tables(spark, root)
    totals = known_user_totals(t.usage_archive(), t.users(), FIVE_MINUTES_SECONDS, [schemas.ANTENNA_TOTAL])
    seconds = F.unix_seconds("timestamp")
    day = F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(DAY_SECONDS)))
    ranked = totals.where(F.col("value").isNotNull()).select(
        day.alias("day"), F.col("id").alias("antenna_id"), "timestamp", "value"
    )
    order = Window.partitionBy("day", "antenna_id").orderBy(F.col("value").desc(), F.col("timestamp").asc())
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == 1).drop("rank")


def app_usage_share(spark: SparkSession, root: str) -> DataFrame:
    """Per archived hour, each app's bytes and their share of all known users' bytes.

    Messages without an app are a row of their own. The share is NULL where the
    app's bytes are NULL or the hour's total isn't positive.
    """
    t = Tables(spark, root)
    totals = known_user_totals(filed_rows(t.usage_archive()), t.users(), HOUR_SECONDS, [schemas.APP_TOTAL])
    whole = F.sum("value").over(Window.partitionBy("timestamp"))
    return totals.select(
        "timestamp", F.col("id").alias("app"), F.col("value").alias("bytes"),
        F.when(whole > 0, F.col("value") / whole).alias("share"),
    )


def quota_violations_as_provisioned(spark: SparkSession, root: str) -> DataFrame:
    """The quota report of every archived hour, judged by the quotas of that time."""
    t = Tables(spark, root)
    return quota_violations_in_force(filed_rows(t.usage_archive()), user_periods(t.subscriber_changes()))


# Seconds without traffic from which an antenna is reported as silent.
LEAST_SILENCE = 6 * HOUR_SECONDS


def antenna_silences(spark: SparkSession, root: str, least_seconds: int = LEAST_SILENCE) -> DataFrame:
    """Periods of at least ``least_seconds`` in which an antenna carried no traffic.

    A silence that lasts until the newest message of all antennas is still going
    on: its end is NULL. Two messages that far apart are never in the same span of
    ``least_seconds``, so each span's first and last message are enough, and a
    busy antenna brings few rows to the comparison.
    """
    archive = Tables(spark, root).usage_archive()
    heard = archive.where(
        F.col("antenna_id").isNotNull()
        & F.col("timestamp").between(schemas.MIN_EVENT_SECONDS, schemas.MAX_EVENT_SECONDS)
    )
    spans = heard.groupBy("antenna_id", F.expr(f"timestamp div {int(least_seconds)}").alias("span")).agg(
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last")
    )
    newest = heard.agg(F.max("timestamp")).scalar()
    following = F.lead("first").over(Window.partitionBy("antenna_id").orderBy("span"))
    return (
        spans.withColumn("next", following)
        .withColumn("seconds", F.coalesce("next", newest) - F.col("last"))
        .where(F.col("seconds") >= least_seconds)
        .select(
            "antenna_id", F.timestamp_seconds("last").alias("silent_from"),
            F.timestamp_seconds("next").alias("silent_until"), "seconds",
        )
    )


# Greatest time in seconds between two messages that still counts as a move.
GREATEST_GAP = 1800


def antenna_handovers(spark: SparkSession, root: str, greatest_gap: int = GREATEST_GAP) -> DataFrame:
    """How often users move from one antenna to another, and how many users do.

    A move is two successive messages of one id from different antennas, at most
    ``greatest_gap`` seconds apart. Time is cut into spans of that length, so a move
    lies within a span or leads from a span's last message to the first one of the next.
    A busy id is thereby spread over as many groups as it has spans.
    """
    place = F.struct("timestamp", "antenna_id")
    sent = (
        Tables(spark, root)
        .usage_archive()
        .where(
            F.col("id").isNotNull()
            & F.col("antenna_id").isNotNull()
            & F.col("timestamp").between(schemas.MIN_EVENT_SECONDS, schemas.MAX_EVENT_SECONDS)
        )
        .select("id", F.expr(f"timestamp div {int(greatest_gap)}").alias("span"), place.alias("here"))
        .distinct()
    )
    within = sent.withColumn("next", F.lead("here").over(Window.partitionBy("id", "span").orderBy("here")))
    ends = sent.groupBy("id", "span").agg(F.min("here").alias("first"), F.max("here").alias("here"))
    between = ends.withColumn("next", F.lead("first").over(Window.partitionBy("id").orderBy("span")))
    steps = within.select("id", "here", "next").unionByName(between.select("id", "here", "next"))
    return (
        steps.where(F.col("next.antenna_id") != F.col("here.antenna_id"))
        .where(F.col("next.timestamp") - F.col("here.timestamp") <= greatest_gap)
        .groupBy(F.col("here.antenna_id").alias("from_antenna"), F.col("next.antenna_id").alias("to_antenna"), "id")
        .agg(F.count(F.lit(1)).alias("moves"))
        .groupBy("from_antenna", "to_antenna")
        .agg(F.sum("moves").alias("moves"), F.count("id").alias("users"))
    )
