"""Users' details over time, from the log of their provisioning.

A log entry gives a user's full details from ``changed_at`` on. Of entries with
the same time the one with the greatest ``change_no`` counts, so the order in
which entries are loaded doesn't matter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bytemeter import schemas
from bytemeter.functions.time import HOUR_SECONDS
from bytemeter.operators.enrich import known_user_stream
from bytemeter.operators.metrics import quota_violations, summed_per_key


def effective_changes(changes: DataFrame) -> DataFrame:
    """One entry per user id and time of change: the last one logged. NULL ids are left out."""
    entry = F.struct(*schemas.USER_DETAILS, "change_no")
    return (
        changes.where(F.col("id").isNotNull())
        .groupBy("id", "changed_at")
        .agg(F.max_by(entry, "change_no").alias("entry"))
        .select("id", "changed_at", "entry.*")
    )


def user_periods(changes: DataFrame) -> DataFrame:
    """Each user's details with the half-open period in which they were in force.

    An entry that repeats the details in force starts no period. ``valid_to`` is
    NULL for details still in force. NULL ids are left out. The log is shuffled and
    sorted once for all steps.
    """
    by_time = Window.partitionBy("id").orderBy("changed_at", "change_no")
    details = F.struct(*schemas.USER_DETAILS)
    following, before = F.lead(F.struct("changed_at")).over(by_time), F.lag(details).over(by_time)
    return (
        changes.where(F.col("id").isNotNull())
        .withColumn("following", following)
        .where(F.col("following").isNull() | ~F.col("following").eqNullSafe(F.struct("changed_at")))
        .withColumn("starts", before.isNull() | ~details.eqNullSafe(before))
        .where("starts")
        .withColumn("valid_to", F.lead("changed_at").over(by_time))
        .withColumnRenamed("changed_at", "valid_from")
        .select(*schemas.USER_PERIODS.fieldNames())
    )


def quota_violations_in_force(messages: DataFrame, periods: DataFrame) -> DataFrame:
    """The hourly quota report by the details in force just before each hour's end.

    Usage is summed per hour and user before the join, so a busy id brings one
    row per hour to it.
    """
    usage = summed_per_key(messages, ["id"], HOUR_SECONDS)
    hour_end = F.timestamp_seconds(F.col("timestamp") + F.lit(HOUR_SECONDS))
    in_force = (F.col("valid_from") < hour_end) & (F.col("valid_to").isNull() | (F.col("valid_to") >= hour_end))
    return quota_violations(usage.join(periods, "id").where(in_force), HOUR_SECONDS)


def messages_as_provisioned(messages: DataFrame, changes: DataFrame, busy: Sequence[str] = ()) -> DataFrame:
    """Messages of users known when they arrived, with the details in force at their ``kafka_time``.

    Periods of a user don't overlap, so a message joins once at most. One that
    arrives before its user's first change stays out. ``busy`` ids are joined in
    many tasks.
    """
    details = [*schemas.USER_DETAILS, "valid_from", "valid_to"]
    joined = known_user_stream(messages, user_periods(changes), details, busy)
    in_force = (F.col("valid_from") <= F.col("kafka_time")) & (
        F.col("valid_to").isNull() | (F.col("kafka_time") < F.col("valid_to"))
    )
    return joined.where(in_force).drop("valid_from", "valid_to")
