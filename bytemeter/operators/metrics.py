"""Byte totals per window and key, and the hourly quota report.

Every total is ``sum(bytes)`` over enriched messages in an epoch-aligned,
half-open window labelled by its start. NULL bytes are skipped and a group
whose bytes are all NULL sums to NULL; a NULL key is its own group; repeated
messages each count and negative bytes are summed like any other value.
Messages with no event time fall in no window.

The three metric types are computed in one pass: each message is expanded
into one ``(type, id)`` pair per type and the pairs are summed in a single
aggregation, so the input is read and shuffled once rather than three
times. The sum is partial on the map side, which collapses hot keys (one
app or antenna can carry a large share of traffic) before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytemeter import schemas
from bytemeter.functions.time import HOUR_SECONDS, window_start

ALL_TYPES = (schemas.ANTENNA_TOTAL, schemas.APP_TOTAL, schemas.USER_TOTAL)


def tagged_keys(types: Sequence[str] = ALL_TYPES) -> F.Column:
    """Array of ``(type, id)`` pairs, one per metric type, for ``inline``."""
    return F.array(
        *[
            F.struct(F.lit(t).alias("type"), F.col(schemas.METRIC_KEYS[t]).cast("string").alias("id"))
            for t in types
        ]
    )


def byte_totals(
    messages: DataFrame,
    width_seconds: int = HOUR_SECONDS,
    types: Sequence[str] = ALL_TYPES,
) -> DataFrame:
    """Long-format totals ``timestamp, id, value, type`` for the given types.

    ``messages`` needs ``timestamp`` (epoch seconds), ``bytes`` and the key
    column of each type.
    """
    timed = messages.where(F.col("timestamp").isNotNull()).select(
        window_start("timestamp", width_seconds).alias("timestamp"),
        "bytes",
        *dict.fromkeys(schemas.METRIC_KEYS[t] for t in types),
    )
    if len(types) == 1:
        (t,) = types
        pairs = timed.select(
            "timestamp", "bytes", F.lit(t).alias("type"), F.col(schemas.METRIC_KEYS[t]).alias("id")
        )
    else:
        pairs = timed.select("timestamp", "bytes", F.inline(tagged_keys(types)))
    return (
        pairs.groupBy("timestamp", "type", "id")
        .agg(F.sum("bytes").alias("value"))
        .select(*schemas.METRIC_COLUMNS)
    )


def quota_violations(enriched: DataFrame, width_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Emails and quotas whose pooled usage in a window went over the quota.

    Users sharing both email and quota are pooled; a NULL email is a group.
    The test is strict, so usage equal to the quota passes, and a NULL usage
    or quota never qualifies.
    """
    return (
        enriched.where(F.col("timestamp").isNotNull())
        .groupBy(window_start("timestamp", width_seconds).alias("timestamp"), "email", "quota")
        .agg(F.sum("bytes").alias("usage"))
        .where(F.col("usage") > F.col("quota"))
        .select(*schemas.QUOTA_COLUMNS)
    )


def summed_per_key(messages: DataFrame, keys: list[str], width_seconds: int) -> DataFrame:
    """Bytes summed per window and the given message columns, before any join.

    A sum of partial sums is the sum (NULL parts are skipped, all-NULL stays
    NULL), so totals computed from these rows equal totals from raw rows.
    The epoch second of each window start is kept as ``timestamp``.
    """
    start = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(width_seconds))
    return (
        messages.where(F.col("timestamp").isNotNull())
        .groupBy(start.alias("timestamp"), *keys)
        .agg(F.sum("bytes").alias("bytes"))
    )


def quota_usage_near_limit(enriched: DataFrame, share: float, width_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Emails and quotas whose pooled usage in a window reached ``share`` of the quota without passing it.

    The early warning before the quota report: ``share`` * quota <= usage <=
    quota. A NULL usage or quota never qualifies.
    """
    return (
        enriched.where(F.col("timestamp").isNotNull())
        .groupBy(window_start("timestamp", width_seconds).alias("timestamp"), "email", "quota")
        .agg(F.sum("bytes").alias("usage"))
        .where((F.col("usage") >= F.col("quota") * F.lit(share)) & (F.col("usage") <= F.col("quota")))
        .select(*schemas.QUOTA_COLUMNS)
    )


def known_user_totals(
    messages: DataFrame,
    users: DataFrame,
    width_seconds: int = HOUR_SECONDS,
    types: Sequence[str] = ALL_TYPES,
) -> DataFrame:
    """Byte totals over messages of known users (join first, then sum).

    Messages are summed per window, user id and the keys of ``types`` before the
    join, so a user sending a third of all traffic brings a few rows per window
    to it, whichever way Spark joins.
    """
    keys = list(dict.fromkeys(["id", *[schemas.METRIC_KEYS[t] for t in types]]))
    known = summed_per_key(messages, keys, width_seconds).join(users.select("id"), "id")
    return byte_totals(known, width_seconds, types)


def known_user_usage(messages: DataFrame, users: DataFrame, width_seconds: int = HOUR_SECONDS) -> DataFrame:
    """Bytes per window and known user, with the user's email and quota."""
    return summed_per_key(messages, ["id"], width_seconds).join(users.select("id", "email", "quota"), "id")


def known_user_quota_violations(messages: DataFrame, users: DataFrame, width_seconds: int = HOUR_SECONDS) -> DataFrame:
    """The quota report over messages of known users."""
    return quota_violations(known_user_usage(messages, users, width_seconds), width_seconds)
