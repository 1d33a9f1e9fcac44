"""Alerts for emails and quotas whose pooled usage passes the quota within the hour.

The hourly report tells of them after the hour. This query adds up usage as
records arrive and alerts at the record that takes it over the quota, once for
each email, quota and UTC hour of event time, even if usage falls back later.

Late records count, however late, so the state keeps the usage of each email, quota
and hour. The accounts of an hour are dealt to parts, whose usage is kept as one table
and brought up to date in one go. With a lateness given, an hour's parts go once no
record of it can count any more, and the state stops growing. It lies in the checkpoint:
a restart goes on from there, and a repeated micro-batch replaces the alerts it wrote before.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from bytemeter import schemas
from bytemeter.functions.decode import with_decoded
from bytemeter.functions.time import HOUR_SECONDS
from bytemeter.operators.enrich import known_user_stream
from bytemeter.streaming.jobs import start_query, totals_sink

ARRIVAL_ORDER = ["arrived", "topic", "partition", "offset"]

# Parts that an hour's accounts are dealt to. Running checkpoints depend on it.
PARTS = 64

ACCOUNT = ["email", "quota"]
USAGE = pa.schema([("email", pa.string()), ("quota", pa.int64()), ("usage", pa.int64()), ("alerted", pa.bool_())])


def packed(usage: pd.DataFrame) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, USAGE) as writer:
        writer.write_table(pa.Table.from_pandas(usage, USAGE, preserve_index=False))
    return sink.getvalue().to_pybytes()


def unpacked(stored: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(bytes(stored)).read_pandas()


def first_excess(
    key: tuple, parts: Iterator[pd.DataFrame], state: GroupState, expires: bool = False
) -> Iterator[pd.DataFrame]:
    """The alerts of one part of an hour: accounts that these records take over their quota for the first time.

    With ``expires``, the state goes when the watermark passes the hour's end.
    """
    if state.hasTimedOut:
        state.remove()
        return
    hour, _ = key
    if expires:
        state.setTimeoutTimestamp((int(hour) + HOUR_SECONDS) * 1000)
    rows = pd.concat(parts)[[*ACCOUNT, *ARRIVAL_ORDER, "bytes"]].sort_values(ARRIVAL_ORDER)
    if state.exists:
        # What was used before comes first, as one more record of its account.
        known = unpacked(state.get[0]).rename(columns={"usage": "bytes"}).assign(arrived=0)
        rows = pd.concat([known, rows], ignore_index=True)
        alerted = rows["alerted"].eq(True).to_numpy()
        arrived = np.arange(len(rows)) >= len(known)
    else:
        alerted, arrived = np.zeros(len(rows), bool), np.ones(len(rows), bool)
    account = rows.groupby(ACCOUNT, dropna=False, sort=False).ngroup().to_numpy()
    usage = rows["bytes"].astype("int64").groupby(account).cumsum().to_numpy()
    before = np.zeros(account.max() + 1, bool)
    before[account[alerted]] = True
    over = np.flatnonzero(arrived & (usage > rows["quota"].to_numpy()) & ~before[account])
    over = over[np.unique(account[over], return_index=True)[1]]
    before[account[over]] = True
    last = len(rows) - 1 - np.unique(account[::-1], return_index=True)[1]
    now = rows.iloc[last][ACCOUNT].assign(usage=usage[last], alerted=before[account[last]])
    state.update((packed(now),))
    if len(over):
        first = rows.iloc[over]
        yield pd.DataFrame(
            {"email": first["email"], "quota": first["quota"], "hour": hour, "usage": usage[over], "arrived": first["arrived"]}
        )


def quota_alerts(records: DataFrame, users: DataFrame, busy: Sequence[str] = (), lateness: str | None = None) -> DataFrame:
    """Streaming alerts: email, quota, timestamp (the hour), usage at the alert and alert_time.

    Records without time or bytes don't count, and a NULL quota never alerts. With a
    ``lateness`` such as ``2 days``, records whose event time lies further than that
    behind the newest of earlier micro-batches don't count either.
    """
    place = ["topic", "partition", "offset"]
    messages = with_decoded(records, keep=["kafka_time", *place]).where(~F.col("rejected")).drop("rejected")
    joined = known_user_stream(messages, users, details=["email", "quota"], busy=busy)
    hour = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(HOUR_SECONDS))
    counted = joined.where("timestamp IS NOT NULL AND bytes IS NOT NULL AND quota IS NOT NULL").select(
        "email", "quota", hour.alias("hour"), F.unix_micros("kafka_time").alias("arrived"), *place, "bytes",
        F.timestamp_seconds("timestamp").alias("event_time"),
    )
    if lateness:
        counted = counted.withWatermark("event_time", lateness)
    expires = lateness is not None
    return (
        counted.withColumn("part", F.pmod(F.xxhash64(*ACCOUNT), F.lit(PARTS)))
        .groupBy("hour", "part")
        .applyInPandasWithState(
            lambda key, parts, state: first_excess(key, parts, state, expires),
            "email string, quota long, hour long, usage long, arrived long",
            "usage binary",
            "append",
            GroupStateTimeout.EventTimeTimeout if expires else GroupStateTimeout.NoTimeout,
        )
        .select("email", "quota", F.timestamp_seconds("hour").alias("timestamp"), "usage", F.timestamp_micros("arrived").alias("alert_time"))
    )


def start_quota_alerts(
    records: DataFrame,
    users: DataFrame,
    table,
    checkpoint: str,
    *,
    flush_at_end: bool = True,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    busy: Sequence[str] = (),
    lateness: str | None = None,
) -> StreamingQuery:
    """Start the alert query, which adds each micro-batch's alerts to ``table``."""
    writer = (
        quota_alerts(records, users, busy, lateness)
        .writeStream.outputMode("append")
        .foreachBatch(totals_sink(table, key=schemas.QUOTA_KEY))
        .option("checkpointLocation", checkpoint)
        .queryName("quota_alerts")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return start_query(records.sparkSession, writer, flush_at_end, state_partitions)
