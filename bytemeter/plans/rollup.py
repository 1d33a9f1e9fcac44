"""Stored usage sums, kept up to date as messages arrive.

Every load of messages (a micro-batch of a stream, or a file of a day) is summed by
hour, user, antenna and app and stored as it is. The sums of all loads of an hour
add up to the hour, so late messages correct its totals and its quota report without
any message being read again. A load that comes twice counts once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bytemeter import schemas
from bytemeter.functions.decode import decode_messages
from bytemeter.functions.time import HOUR_SECONDS
from bytemeter.plans.hourly import HourlyOutputs, replace_changed_hours
from bytemeter.sources.streamed import StreamedTable

KEYS = ["result_hour", "id", "antenna_id", "app"]


def added_up(parts: DataFrame) -> DataFrame:
    """One row for each hour, user, antenna and app; bytes stay NULL where all are."""
    return parts.groupBy(*KEYS).agg(F.sum("messages").alias("messages"), F.sum("bytes").alias("bytes"))


@dataclass
class UsageRollup:
    """``sums`` has the schema ``USAGE_SUMS`` and is laid out by result_hour; ``users`` is read at every load."""

    sums: StreamedTable
    users: object
    out: HourlyOutputs

    def add(self, messages: DataFrame, number: int, source: str | None = None) -> None:
        """Take in load ``number`` of a ``source``, and publish anew the hours whose totals it changes.

        Unknown and NULL ids have sums too; messages without a time have none. In
        ``foreachBatch`` the source is the streaming query.
        """
        hour = F.col("timestamp") - F.pmod(F.col("timestamp"), F.lit(HOUR_SECONDS))
        timed = messages.where("timestamp is not null").select(hour.alias("result_hour"), "id", "antenna_id", "app", "bytes", F.lit(1).alias("messages"))
        load = added_up(timed).checkpoint()
        hours = [row["result_hour"] for row in load.select("result_hour").distinct().collect()]
        if not hours:
            return
        self.sums.write_micro_batch(load, number, source)
        now = self.sums.read().where(F.col("result_hour").isin(hours))
        replace_changed_hours(now.withColumnRenamed("result_hour", "timestamp"), self.users.read(), self.out)

    def usage(self) -> DataFrame:
        """hour, id, antenna_id, app, messages and bytes over all loads."""
        hour = F.timestamp_seconds("result_hour").alias("hour")
        return added_up(self.sums.read()).select(hour, "id", "antenna_id", "app", "messages", "bytes")

    def compact(self) -> None:
        """Add up the sums of earlier loads; loads may go on."""
        self.sums.compact(added_up)

    def start(self, records: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Take in a stream of feed records, one load for each micro-batch."""
        writer = decode_messages(records).writeStream.foreachBatch(self.add).option("checkpointLocation", checkpoint).queryName("usage_rollup")
        return (writer.trigger(**trigger) if trigger else writer).start()
