"""Time handling: the requested hour, window starts and UTC calendar parts.

All hours are UTC. A requested hour must carry a UTC offset, so the same
instant always names the same partition whatever the machine's zone.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_SECONDS = 3600
DAY_SECONDS = 86400
EPOCH_DATE = date(1970, 1, 1)
FIVE_MINUTES_SECONDS = 300


@dataclass(frozen=True)
class UtcHour:
    """One UTC hour, as the four partition values and its epoch start."""

    year: int
    month: int
    day: int
    hour: int

    @property
    def start_seconds(self) -> int:
        return int(datetime(self.year, self.month, self.day, self.hour, tzinfo=timezone.utc).timestamp())

    @property
    def start(self) -> datetime:
        return datetime(self.year, self.month, self.day, self.hour, tzinfo=timezone.utc)

    def partition_filter(self) -> Column:
        """Equality on the four partition columns; prunes hour directories."""
        return (
            (F.col("year") == F.lit(self.year))
            & (F.col("month") == F.lit(self.month))
            & (F.col("day") == F.lit(self.day))
            & (F.col("hour") == F.lit(self.hour))
        )


def parse_hour(value: str | datetime) -> UtcHour:
    """The UTC hour containing an ISO-8601 instant with offset.

    A date-time without an offset is refused: its hour would depend on the
    zone of whoever runs the job.
    """
    if isinstance(value, datetime):
        moment = value
    else:
        text = value.strip()
        if text.endswith(("Z", "z")):
            text = text[:-1] + "+00:00"
        moment = datetime.fromisoformat(text)
    if moment.tzinfo is None or moment.utcoffset() is None:
        raise ValueError(f"date-time {value!r} has no UTC offset; give one, e.g. 'Z' or '+01:00'")
    utc = moment.astimezone(timezone.utc)
    return UtcHour(utc.year, utc.month, utc.day, utc.hour)


def window_start(seconds: Column | str, width_seconds: int) -> Column:
    """Start of the epoch-aligned, half-open window holding an epoch-second time.

    NULL stays NULL. Floor division keeps times before 1970 in the right window.
    """
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.timestamp_seconds(col - F.pmod(col, F.lit(width_seconds)))


def calendar_columns(seconds: Column | str) -> list[Column]:
    """year, month, day and hour of an epoch-second time in UTC.

    Derived from whole days since 1970-01-01 and the seconds into the day,
    never through the session time zone, so every machine files a message
    under the same hour. All four are NULL when the time is NULL.
    """
    col = F.col(seconds) if isinstance(seconds, str) else seconds
    second_of_day = F.pmod(col, F.lit(DAY_SECONDS))
    days = ((col - second_of_day) / F.lit(DAY_SECONDS)).cast("int")
    utc_date = F.date_add(F.lit(EPOCH_DATE), days)
    return [
        F.year(utc_date).alias("year"),
        F.month(utc_date).alias("month"),
        F.dayofmonth(utc_date).alias("day"),
        (second_of_day / F.lit(HOUR_SECONDS)).cast("int").alias("hour"),
    ]
