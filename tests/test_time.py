"""Requested hours, window starts and UTC calendar parts."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from bytemeter.functions.time import UtcHour, calendar_columns, parse_hour, window_start


def test_offsets_name_the_same_utc_hour():
    assert parse_hour("2024-03-05T19:30:00+01:00") == UtcHour(2024, 3, 5, 18)
    assert parse_hour("2024-03-05T18:00:00Z") == UtcHour(2024, 3, 5, 18)
    assert parse_hour("2021-02-20T21:00:00+01:00") == UtcHour(2021, 2, 20, 20)
    assert parse_hour("2024-03-05T23:59:59-05:30") == UtcHour(2024, 3, 6, 5)


def test_naive_date_time_is_refused():
    with pytest.raises(ValueError):
        parse_hour("2024-03-05T18:00:00")


@pytest.mark.parametrize("tz", ["UTC", "Asia/Kolkata", "America/New_York"])
def test_calendar_parts_ignore_session_zone(spark, tz):
    values = [0, 59, 3599, 3600, 1709661600, 1709665199, 951782400, 253402300799, 1709988034693, -1, None]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", tz)
    try:
        rows = spark.createDataFrame([(v,) for v in values], "t bigint").select("t", *calendar_columns("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for r in rows:
        if r.t is None:
            assert (r.year, r.month, r.day, r.hour) == (None, None, None, None)
        elif r.t < 253402300800:
            d = datetime.fromtimestamp(r.t, tz=timezone.utc)
            assert (r.year, r.month, r.day, r.hour) == (d.year, d.month, d.day, d.hour)
        else:
            assert r.year > 9999


def test_window_start_floors_to_the_window(spark):
    rows = spark.createDataFrame([(v,) for v in [0, 299, 300, -1, None]], "t bigint").select(
        F.unix_seconds(window_start("t", 300)).alias("w")
    )
    assert [r.w for r in rows.collect()] == [0, 0, 300, -300, None]
