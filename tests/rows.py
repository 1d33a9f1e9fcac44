"""Small hand-built inputs shared by the tests."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from bytemeter import schemas
from bytemeter.functions.time import calendar_columns

# 2021-02-20T20:00:00Z; test times are seconds after it.
T = 1613851200


def users(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.USERS)


def messages(spark: SparkSession, rows) -> DataFrame:
    """Archive rows from (seconds after T or None, app, id, antenna_id, bytes)."""
    data = [(None if t is None else T + t, app, uid, ant, b) for t, app, uid, ant, b in rows]
    df = spark.createDataFrame(data, schemas.MESSAGE)
    return df.select(*schemas.MESSAGE_FIELDS, *calendar_columns("timestamp"))


def feed_rows(batches, *, topic="devices", partition=0, start_offset=0):
    """Feed records, batch k arriving in broker hour k after T.

    Each batch is a list of payloads: a dict (sent as JSON) or raw text.
    """
    from datetime import datetime, timezone

    out = []
    offset = start_offset
    for k, payloads in enumerate(batches):
        for i, payload in enumerate(payloads):
            body = json.dumps(payload) if isinstance(payload, dict) else payload
            value = None if body is None else body.encode()
            when = datetime.fromtimestamp(T + k * 3600 + i, tz=timezone.utc)
            out.append((offset, partition, topic, when, None, value))
            offset += 1
    return out


def feed(spark: SparkSession, rows) -> DataFrame:
    return spark.createDataFrame(rows, schemas.FEED)
