"""Repairing rejected device records whose meaning is certain.

A record is repaired if it is one JSON object that decodes once

1. a ``timestamp`` or ``bytes`` that is text holding just an integer is that integer,
2. a ``timestamp`` that is text like ``2024-03-05T18:00:00Z`` is that time, and
3. a whole ``timestamp`` past the year 9999 is in milliseconds.

All other faults, such as bytes with a fraction, leave the record rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bytemeter import schemas
from bytemeter.functions.decode import is_whole_object, parse_value_as

_FIELDS = "timestamp variant, app string, id string, antenna_id string, bytes variant"
_INTEGER = r"^-?(0|[1-9][0-9]*)$"
_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ$"


def _text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _whole_number(value: Column) -> Column:
    """The integer that a field is, or that its text holds; NULL for anything else."""
    text = _text(value)
    return F.when(F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "long")).when(
        text.rlike(_INTEGER), text.try_cast("long")
    )


def _is_absent(value: Column) -> Column:
    return value.isNull() | (F.schema_of_variant(value) == "VOID")


def repaired_records(rejects: DataFrame) -> DataFrame:
    """topic, partition, offset and the message fields of the ``rejects`` that can be repaired, one row for each record."""
    records = rejects.select("topic", "partition", "offset", "value").dropDuplicates(["topic", "partition", "offset"])
    parsed = records.select("*", F.inline(F.array(F.struct(parse_value_as(F.col("value"), _FIELDS).alias("m"))))).where(
        F.coalesce(is_whole_object(F.col("value"), F.col("m")), F.lit(False))
    )
    time, used = F.col("m.timestamp"), F.col("m.bytes")
    instant = F.when(_text(time).rlike(_INSTANT), F.unix_seconds(F.try_to_timestamp(_text(time))))
    seconds = F.coalesce(_whole_number(time), instant)
    in_seconds = F.when(seconds > schemas.MAX_EVENT_SECONDS, F.expr("seconds div 1000")).otherwise(F.col("seconds"))
    return (
        parsed.withColumn("seconds", seconds)
        .withColumn("timestamp", in_seconds)
        .withColumn("bytes", _whole_number(used))
        .where(_is_absent(time) | F.col("timestamp").between(schemas.MIN_EVENT_SECONDS, schemas.MAX_EVENT_SECONDS))
        .where(_is_absent(used) | F.col("bytes").isNotNull())
        .select("topic", "partition", "offset", "timestamp", "m.app", "m.id", "m.antenna_id", "bytes")
    )
