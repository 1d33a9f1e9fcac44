"""Schemas of every dataset the jobs read or write, declared once.

A device message carries its event time as epoch seconds in ``timestamp``
and the user in ``id``. In the metric tables ``timestamp`` becomes the
window start and ``id`` the antenna, app or user named by ``type``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Fields of one device message, in the order the producers send them.
MESSAGE_FIELDS = ["timestamp", "app", "id", "antenna_id", "bytes"]

MESSAGE = T.StructType(
    [
        T.StructField("timestamp", T.LongType()),
        T.StructField("app", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("antenna_id", T.StringType()),
        T.StructField("bytes", T.LongType()),
    ]
)

# Hour partition columns of the archive and the historical store, in UTC.
PARTITION_COLUMNS = ["year", "month", "day", "hour"]

ARCHIVE = T.StructType(
    MESSAGE.fields + [T.StructField(c, T.IntegerType()) for c in PARTITION_COLUMNS]
)
ARCHIVE_COLUMNS = MESSAGE_FIELDS + PARTITION_COLUMNS

# Set in rows that only keep the place of an hour whose rows were erased; readers skip them.
PLACEHOLDER = "placeholder"
STORED_ARCHIVE = T.StructType([*ARCHIVE.fields, T.StructField(PLACEHOLDER, T.BooleanType())])

# A record of the device topic as a Kafka consumer delivers it.
FEED = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_time", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)
FEED_COLUMNS = [f.name for f in FEED.fields]

# Rejected records keep what identifies them in the topic, and the payload.
REJECT_COLUMNS = ["topic", "partition", "offset", "kafka_time", "value"]
REJECTS = T.StructType([FEED[c] for c in REJECT_COLUMNS])

# Rejected records that were repaired, by their place in the topic, and the run that did it.
REPAIRED_RECORDS = T.StructType([*(FEED[c] for c in ("topic", "partition", "offset")), *MESSAGE.fields, T.StructField("run", T.LongType())])

USERS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("quota", T.LongType()),
    ]
)
USER_COLUMNS = [f.name for f in USERS.fields]
USER_DETAILS = ["name", "email", "quota"]

# The provisioning log: a user's full details from changed_at on.
USER_CHANGES = T.StructType(
    [
        T.StructField("change_no", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        *USERS.fields,
    ]
)

# Users with history: the period in which details were in force.
USER_PERIODS = T.StructType(
    [
        *USERS.fields,
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
    ]
)

# What erased accounts used, in epoch-second hours and without their ids.
ANONYMOUS_USAGE = T.StructType([MESSAGE[name] for name in ("timestamp", "antenna_id", "app", "bytes")])

# Messages and bytes per hour (epoch seconds), user, antenna and app.
USAGE_SUMS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("antenna_id", T.StringType()),
        T.StructField("app", T.StringType()),
        T.StructField("messages", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("result_hour", T.LongType()),
    ]
)

# Long-format byte totals: the bytes (5-minute) and bytes_hourly tables.
METRICS = T.StructType(
    [
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("id", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("type", T.StringType()),
    ]
)
METRIC_COLUMNS = [f.name for f in METRICS.fields]
METRIC_KEY = ["type", "timestamp", "id"]

# The user_quota_limit table: pooled usage per email and quota that went over.
QUOTA_REPORT = T.StructType(
    [
        T.StructField("email", T.StringType()),
        T.StructField("usage", T.LongType()),
        T.StructField("quota", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)
QUOTA_COLUMNS = [f.name for f in QUOTA_REPORT.fields]
QUOTA_KEY = ["timestamp", "email", "quota"]

# Alerts raised when usage passes a quota: the hour, usage then, and the broker time of the record.
QUOTA_ALERTS = T.StructType(
    [
        T.StructField("email", T.StringType()),
        T.StructField("quota", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("usage", T.LongType()),
        T.StructField("alert_time", T.TimestampType()),
    ]
)

# Device messages by micro-batch: how often each was delivered, and whether it was new then.
DELIVERIES = T.StructType(
    [
        T.StructField("digest", T.BinaryType()),
        *MESSAGE.fields,
        T.StructField("deliveries", T.LongType()),
        T.StructField("first", T.BooleanType()),
        T.StructField("event_hour", T.LongType()),
    ]
)

# The streaming job's micro-batches: what came, what was left out, the watermark after it, and its duration.
STREAM_PROGRESS = T.StructType(
    [
        T.StructField("number", T.LongType()),
        T.StructField("arrival_hour", T.TimestampType()),
        T.StructField("records", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("unmatched", T.LongType()),
        T.StructField("late", T.LongType()),
        T.StructField("watermark", T.TimestampType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)

# Metric tags and the message column each one totals by.
ANTENNA_TOTAL = "antenna_total_bytes"
APP_TOTAL = "app_total_bytes"
USER_TOTAL = "user_total_bytes"
METRIC_KEYS = {ANTENNA_TOTAL: "antenna_id", APP_TOTAL: "app", USER_TOTAL: "id"}

# Event times a message may carry: 0001 is excluded, up to 9999-12-31T23:59:59Z.
MIN_EVENT_SECONDS = 0
MAX_EVENT_SECONDS = 253402300799
