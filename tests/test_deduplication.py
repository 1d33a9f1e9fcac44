"""Messages delivered more than once: within a micro-batch, across them, and over a restart."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import functions as F

from bytemeter import schemas
from bytemeter.sources.streamed import StreamedTable
from bytemeter.streaming.deduplication import start_deduplication, usage_without_repeats, write_once
from tests.rows import T, feed_rows


def test_messages_count_once_however_often_they_come(spark, scratch):
    """Made-up messages; the second and third lots repeat some of the first."""
    def msg(t, b, uid="u1"):
        return {"timestamp": t, "app": "chat", "id": uid, "antenna_id": "A", "bytes": b}

    a, b, c, untimed, empty = msg(T, 10), msg(T + 5, 20), msg(T + 3600, 40), msg(None, 1), msg(T + 9, None)
    lots = [[a, a, b, untimed, "{oops", msg(T, 7, "ghost")], [a, c, empty, untimed], [c, b, b, empty, None]]
    feed, table = os.path.join(scratch, "feed"), StreamedTable(spark, os.path.join(scratch, "once"), schemas.DELIVERIES, ["event_hour"])
    users = spark.createDataFrame([("u1", "Ann", "a@example.com", 100)], schemas.USERS)

    def usage():
        return sorted((int(r.timestamp.timestamp()) - T, *r[1:]) for r in usage_without_repeats(table, users).collect())

    for lot in lots:
        spark.createDataFrame(feed_rows([lot]), schemas.FEED).coalesce(1).write.mode("append").parquet(feed)
        records = spark.readStream.schema(schemas.FEED).parquet(feed)
        start_deduplication(records, table, os.path.join(scratch, "checkpoint"), trigger={"availableNow": True}).awaitTermination()
        if lot is lots[1]:
            table.compact()
    assert usage() == [(0, "u1", 3, 30, 5, 60), (3600, "u1", 1, 40, 1, 40)]

    # A micro-batch that comes again, as after a failed commit, replaces itself.
    again = spark.createDataFrame(feed_rows([[msg(T + 7200, 5)]]), schemas.FEED)
    for _ in range(2):
        write_once(table)(again, 0)
    assert usage()[-1] == (7200, "u1", 1, 5, 0, 0)


def test_digests_are_stored_as_bytes_and_known_as_text(spark, scratch):
    """A made-up message, first stored with its digest in hexadecimal, as earlier tables have it."""
    rows = feed_rows([[{"timestamp": T, "app": "chat", "id": "u1", "antenna_id": "A", "bytes": 5}]])
    digest = hashlib.sha256(rows[0][-1]).digest()
    table = StreamedTable(spark, os.path.join(scratch, "once"), schemas.DELIVERIES, ["event_hour"])
    write_once(table)(spark.createDataFrame(rows, schemas.FEED), 0)
    stored = table.read().collect()
    assert [bytes(r.digest) for r in stored] == [digest]

    earlier = StreamedTable(spark, os.path.join(scratch, "earlier"), schemas.DELIVERIES, ["event_hour"])
    as_text = table.read().withColumn("digest", F.lower(F.hex("digest")))
    as_text.write.partitionBy("event_hour").parquet(os.path.join(earlier.path, "arrived/query_id=q/batch_id=0"))
    write_once(earlier)(spark.createDataFrame(rows, schemas.FEED), 1)
    assert sorted((len(r["digest"]), r["first"]) for r in earlier.read().select("digest", F.col("first")).collect()) == [(32, False), (64, True)]
