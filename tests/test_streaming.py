"""The streaming job on a replayed feed: emission, late rows, restart, lost offsets."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from bytemeter import schemas
from bytemeter.functions.time import calendar_columns
from bytemeter.operators.history import user_periods
from bytemeter.operators.enrich import busy_ids, known_user_stream
from bytemeter.sources import streamed
from bytemeter.sources.live_archive import LiveArchive
from bytemeter.sources.streamed import StreamedTable
from bytemeter.streaming.jobs import (
    StreamOutputs,
)
from tests.oracle import spark_rows
from tests.rows import T, feed_rows, messages, users


def msg(t, b, uid="u1"):
    return {"timestamp": T + t, "app": "chat", "id": uid, "antenna_id": "A", "bytes": b}


# One broker hour per micro-batch; a 5-minute window and a 1-minute watermark.
BATCHES = [
    [msg(0, 10), msg(299, 20), msg(300, 40)],
    [msg(359, 1)],
    [msg(100, 100), msg(360, 2)],  # behind the watermark, but its window is open
    [msg(400, 4)],  # closes 20:00
    [msg(50, 1000), msg(9000, 7, "ghost"), "{oops"],  # late row; unknown user; reject
    [msg(500, 8)],  # the unknown user did not move the watermark
    [msg(660, 16)],
]


@pytest.fixture()
def recorded(spark, scratch):
    path = os.path.join(scratch, "feed")
    spark.createDataFrame(feed_rows(BATCHES), schemas.FEED).coalesce(1).write.parquet(path)
    users = spark.createDataFrame([("u1", "Ann", "a@example.com", 100)], schemas.USERS)
    return path, users


def _outputs(spark, scratch):
    return StreamOutputs(
        archive_path=os.path.join(scratch, "archive"),
        rejects_path=os.path.join(scratch, "rejects"),
        bytes_table=StreamedTable(spark, os.path.join(scratch, "bytes"), schemas.METRICS),
        checkpoint_root=os.path.join(scratch, "checkpoints"),
    )


def _published(out):
    return sorted((r.type, int(r.timestamp.timestamp()) - T, r.id, r.value) for r in out.bytes_table.read().collect())


EXPECTED = sorted(
    (t, start, key, value)
    for start, value in [(0, 130), (300, 55)]
    for t, key in [(schemas.ANTENNA_TOTAL, "A"), (schemas.APP_TOTAL, "chat"), (schemas.USER_TOTAL, "u1")]
)


def test_only_busy_ids_are_joined_in_many_tasks(spark):
    rows = [(i, "chat", "u1", "A", i) for i in range(400)] + [(i, "chat", f"u{i}", "A", i) for i in range(2, 300)]
    sent = messages(spark, rows + [(1, "chat", None, "A", 1)]).select(*schemas.MESSAGE_FIELDS)
    users = spark.createDataFrame([(f"u{i}", "Ann", "a@example.com", 100) for i in range(1, 300)], schemas.USERS)
    busy = busy_ids(sent)
    assert busy == ["u1"] and busy_ids(sent.limit(0)) == []
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        joined = known_user_stream(sent, users, busy=busy)
        tasks = joined.where("id = 'u1'").groupBy(F.spark_partition_id()).count().collect()
        assert spark_rows(joined) == spark_rows(known_user_stream(sent, users)) == spark_rows(sent.where("id is not null"))
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(row["count"] for row in tasks) == 400
    assert len(tasks) > 3


def test_joining_a_stream_sends_no_users_through_the_driver(spark):
    sent = spark.createDataFrame([(1, "chat", "u1", "A", 5)], schemas.MESSAGE)
    known = users(spark, [("u1", "Ann", "a@example.com", 100)])
    for busy in ([], ["u1"]):
        plan = known_user_stream(sent, known, busy=busy)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_users_periods_take_one_shuffle(spark):
    changes = spark.createDataFrame([], schemas.USER_CHANGES).unionByName(spark.range(3).selectExpr(
        "id as change_no", "timestamp_seconds(id) as changed_at", "'u1' as id", "'Ann' as name", "'a@example.com' as email", "id as quota"))
    plan = user_periods(changes)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("Sort [") == 1


def test_a_micro_batch_writes_one_file_for_each_hour(spark, scratch):
    table = LiveArchive(spark, os.path.join(scratch, "few-files"))
    hours = spark.range(0, 4000, 1, 4).selectExpr("id div 4 % 5 * 3600 as timestamp", "'a' as app", "'u' as id", "'n' as antenna_id", "id as bytes")
    table.write_micro_batch(hours.select("*", *calendar_columns("timestamp")), 0, "query")
    assert table.read().count() == 4000
    assert len(table.read().inputFiles()) == 5


def test_a_busy_archive_hour_is_written_by_several_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(streamed, "ARRIVED_TASK_BYTES", 50_000)
    sent = spark.range(0, 40_000, 1, 8).select(
        F.lit(5).cast("long").alias("timestamp"), F.lit("chat").alias("app"), F.sha2(F.col("id").cast("string"), 256).alias("id"),
        F.lit("A").alias("antenna_id"), F.col("id").alias("bytes"), *calendar_columns("timestamp"),
    )
    archive = LiveArchive(spark, os.path.join(scratch, "archive"))
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    archive.write_micro_batch(sent, 0, "q")
    assert len(archive.read().inputFiles()) > 1
    assert archive.read().agg(F.count("*"), F.sum("bytes")).first()[:] == (40_000, sum(range(40_000)))
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == before
