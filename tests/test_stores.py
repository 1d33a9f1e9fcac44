"""Historical store writes, compaction, repeat-safe publishing and user loads."""

from __future__ import annotations

import glob
import os
from collections import Counter

from pyspark.sql import functions as F

from bytemeter import schemas
from bytemeter.functions.time import HOUR_SECONDS
from bytemeter.operators.metrics import byte_totals
from bytemeter.plans.provisioning import load_users
from bytemeter.sources.stores import APPEND, REPEAT_SAFE, HourlyTable, ParquetTable, publish, rows_between
from bytemeter.sources.streamed import StreamedTable
from tests.rows import messages

ARCHIVE = [
    (0, "chat", "u1", "A", 1),
    (0, "chat", "u1", "A", 1),
    (10, "mail", "ghost", "B", 2),
    (7200, "video", "u2", "A", 3),
    (None, "chat", "u1", "A", 4),
]


def _rows(df):
    return Counter(tuple(r) for r in df.select(*schemas.ARCHIVE_COLUMNS).collect())


def test_repeat_safe_publish_adds_nothing_twice(spark, scratch):
    table = ParquetTable(spark, os.path.join(scratch, "bytes_hourly"), schemas.METRICS)
    archive = messages(spark, ARCHIVE + [(20, None, "u3", None, None)])
    totals = byte_totals(archive, HOUR_SECONDS)
    publish(totals, table, schemas.METRIC_KEY, REPEAT_SAFE)
    publish(totals, table, schemas.METRIC_KEY, REPEAT_SAFE)
    assert table.read().count() == totals.count()
    assert table.read().where(F.col("id").isNull()).count() == 2
    publish(totals, table, schemas.METRIC_KEY, APPEND)
    assert table.read().count() == 2 * totals.count()


def test_loading_users_twice_changes_nothing(spark, scratch):
    rows = [("u1", "Ann", "a@example.com", 1), ("u1", "Ann", "a@example.com", 1), ("u2", "B", "b", 2), ("u2", "B", "b", 3)]
    store = ParquetTable(spark, os.path.join(scratch, "users"), schemas.USERS)
    rejects = ParquetTable(spark, os.path.join(scratch, "rejects"), schemas.USERS)
    df = spark.createDataFrame(rows, schemas.USERS)
    load_users(df, store, rejects)
    first = sorted(tuple(r) for r in store.read().collect())
    load_users(df, store, rejects)
    assert sorted(tuple(r) for r in store.read().collect()) == first == [("u1", "Ann", "a@example.com", 1)]
    assert rejects.read().count() == 2
    # A later load with a new plan for u1 replaces it and keeps other users.
    load_users(spark.createDataFrame([("u1", "Ann", "a@example.com", 9), ("u5", "E", "e", 5)], schemas.USERS), store, rejects)
    assert sorted(tuple(r) for r in store.read().collect()) == [("u1", "Ann", "a@example.com", 9), ("u5", "E", "e", 5)]


def test_micro_batch_delivered_twice_is_kept_once(spark, scratch):
    from bytemeter.streaming.jobs import totals_sink

    table = StreamedTable(spark, os.path.join(scratch, "bytes"), schemas.METRICS)
    sink = totals_sink(table)
    totals = byte_totals(messages(spark, ARCHIVE + [(20, None, "u3", None, None)]), 300)
    sink(totals, 0)
    sink(totals, 0)  # the same micro-batch again, as after a failed commit
    sink(totals.where(F.col("type") == schemas.APP_TOTAL), 1)
    assert table.read().columns == schemas.METRIC_COLUMNS
    assert table.read().count() == totals.count() + totals.where(F.col("type") == schemas.APP_TOTAL).count()


def test_streams_with_new_checkpoints_and_plain_appends_all_stay(spark, scratch):
    from bytemeter.streaming.jobs import totals_sink

    path = os.path.join(scratch, "bytes")
    table = StreamedTable(spark, path, schemas.METRICS)
    totals = byte_totals(messages(spark, ARCHIVE), 300).limit(2)
    table.append(totals)
    deliver = totals_sink(table)
    rates = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    for run in ("a", "b"):
        query = (
            rates.writeStream.foreachBatch(lambda _, batch_id: deliver(totals, batch_id))
            .option("checkpointLocation", os.path.join(scratch, run))
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination(60)
        query.stop()
        assert os.path.isdir(os.path.join(path, "arrived", f"query_id={query.id}"))
    batches = sum(len([x for x in names if x.startswith("batch_id=")]) for folder, names, _ in os.walk(path) if "appended-" not in folder)
    assert batches >= 2
    assert table.read().count() == totals.count() * (batches + 1)
    deliver(totals.limit(0), 10_000)
    assert table.read().count() == totals.count() * (batches + 1)


def test_merged_micro_batches_add_nothing_when_delivered_again(spark, scratch):
    table = StreamedTable(spark, os.path.join(scratch, "bytes"), schemas.METRICS)
    batches = [byte_totals(messages(spark, [(600 * i, "chat", "u1", "A", i)]), 300) for i in range(4)]
    for i, batch in enumerate(batches):
        table.write_micro_batch(batch, i, "q")
    table.append(batches[0])
    before = Counter(tuple(r) for r in table.read().collect())
    table.compact()
    for i, batch in enumerate(batches):  # all four again, three of which are merged
        table.write_micro_batch(batch, i, "q")
    assert Counter(tuple(r) for r in table.read().collect()) == before
    table.write_micro_batch(batches[3], 4, "q")
    table.compact()
    assert table.read().count() == 3 * 6
    assert len(glob.glob(os.path.join(scratch, "bytes", "compacted", "*"))) == 2


def test_publishing_opens_only_the_files_of_its_hours(spark, scratch):
    table = HourlyTable(spark, os.path.join(scratch, "hourly"), schemas.METRICS)
    publish(byte_totals(messages(spark, [(3600 * i, "chat", "u1", "A", 1) for i in range(9)])), table, schemas.METRIC_KEY)
    one = byte_totals(messages(spark, [(3600 * 4, "chat", "u1", "A", 1), (3600 * 4, "mail", "u1", "A", 1)]))
    existing = rows_between(table, one)
    assert "PartitionFilters: [isnotnull(result_hour" in existing._jdf.queryExecution().toString().replace("\n", "")
    assert existing.count() == 3 and len({r.name for r in existing.select(F.input_file_name().alias("name")).collect()}) == 1
    publish(one, table, schemas.METRIC_KEY)
    assert table.read().count() == 28
