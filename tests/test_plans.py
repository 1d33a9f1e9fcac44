"""Physical plans: pruned partitions, pushed filters, broadcast users, no Python."""

from __future__ import annotations

import contextlib
import io
import os

from bytemeter import schemas
from bytemeter.plans import feed_reports, reports, stream_reports
from bytemeter.sources.archive import hour_slice, read_archive
from tests.rows import messages


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_hour_slice_prunes_partitions(spark, scratch):
    path = os.path.join(scratch, "archive")
    messages(spark, [(0, "chat", "u1", "A", 1), (7200, "chat", "u1", "A", 1)]).write.partitionBy(
        *schemas.PARTITION_COLUMNS
    ).parquet(path)
    df = hour_slice(read_archive(spark, path), "2021-02-20T20:00:00Z")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(year" in plan
    assert df.count() == 1


def test_reports_push_filters_and_broadcast_users(spark, small):
    plan = _plan(reports.hourly_quota_violations(spark, small))
    assert "PushedFilters: [IsNotNull(year), IsNotNull(month), IsNotNull(day), IsNotNull(hour), EqualTo(year,2024)" in plan
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<timestamp:bigint,id:string,bytes:bigint,year:int,month:int,day:int,hour:int>" in plan


def test_batch_plans_run_no_python(spark, small):
    for df in [
        reports.five_minute_metrics_batch(spark, small),
        feed_reports.enrich_feed(spark, small),
        stream_reports.hourly_vs_stream_reconciliation(spark, small),
    ]:
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_three_metrics_share_one_shuffle(spark, small):
    plan = _plan(reports.five_minute_metrics_batch(spark, small))
    assert plan.count("Exchange hashpartitioning(timestamp") == 1


def test_each_record_is_parsed_once(spark, small):
    plan = _plan(feed_reports.decode_feed(spark, small))
    physical = plan[plan.index("== Physical Plan ==") :] if "== Physical Plan ==" in plan else plan
    assert physical.count("from_json(") == 1
    assert "Generate inline" in physical
