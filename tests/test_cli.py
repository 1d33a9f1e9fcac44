"""The command-line runner: provision, then the hourly job and the backfill."""

from __future__ import annotations

import os

from bytemeter import schemas
from bytemeter.__main__ import main
from bytemeter.plans import reports
from bytemeter.sources.archive import read_archive
from bytemeter.sources.stores import ParquetTable
from tests.oracle import spark_rows


def test_provision_then_hourly_and_backfill(spark, small, scratch):
    def w(name):
        return os.path.join(scratch, name)

    main(["provision", "--subscribers", os.path.join(small, "subscribers.parquet"),
          "--users", w("users"), "--user-rejects", w("user_rejects")], spark)
    common = ["--users", w("users"), "--archive", os.path.join(small, "usage_archive.parquet"),
              "--bytes-hourly", w("bytes_hourly"), "--quota-report", w("quota"), "--historical", w("historical")]
    main(["hourly", "--hour", reports.DEFAULT_HOUR, *common], spark)
    main(["hourly", "--hour", reports.DEFAULT_HOUR, *common], spark)
    published = spark.read.schema(schemas.METRICS).parquet(w("bytes_hourly")).select(*schemas.METRIC_COLUMNS)
    expected = (
        reports.hourly_bytes_by_antenna(spark, small)
        .unionByName(reports.hourly_bytes_by_app(spark, small))
        .unionByName(reports.hourly_bytes_by_user(spark, small))
    )
    assert spark_rows(published) == spark_rows(expected)
    quota = ParquetTable(spark, w("quota"), schemas.QUOTA_REPORT).read()
    assert spark_rows(quota) == spark_rows(reports.hourly_quota_violations(spark, small))
    assert read_archive(spark, w("historical")).count() == reports.archive_hour_slice(spark, small).count()

    main(["backfill", *common], spark)
    published = spark.read.schema(schemas.METRICS).parquet(w("bytes_hourly")).select(*schemas.METRIC_COLUMNS)
    assert spark_rows(published) == spark_rows(reports.all_hours_metrics(spark, small))
