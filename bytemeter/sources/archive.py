"""The hour-partitioned Parquet archive and the historical store.

Both hold decoded, un-enriched messages filed under ``year/month/day/hour``
(UTC). Reading with the fixed schema keeps partition columns typed as INT
whether the files sit in ``year=…`` directories or carry the columns inline,
and makes a filter on them prune directories instead of scanning them.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter import schemas
from bytemeter.functions.time import UtcHour, parse_hour
from bytemeter.sources.live_archive import LiveArchive
from bytemeter.sources.streamed import real_rows


def _placeholder_note(path: str) -> str:
    """A folder that exists once some hours hold placeholders; Spark skips its name when it lists data."""
    return f"{path.rstrip('/')}/_placeholders"


def has_placeholders(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.schema("id long").parquet(_placeholder_note(path))
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


def announce_placeholders(spark: SparkSession, path: str) -> None:
    """Make readers of the folder look for placeholders from now on."""
    spark.range(1).write.mode("overwrite").parquet(_placeholder_note(path))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived rows, partition columns included, of a stream's archive or a plain folder."""
    live = LiveArchive(spark, path).read()
    if live is not None:
        return live
    if has_placeholders(spark, path):
        return real_rows(spark.read.schema(schemas.STORED_ARCHIVE).parquet(path)).select(*schemas.ARCHIVE_COLUMNS)
    return spark.read.schema(schemas.ARCHIVE).parquet(path).select(*schemas.ARCHIVE_COLUMNS)


def hour_slice(archive: DataFrame, hour: str | UtcHour) -> DataFrame:
    """The rows filed under one UTC hour.

    ``hour`` is an ISO-8601 instant with a UTC offset; the slice is the hour
    that contains it. The filter is on the partition columns only, so Spark
    lists and reads just that hour's directory.
    """
    h = hour if isinstance(hour, UtcHour) else parse_hour(hour)
    return archive.where(h.partition_filter())


def filed_rows(archive: DataFrame) -> DataFrame:
    """Rows that lie in some hour partition: every hourly run reads them."""
    return archive.where(
        F.col("year").isNotNull()
        & F.col("month").isNotNull()
        & F.col("day").isNotNull()
        & F.col("hour").isNotNull()
    )


def unfiled_rows(archive: DataFrame) -> DataFrame:
    """Rows outside every hour partition, which no hourly run ever reads.

    A message with no event time lands in the NULL partition; these rows are
    kept by the archive but counted by no hourly total.
    """
    return archive.where(
        F.col("year").isNull() | F.col("month").isNull() | F.col("day").isNull() | F.col("hour").isNull()
    )
