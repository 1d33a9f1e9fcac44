"""Result tables the jobs publish to: Parquet folders or JDBC tables.

``bytes``, ``bytes_hourly`` and ``user_quota_limit`` have no key in the
database, so a rerun or a retried micro-batch would duplicate rows under a
plain append. :func:`publish` offers that plain append and a repeat-safe
mode that appends only rows whose key is not in the table yet. Tables of hourly
results can also replace the hours they are given.

Connection settings (URL, user, password) come from the caller and are
never logged.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

APPEND = "append"
REPEAT_SAFE = "repeat_safe"
REPLACE = "replace"

# Rows per output file when publishing to a Parquet table.
ROWS_PER_FILE = 2_000_000


def _rows_or_none(reader: DataFrameReader, path: str) -> DataFrame | None:
    """The rows that ``reader`` finds in the Parquet files under ``path``; None if it does not exist."""
    try:
        return reader.parquet(path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows in the Parquet files under ``path``, at any depth; none if it does not exist."""
    rows = _rows_or_none(spark.read.schema(schema).option("recursiveFileLookup", "true"), path)
    return spark.createDataFrame([], schema) if rows is None else rows.select(*schema.fieldNames())


@dataclass
class ParquetTable:
    """A table kept as Parquet files under one folder, at any depth."""

    spark: SparkSession
    path: str
    schema: T.StructType

    def read(self) -> DataFrame:
        return _stored_rows(self.spark, self.path, self.schema)

    def append(self, df: DataFrame) -> None:
        df.select(*self.schema.fieldNames()).write.mode("append").parquet(self.path)

    def overwrite(self, df: DataFrame) -> None:
        df.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.path)


@dataclass
class HourlyTable(ParquetTable):
    """A Parquet table of hourly results, one folder per hour, whose hours can be replaced."""

    def _filed(self, df: DataFrame) -> DataFrame:
        return df.select(*self.schema.fieldNames(), F.unix_seconds("timestamp").alias("result_hour"))

    def read(self) -> DataFrame:
        return super().read().where(F.col("timestamp").isNotNull())

    def read_hours(self, first: int, last: int) -> DataFrame:
        """Rows of the hours that start from ``first`` to ``last``, epoch seconds; only their folders are opened."""
        filed = T.StructType([*self.schema.fields, T.StructField("result_hour", T.LongType())])
        rows = _rows_or_none(self.spark.read.schema(filed), self.path)
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        rows = rows.where(F.col("result_hour").between(first, last) & F.col("timestamp").isNotNull())
        return rows.select(*self.schema.fieldNames())

    def append(self, df: DataFrame) -> None:
        # Else every task would write a file of its own for each hour.
        filed = self._filed(df).hint("rebalance", "result_hour")
        filed.write.mode("append").partitionBy("result_hour").parquet(self.path)

    def replace_hours(self, df: DataFrame, hours: DataFrame) -> None:
        """Put ``df`` in place of all rows of ``hours`` (timestamp); other hours stay untouched.

        Every hour gets one empty row, which readers skip, so that an hour without
        results any more loses its old ones too.
        """
        marks = hours.select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in self.schema.fields],
            F.unix_seconds("timestamp").alias("result_hour"),
        ).distinct()
        (
            self._filed(df.join(F.broadcast(hours.select("timestamp").distinct()), "timestamp", "left_semi"))
            .unionByName(marks)
            .hint("rebalance", "result_hour")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("result_hour")
            .parquet(self.path)
        )


@dataclass
class VersionedTable:
    """A Parquet table that is replaced as a whole while others read it.

    Each write adds a version in a folder of its own and then names it in a small
    list; readers take the version named last. Files of earlier versions stay, so
    a job that runs on with them does not break. One writer at a time.
    """

    spark: SparkSession
    path: str
    schema: T.StructType

    def _versions(self) -> DataFrame:
        listed = T.StructType([T.StructField("number", T.LongType()), T.StructField("folder", T.StringType())])
        return _stored_rows(self.spark, f"{self.path}/versions", listed)

    def read(self) -> DataFrame:
        newest = self._versions().orderBy(F.desc("number")).first()
        if newest is None:
            return self.spark.createDataFrame([], self.schema)
        return _stored_rows(self.spark, f"{self.path}/{newest['folder']}", self.schema)

    def overwrite(self, df: DataFrame) -> None:
        number = (self._versions().agg(F.max("number")).first()[0] or 0) + 1
        folder = f"rows-{number}-{uuid.uuid4().hex[:8]}"
        df.select(*self.schema.fieldNames()).write.parquet(f"{self.path}/{folder}")
        listed = self.spark.range(1).select(F.lit(number).cast("long").alias("number"), F.lit(folder).alias("folder"))
        listed.write.mode("append").parquet(f"{self.path}/versions")


@dataclass
class JdbcTable:
    """A database table reached through Spark's JDBC source and sink.

    ``options`` carries ``url``, ``user``, ``password``, ``driver`` and any
    tuning such as ``numPartitions``, ``partitionColumn`` or ``batchsize``.
    """

    spark: SparkSession
    table: str
    schema: T.StructType
    options: dict = field(default_factory=dict, repr=False)

    def read(self) -> DataFrame:
        return (
            self.spark.read.format("jdbc")
            .options(**self.options)
            .option("dbtable", self.table)
            .load()
            .select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        )

    def append(self, df: DataFrame) -> None:
        (
            df.select(*self.schema.fieldNames())
            .write.format("jdbc")
            .options(**self.options)
            .option("dbtable", self.table)
            .mode("append")
            .save()
        )

    def overwrite(self, df: DataFrame) -> None:
        (
            df.select(*self.schema.fieldNames())
            .write.format("jdbc")
            .options(**self.options)
            .option("dbtable", self.table)
            .option("truncate", "true")
            .mode("overwrite")
            .save()
        )


def _null_safe_match(left: DataFrame, right: DataFrame, key: Sequence[str]):
    cond = None
    for k in key:
        term = left[k].eqNullSafe(right[f"_existing_{k}"])
        cond = term if cond is None else cond & term
    return cond


def rows_between(table, rows: DataFrame) -> DataFrame:
    """Rows of ``table`` within the time range of ``rows``, and those without a time.

    A table kept by hour opens only the hours in that range.
    """
    # Bounds travel as epoch microseconds: years past 9999 occur in dirty data.
    lo, hi = rows.agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    if lo is not None and hasattr(table, "read_hours"):
        return table.read_hours(lo // 1_000_000, hi // 1_000_000)
    existing = table.read()
    if lo is None:
        return existing
    in_range = F.col("timestamp").between(F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi)))
    return existing.where(F.col("timestamp").isNull() | in_range)


def publish(df: DataFrame, table, key: Sequence[str], mode: str = REPEAT_SAFE) -> None:
    """Append result rows to a table.

    ``append`` writes every row. ``repeat_safe`` first drops rows whose key
    (NULL matching NULL) is already in the table, so publishing the same
    hour or micro-batch again adds nothing. Only the table's rows within the
    new rows' time range are compared, so the check reads a window's worth
    of the table, not its whole history. It assumes one writer at a time
    and never revises a published value.

    The rows are computed once and kept (memory, spilling to disk) while
    they are compared and written, so the rows written are the rows
    compared; the table's rows are read before any row is written.
    """
    if mode not in (APPEND, REPEAT_SAFE):
        raise ValueError(f"unknown publish mode {mode!r}")
    batch = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = batch.count()
        if not rows:
            return
        files = -(-rows // ROWS_PER_FILE)
        if mode == APPEND:
            table.append(batch.coalesce(files))
            return
        existing = rows_between(table, batch)
        existing = existing.select(*[F.col(k).alias(f"_existing_{k}") for k in key])
        fresh = batch.join(existing, _null_safe_match(batch, existing, key), "left_anti")
        # Repartition, not coalesce: the comparison keeps its parallelism and
        # only the write is cut down to a few files. An hourly table deals out its rows itself.
        table.append(fresh if isinstance(table, HourlyTable) else fresh.repartition(files))
    finally:
        batch.unpersist()
