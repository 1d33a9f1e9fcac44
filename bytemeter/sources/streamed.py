"""Tables that take in micro-batches or loads, each of them once, and can be merged and purged.

Layout under a table's folder:

* ``arrived/query_id=…/batch_id=…``: what each micro-batch brought, in small files.
  A repeated micro-batch replaces its own folder.
* ``compacted/segment=…``: the same rows in a few large files.
* ``segments``: which micro-batches each finished segment covers.
* ``erased``: users whose rows the table refuses.

Readers take the finished segments and the micro-batches that none of them covers.
So a micro-batch counts once however often it comes, before, during and after a
compaction, and what it brings of erased users stays out. Nothing is deleted:
folders of covered micro-batches are no longer read, and an operator may remove them
once no running job does.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bytemeter import schemas
from bytemeter.functions.ids import belongs_to

_SEGMENTS = "segment string, query_id string, through_batch long"

_TASK_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

#: What one task writes of a micro-batch, so that a busy partition isn't left to a single one.
ARRIVED_TASK_BYTES = 8 * 1024 * 1024

#: Query ids of single appends start with this; they are whole once written.
_APPENDED = "appended-"


def real_rows(stored: DataFrame) -> DataFrame:
    """Stored rows without those that only keep the place of an erased partition."""
    return stored.where(~F.coalesce(F.col(schemas.PLACEHOLDER), F.lit(False)))


@dataclass
class StreamedTable:
    """``partitions`` names the columns of ``schema`` by which files are laid out in folders."""

    spark: SparkSession
    path: str
    schema: StructType
    partitions: Sequence[str] = ()

    def _folder(self, part: str) -> str:
        return f"{self.path.rstrip('/')}/{part}"

    def _stored(self, part: str, schema: StructType | str) -> DataFrame | None:
        """The rows of one part of the layout; None if it doesn't exist yet."""
        try:
            return self.spark.read.schema(schema).parquet(self._folder(part))
        except AnalysisException as err:
            if err.getCondition() == "PATH_NOT_FOUND":
                return None
            raise

    def _layout(self, *folders: tuple[str, str]) -> StructType:
        """The table's columns behind those of the ``folders`` that files lie in."""
        outer = StructType()
        for name, kind in folders:
            outer = outer.add(name, kind)
        return StructType([*outer, *self.schema, *StructType().add(schemas.PLACEHOLDER, "boolean")])

    def parts(self) -> list[tuple[str, StructType, list[str]]]:
        """The folders that hold rows, covered ones included, each with its schema and partition columns."""
        found = [("arrived", [("query_id", "string"), ("batch_id", "long")]), ("compacted", [("segment", "string")])]
        return [
            (self._folder(part), self._layout(*outer), [name for name, _ in outer] + [*self.partitions])
            for part, outer in found
            if self._stored(part, self._layout(*outer)) is not None
        ]

    def _segments(self) -> list:
        """One row for each compaction and streaming query."""
        listed = self._stored("segments", _SEGMENTS)
        return listed.collect() if listed is not None else []

    def _not_covered(self, segments: list) -> DataFrame | None:
        """Rows of micro-batches that no finished segment holds, with query_id and batch_id."""
        rows = self._stored("arrived", self._layout(("query_id", "string"), ("batch_id", "long")))
        if rows is None:
            return None
        rows = real_rows(rows)
        through: dict[str, int] = {}
        for row in segments:
            through[row["query_id"]] = max(row["through_batch"], through.get(row["query_id"], -1))
        for query_id, last in through.items():
            rows = rows.where((F.col("query_id") != query_id) | (F.col("batch_id") > last))
        return rows

    def find(self, running: tuple[str, int] | None = None) -> DataFrame | None:
        """All rows; None if nothing was ever written here.

        What the ``running`` query and micro-batch wrote is left out.
        """
        segments = self._segments()
        rows = self._not_covered(segments)
        if rows is None:
            return None
        if running:
            rows = rows.where((F.col("query_id") != running[0]) | (F.col("batch_id") != running[1]))
        rows = rows.select(*self.schema.names)
        if segments:
            held = self._stored("compacted", self._layout(("segment", "string")))
            held = held.where(F.col("segment").isin([row["segment"] for row in segments]))
            rows = real_rows(held).select(*self.schema.names).unionByName(rows)
        return rows

    def read(self) -> DataFrame:
        rows = self.find()
        return self.spark.createDataFrame([], self.schema) if rows is None else rows

    def read_before(self, batch_id: int) -> DataFrame:
        """All rows but those that this micro-batch wrote in a failed attempt; for ``foreachBatch``."""
        rows = self.find((self._running_query(), batch_id))
        return self.spark.createDataFrame([], self.schema) if rows is None else rows

    def _running_query(self) -> str:
        return self.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "none"

    def has_query(self, query_id: str) -> bool:
        """Whether a query of this id has written rows here."""
        rows = self._stored("arrived", self._layout(("query_id", "string"), ("batch_id", "long")))
        return rows is not None and not rows.where(F.col("query_id") == query_id).isEmpty()

    def erased_ids(self) -> DataFrame | None:
        """Users whose rows the table refuses, as erased_id in lower case; None if there are none."""
        return self._stored("erased", "erased_id string")

    def refuse(self, ids: DataFrame) -> None:
        """Take in no more rows that belong to ``ids`` (erased_id); those already here stay."""
        known = self.erased_ids()
        new = ids if known is None else ids.join(known, "erased_id", "left_anti").checkpoint()
        if not new.isEmpty():
            new.coalesce(1).write.mode("append").parquet(self._folder("erased"))

    def write_micro_batch(self, rows: DataFrame, batch_id: int, query_id: str | None = None) -> None:
        """Store one micro-batch's rows; for ``foreachBatch``, in which the query's id is known."""
        query_id = query_id or self._running_query()
        rows, erased = rows.select(*self.schema.names), self.erased_ids()
        if erased is not None:
            rows = rows.join(erased, belongs_to(erased, self.schema.names), "left_anti")
        if self.partitions:
            # Else every task would write a file of its own for each partition it has rows of.
            rows = rows.hint("rebalance", *self.partitions)
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if self.partitions:
            writer = writer.partitionBy(*self.partitions)
        settings = rows.sparkSession.conf
        previous = settings.get(_TASK_BYTES, None)
        settings.set(_TASK_BYTES, str(ARRIVED_TASK_BYTES))
        try:
            writer.parquet(self._folder(f"arrived/query_id={query_id}/batch_id={batch_id}"))
        finally:
            if previous is None:
                settings.unset(_TASK_BYTES)
            else:
                settings.set(_TASK_BYTES, previous)

    def append(self, rows: DataFrame) -> None:
        self.write_micro_batch(rows, 0, _APPENDED + uuid.uuid4().hex)

    def compact(self, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
        """Copy what micro-batches brought since the last compaction into large files.

        ``combine`` may turn these rows into fewer with the same meaning, such as
        partial sums into their sum. A query's newest micro-batch may still be being
        written, so it waits for the next compaction. One compaction at a time;
        streams may go on.
        """
        rows = self._not_covered(self._segments())
        if rows is None:
            return
        newest = rows.groupBy("query_id").agg(F.max("batch_id").alias("newest")).collect()
        through = {row["query_id"]: row["newest"] - (not row["query_id"].startswith(_APPENDED)) for row in newest}
        if not any(last >= 0 for last in through.values()):
            return
        finished = F.lit(False)
        for query_id, last in through.items():
            finished |= (F.col("query_id") == query_id) & (F.col("batch_id") <= last)
        segment = uuid.uuid4().hex
        writer = combine(rows.where(finished).select(*self.schema.names)).hint("rebalance", *self.partitions).write
        if self.partitions:
            writer = writer.partitionBy(*self.partitions)
        writer.parquet(self._folder(f"compacted/segment={segment}"))
        listed = self.spark.createDataFrame([(segment, *item) for item in through.items()], _SEGMENTS).coalesce(1)
        listed.write.mode("append").parquet(self._folder("segments"))
