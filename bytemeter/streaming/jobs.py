"""The streaming job: decode the device topic, archive it, publish 5-minute totals.

Two queries share one input (a Kafka topic, or a recorded copy replayed):

* the archive query appends every record that decodes, known user or not,
  to hour-partitioned Parquet (UTC), one folder per micro-batch, which a retry
  replaces; the archive can be compacted while the stream goes on. Records that
  do not decode go to a reject table of their own, instead of being archived as
  all-NULL rows;
* the totals query joins messages to the users, sets a one-minute watermark
  on event time, sums bytes per 5-minute window for antenna, app and user
  in one stateful aggregation, and publishes each window once, when the
  watermark passes its end, to the ``bytes`` table in repeat-safe mode, so
  a micro-batch retried after a failed commit adds no rows.

Every query keeps a checkpoint; a restart resumes after the last committed
micro-batch with open windows restored from state. The state holds one row
per open window and key, bounded by the watermark; with many keys, Spark's
RocksDB state store keeps it off the JVM heap.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bytemeter import schemas
from bytemeter.functions.decode import rejected_records, with_decoded
from bytemeter.functions.time import calendar_columns
from bytemeter.operators.enrich import known_user_stream
from bytemeter.operators.history import messages_as_provisioned
from bytemeter.operators.metrics import tagged_keys
from bytemeter.sources.live_archive import LiveArchive
from bytemeter.sources.stores import REPEAT_SAFE, ROWS_PER_FILE, publish
from bytemeter.sources.streamed import StreamedTable

WATERMARK_DELAY = "1 minute"
WINDOW = "5 minutes"
NO_DATA_BATCHES = "spark.sql.streaming.noDataMicroBatches.enabled"


@dataclass
class StreamOutputs:
    """Where the streaming job writes, and where each query keeps its checkpoint."""

    archive_path: str
    rejects_path: str
    bytes_table: object
    checkpoint_root: str
    mode: str = REPEAT_SAFE

    def checkpoint(self, query: str) -> str:
        return f"{self.checkpoint_root.rstrip('/')}/{query}"


def filed_by_hour(decoded: DataFrame) -> DataFrame:
    """What the archive keeps of :func:`with_decoded` records."""
    return decoded.where(~F.col("rejected")).select(*schemas.MESSAGE_FIELDS, *calendar_columns("timestamp"))


def five_minute_totals(records: DataFrame, users: DataFrame, busy: Sequence[str] = ()) -> DataFrame:
    """Streaming 5-minute totals per antenna, app and user, in append mode.

    The watermark is set after the join, so traffic of unknown users cannot
    advance it. Each message is expanded into its three ``(type, id)``
    pairs so one stateful aggregation serves all three metrics.
    """
    messages = with_decoded(records, keep=[]).where(~F.col("rejected")).select(*schemas.MESSAGE_FIELDS)
    return window_totals(known_user_stream(messages, users, busy=busy))


def five_minute_totals_as_provisioned(records: DataFrame, changes: DataFrame, busy: Sequence[str] = ()) -> DataFrame:
    """The same totals over messages whose user was in the log of ``changes`` when they arrived.

    With a log read by :func:`bytemeter.sources.feed.read_growing`, users that are
    added while the stream runs count from then on.
    """
    decoded = with_decoded(records, keep=["kafka_time"]).where(~F.col("rejected"))
    return window_totals(messages_as_provisioned(decoded.select(*schemas.MESSAGE_FIELDS, "kafka_time"), changes, busy))


def window_totals(joined: DataFrame) -> DataFrame:
    """Streaming 5-minute totals of messages that are joined to their users."""
    events = (
        joined.where(F.col("timestamp").isNotNull())
        .select(F.timestamp_seconds("timestamp").alias("event_time"), "bytes", "antenna_id", "app", "id")
        .withWatermark("event_time", WATERMARK_DELAY)
    )
    return (
        events.select(F.window("event_time", WINDOW).alias("window"), "bytes", F.inline(tagged_keys()))
        .groupBy("window", "type", "id")
        .agg(F.sum("bytes").alias("value"))
        .select(F.col("window.start").alias("timestamp"), "id", "value", "type")
    )


def totals_sink(
    table, mode: str = REPEAT_SAFE, key: Sequence[str] = schemas.METRIC_KEY
) -> Callable[[DataFrame, int], None]:
    """foreachBatch callback publishing a micro-batch's result rows, which ``key`` tells apart.

    In repeat-safe mode a table that takes in micro-batches
    (:class:`bytemeter.sources.streamed.StreamedTable`) keeps each of them once;
    any other table (JDBC) gets the key comparison of :func:`publish`.
    """
    by_batch = mode == REPEAT_SAFE and hasattr(table, "write_micro_batch")

    def sink(batch: DataFrame, batch_id: int) -> None:
        if by_batch:
            held = batch.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                if rows := held.count():
                    table.write_micro_batch(held.coalesce(-(-rows // ROWS_PER_FILE)), batch_id)
            finally:
                held.unpersist()
        else:
            publish(batch, table, key, mode)

    return sink


def start_query(spark: SparkSession, writer, flush_at_end: bool, state_partitions: int | None = None) -> StreamingQuery:
    """Start a query with per-query settings, restoring the session's after.

    Without ``flush_at_end`` the query runs no batch without new data, so it
    stops right after its last data batch: a planned stop followed by a
    restart then continues exactly where the stopped run left off.
    ``state_partitions`` fixes the number of state partitions of a stateful
    query; it is recorded in the checkpoint at the first start and kept.
    """
    settings = {}
    if not flush_at_end:
        settings[NO_DATA_BATCHES] = "false"
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    previous = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        return writer.start()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def archive_sink(archive: LiveArchive, rejects: StreamedTable) -> Callable[[DataFrame, int], None]:
    """foreachBatch callback that files a micro-batch of raw records in ``archive``, and what doesn't decode in ``rejects``.

    Each record is read and decoded once for both.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        decoded = with_decoded(batch, keep=schemas.REJECT_COLUMNS)
        # The raw value is kept only where it is written.
        held = decoded.withColumn("value", F.when(F.col("rejected"), F.col("value"))).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            archive.write_micro_batch(filed_by_hour(held), batch_id)
            rejects.write_micro_batch(held.where(F.col("rejected")), batch_id)
        finally:
            held.unpersist()

    return sink


def start_archive(
    records: DataFrame,
    out: StreamOutputs,
    *,
    flush_at_end: bool = True,
    trigger: dict | None = None,
    sink: Callable[[DataFrame, int], None] | None = None,
) -> list[StreamingQuery]:
    """Start the archive query, which also keeps the rejects.

    A ``sink`` of one's own takes in the raw records, such as
    :func:`bytemeter.streaming.progress.logged_archive`, which also logs each micro-batch.
    The rejects then get a query of their own.
    """
    spark = records.sparkSession
    rejects = StreamedTable(spark, out.rejects_path, schemas.REJECTS)
    started = {"archive": (records, sink or archive_sink(LiveArchive(spark, out.archive_path), rejects))}
    if sink:
        started["rejects"] = (rejected_records(records), rejects.write_micro_batch)
    queries = []
    for name, (rows, write) in started.items():
        writer = rows.writeStream.foreachBatch(write).option("checkpointLocation", out.checkpoint(name)).queryName(name)
        queries.append(start_query(spark, writer.trigger(**trigger) if trigger else writer, flush_at_end))
    return queries


def start_totals(
    records: DataFrame,
    users: DataFrame,
    out: StreamOutputs,
    *,
    flush_at_end: bool = True,
    trigger: dict | None = None,
    sink: Callable[[DataFrame, int], None] | None = None,
    state_partitions: int | None = None,
    busy: Sequence[str] = (),
    totals: Callable[..., DataFrame] = five_minute_totals,
) -> StreamingQuery:
    """Start the 5-minute totals query publishing to the bytes table; ``busy`` ids are joined in many tasks.

    With :func:`five_minute_totals_as_provisioned` as ``totals``, ``users`` is the log of their changes.
    """
    writer = (
        totals(records, users, busy)
        .writeStream.outputMode("append")
        .foreachBatch(sink or totals_sink(out.bytes_table, out.mode))
        .option("checkpointLocation", out.checkpoint("totals"))
        .queryName("five_minute_totals")
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return start_query(records.sparkSession, writer, flush_at_end, state_partitions)


def start_usage_job(
    records: DataFrame,
    users: DataFrame,
    out: StreamOutputs,
    *,
    flush_at_end: bool = True,
    state_partitions: int | None = None,
    sink: Callable[[DataFrame, int], None] | None = None,
    trigger: dict | None = None,
    busy: Sequence[str] = (),
    archive_sink: Callable[[DataFrame, int], None] | None = None,
) -> list[StreamingQuery]:
    """Start the queries of the streaming job; ``trigger`` says when micro-batches run.

    ``busy`` are ids that send a large share of the messages, as
    :func:`bytemeter.operators.enrich.busy_ids` finds them in the archive.
    """
    common = {"flush_at_end": flush_at_end, "trigger": trigger}
    return [
        *start_archive(records, out, **common, sink=archive_sink),
        start_totals(records, users, out, **common, state_partitions=state_partitions, sink=sink, busy=busy),
    ]


def drain(queries: list[StreamingQuery]) -> None:
    """Process everything the inputs hold, then stop the queries.

    For bounded inputs such as a replayed recording; a live job instead
    waits with ``spark.streams.awaitAnyTermination()``.
    """
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
