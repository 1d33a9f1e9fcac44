"""Bringing repaired records back into the archive, each once.

The ledger lists every repaired record by topic, partition and offset. A run takes
the rejects that it doesn't list, adds what can be repaired to the archive as one more
micro-batch, and then lists it. A run that breaks off in between is simply repeated:
it has the same number and replaces that micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bytemeter import schemas
from bytemeter.functions.repair import repaired_records
from bytemeter.functions.time import calendar_columns
from bytemeter.sources.live_archive import LiveArchive
from bytemeter.sources.streamed import StreamedTable

SOURCE = "repaired"
RECORD_KEY = ["topic", "partition", "offset"]


def open_rejects(rejects: DataFrame, ledger: StreamedTable) -> DataFrame:
    """The ``rejects`` that are not repaired."""
    return rejects.join(ledger.read().select(*RECORD_KEY), RECORD_KEY, "left_anti").select(*rejects.columns)


def repair_rejects(rejects: DataFrame, archive: LiveArchive, ledger: StreamedTable) -> None:
    """Repair what can be of ``rejects`` and archive it under its hour; ``ledger`` has the schema ``REPAIRED_RECORDS``.

    Rejects may be sent in any parts and again. One run at a time.
    """
    fresh = repaired_records(open_rejects(rejects, ledger)).checkpoint()
    if fresh.isEmpty():
        return
    number = ledger.read().agg(F.coalesce(F.max("run") + 1, F.lit(0))).first()[0]
    archive.write_micro_batch(fresh.select(*schemas.MESSAGE_FIELDS, *calendar_columns("timestamp")).coalesce(1), number, SOURCE)
    ledger.write_micro_batch(fresh.withColumn("run", F.lit(number).cast("long")).coalesce(1), number, SOURCE)
