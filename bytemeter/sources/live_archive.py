"""The archive that the streaming job appends to, laid out by UTC hour."""

from __future__ import annotations

from pyspark.sql import SparkSession

from bytemeter import schemas
from bytemeter.sources.streamed import StreamedTable


class LiveArchive(StreamedTable):
    """Decoded messages; ``read`` gives None if no stream has written here."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.ARCHIVE, schemas.PARTITION_COLUMNS)

    read = StreamedTable.find
