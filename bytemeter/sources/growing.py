"""``growing_parquet``: a Parquet folder whose files are listed anew for every micro-batch.

Spark lists the files of an ordinary table once, when a query starts, so a stream
that joins to it never sees rows added later. Here the tasks list them, each time
they run, and each task reads the files whose names fall to it. Self-contained (it
imports nothing from this package) because its code is shipped to the Python workers
with each query.
"""

from __future__ import annotations

import zlib

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition


class _GrowingReader(DataSourceReader):
    def __init__(self, path: str, tasks: int, schema):
        self.path = path
        self.tasks = tasks
        self.schema = schema

    def partitions(self) -> list[InputPartition]:
        return [InputPartition(i) for i in range(self.tasks)]

    def read(self, partition: InputPartition):
        import pyarrow.dataset as ds
        import pyarrow.fs as pafs
        from pyspark.sql.pandas.types import to_arrow_schema

        path = self.path
        if path.startswith("file:") and not path.startswith("file://"):
            path = "file://" + path[len("file:") :]
        fs, inner = pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)
        mine = [
            file.path
            for file in fs.get_file_info(pafs.FileSelector(inner, allow_not_found=True))
            if file.is_file
            and not file.base_name.startswith(("_", "."))
            and zlib.crc32(file.base_name.encode()) % self.tasks == partition.value
        ]
        if mine:
            target = to_arrow_schema(self.schema)
            for batch in ds.dataset(mine, filesystem=fs, format="parquet").to_batches(columns=target.names):
                yield batch.cast(target)


class GrowingParquetSource(DataSource):
    """``growing_parquet``: the files a folder holds when each micro-batch runs."""

    @classmethod
    def name(cls) -> str:
        return "growing_parquet"

    def reader(self, schema) -> DataSourceReader:
        return _GrowingReader(self.options["path"], int(self.options["tasks"]), schema)
