"""A folder holding the project's tables under their names.

``<root>/device_feed.parquet`` is a recorded copy of the devices topic,
``usage_archive.parquet`` and ``historical_usage.parquet`` are the archive
and the historical store (a file or an hour-partitioned directory),
``subscribers.parquet`` holds the provisioning rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bytemeter import schemas
from bytemeter.operators.users import user_store
from bytemeter.sources.archive import read_archive


@dataclass
class Tables:
    spark: SparkSession
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}.parquet"

    def device_feed(self) -> DataFrame:
        return self.spark.read.schema(schemas.FEED).parquet(self.path("device_feed")).select(*schemas.FEED_COLUMNS)

    def usage_archive(self) -> DataFrame:
        return read_archive(self.spark, self.path("usage_archive"))

    def historical_usage(self) -> DataFrame:
        return read_archive(self.spark, self.path("historical_usage"))

    def subscribers(self) -> DataFrame:
        return self.spark.read.schema(schemas.USERS).parquet(self.path("subscribers")).select(*schemas.USER_COLUMNS)

    def subscriber_changes(self) -> DataFrame:
        stored = self.spark.read.schema(schemas.USER_CHANGES).parquet(self.path("subscriber_changes"))
        return stored.select(*schemas.USER_CHANGES.fieldNames())

    def users(self) -> DataFrame:
        """The user store as the provisioning load builds it from subscribers."""
        return user_store(self.subscribers())
