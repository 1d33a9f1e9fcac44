"""Weighted rendezvous hashing of documents into shards.

Every shard gets a score for every key, from a hash of both, and the highest
score wins. A new shard only wins keys from others; no key moves between old
shards. A shard's share of the keys is in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows numbered by one task, about.
ROWS_PER_GROUP = 250_000


def shard_score(key: Column, shard: int, weight: float) -> Column:
    """A key's score for one shard: weight / -ln(u), u uniform between 0 and 1."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 12)  # so that no u is rounded to 1
    return F.lit(float(weight)) / -F.log((bits + F.lit(0.5)) / F.lit(float(1 << 52)))


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Number of the shard with the highest score; ties go to the higher number."""
    scores = [
        F.struct(shard_score(key, i, w).alias("score"), F.lit(i).alias("shard"))
        for i, w in enumerate(weights)
    ]
    return F.array_max(F.array(*scores))["shard"]


def assign_shards(
    docs: DataFrame, weights: Sequence[float], new_weight: float = 1.0
) -> DataFrame:
    """Deal ``docs`` (doc_id, text) out to ``len(weights)`` shards by doc_id alone.

    Returns doc_id, size (UTF-8 bytes of the text and 1 more; a null text has
    none), text_crc32, law (``key``: the id and the shard count decide), shard,
    slot (place in the shard, from 0 without gaps, in id order inside hashed
    groups) and grown_shard (the shard if one of ``new_weight`` were added).
    Rows with a null id go to one shard; repeated rows get a slot each.
    """
    key = F.col("doc_id")
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        rendezvous_shard(key, weights).alias("shard"),
        rendezvous_shard(key, [*weights, new_weight]).alias("grown_shard"),
    )
    groups = -(-docs.count() // (ROWS_PER_GROUP * len(weights))) or 1
    group = F.pmod(F.xxhash64("doc_id"), F.lit(groups)).alias("group")
    before = Window.partitionBy("shard").orderBy("group")
    first = (
        docs.select(rendezvous_shard(key, weights).alias("shard"), group)
        .groupBy("shard", "group")
        .count()
        .select("shard", "group", (F.sum("count").over(before) - F.col("count")).alias("first"))
    )
    place = Window.partitionBy("shard", "group").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("group", group)
        .withColumn("place", F.row_number().over(place) - 1)
        .join(first, ["shard", "group"])
        .select(
            "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard",
            (F.col("first") + F.col("place")).alias("slot"), "grown_shard",
        )
    )


def shard_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's place in 16 equal shards, and its shard if there were 17."""
    return assign_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), [1.0] * 16)
