"""Benchmark passages inside training documents, found by a prefix-filtered set join.

A benchmark item is cut into windows of consecutive words. A document that holds
a window holds every word of it, so it is enough to look where the window's
rarest word occurs. Those words are joined with the words of the documents; the
window's place around the word must lie inside the document (length and
positional bounds), and the words there must equal the window's.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bytemeter.llm.storage import kept

#: Letters a-z, digits and everything outside ASCII, in a text whose A-Z are lower-cased.
WORD = r"[a-z0-9\x{80}-\x{10FFFF}]+"

WINDOW_WORDS = 13

#: Windows are joined in blocks of about this size, each small enough to send to every executor.
BLOCK_BYTES = 32 << 20

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: str) -> Column:
    """The words of a text column, in order; a null text has none."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def item_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows (window, items) of ``benchmark`` (item_id, text).

    A window is ``width`` consecutive words; an item with fewer words, but not
    none, is one window. ``items`` are the item_ids that hold it, as strings.
    """
    starts = F.expr(f"sequence(1, greatest(size(words) - {width - 1}, 1))")
    return (
        benchmark.select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("words"))
        .where("size(words) > 0 and item_id is not null")
        .withColumn("start", F.explode(starts))
        .groupBy(F.expr(f"slice(words, start, {width})").alias("window"))
        .agg(F.collect_set("item_id").alias("items"))
    )


def with_rarest_word(windows: DataFrame, docs: DataFrame, blocks: int) -> DataFrame:
    """Add each window's rarest word (its hash and place) by its number in all of ``docs``."""
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    said = docs.select(F.explode(words("text")).alias("word"))
    counts = reduce(
        DataFrame.unionByName,
        [
            said.join(
                F.broadcast(vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(blocks)) == i)), "word"
            )
            .groupBy("word")
            .count()
            for i in range(blocks)
        ],
    )
    placed = windows.select(F.xxhash64("window").alias("id"), "window", "items", F.posexplode("window").alias("place", "word"))
    return (
        placed.join(counts, "word", "left")
        .groupBy("id", "window", "items")
        .agg(F.min(F.struct(F.coalesce("count", F.lit(0)).alias("count"), "place", "word")).alias("rarest"))
        .where("rarest.count > 0")  # else no document has the word, nor the window
        .select("id", "window", "items", "rarest.place", F.xxhash64("rarest.word").alias("rare"))
    )


def occurrences(docs: DataFrame, windows: DataFrame, blocks: int) -> DataFrame:
    """Where windows occur in ``docs``: doc_id, start (from 0), stop and items."""
    said = docs.select("doc_id", words("text").alias("words")).select(
        "doc_id", "words", F.posexplode("words").alias("at", "word")
    )
    said = said.withColumn("rare", F.xxhash64("word"))
    found = [
        said.join(
            F.broadcast(windows.where(F.pmod("id", F.lit(blocks)) == i)),
            F.expr(
                "rare = window_rare and at >= place and at - place + size(window) <= size(words)"
                " and slice(words, at - place + 1, size(window)) = window"
            ),
        ).select("doc_id", F.expr("at - place").alias("start"), F.expr("at - place + size(window)").alias("stop"), "items")
        for i in range(blocks)
    ]
    return reduce(DataFrame.unionByName, found)


def contamination(docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """How much of each text of ``docs`` (doc_id, text) comes from ``benchmark`` (item_id, text).

    A document's word is hit if it lies inside any occurrence of any window.
    Returns doc_id, n_words, n_hit, n_items (items with occurring windows),
    items_sha256 (of their ids, sorted as strings and comma-joined) and
    contaminated (at least one word in twenty is hit). A null text has no
    words. Rows that repeat are kept; doc_id is taken to name one text, and a
    row without one has no hits.
    """
    windows = kept(item_windows(benchmark, width))
    size = windows.agg(F.sum(F.octet_length(F.array_join("window", " ")) + 64)).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    rare = kept(with_rarest_word(windows, docs, blocks)).withColumnRenamed("rare", "window_rare")
    found = kept(occurrences(docs, rare, blocks))
    earlier = Window.partitionBy("doc_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("stop").over(earlier), F.lit(0))
    hits = (
        found.select("doc_id", "start", "stop").distinct()
        .select("doc_id", F.greatest(F.lit(0), F.col("stop") - F.greatest("start", reached)).alias("fresh"))
        .groupBy("doc_id").agg(F.sum("fresh").alias("n_hit"))
    )
    items = (
        found.select("doc_id", F.explode("items").alias("item")).groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    n_hit, names = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return (
        docs.select("doc_id", F.size(words("text")).cast("long").alias("n_words"))
        .join(hits.join(items, "doc_id"), "doc_id", "left")
        .select(
            "doc_id", "n_words", n_hit.alias("n_hit"),
            F.size(names).cast("long").alias("n_items"),
            F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
            ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
        )
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's share of benchmark text."""
    return contamination(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
