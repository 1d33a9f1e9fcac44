"""Documents whose sets of word n-grams are similar, by MinHash banding and exact checks.

1. Each text becomes the set of its five-word shingles. Texts with equal sets
   are one class of copies from here on, so a text copied many times costs
   little more than one.
2. A class's MinHash signature is cut into bands. Classes that agree in any band
   are candidates; the band count follows from the similarity, the rows in a
   band and the share of similar pairs to be found.
3. Candidates are dealt out by connected groups, large groups in pairs of blocks.
   Inside a block every pair is checked on the full sets. A block returns the
   number of links of each class and a spanning tree, never the pairs themselves.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.llm.components import connected_components
from bytemeter.llm.storage import kept

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RECALL = 0.995
BAND_ROWS = 8

#: Classes that one block holds, and about as many that small groups fill a task with.
BLOCK = 400

words_of = re.compile(r"\w+").findall


def band_count(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = BAND_ROWS) -> int:
    """The fewest bands of ``rows`` that find a pair of this similarity with this chance."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))


#: Words whose hashes a worker remembers. Each takes about 150 bytes, as long as the worker lives.
WORDS_KEPT = 200_000


class _WordHashes(dict):
    def __missing__(self, word: str) -> int:
        value = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        if len(self) < WORDS_KEPT:
            self[word] = value
        return value


@lru_cache(maxsize=1)
def word_hashes() -> _WordHashes:
    """Hashes of the words a worker has met, so common ones are hashed once."""
    return _WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """The set of a text's hashed shingles, sorted. Letter case and punctuation don't count.

    A text of fewer words is one shingle; a text without words is one of its own.
    """
    text = text or ""
    words = words_of(text.lower())
    if not words:
        return np.array([xxhash.xxh3_64_intdigest(text.encode("utf-8", "surrogatepass"), 1)], np.uint64)
    hashes = np.fromiter(map(word_hashes().__getitem__, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ hashes[i : i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(grams: np.ndarray, bands: int, rows: int = BAND_ROWS) -> np.ndarray:
    """One hash for each band of the MinHash signature of a set."""
    factors = np.random.default_rng(7).integers(0, 1 << 31, bands * rows, np.uint32) * np.uint32(2) + np.uint32(1)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), np.uint32(0xFFFFFFFF))
    for part in (short[i : i + 2048] for i in range(0, len(short), 2048)):
        np.minimum(least, (factors[:, None] * part).min(axis=1), out=least)
    mixed = np.arange(bands, dtype=np.uint64)
    for row in least.reshape(bands, rows).T.astype(np.uint64):
        mixed = (mixed ^ row) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    return mixed.view(np.int64)


def set_signatures(docs: DataFrame, bands: int) -> DataFrame:
    """doc_id, digest (of the whole shingle set) and band hashes of each text of ``docs``."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, hashes = [], []
            for text in batch["text"]:
                grams = shingles(text.as_py())
                digests.append(xxhash.xxh3_128_digest(grams.tobytes()))
                hashes.append(signature(grams, bands))
            ends = pa.array(np.arange(len(hashes) + 1) * bands, pa.int32())
            flat = pa.array(np.concatenate(hashes) if hashes else [], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(digests, pa.binary()), pa.ListArray.from_arrays(ends, flat)],
                ["doc_id", "digest", "bands"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        sign, "doc_id long, digest binary, bands array<long>"
    )


def linked(
    sets: list[np.ndarray], weights: np.ndarray, similarity: float, sides: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Check all pairs of ``sets``: each one's sum of linked ``weights``, and the first set it is connected with.

    With ``sides``, only pairs across them count.
    """
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(codes.max() + 1, np.int32)
    links, root = np.zeros(len(sets), np.int64), np.arange(len(sets))
    for i, (start, size) in enumerate(zip(starts, sizes, strict=True)):
        own = codes[start : start + size]
        marked[own] = 1
        common = np.add.reduceat(marked[codes], starts)
        marked[own] = 0
        near = common >= similarity * (sizes + size - common) - 1e-9
        near[i] = False
        if sides is not None:
            near &= sides != sides[i]
        if near.any():
            links[i] = weights[near].sum()
            joined = np.unique(np.append(root[near], root[i]))
            root[np.isin(root, joined)] = joined[0]
    return links, root


def check_blocks(members: DataFrame, similarity: float) -> DataFrame:
    """Run ``linked`` on each block of ``members`` (block, across, part, side, doc_id, copies, text).

    Returns u, links and v: a class, its links found in the block, and the class
    it is connected with there.
    """

    def check(table: pa.Table) -> pa.Table:
        ids, sides, across = (table[name].to_numpy() for name in ("doc_id", "side", "across"))
        weights, parts = table["copies"].to_numpy(), defaultdict(list)
        for i, part in enumerate(table["part"].to_pylist()):
            parts[part].append(i)
        found = []
        for at in map(np.array, parts.values()):
            at = at[np.unique(ids[at], return_index=True)[1]]  # a repeated row is compared once
            sets = [shingles(table["text"][int(i)].as_py()) for i in at]
            links, root = linked(sets, weights[at], similarity, sides[at] if across[at[0]] else None)
            found.append((ids[at], links, ids[at][root]))
        return pa.table(dict(zip(("u", "links", "v"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    return members.groupBy("block").applyInArrow(check, "u long, links long, v long")


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL) -> DataFrame:
    """The group of near copies that each row of ``docs`` (doc_id, text) belongs to.

    Two documents are linked if the Jaccard similarity of their shingle sets is
    at least ``similarity``. Returns doc_id, class_id (the least doc_id that links
    lead to, its own if it has none) and n_links (how many other rows it is
    linked with). Null and empty texts are copies of each other. A row with a null
    id takes part through its copies only. Repeated rows are copies; of an id with
    different texts, one is compared with other documents.
    """
    bands = band_count(similarity, recall)
    signed = kept(set_signatures(docs, bands))
    classes = kept(
        signed.groupBy("digest").agg(
            F.min("doc_id").alias("rep"), F.count(F.lit(1)).alias("copies"), F.any_value("bands").alias("bands")
        )
    )
    keys = classes.where("rep is not null").select("rep", F.posexplode("bands").alias("band", "hash"))
    firsts = keys.groupBy("band", "hash").agg(F.min("rep").alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1")
    groups = kept(
        connected_components(keys.join(firsts, ["band", "hash"]).select(F.col("rep").alias("u"), F.col("first").alias("v")))
    )
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    tasks = groups.count() // BLOCK + 1
    # A group of up to BLOCK classes is one part of a block; a larger one is cut, and each pair of cuts is a block.
    cuts = F.ceil(F.col("size") / BLOCK).cast("int")
    members = (
        groups.join(sizes, "component")
        .join(classes.select(F.col("rep").alias("node"), "copies"), "node")
        .withColumn("cuts", cuts)
        .withColumn("cut", F.pmod(F.xxhash64("node"), F.col("cuts")).cast("int"))
        .withColumn("other", F.explode(F.expr("sequence(0, cuts - 1)")))
        .select(
            F.col("node").alias("doc_id"), "copies", F.col("component").alias("part"), F.col("cut").alias("side"),
            F.when(F.col("cuts") == 1, F.struct(F.lit(-1).cast("long").alias("group"), F.pmod(F.xxhash64("component"), F.lit(tasks)).cast("int").alias("a"), F.lit(0).alias("b")))
            .otherwise(F.struct(F.col("component").alias("group"), F.least("cut", "other").alias("a"), F.greatest("cut", "other").alias("b")))
            .alias("block"),
            (F.col("cut") != F.col("other")).alias("across"),
        )
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    checked = kept(check_blocks(texts.join(members, "doc_id"), similarity))
    joined = connected_components(checked.select("u", "v"))
    links = checked.groupBy("u").agg(F.sum("links").alias("links"))
    known = classes.select("digest", "rep", "copies").join(
        joined.join(links, joined["node"] == links["u"]).select(F.col("node").alias("rep"), "component", "links"), "rep", "left"
    )
    return signed.select("doc_id", "digest").join(known, "digest").select(
        "doc_id",
        F.coalesce("component", "rep").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )


def near_copy_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-copy group of every document."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
