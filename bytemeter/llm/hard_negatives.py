"""Hard negatives for contrastive training, found by walking lists that anchors share.

An anchor's positives are the rows of its own label that score highest with it. A
hard negative of a positive is a row of another label whose score lies in a band
below the positive's: close to the anchor, but not so close that it may be a
positive without the label.

Anchors come in blocks that every task can hold, and each block is clustered by
direction. A task sorts its rows once for each cluster, by an upper bound of their
score with any member: a row's angle to a member is at least its angle to the
centre less the cluster's radius. Each member walks that list and stops where the
bound proves that no later row can matter. What tasks find is merged exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bytemeter.llm.storage import kept
from bytemeter.llm.vectors import matrix

#: Vector entries in a block of anchors, and in a list of rows that a task sorts.
BLOCK_ENTRIES, LIST_ENTRIES = 1 << 20, 1 << 22

#: Anchors in a cluster, about, and the fewest and most rows that its members walk in one step.
CLUSTER_ANCHORS, FIRST_STEP, MOST_STEP = 256, 512, 8192

#: Angle added to every bound, so that rounding never hides a row.
SLACK = 1e-6


@dataclass
class Vectors:
    """Rows with whole-number vectors, their lengths and their directions."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray
    units: np.ndarray

    @classmethod
    def read(cls, table: pa.Table, width: int, scale: float) -> Vectors:
        """``table`` (vec_id, label, embedding) without vectors that aren't whole, entries scaled and rounded down."""
        vectors, whole = matrix(table["embedding"].combine_chunks(), width)
        vectors = np.floor(scale * vectors[whole])
        lengths = np.linalg.norm(vectors, axis=1)
        ids, labels = table["vec_id"].to_numpy()[whole], table["label"].to_numpy()[whole]
        return cls(ids, labels, vectors, lengths, vectors / np.maximum(lengths, 1)[:, None])

    def take(self, places: np.ndarray) -> Vectors:
        return Vectors(*[getattr(self, name)[places] for name in self.__dataclass_fields__])


@dataclass
class Bands:
    """Ranges of scores from ``lowest`` to ``highest``, each for the anchor at a place; ascending by anchor."""

    anchor: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray


def clustered(units: np.ndarray, steps: int = 5) -> list[np.ndarray]:
    """Places of unit vectors in groups of similar direction, by spherical k-means; large groups are cut."""
    count = -(-len(units) // CLUSTER_ANCHORS)
    centres = units[np.linspace(0, len(units) - 1, count).astype(int)]
    for _ in range(steps):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        centres = sums / np.maximum(np.linalg.norm(sums, axis=1), 1e-9)[:, None]
    groups = (np.flatnonzero(nearest == i) for i in range(count))
    return [part for at in groups if len(at) for part in np.array_split(at, -(-len(at) // (2 * CLUSTER_ANCHORS)))]


def exact_kind(bound: float) -> type:
    """The fastest type in which scores up to ``bound`` are exact, whatever the order of their sum."""
    return np.float32 if bound < 1 << 24 else np.float64 if bound < 1 << 53 else np.int64


def best_in_bands(
    anchor: np.ndarray, score: np.ndarray, ids: np.ndarray, bands: Bands, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Places of the first ``k`` entries in each band, by falling score and then id, and each band's number of them."""
    order = np.lexsort((ids, -score, anchor))
    values, code = np.unique(-score, return_inverse=True)
    keys, first = (anchor * (len(values) + 1) + code)[order], bands.anchor * (len(values) + 1)
    begin = np.searchsorted(keys, first + np.searchsorted(values, -bands.highest, "left"))
    end = np.searchsorted(keys, first + np.searchsorted(values, -bands.lowest, "right"))
    counts = np.clip(end - begin, 0, k)
    skipped = np.repeat(begin - (np.cumsum(counts) - counts), counts)
    return order[skipped + np.arange(len(skipped))], counts


def walk(
    anchors: Vectors, bands: Bands, rows: Vectors, same_label: bool, k: int, floors: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best of ``rows`` in the bands of one cluster of anchors: band, row id and score.

    ``floors`` holds a score for each band that ``k`` of its rows are known to reach.
    It rises on the way, so that later lists can be left sooner.
    """
    centre = anchors.units.sum(axis=0)
    centre /= max(np.linalg.norm(centre), 1e-9)
    angles = lambda units: np.arccos(np.clip(units @ centre, -1, 1))
    nearest = np.maximum(angles(rows.units) - angles(anchors.units).max() - SLACK, 0)
    bounds = rows.lengths * np.cos(nearest)
    order = np.argsort(-bounds, kind="stable")
    kind = exact_kind(anchors.lengths.max() * rows.lengths.max(initial=0))
    queries, listed = anchors.vectors.astype(kind), rows.vectors.astype(kind)
    member = score = row = np.empty(0, np.int64)
    at, step = 0, FIRST_STEP
    while at < len(order):
        needed = np.full(len(queries), np.inf)
        np.minimum.at(needed, bands.anchor, np.maximum(floors, bands.lowest))
        live = np.flatnonzero(anchors.lengths * bounds[order[at]] + 0.5 >= needed)
        if not len(live):
            break
        part = order[at : at + step]
        at, step = at + step, min(2 * step, MOST_STEP)
        scores = queries[live] @ listed[part].T
        i, j = np.nonzero(scores >= needed[live, None])
        found, near, far = scores[i, j].astype(np.int64), live[i], part[j]
        fits = (rows.labels[far] == anchors.labels[near]) == same_label
        fits &= rows.ids[far] != anchors.ids[near]
        member, score, row = (np.append(a, b[fits]) for a, b in ((member, near), (score, found), (row, far)))
        best, counts = best_in_bands(member, score, rows.ids[row], bands, k)
        full = np.flatnonzero(counts == k)
        floors[full] = np.maximum(floors[full], score[best[np.cumsum(counts)[full] - 1]])
        best = np.unique(best)
        member, score, row = member[best], score[best], row[best]
    best, counts = best_in_bands(member, score, rows.ids[row], bands, k)
    return np.repeat(np.arange(len(counts)), counts), rows.ids[row[best]], score[best]


def best_rows(rows: DataFrame, anchors: Vectors, bands: Bands, same_label: bool, k: int, scale: float) -> DataFrame:
    """The ``k`` best of all ``rows`` in each band, of the anchor's label or of others: band, rank, vec_id and score."""
    width = anchors.vectors.shape[1]
    parts = []
    for members in clustered(anchors.units):
        own = np.flatnonzero(np.isin(bands.anchor, members))
        if len(own):
            mine = Bands(np.searchsorted(members, bands.anchor[own]), bands.lowest[own], bands.highest[own])
            parts.append((anchors.take(members), mine, own))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors = [np.full(len(own), -np.inf) for _, _, own in parts]
        held: list[pa.RecordBatch] = []

        def answers() -> Iterator[pa.RecordBatch]:
            listed = Vectors.read(pa.Table.from_batches(held), width, scale)
            for (members, mine, own), reached in zip(parts, floors, strict=True):
                band, ids, scores = walk(members, mine, listed, same_label, k, reached)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (own[band], ids, scores)], ["band", "vec_id", "score"])

        most = LIST_ENTRIES // max(width, 1) + 1
        for batch in batches:
            for start in range(0, batch.num_rows, most):
                held.append(batch.slice(start, most))
                if sum(x.num_rows for x in held) >= most:
                    yield from answers()
                    held = []
        if held:
            yield from answers()

    found = rows.mapInArrow(search, "band long, vec_id long, score long")
    best = Window.partitionBy("band").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: str,
    positives: int = 5,
    negatives: int = 3,
    lowest: int = 50,
    highest: int = 95,
    scale: float = 256.0,
) -> DataFrame:
    """Hard negatives for the rows of ``embeddings`` (vec_id, label, embedding) where ``is_anchor`` holds.

    Entries are multiplied by ``scale`` and rounded down; a score is the inner
    product of two such vectors. An anchor's positives are the first rows of its
    label. For each, the first rows of other labels follow whose scores lie between
    ``lowest`` and ``highest`` percent of the positive's. Higher scores come first,
    then smaller ids. Returns anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score.

    Rows with a null id, label or vector, or with a null or non-finite entry, take
    no part. Shorter vectors count as if they ended with zeros. A repeated row
    counts each time as a positive or negative, and once as an anchor; rows with
    the anchor's own id are never its positives or negatives.
    """
    spark = embeddings.sparkSession
    rows = embeddings.where("vec_id is not null and label is not null and embedding is not null").select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding"
    )
    chosen = rows.where(is_anchor)
    width, entries = chosen.agg(F.max(F.size("embedding")), F.sum(F.size("embedding") + 1)).first()
    blocks = (entries or 0) // BLOCK_ENTRIES + 1
    kind = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    result = spark.createDataFrame([], kind)
    for i in range(blocks if entries else 0):
        block = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).toArrow()
        anchors = Vectors.read(block, width, scale)
        anchors = anchors.take(np.unique(anchors.ids, return_index=True)[1])
        if not len(anchors.ids):
            continue
        places = np.arange(len(anchors.ids))
        everything = Bands(places, np.full(len(places), -(1 << 62)), np.full(len(places), 1 << 62))
        pairs = best_rows(rows, anchors, everything, True, positives, scale).orderBy("band", "rank").toArrow()
        anchor, score = pairs["band"].to_numpy(), pairs["score"].to_numpy()
        bands = Bands(anchor, -(-lowest * score // 100), highest * score // 100)
        names = {"anchor_id": anchors.ids[anchor], "positive_id": pairs["vec_id"], "positive_score": score}
        named = spark.createDataFrame(pa.table({"band": np.arange(len(anchor)), **names}))
        found = best_rows(rows, anchors, bands, False, negatives, scale).withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        result = result.unionByName(kept(found.join(named, "band").select(result.columns)))
    return result


def mined_negatives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hard negatives for every fiftieth vector among all; every seventh vector carries the next label, as noise."""
    label = F.expr("if(vec_id % 7 = 0, (label + 1) % 10, label)")
    return hard_negatives(spark.read.parquet(f"{sf_dir}/embeddings.parquet").withColumn("label", label), "vec_id % 50 = 0")
