"""Document quality by a regularised quadratic discriminant over text statistics.

Each class of documents, good and poor, is a normal distribution of transformed
statistics of the text. Its covariance is shrunk towards a diagonal one. A score
comes from the difference of the two log densities, whose Mahalanobis distances
use the inverse Cholesky factors found once, at fitting.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add, eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.llm.storage import kept

FEATURES = ("upper", "digits", "stops", "marks", "line_ends", "word_length", "repeated")

#: A share is taken of this many characters (or words) more than there are, so short texts vary less.
PRIOR_SIZE = 30

#: Bytes of a word and the gap after it, for the average that short texts lean to.
USUAL_WORD = 7

KEEP_FROM = 0.3


def _byte_classes() -> np.ndarray:
    """One column per counted class of UTF-8 bytes."""
    table = np.zeros((256, 5), np.int32)
    sets = (
        range(ord("A"), ord("Z") + 1), b"0123456789", b".,;:'\"-?()", b"!#$%&*+/<=>@[\\]^_`{|}~", b"\n\t\r",
    )
    for i, members in enumerate(sets):
        table[list(members), i] = 1
    return table


def text_statistics(text: str | None, classes: np.ndarray = _byte_classes()) -> list[float]:
    """The statistics named in ``FEATURES``; a null text counts as empty.

    Shares are square-rooted and the word length logged, which evens out their spread.
    """
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ classes
    shares = np.sqrt(counts / (len(data) + PRIOR_SIZE))
    repeated = sum(map(eq, words, words[1:]))
    return [
        *shares.tolist(),
        math.log((len(data) + USUAL_WORD * PRIOR_SIZE) / (len(words) + PRIOR_SIZE)),
        math.sqrt(repeated / (len(words) + PRIOR_SIZE)),
    ]


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of each text of ``docs`` (doc_id, text)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.array([text_statistics(x.as_py()) for x in batch["text"]], float)
            columns = rows.reshape(-1, len(FEATURES)).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *map(pa.array, columns)], ["doc_id", *FEATURES])

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = ", ".join([f"doc_id {kind}", *(f"{name} double" for name in FEATURES)])
    return docs.select("doc_id", "text").mapInArrow(measure, schema)


@dataclass(frozen=True)
class ClassDensity:
    """A class's share, its mean, and the inverse Cholesky factor of its covariance."""

    log_share: float
    mean: np.ndarray
    whitener: np.ndarray

    def log_density(self) -> Column:
        """The class's log density of a row of statistics, up to a constant."""
        centred = [F.col(name) - float(m) for name, m in zip(FEATURES, self.mean, strict=True)]
        white = [
            reduce(add, [centred[j] * float(row[j]) for j in range(i + 1)])
            for i, row in enumerate(self.whitener)
        ]
        scale = float(np.log(np.diag(self.whitener)).sum()) + self.log_share
        return F.lit(scale) - reduce(add, [x * x for x in white]) / 2


def fit_densities(labelled: DataFrame, shrinkage: float = 0.05, ridge: float = 1e-4) -> dict[int, ClassDensity]:
    """The density of each class (0 and 1) in ``labelled`` (quality and the statistics).

    The covariance moves by ``shrinkage`` towards its own diagonal, to which
    ``ridge`` is added. Sums over all rows are made by Spark; only they reach
    the driver. A class of fewer than two rows gets no density.
    """
    pairs = [(i, j) for i in range(len(FEATURES)) for j in range(i + 1)]
    sums = labelled.where("quality in (0, 1)").groupBy("quality").agg(
        F.count(F.lit(1)),
        *[F.sum(name) for name in FEATURES],
        *[F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])) for i, j in pairs],
    ).collect()
    total = sum(row[1] for row in sums)
    found = {}
    for label, count, *rest in sums:
        if count < 2:
            continue
        mean = np.array(rest[: len(FEATURES)]) / count
        covariance = np.zeros((len(FEATURES), len(FEATURES)))
        for (i, j), value in zip(pairs, rest[len(FEATURES) :], strict=True):
            covariance[i, j] = covariance[j, i] = value / count - mean[i] * mean[j]
        diagonal = np.diag(np.diag(covariance).clip(0))
        covariance = (1 - shrinkage) * covariance + shrinkage * diagonal + ridge * np.eye(len(mean))
        factor = np.linalg.inv(np.linalg.cholesky(covariance))
        found[int(label)] = ClassDensity(math.log(count / total), mean, factor)
    return found


def held_out(parts: int, part: int) -> Column:
    """Rows kept from learning: those whose id's crc32 leaves the remainder ``part``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each text of ``docs`` (doc_id, text), having learnt from ``labels`` (doc_id, quality).

    Labels of held-out documents (one id in five) are not used. Returns doc_id,
    held_out, score (likelihood of quality 1, from 0 to 1) and predicted (1 from
    a score of 0.3). Null texts score as empty ones. Where one class has no
    labels to learn from, every score is the known class's value, or 0.5 without
    any labels.
    """
    measured = kept(with_statistics(docs)).withColumn("held_out", held_out(5, 0))
    labelled = measured.where("not held_out").join(labels.select("doc_id", "quality"), "doc_id")
    classes = fit_densities(labelled)
    if len(classes) == 2:
        odds = classes[1].log_density() - classes[0].log_density()
        score = 1 / (1 + F.exp(-F.greatest(F.lit(-700.0), odds)))
    else:
        score = F.lit(float(next(iter(classes), 0.5)))
    return measured.select(
        "doc_id", "held_out", score.alias("score"), (score >= KEEP_FROM).cast("int").alias("predicted")
    )


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of every document."""
    return score_quality(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    )
