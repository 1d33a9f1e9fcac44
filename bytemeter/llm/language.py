"""Language identification by sparse multinomial logistic regression.

Texts are TF-IDF vectors of hashed character n-grams. The weights are learnt
online by follow-the-regularised-leader with L1 and L2 penalties, which leaves
most of them at zero. A temperature fitted on rows kept from that learning makes
the scores probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.llm.quality import held_out

BUCKETS = 1 << 15
LONGEST_GRAM = 3

#: Documents of each language that the weights are learnt from, about.
LEARN_FROM = 1500

UNDETERMINED = "und"

has_letter = regex.compile(r"\p{L}").search


def gram_counts(text: str) -> np.ndarray:
    """Counts of the hashed n-grams, of 1 to ``LONGEST_GRAM`` characters, of a lower-cased text."""
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)
    mixed, found = np.zeros(len(points), np.uint32), []
    for n in range(LONGEST_GRAM):
        mixed = (mixed[: len(points) - n] * np.uint32(0x01000193) ^ points[n:]) * np.uint32(0x9E3779B1)
        found.append(mixed >> np.uint32(32 - BUCKETS.bit_length() + 1))
    return np.bincount(np.concatenate(found), minlength=BUCKETS)


def tf_idf(at: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Weights of the n-grams ``at``, of length 1 together."""
    weights = (1 + np.log(counts)) * idf[at]
    return weights / max(np.sqrt(weights @ weights), 1e-12)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # by n-gram and language
    idf: np.ndarray
    temperature: float = 1.0

    def scores(self, at: np.ndarray, values: np.ndarray) -> np.ndarray:
        logits = values @ self.weights[at] / self.temperature
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        if not self.languages or not text or not has_letter(text):
            return UNDETERMINED, 0.0
        counts = gram_counts(text)
        at = np.flatnonzero(counts)
        scores = self.scores(at, tf_idf(at, counts[at], self.idf))
        best = int(scores.argmax())
        return self.languages[best], float(scores[best])


def learn_weights(
    rows: list[tuple[np.ndarray, np.ndarray, int]],
    classes: int,
    passes: int = 3,
    rate: float = 1.0,
    l1: float = 0.05,
    l2: float = 0.05,
) -> np.ndarray:
    """Follow-the-regularised-leader over ``rows`` of n-grams, their weights and a class."""
    pull, squares = np.zeros((BUCKETS, classes)), np.zeros((BUCKETS, classes))

    def leader(pull: np.ndarray, squares: np.ndarray) -> np.ndarray:
        shrunk = np.sign(pull) * l1 - pull
        return np.where(np.abs(pull) > l1, shrunk / ((1 + np.sqrt(squares)) / rate + l2), 0.0)

    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            at, values, label = rows[i]
            held = squares[at]
            weights = leader(pull[at], held)
            logits = values @ weights
            error = np.exp(logits - logits.max())
            error /= error.sum()
            error[label] -= 1
            slope = values[:, None] * error
            grown = held + slope * slope
            pull[at] += slope - (np.sqrt(grown) - np.sqrt(held)) / rate * weights
            squares[at] = grown
    return leader(pull, squares)


def fit_temperature(model: LanguageModel, rows: list[tuple[np.ndarray, np.ndarray, int]]) -> float:
    """The temperature under which ``rows`` are likeliest."""
    logits = np.array([values @ model.weights[at] for at, values, _ in rows])
    labels = np.array([label for *_, label in rows])

    def loss(temperature: float) -> float:
        scaled = logits / temperature
        scaled -= scaled.max(axis=1, keepdims=True)
        return float((np.log(np.exp(scaled).sum(axis=1)) - scaled[np.arange(len(rows)), labels]).mean())

    return float(min(np.geomspace(0.05, 5, 60), key=loss)) if rows else 1.0


def inverse_frequencies(texts: DataFrame) -> np.ndarray:
    """Inverse document frequency of each n-gram over all rows of ``texts`` (text)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, rows = np.zeros(BUCKETS + 1, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                total[:BUCKETS] += gram_counts(text.as_py() or "") > 0
                rows += 1
        total[BUCKETS] = rows
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["gram", "docs"])

    sums = texts.select("text").mapInArrow(count, "gram long, docs long").groupBy("gram").agg(F.sum("docs"))
    counts = np.zeros(BUCKETS + 1)
    for gram, docs in sums.collect():  # at most one row per n-gram bucket
        counts[gram] = docs
    return np.log((1 + counts[BUCKETS]) / (1 + counts[:BUCKETS])) + 1


def learn_languages(labelled: DataFrame, per_language: int = LEARN_FROM) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang).

    Document frequencies cover all rows. The weights are learnt from about
    ``per_language`` rows of each language, chosen by a hash of doc_id; one in
    five of those only serves the temperature.
    """
    labelled = labelled.where("lang is not null and text is not null")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(BUCKETS))
    idf = inverse_frequencies(labelled)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [gram_counts(text.as_py()) for text in batch["text"]]
            places = [np.flatnonzero(counts) for counts in found]
            yield pa.RecordBatch.from_pydict(
                {
                    "lang": batch["lang"],
                    "at": pa.array([x.tobytes() for x in (p.astype("<i4") for p in places)], pa.binary()),
                    "counts": pa.array([c[p].astype("<i4").tobytes() for c, p in zip(found, places, strict=True)], pa.binary()),
                }
            )

    share = F.element_at(
        F.create_map(*[F.lit(x) for lang in languages for x in (lang, min(1.0, per_language / counts[lang]))]), F.col("lang")
    )
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30) < share
    sample = labelled.where(drawn).select("lang", "text").mapInArrow(vectors, "lang string, at binary, counts binary").collect()
    rows = []
    for lang, at, numbers in sample:
        at = np.frombuffer(at, "<i4")
        rows.append((at, tf_idf(at, np.frombuffer(numbers, "<i4"), idf), languages.index(lang)))
    rows = [rows[i] for i in np.random.default_rng(1).permutation(len(rows))]
    aside = len(rows) // 5
    model = LanguageModel(languages, learn_weights(rows[aside:], len(languages)), idf)
    model.temperature = fit_temperature(model, rows[:aside])
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, lang_pred and score of each text of ``docs`` (doc_id, text).

    A text that is null or has no letter is ``und`` with score 0.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.predict(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                ["doc_id", "lang_pred", "score"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from the documents that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    aside = held_out(4, 2)
    model = learn_languages(docs.where(~aside))
    return identify_languages(docs, model).select("doc_id", aside.alias("held_out"), "lang_pred", "score")
