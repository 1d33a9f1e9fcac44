"""Whitening of embeddings by their principal components, found by Golub-Kahan-Lanczos steps.

With X the centred rows, each step multiplies a direction v by X and the outcome u
by X transposed, in one pass over the data, and takes what is new in either as the
next pair of directions. In these, X is a small bidiagonal matrix, whose singular
values and vectors give the deviations and components. A u has an entry for every
row, so it is never stored: it is X times a known vector of few entries, which is
enough to keep each u orthogonal to all earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.llm.storage import kept
from bytemeter.llm.vectors import matrix

#: Vector entries in one packed block, and in what one task reads.
BLOCK_ENTRIES, TASK_ENTRIES = 1 << 20, 1 << 25

#: A component is found when its error is below this share of the largest singular value.
TOLERANCE = 1e-14


def packed(embeddings: DataFrame, width: int, scale: float, offset: int) -> DataFrame:
    """The rows as blocks of whole numbers in few bytes: ids, base, item size and the numbers less the base."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = BLOCK_ENTRIES // width + 1
            for part in (batch.slice(at, step) for at in range(0, batch.num_rows, step)):
                vectors, whole = matrix(part["embedding"], width)
                if not whole.any():
                    continue
                numbers = np.floor(scale * vectors[whole]).astype(np.int64) + offset
                base = int(numbers.min())
                size = next(s for s in (2, 4, 8) if s == 8 or numbers.max() - base < 1 << (8 * s - 1))
                data = (numbers - base).astype(f"i{size}").tobytes()
                yield pa.RecordBatch.from_pydict({"ids": [part["vec_id"].to_numpy(zero_copy_only=False)[whole]], "base": [base], "size": [size], "data": [data]})

    rows = embeddings.where("vec_id is not null and embedding is not null")
    return rows.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(pack, "ids array<long>, base long, size long, data binary")


def unpacked(batch: pa.RecordBatch, width: int) -> Iterator[tuple[np.ndarray, int]]:
    """Each block's numbers less its base, and the base."""
    for base, size, data in zip(*(batch[name] for name in ("base", "size", "data")), strict=True):
        yield np.frombuffer(data.as_buffer(), f"i{size.as_py()}").reshape(-1, width), base.as_py()


def summed(blocks: DataFrame, add: Callable[[pa.RecordBatch], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``add`` over all batches of ``blocks``: added up in each task, then by place."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(add(batch) for batch in batches)
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    found = blocks.mapInArrow(partial, f"place long, value {kind}").groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return found["value"].to_numpy()[np.argsort(found["place"].to_numpy())]


@dataclass
class Centre:
    """The mean as a whole number and a rest for each entry, so that centring loses no digits."""

    rows: int
    sums: np.ndarray

    def __post_init__(self):
        self.whole = self.sums // self.rows
        self.rest = (self.sums - self.whole * self.rows) / self.rows

    def remove(self, numbers: np.ndarray, base: int) -> np.ndarray:
        return numbers + ((base - self.whole).astype(float) - self.rest)


def bidiagonalise(multiply: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest singular values of X, and their right singular vectors as rows.

    ``multiply`` returns |Xw|² followed by XᵀXw. Where no new direction is left, a
    random one goes on, so repeated values and missing ranks do no harm.
    """
    draw = np.random.default_rng(11)
    right, made_by, back = (np.empty((0, width)) for _ in range(3))
    bidiagonal = np.zeros((width, width + 1))

    def fresh(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            vector = vector - right.T @ (right @ vector)
        return vector

    v = draw.standard_normal(width)
    v /= np.linalg.norm(v)
    largest = 0.0
    for step in range(width):
        w = v - made_by.T @ (back @ v)
        square, *product = multiply(w)
        alpha = np.sqrt(square)
        largest = max(largest, alpha)
        lost = alpha <= 1e-12 * largest
        right = np.vstack((right, v))
        made_by = np.vstack((made_by, np.zeros(width) if lost else w / alpha))
        back = np.vstack((back, np.zeros(width) if lost else np.array(product) / alpha))
        v = fresh(back[-1])
        beta = np.linalg.norm(v)
        bidiagonal[step, step : step + 2] = 0 if lost else alpha, beta
        left, values, mixed = np.linalg.svd(bidiagonal[: step + 1, : step + 1])
        if beta <= 1e-12 * largest:
            bidiagonal[step, step + 1] = 0
            v = fresh(draw.standard_normal(width))
            beta = np.linalg.norm(v)
        elif step + 1 >= wanted and beta * abs(left[-1, :wanted]).max() <= TOLERANCE * largest:
            break
        v = fresh(v / max(beta, 1e-300))
        v /= max(np.linalg.norm(v), 1e-300)
    return values[:wanted], (mixed @ right)[:wanted]


def whiten(embeddings: DataFrame, components: int = 32, scale: float = 64.0, offset: int = 0) -> DataFrame:
    """Project the rows of ``embeddings`` (vec_id, embedding) on their principal components, at unit variance.

    Entries are multiplied by ``scale``, rounded down and shifted by ``offset``. Returns
    for each row and component: vec_id, component (from 1, by falling variance), n
    (rows in all), deviation (the row's exact squared distance from the mean, times
    n²; null if it doesn't fit), whitened, explained (the component's share of all
    variance) and identity_error (how far the covariances of ``whitened`` are from
    those of a white table, at most).

    Rows with a null id or vector, or with a null or non-finite entry, are left out.
    Shorter vectors count as if they ended with zeros. Repeated rows each count.
    Directions without any variance are no components, so a table of equal rows
    gives none, nor does an empty one.
    """
    result = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    none = embeddings.sparkSession.createDataFrame([], result)
    width, entries = embeddings.agg(F.max(F.size("embedding")), F.sum(F.size("embedding"))).first()
    if not width or width < 1:
        return none
    blocks = kept(packed(embeddings.coalesce(entries // TASK_ENTRIES + 1), width, scale, offset))

    def add_up(batch: pa.RecordBatch) -> np.ndarray:
        return sum(np.append(len(x), x.sum(axis=0, dtype=np.int64) + len(x) * base) for x, base in unpacked(batch, width))

    rows, *sums = summed(blocks, add_up, "long") if blocks.head(1) else [0]
    if not rows:
        return none
    centre = Centre(int(rows), np.array(sums))

    def multiply(w: np.ndarray) -> np.ndarray:
        def there_and_back(batch: pa.RecordBatch) -> np.ndarray:
            total = np.zeros(width + 1)
            for numbers, base in unpacked(batch, width):
                centred = centre.remove(numbers, base)
                u = centred @ w
                total += np.append(u @ u, u @ centred)
            return total

        return summed(blocks, there_and_back, "double")

    values, axes = bidiagonalise(multiply, width, min(components, width))
    real = values > 1e-9 * max(values[0], 1e-300)
    project = (axes[real] / values[real, None]).T * np.sqrt(centre.rows)

    def covariances(batch: pa.RecordBatch) -> np.ndarray:
        total = np.zeros(1 + real.sum() ** 2)
        for numbers, base in unpacked(batch, width):
            centred = centre.remove(numbers, base)
            white = centred @ project
            total += np.append((centred * centred).sum(), white.T @ white)
        return total / centre.rows

    if not real.any():
        return none
    variance, *squares = summed(blocks, covariances, "double")
    error = float(abs(np.reshape(squares, (real.sum(), -1)) - np.eye(real.sum())).max())
    explained = values[real] ** 2 / centre.rows / variance

    def answers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, (numbers, base) in zip(batch["ids"], unpacked(batch, width), strict=True):
                centred = centre.remove(numbers, base)
                far = (centred * centred).sum(axis=1) * float(centre.rows) ** 2
                exact = (centre.rows * (numbers + (base - centre.whole)) - (centre.sums - centre.rows * centre.whole)) ** 2
                deviation = pa.array(exact.sum(axis=1), mask=far > 9e18)
                every = np.repeat(np.arange(len(numbers)), len(explained))
                yield pa.RecordBatch.from_arrays(
                    [
                        ids.values.take(pa.array(every)), pa.array(np.tile(np.arange(1, len(explained) + 1, dtype=np.int32), len(numbers))),
                        deviation.take(pa.array(every)), pa.array((centred @ project).ravel()), pa.array(np.tile(explained, len(numbers))),
                    ],
                    ["vec_id", "component", "deviation", "whitened", "explained"],
                )

    found = blocks.mapInArrow(answers, "vec_id long, component int, deviation long, whitened double, explained double")
    return found.select("vec_id", "component", F.lit(centre.rows).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every embedding on the first 32 principal components of all."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), offset=1_000_000)
