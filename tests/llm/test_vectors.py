"""Vector operators against dense computations, on small made-up tables with odd rows."""

import numpy as np
import pytest

from bytemeter.llm import hard_negatives, whitening

EMBEDDINGS = "vec_id long, embedding array<float>, label int, score string, n string"
NAN = float("nan")


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: random ones, many equal ones, ties, and odd ones."""
    draw = np.random.default_rng(5)
    vectors = [draw.standard_normal(6).round(1).tolist() for _ in range(250)] + [[0.5, 0.5, 0.0, 0.0, 0.0, 1.0]] * 120
    rows = [(i, v, int(i * 7 % 4)) for i, v in enumerate(vectors)]
    odd = [[1.0, None, 0.0, 0.0, 0.0, 0.0], [NAN] * 6, [float("inf"), 0.0, 0.0, 0.0, 0.0, 0.0], None, [], [0.25, -1.0]]
    rows += [(400 + 10 * i, v, 1) for i, v in enumerate(odd)] + [(500, [0.0] * 6, None), rows[3], rows[10]]
    return rows


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(*row, "clash", "clash") for row in rows], EMBEDDINGS).repartition(5)


def whole(rows):
    return [(i, np.array(v + [0.0] * (6 - len(v))), label) for i, v, label in rows if v is not None and None not in v and np.isfinite(v).all()]


@pytest.mark.parametrize("entries", [40, 1 << 20])
def test_hard_negatives_match_all_scores(table, rows, monkeypatch, entries):
    monkeypatch.setattr(hard_negatives, "BLOCK_ENTRIES", 3 * entries)  # several blocks and lists, or one of each
    monkeypatch.setattr(hard_negatives, "LIST_ENTRIES", entries)
    monkeypatch.setattr(hard_negatives, "CLUSTER_ANCHORS", 4)
    monkeypatch.setattr(hard_negatives, "FIRST_STEP", 16)
    kept = [(i, np.floor(256 * v).astype(int), label) for i, v, label in whole(rows) if label is not None]
    expected = set()
    for anchor, vector, label in ((i, v, label) for i, v, label in kept if i % 10 == 0):
        ranked = sorted((-int(vector @ v), i, other) for i, v, other in kept if i != anchor)
        for positive, i, _ in [r for r in ranked if r[2] == label][:5]:
            band = [r for r in ranked if r[2] != label and 50 * -positive <= 100 * -r[0] <= 95 * -positive][:3]
            expected |= {(anchor, i, rank, r[1], -positive, -r[0]) for rank, r in enumerate(band, 1)}
    found = hard_negatives.hard_negatives(table, "vec_id % 10 = 0").collect()
    assert len(expected) > 100 and {tuple(r) for r in found} == expected


def test_no_anchors(table):
    assert hard_negatives.hard_negatives(table, "vec_id < 0").count() == 0
    assert hard_negatives.hard_negatives(table.limit(0), "vec_id % 10 = 0").count() == 0


def test_whitening_matches_dense_eigenvectors(table, rows):
    ids, vectors, _ = zip(*whole(rows), strict=True)
    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    far = len(x) * x - x.sum(axis=0)
    values, axes = np.linalg.eigh(far.T @ far / len(x) ** 3)
    expected = abs(far / len(x) @ axes / np.sqrt(values))[:, ::-1]
    found = whitening.whiten(table, components=4, offset=1_000_000).collect()
    assert len(found) == 4 * len(x)
    for i, row, deviation in zip(ids, expected, (far**2).sum(axis=1), strict=True):
        mine = [r for r in found if r.vec_id == i]
        for r in mine:
            assert (r.n, r.deviation) == (len(x), deviation) and r.identity_error < 1e-10
            assert abs(r.whitened) == pytest.approx(row[r.component - 1], abs=1e-9)
            assert r.explained == pytest.approx(values[-r.component] / values.sum())


def test_whitening_of_repeated_variances_and_missing_directions(spark):
    # Every corner of a cube, in seven dimensions of which three never vary.
    corners = [(i, [float(i & 1), float(i >> 1 & 1), 0.0, 1.0, float(i >> 2 & 1), 0.0, 2.0]) for i in range(8)]
    found = whitening.whiten(spark.createDataFrame(corners, "vec_id long, embedding array<float>")).collect()
    assert {r.component for r in found} == {1, 2, 3} and len(found) == 24
    assert all(r.explained == pytest.approx(1 / 3) and r.identity_error < 1e-10 for r in found)


def test_whitening_without_variance(spark, table):
    equal = spark.createDataFrame([(i, [1.0, 2.0]) for i in range(5)], "vec_id long, embedding array<float>")
    assert whitening.whiten(equal).count() == 0
    assert whitening.whiten(table.limit(0)).count() == 0
    assert whitening.whiten(table.where("embedding is null")).count() == 0
