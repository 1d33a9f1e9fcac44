"""The training mix against shares worked out one by one, on small made-up tables."""

from collections import defaultdict

import numpy as np
import pytest

from bytemeter.llm import curriculum

SOURCES = ["b", "a", "ä", None, "", "c"]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of six sources, one with hardly any words and one with most of them."""
    draw = np.random.default_rng(3)
    rows = [(i, " x\t" * int(draw.integers(1, 40)), SOURCES[i % 5]) for i in range(300)]
    rows += [(i, "word " * 30, "b") for i in range(300, 500)]
    return [*rows, (500, "one two", "c"), (501, None, "a"), (502, "", "a"), (503, " \n", "e"), (7, *rows[7][1:])]


def shared_out(sizes: dict, weights: dict, most: int) -> dict:
    """Share out the sum of sizes by weight, resharing what is over a source's limit until nothing is."""
    targets, left = {}, float(sum(sizes.values()))
    while True:
        open_ = [s for s in sizes if s not in targets]
        shares = {s: left * weights[s] / sum(weights[t] for t in open_) for s in open_}
        over = [s for s in open_ if shares[s] >= most * sizes[s]]
        if not over:
            return targets | shares
        for s in over:
            targets[s] = float(most * sizes[s])
            left -= targets[s]
        if len(over) == len(open_):
            return targets


def test_mix_meets_targets(spark, rows):
    docs = spark.createDataFrame([(*row, "clash") for row in rows], "doc_id long, text string, source string, size string")
    found = curriculum.mix_documents(docs.repartition(5)).collect()
    assert len(found) == len(rows)
    source, sizes = {i: s for i, _, s in rows}, defaultdict(int)
    for i, text, s in rows:
        sizes[s] += len((text or "").split())
    in_order = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None]
    targets = shared_out(sizes, {s: i % 3 + 1 for i, s in enumerate(in_order)}, 3)
    taken = defaultdict(int)
    for r in found:
        s = source[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(targets[s])
        assert r.taken == r.size * len(r.times) <= 3 * r.size
        assert all(0 <= t <= 1 for t in r.times) and r.times == sorted(r.times)
        taken[s] += r.taken
    assert all(abs(taken[s] - targets[s]) <= 3 for s in sizes)
    again = curriculum.mix_documents(docs.repartition(3)).collect()
    assert sorted(again) == sorted(found)


def test_copies_follow_the_schedule(spark):
    ids = spark.range(4000).selectExpr("id doc_id", "repeat('w ', 5) text", "if(id < 2000, 'a', 'b') source")
    fading, growing = ((0.0, 2.0), (1.0, 0.0)), ((0.0, 0.0), (0.5, 0.0), (1.0, 4.0))
    mix = curriculum.mix_documents(ids, [fading, growing])
    order = curriculum.training_order(ids.drop("source"), mix).join(ids.select("doc_id", "source"), "doc_id").collect()
    assert len(order) == 4000
    times = {s: np.array([r.time for r in order if r.source == s]) for s in "ab"}
    for t in (0.1, 0.5, 0.7, 0.9):
        assert np.mean(times["a"] < t) == pytest.approx(2 * t - t * t, abs=0.002)
        assert np.mean(times["b"] < t) == pytest.approx(4 * max(t - 0.5, 0) ** 2, abs=0.002)


def test_empty_mix(spark):
    assert curriculum.mix_documents(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
