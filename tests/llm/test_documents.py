"""Document operators against brute force on small made-up tables with odd rows."""

import math
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from bytemeter.llm import decontaminate, language, near_copies, quality, shards, url_rules
from bytemeter.llm.components import connected_components

WORDS = [f"w{i}" for i in range(60)]


def passage(seed: int, length: int) -> str:
    return " ".join(np.random.default_rng(seed).choice(WORDS, length))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, short, empty and null ones, and one very long."""
    base = passage(1, 120)
    near = [base.replace(" ", f" x{i} ", 1) for i in range(12)]
    texts = [base, base, *near, *(passage(i, 60) for i in range(2, 20)), "one two", "one two", "", None, "!!", passage(99, 20_000)]
    return list(enumerate(texts, 1))


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, size string").repartition(4)


def test_near_copies_match_all_pairs(docs, rows, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 5)  # so the largest group is cut into blocks
    found = {r.doc_id: (r.class_id, r.n_links) for r in near_copies.similar_documents(docs).collect()}
    sets = {i: set(near_copies.shingles(text).tolist()) for i, text in rows}
    near = {i: {j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])} for i in sets}
    for i in sets:
        group, edge = {i}, {i}
        while edge := {k for j in edge for k in near[j]} - group:
            group |= edge
        assert found[i] == (min(group), len(near[i]))


def test_repeated_rows_are_linked_once(spark):
    base = passage(1, 120)
    docs = spark.createDataFrame([(5, base), (5, base), (9, base + " more"), (7, passage(2, 50))], "doc_id long, text string")
    found = near_copies.similar_documents(docs).collect()
    assert sorted((r.doc_id, r.class_id, r.n_links) for r in found) == [(5, 5, 2), (5, 5, 2), (7, 7, 0), (9, 5, 2)]


def test_components_of_a_long_path(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(50, 50), (60, 61), (61, 60)], "u long, v long")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(41)} | {50: 50, 60: 60, 61: 60}


def test_hashed_words_take_bounded_memory():
    hashes = near_copies._WordHashes()
    tracemalloc.start()
    try:
        for i in range(500_000):
            hashes[f"word{i}"]
        assert tracemalloc.get_traced_memory()[0] < 40_000_000
    finally:
        tracemalloc.stop()


def test_contaminated_words(spark, docs, rows):
    texts = dict(rows)
    items = [("a", " ".join(texts[20].split()[5:30]).upper()), ("b", "one, TWO"), ("c", None), ("d", ""), (None, "one two"), ("e", "never said before")]
    found = {r.doc_id: r for r in decontaminate.contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}
    assert len(found) == len(rows)
    assert (found[20].n_hit, found[20].n_items, found[20].contaminated) == (25, 1, True)
    short = [i for i, text in rows if text == "one two"]
    assert {(found[i].n_words, found[i].n_hit, found[i].contaminated) for i in short} == {(2, 2, True)}
    clean = set(found) - {20, *short}
    assert all(found[i].n_hit == 0 and not found[i].contaminated for i in clean)


def test_shards_only_lose_rows_to_a_new_one(docs, rows):
    found = shards.assign_shards(docs, [1.0, 1.0, 2.0]).collect()
    slots = defaultdict(list)
    for r in found:
        assert r.grown_shard in (r.shard, 3)
        slots[r.shard].append(r.slot)
    assert len(found) == len(rows) and all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shard_weights(spark):
    ids = spark.range(20_000).selectExpr("id doc_id", "cast(null as string) text")
    count = Counter(r.shard for r in shards.assign_shards(ids, [1.0, 1.0, 2.0]).collect())
    assert count[2] / 20_000 == pytest.approx(0.5, abs=0.02)


def test_url_rules(spark):
    urls = [
        "http://a.ORG/x", "https://example.org/es/1", "http://m.example.org/en/12?q", "http://notexample.org/en/2#a", "http://org", "x.org/es/",
        None, "ftp://shop.com/de/", "ftp://shop.com?/de/", "http://com/fr/",
    ]
    table = spark.createDataFrame([*enumerate(urls), (1, urls[1]), (4, urls[4])], "page_id long, url string")
    rows = url_rules.judge_urls(table, url_rules.rule_table(spark, url_rules.RULES)).collect()
    assert len(rows) == len(urls) + 2
    found = {r.page_id: (r.host, r.rule, r.verdict) for r in rows}
    assert found == {
        0: ("a.org", "org/", "allow"), 1: ("example.org", "example.org/es/", "block"), 2: ("m.example.org", "example.org/en/1", "block"),
        3: ("notexample.org", "org/", "allow"), 4: ("org", None, "allow"), 5: ("", None, "allow"), 6: ("", None, "allow"),
        7: ("shop.com", "com/de/", "block"), 8: ("shop.com", None, "allow"), 9: ("com", "com/fr/", "allow"),
    }


def test_quality_on_held_out_documents(spark, small):
    labels = spark.read.parquet(f"{small}/labels.parquet")
    found = quality.document_quality(spark, small).join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.quality for r in found if r.held_out]) >= 0.9


def test_quality_without_labels(docs, rows):
    labels = docs.selectExpr("doc_id", "1 quality").limit(0)
    assert [r.score for r in quality.score_quality(docs, labels).collect()] == [0.5] * len(rows)


def test_language_on_held_out_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "lang")
    found = language.document_languages(spark, small).join(docs, "doc_id").collect()
    assert np.mean([r.lang_pred == r.lang for r in found if r.held_out]) >= 0.95


def test_language_of_odd_texts(spark):
    learnt = language.learn_languages(spark.createDataFrame([(i, "der und die" if i % 2 else "the and of", "de" if i % 2 else "en") for i in range(40)], "doc_id long, text string, lang string"))
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "und der"), (None, "the of")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language.identify_languages(odd, learnt).collect()} == {1: "und", 2: "und", 3: "und", 4: "de", None: "en"}
