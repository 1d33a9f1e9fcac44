"""Tokenizer operators give the ids and counts of the public libraries, and survive odd rows."""

import hashlib
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from bytemeter.llm import byte_bpe, token_counts, token_orc
from bytemeter.llm.pieces import SPLIT_PATTERN
from bytemeter.llm.tokenizer_files import read_ranks, tokenizer_path

# Made up for the test: white space at cuts, contractions, long runs, other scripts, special strings.
ODD_TEXTS = [
    None, "", " ", "  ", "a  b", "a \nb", "\n a", "x" * 3000, "ab" * 2000, "it's we're 'sa ''s 'r 'rx", "é́ ñ 漢字 😀😀 a😀",
    "ΑΣ ΑΣΑ İI", "12345 ½² 67", "a\x1c b", "<|endoftext|> x", "x　y z",
]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    return ODD_TEXTS + ["".join(draw.choice("ab 's\n\t.é漢1rvelmB") for _ in range(draw.randint(1, 80))) for _ in range(400)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "clash") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def test_byte_bpe_round_trip(docs, texts):
    ranks = read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    for row in byte_bpe.bpe_round_trip(docs, ranks).collect():
        text = texts[row.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert (row.ids, row.n_tokens) == (ids, len(ids))
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_token_counts(docs, texts):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(str(path))
    rows = token_counts.count_tokens(docs, path.read_text(encoding="utf-8"), limit=5).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        count = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), count, count > 5)


def test_token_files(spark, docs, texts, scratch):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(str(path))
    library.encode_special_tokens = True
    folder = os.path.join(scratch, "ids")
    token_orc.write_token_files(docs, path.read_text(encoding="utf-8"), folder)
    start = 0
    for row in token_orc.token_starts(spark, folder).orderBy("doc_id").collect():
        ids = [*library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 0]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_token_starts_follow_ids_whatever_files_are_called(spark, scratch):
    definition = tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    for number, ids in (("10001", range(5)), ("100000", range(5, 9))):
        docs = spark.createDataFrame([(i, "a " * i) for i in ids], "doc_id long, text string").coalesce(1)
        token_orc.encode_with_library(docs, definition).write.orc(f"{scratch}/{number}")
        part = next(Path(scratch, number).glob("part-*.orc"))
        Path(scratch, "all").mkdir(exist_ok=True)
        part.rename(Path(scratch, "all", f"part-{number}.orc"))
    rows = token_orc.token_starts(spark, f"{scratch}/all").orderBy("doc_id").collect()
    assert [r.start for r in rows] == [sum(r.n_tokens for r in rows[:i]) for i in range(9)]


def test_empty_table(spark, docs, scratch):
    none = docs.limit(0)
    definition = tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    assert byte_bpe.bpe_round_trip(none, read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))).count() == 0
    assert token_counts.count_tokens(none, tokenizer_path("word_bpe_49k.json").read_text(encoding="utf-8")).count() == 0
    token_orc.write_token_files(none, definition, os.path.join(scratch, "none"))
    assert token_orc.token_starts(spark, os.path.join(scratch, "none")).count() == 0
