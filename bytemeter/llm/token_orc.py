"""Token ids stored as ORC files, written in document order and read back stripe by stripe.

Ids are an integer column, so ORC run-length encodes them; row indexes and a
Bloom filter on the document id let a reader skip stripes and row groups. Files
hold ascending, disjoint ranges of document ids.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bytemeter.llm.pieces import PieceTable, ragged_take, text_runs
from bytemeter.llm.storage import shared_folder
from bytemeter.llm.tokenizer_files import tokenizer_path

#: Text bytes that one output file is made from, about.
TEXT_BYTES_PER_FILE = 64 << 20


class LibraryEncoder:
    """Encodes pieces with a byte-level tokenizer of the tokenizers library, many in one call."""

    def __init__(self, definition: str, together: int = 512):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        self.together = together
        size = self.tokenizer.get_vocab_size()
        tokens = (self.tokenizer.id_to_token(i) or "" for i in range(size))
        self.opens = np.array([token.startswith("Ġ") for token in tokens])

    def ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def __call__(self, pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """A piece that starts with its only space starts at a token that does, so such
        pieces are encoded as one text and told apart again by those tokens."""
        spaced = np.fromiter((p[0] == " " and p.rfind(" ") == 0 and p.strip() == p[1:] != "" for p in pieces), bool, len(pieces))
        order = np.concatenate((np.flatnonzero(spaced), np.flatnonzero(~spaced)))
        joined = [pieces[i] for i in np.flatnonzero(spaced)]
        found: list[int] = []
        for i in range(0, len(joined), self.together):
            found += self.ids("".join(joined[i : i + self.together]))
        starts = np.flatnonzero(self.opens[np.array(found, np.int64)]).tolist()
        for i in np.flatnonzero(~spaced):
            starts.append(len(found))
            found += self.ids(pieces[i])
        lengths, places = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
        lengths[order], places[order] = np.diff(np.append(starts, len(found))), starts
        return ragged_take(np.array(found, np.uint32), places, lengths), lengths


@lru_cache(maxsize=1)
def piece_table(definition: str) -> PieceTable:
    """A worker's table of encoded pieces, kept from one task to the next."""
    return PieceTable(LibraryEncoder(definition), 600_000)


def encode_with_library(docs: DataFrame, definition: str, end_id: int = 0) -> DataFrame:
    """doc_id, n_tokens and ids of each text of ``docs``, ``end_id`` appended; null is empty."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(definition)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for run in text_runs(texts):
                ids, counts = table.encode_texts(texts[run])
                ends = np.concatenate(([0], np.cumsum(counts)))
                ids = np.insert(ids, ends[1:], end_id).astype(np.int32)
                ends += np.arange(len(ends))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"][run],
                        "n_tokens": pa.array(counts + 1, pa.int32()),
                        "ids": pa.ListArray.from_arrays(ends.astype(np.int32), ids),
                    }
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, n_tokens int, ids array<int>"
    )


def write_token_files(docs: DataFrame, definition: str, path: str) -> None:
    """Encode ``docs`` (doc_id, text) and write the ids to ORC files under ``path``.

    Texts are dealt out by ranges of doc_id and sorted inside each range, so the
    files hold ascending ranges of ids (null ids in the first).
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    fewest = docs.sparkSession.sparkContext.defaultParallelism
    files = max(fewest, -(-size // TEXT_BYTES_PER_FILE))
    dealt = docs.select("doc_id", "text").repartitionByRange(files, "doc_id")
    encode_with_library(dealt.sortWithinPartitions("doc_id"), definition).write.options(
        **{
            "compression": "zstd",
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": "0.01",
            "orc.create.index": "true",
            "orc.row.index.stride": "10000",
            "orc.stripe.size": str(64 << 20),
        }
    ).orc(path)


def token_starts(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, from the files under ``path``.

    ``start`` is the number of ids of all documents before it, in order of doc_id;
    ids_crc32 is the crc32 of its ids as little-endian unsigned 32-bit integers.
    A file's first start is the sum over the files before it; only short
    columns are shuffled.
    """
    stored = spark.read.orc(path)
    name = F.element_at(F.split(F.input_file_name(), "/"), -1)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = batch["ids"].offsets.to_numpy()
            data = batch["ids"].values.to_numpy().astype("<i4", copy=False)
            sums = [zlib.crc32(data[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["file"], batch["place"], batch["doc_id"], batch["n_tokens"], pa.array(sums, pa.int64())],
                ["file", "place", "doc_id", "n_tokens", "ids_crc32"],
            )

    kind = stored.schema["doc_id"].dataType.simpleString()
    place = F.monotonically_increasing_id()
    rows = stored.select(name.alias("file"), place.alias("place"), "doc_id", "n_tokens", "ids").mapInArrow(
        digest, f"file string, place long, doc_id {kind}, n_tokens int, ids_crc32 long"
    )
    before = Window.orderBy(F.asc_nulls_first("least")).rowsBetween(Window.unboundedPreceding, -1)
    files = (
        stored.groupBy(name.alias("file"))
        .agg(F.sum("n_tokens").alias("total"), F.min("doc_id").alias("least"))
        .select("file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("first"))
    )
    inside = Window.partitionBy("file").orderBy("doc_id", "place").rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(files, "file").select(
        "doc_id",
        (F.col("first") + F.coalesce(F.sum("n_tokens").over(inside), F.lit(0))).alias("start"),
        F.col("n_tokens").cast("long").alias("n_tokens"),
        "ids_crc32",
    )


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids to ORC files and report where each document lies in them."""
    path = f"{shared_folder(spark)}/token-ids-{uuid.uuid4().hex}"
    definition = tokenizer_path("byte_bpe_50k.json").read_text(encoding="utf-8")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), definition, path)
    return token_starts(spark, path)
