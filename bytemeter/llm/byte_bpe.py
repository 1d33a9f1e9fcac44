"""Byte-level BPE encoding and decoding with a rank file.

Distinct words are the rows of padded integer matrices, one matrix for words of
similar length. In every round each row merges its leftmost pair of minimum
rank, found by a hashed pair lookup, and the matrix is compacted; rows without a
pair left are done. Ids equal those of sequential BPE over the same ranks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from bytemeter.llm.pieces import SPLIT_PATTERN, PieceTable, text_runs
from bytemeter.llm.tokenizer_files import read_ranks, tokenizer_path

NO_RANK = np.int32(2**31 - 1)


class PairRanks:
    """Rank of each pair of adjacent ids that joins to a token, in an open-addressed table."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = [
            (ranks[token[:cut]] << 32 | ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        keys, values = np.array(pairs, np.int64).reshape(-1, 2).T
        self.bits = max(4, int(4 * len(keys)).bit_length())
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.values = np.full(1 << self.bits, NO_RANK, np.int32)
        slot, self.probes = self.slots(keys), 0
        while len(keys):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[free]
            placed = self.keys[slot] == keys
            self.values[slot[placed]] = values[placed]
            keys, values = keys[~placed], values[~placed]
            slot = (slot[~placed] + 1) & ((1 << self.bits) - 1)
            self.probes += 1

    def slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ranks of the pairs; ``NO_RANK`` where a pair joins to no token or an id is padding (-1)."""
        found = np.full(left.shape, NO_RANK, np.int32)
        at = np.flatnonzero((left.ravel() >= 0) & (right.ravel() >= 0))
        keys = left.ravel()[at].astype(np.int64) << 32 | right.ravel()[at]
        slot = self.slots(keys)
        for _ in range(self.probes):
            held = self.keys[slot]
            hit = held == keys
            found.ravel()[at[hit]] = self.values[slot[hit]]
            more = ~hit & (held != -1)
            if not more.any():
                break
            at, keys = at[more], keys[more]
            slot = (slot[more] + 1) & ((1 << self.bits) - 1)
        return found


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.pairs = PairRanks(ranks)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN).findall

    def merge(self, rows: np.ndarray) -> np.ndarray:
        """Merge rows of byte ids, padded with -1 on the right, until no pair is left.

        Where the minimum-rank pair occurs again further right in the row, the
        same round merges it there too: nothing between has a lower rank, so the
        ids are the same and long repetitive rows need few rounds.
        """
        done = np.full(rows.shape, -1, np.int32)
        live = np.arange(len(rows))
        ranks = self.pairs(rows[:, :-1], rows[:, 1:])
        while len(live):
            least = ranks.min(axis=1, initial=NO_RANK)
            ended = least == NO_RANK
            if ended.any():
                done[live[ended], : rows.shape[1]] = rows[ended]
                live, rows, ranks, least = live[~ended], rows[~ended], ranks[~ended], least[~ended]
                if not len(live):
                    break
            hit = ranks == least[:, None]
            # of pairs that overlap in a run of hits, every second one merges, from the left
            place = np.arange(hit.shape[1])
            before = np.maximum.accumulate(np.where(hit, -1, place), axis=1)
            hit &= (place - before) % 2 == 1
            rows[:, :-1][hit] = np.broadcast_to(least[:, None], hit.shape)[hit]
            keep = rows >= 0
            keep[:, 1:] &= ~hit
            sizes = keep.sum(axis=1)
            packed = np.full((len(rows), max(int(sizes.max()), 1)), -1, np.int32)
            packed[np.arange(packed.shape[1]) < sizes[:, None]] = rows[keep]
            rows = packed
            ranks = self.pairs(rows[:, :-1], rows[:, 1:])
        return done

    def encode_words(self, words: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that are never merged with each other, and their numbers."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        starts, counts = np.cumsum(sizes) - sizes, np.zeros(len(words), np.int64)
        ids = np.empty(len(data), np.int32)
        widths = 1 << np.ceil(np.log2(np.maximum(sizes, 4))).astype(np.int64)
        for width in np.unique(widths):
            bucket = np.flatnonzero(widths == width)
            step = max(1, (1 << 20) // int(width))
            for at in (bucket[i : i + step] for i in range(0, len(bucket), step)):
                inside = np.arange(width) < sizes[at][:, None]
                rows = np.full(inside.shape, -1, np.int32)
                rows[inside] = data[(starts[at][:, None] + np.arange(width))[inside]]
                rows = self.merge(rows)
                full = rows >= 0
                counts[at] = full.sum(axis=1)
                ids[(starts[at][:, None] + np.arange(width))[full]] = rows[full]
        inside = np.arange(len(data)) - np.repeat(starts, sizes) < np.repeat(counts, sizes)
        return ids[inside].astype(np.uint32), counts

    def encode_pieces(self, pieces: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of text, each split by the pattern first, and their numbers."""
        split = [self.split(piece) for piece in pieces]
        ids, counts = self.encode_words([w.encode() for words in split for w in words])
        ends = np.concatenate(([0], np.cumsum(counts)))
        cuts = np.concatenate(([0], np.cumsum([len(words) for words in split], dtype=np.int64)))
        return ids, np.diff(ends[cuts])

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def bpe_round_trip(docs: DataFrame, ranks: dict[bytes, int], with_ids: bool = True) -> DataFrame:
    """Encode each text of ``docs`` (doc_id, text) and decode the ids again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers), decoded_sha256 (of the decoded bytes) and, ``with_ids``,
    the ids themselves. A null or empty text has no ids. Other columns of
    ``docs`` are ignored, repeated rows are kept, an empty table gives an empty one.
    """
    extra = ", ids array<int>" if with_ids else ""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks)
        table = PieceTable(bpe.encode_pieces)
        for batch in batches:
            texts = batch["text"].to_pylist()
            for run in text_runs(texts):
                ids, counts = table.encode_texts(texts[run])
                ids = ids.astype("<u4", copy=False)
                ends = np.concatenate(([0], np.cumsum(counts)))
                parts = [ids[a:b] for a, b in zip(ends[:-1], ends[1:], strict=True)]
                columns = {
                    "doc_id": batch["doc_id"][run],
                    "n_tokens": pa.array(counts, pa.int64()),
                    "ids_sha256": [hashlib.sha256(x).hexdigest() for x in parts],
                    "decoded_sha256": [hashlib.sha256(bpe.decode(x)).hexdigest() for x in parts],
                }
                if with_ids:
                    columns["ids"] = pa.ListArray.from_arrays(
                        ends.astype(np.int32), ids.astype(np.int32)
                    )
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string{extra}"
    return docs.select("doc_id", "text").mapInArrow(encode, schema)


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded bytes."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    ranks = read_ranks(tokenizer_path("byte_bpe_50k.tiktoken"))
    return bpe_round_trip(docs, ranks, with_ids=False)
