"""Token counts from a tokenizer compiled to finite-state transducers.

Two deterministic machines do the work, for BPE tokenizers that lower-case,
drop white space and mark word ends:

- the *word machine* has a handful of states and says where words end. Texts are
  cut into chunks of equal length; each chunk's map from entry state to exit
  state is found for all chunks at once, the maps are composed by a parallel
  prefix scan, and each chunk is then run from its true entry state;
- the *token machine* reads the symbols of a word. Each transition carries the
  change in the number of tokens that BPE gives the word so far. Its states
  are made when first reached.
"""

from __future__ import annotations

import itertools
import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bytemeter.llm.pieces import text_runs
from bytemeter.llm.tokenizer_files import tokenizer_path

CHUNK = 64

# Character classes; letters that can follow an apostrophe in a contraction have their own.
SPACE, NUMBER, OTHER, APOSTROPHE, LETTER = range(5)
STM_D, R, V, E, L = range(5, 10)

# States of the word machine: what the word being read is so far.
NO_WORD, LETTERS, MARKS, QUOTE, QUOTE_R, QUOTE_V, QUOTE_L, CLOSED = range(8)

#: A word ends before the character read, or before the character read last.
END_HERE, END_BEFORE_LAST = 1, 2

#: What ``\s`` matches in the tokenizer's patterns.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


@cache
def character_classes() -> np.ndarray:
    """The class of each code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter(
        (kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)), np.uint8, 0x110000
    )
    for letters, kind in ((WHITE_SPACE, SPACE), ("'", APOSTROPHE), ("stmd", STM_D), ("r", R), ("v", V), ("e", E), ("l", L)):
        table[[ord(c) for c in letters]] = kind
    return table


@cache
def word_machine() -> tuple[np.ndarray, np.ndarray]:
    """Next state and word ends for each class and state.

    Words are ``'s 't 're 've 'm 'll 'd``, runs of letters, single numbers, and
    runs of other characters; an apostrophe opens a contraction only where a
    word starts.
    """
    after = np.zeros((10, 8), np.uint8)
    ends = np.zeros((10, 8), np.uint8)
    alone = {SPACE: NO_WORD, NUMBER: CLOSED, OTHER: MARKS, APOSTROPHE: QUOTE}
    contracted = {QUOTE_R: E, QUOTE_V: E, QUOTE_L: L}
    for kind in range(10):
        is_letter = kind >= LETTER
        for state in range(8):
            after[kind, state] = LETTERS if is_letter else alone[kind]
            ends[kind, state] = END_HERE * (state != NO_WORD)
            if state == LETTERS and is_letter:
                ends[kind, state] = 0
            elif state in (MARKS, QUOTE) and kind in (OTHER, APOSTROPHE):
                after[kind, state], ends[kind, state] = MARKS, 0
            elif state == QUOTE and kind in (STM_D, R, V, L):
                after[kind, state] = {STM_D: CLOSED, R: QUOTE_R, V: QUOTE_V, L: QUOTE_L}[kind]
                ends[kind, state] = 0
            elif contracted.get(state) == kind:
                after[kind, state], ends[kind, state] = CLOSED, 0
            elif state in contracted:  # the apostrophe was a word of its own after all
                ends[kind, state] = END_BEFORE_LAST | END_HERE * (not is_letter)
    return after, ends


def composed(maps: np.ndarray) -> np.ndarray:
    """Prefix scan: row i becomes the map of chunks 0 to i, one after another."""
    step = 1
    while step < len(maps):
        maps = np.concatenate((maps[:step], np.take_along_axis(maps[step:], maps[:-step], axis=1)))
        step *= 2
    return maps


def word_ends(text: str) -> np.ndarray:
    """Positions in ``text``, which must end in white space, before which a word ends or a gap does."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = np.zeros(-(-len(points) // CHUNK) * CHUNK, np.uint8)
    kinds[: len(points)] = character_classes()[points]
    columns = np.ascontiguousarray(kinds.reshape(-1, CHUNK).T)
    after, ends = word_machine()
    flat_after, flat_ends = after.ravel(), ends.ravel()
    maps = np.tile(np.arange(8, dtype=np.uint8), (columns.shape[1], 1))
    for column in columns:
        maps = flat_after[column[:, None] * np.uint8(8) + maps]
    state = np.concatenate(([NO_WORD], composed(maps)[:-1, NO_WORD])).astype(np.uint8)
    found = np.empty_like(columns)
    for i, column in enumerate(columns):
        at = column * np.uint8(8) + state
        found[i], state = flat_ends[at], flat_after[at]
    found = found.T.ravel()
    cut = (found & END_HERE).astype(bool)
    cut[:-1] |= (found[1:] & END_BEFORE_LAST).astype(bool)
    cut[1:] |= (kinds[1:] != SPACE) & (kinds[:-1] == SPACE)  # and where one begins after a gap
    cut[0] = True
    return np.flatnonzero(cut)


class TokenMachine:
    """Counts the tokens that BPE with marked word ends gives a word.

    BPE's last token of a prefix is the one token that ends there and stands
    next to the last token before it as BPE would leave the two. So a state
    holds, for each end part of the word that may still grow into a token, the
    last token before that part and the count up to there, relative to now.
    """

    START = (("", None, 0),)

    def __init__(self, definition: str, most_states: int = 600_000):
        model = json.loads(definition)["model"]
        end = model["end_of_word_suffix"]
        merges = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        #: The last symbol of a word is its character in another plane, so a token is a plain string.
        self.last = {chr(c): chr(c + 0x10000) for c in range(0x400)}
        spelt = lambda token: token[: -len(end) - 1] + self.last[token[-len(end) - 1]] if token.endswith(end) and len(token) > len(end) else token
        self.ranks = {(spelt(a), spelt(b)): rank for rank, (a, b) in reversed(list(enumerate(merges)))}
        self.tokens = set(self.last) | set(self.last.values()) | {a + b for a, b in self.ranks}
        self.growing = {token[:i] for token in self.tokens for i in range(1, len(token))}
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        self.symbols = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        self.most_states = most_states
        self.clear()

    def clear(self) -> None:
        self.ids, self.states = {self.START: 0}, [self.START]
        self.moves: list[dict[str, tuple[int, int]]] = [{}]
        self.stable: dict[tuple[str, str], bool] = {}

    def merged(self, parts: list[str]) -> list[str]:
        while len(parts) > 1:
            ranks = [self.ranks.get(pair, len(self.ranks)) for pair in zip(parts, parts[1:], strict=False)]
            if (least := min(ranks)) == len(self.ranks):
                break
            i = ranks.index(least)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def neighbours(self, left: str | None, right: str) -> bool:
        """Whether BPE leaves these two tokens as they are, side by side."""
        if left is None:
            left = ""
        if (left, right) not in self.stable:
            self.stable[left, right] = self.merged(list(left + right)) == [left, right][not left :]
        return self.stable[left, right]

    def move(self, state: int, symbol: str) -> tuple[int, int]:
        """Make the transition for ``symbol``: the next state and the change in tokens."""
        parts = self.states[state]
        last, count = next(
            (part + symbol, before + 1)
            for part, left, before in parts
            if part + symbol in self.tokens and self.neighbours(left, part + symbol)
        )
        grown = [(part + symbol, left, before - count) for part, left, before in parts if part + symbol in self.growing]
        after = (*grown, ("", last, 0))
        if after not in self.ids:
            self.ids[after] = len(self.states)
            self.states.append(after)
            self.moves.append({})
        move = self.moves[state][symbol] = self.ids[after], count
        return move

    def count(self, word: str) -> int:
        """Number of tokens of one word."""
        symbols = [self.symbols[b] for b in word.encode("utf-8", "surrogatepass")]
        symbols[-1] = self.last[symbols[-1]]
        state = total = 0
        for symbol in symbols:
            state, change = self.moves[state].get(symbol) or self.move(state, symbol)
            total += change
        return total


class TokenCounter:
    """Counts the tokens of whole texts, for a tokenizer definition of the kind above.

    White space ends every word, so texts are cut at spaces and the machines
    read each distinct piece once.
    """

    def __init__(self, definition: str, most_pieces: int = 1_000_000):
        self.machine, self.most_pieces = TokenMachine(definition), most_pieces
        self.special = [token["content"] for token in json.loads(definition)["added_tokens"]]
        self.clear()

    def clear(self) -> None:
        self.machine.clear()
        self.words: dict[str, int] = {}
        self.codes: dict[str, int] = defaultdict(itertools.count().__next__)
        self.counts = np.empty(0, np.int64)

    def count_word(self, word: str) -> int:
        if word not in self.words:
            self.words[word] = 0 if word[0] in WHITE_SPACE else self.machine.count(word)
        return self.words[word]

    def count_pieces(self, pieces: Sequence[str]) -> np.ndarray:
        extra = np.zeros(len(pieces), np.int64)
        plain = []
        for i, piece in enumerate(pieces):
            for token in self.special :  # each is one token, as it stands
                extra[i] += piece.count(token)
                piece = piece.replace(token, " ")
            # a sigma that ends a word is lower-cased like any other
            plain.append(unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower() + " ")
        whole = "".join(plain)
        starts = word_ends(whole)
        words = map(whole.__getitem__, map(slice, starts.tolist(), [*starts[1:].tolist(), len(whole)]))
        sums = np.cumsum([0, *map(self.count_word, words)])
        ends = np.cumsum([0, *map(len, plain)])
        return extra + np.diff(sums[np.searchsorted(starts, ends)])

    def __call__(self, texts: Sequence[str | None]) -> np.ndarray:
        """Number of tokens of each text; null is empty."""
        if len(self.codes) > self.most_pieces or len(self.machine.states) > self.machine.most_states:
            self.clear()
        split = [(text or "").split(" ") for text in texts]
        codes = np.fromiter(map(self.codes.__getitem__, itertools.chain.from_iterable(split)), np.int64)
        if new := len(self.codes) - len(self.counts):
            pieces = list(itertools.islice(reversed(self.codes), new))[::-1]
            self.counts = np.concatenate((self.counts, self.count_pieces(pieces)))
        sums = np.concatenate(([0], np.cumsum(self.counts[codes])))
        return np.diff(sums[np.cumsum([0, *map(len, split)])])


def count_tokens(docs: DataFrame, definition: str, limit: int = 2048) -> DataFrame:
    """Token count of each text of ``docs`` (doc_id, text), without special tokens added.

    Returns doc_id, n_bytes (of the text as UTF-8), n_tokens and over_limit
    (more than ``limit`` tokens). A null text counts as empty and has none.
    Other columns are ignored, repeated rows are kept.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(definition)
        for batch in batches:
            texts = batch["text"].to_pylist()
            counts = [counter(texts[run]) for run in text_runs(texts)]
            total = pa.array(np.concatenate(counts) if counts else [], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n_bytes"], total], ["doc_id", "n_bytes", "n_tokens"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    counted = docs.select("doc_id", n_bytes, "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token counts of every document under the word-end BPE tokenizer."""
    definition = tokenizer_path("word_bpe_49k.json").read_text(encoding="utf-8")
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), definition)
