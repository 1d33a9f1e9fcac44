"""Token ids of many texts, each distinct space-delimited piece encoded once.

Byte-level BPE with the usual split pattern never merges across a space that
stands between two visible characters: the space opens a new word. So a text is
cut there, and the ids of its pieces, looked up in a table, follow one another.
Texts with other white space at a cut are split by the pattern as a whole.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import regex

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

#: Encodes strings that stand alone: all ids in one array, and each string's number of ids.
Encoder = Callable[[Sequence[str]], tuple[np.ndarray, np.ndarray]]


def ragged_places(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places from ``start`` to before ``start + length`` of each run, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def ragged_take(
    flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """The runs ``flat[start : start + length]``, one after another."""
    return flat[ragged_places(starts, lengths)]


class _Codes(dict):
    """Gives each new piece the next code; a piece that can't be cut out gets -1."""

    def __init__(self, table: PieceTable, prefix: str):
        self.table, self.prefix = table, prefix

    def __missing__(self, piece: str) -> int:
        if self.prefix and (not piece or piece[0].isspace() or piece[-1].isspace()):
            return -1
        code = self[piece] = self.table.add(self.prefix + piece)
        return code


class PieceTable:
    """Ids of the pieces seen so far; emptied when it holds ``limit`` pieces."""

    def __init__(self, encode: Encoder, limit: int = 1_000_000):
        self.encode, self.limit = encode, limit
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.clear()

    def clear(self) -> None:
        self.after_space, self.alone = _Codes(self, " "), _Codes(self, "")
        self.new: list[str] = []
        self.size = self.used = 0
        self.ids = np.empty(1 << 16, np.uint32)
        self.starts = np.empty(0, np.int64)
        self.lengths = np.empty(0, np.int64)

    def add(self, piece: str) -> int:
        self.new.append(piece)
        self.size += 1
        return self.size - 1

    def codes(self, text: str) -> np.ndarray:
        first, *rest = text.split(" ")
        if rest and (not first or first[-1].isspace()):
            codes = None
        else:
            codes = np.fromiter(map(self.after_space.__getitem__, rest), np.int64, len(rest))
            if len(codes) and codes.min() < 0:
                codes = None
        if codes is None:
            words = self.split(text)
            return np.fromiter(map(self.alone.__getitem__, words), np.int64, len(words))
        if not first:
            return codes
        return np.concatenate(([self.alone[first]], codes))

    def learn(self) -> None:
        """Encode the pieces that were new in the last texts."""
        if not self.new:
            return
        ids, lengths = self.encode(self.new)
        self.new = []
        if self.used + len(ids) > len(self.ids):
            grown = np.empty(2 * (self.used + len(ids)), np.uint32)
            grown[: self.used] = self.ids[: self.used]
            self.ids = grown
        self.ids[self.used : self.used + len(ids)] = ids
        self.starts = np.concatenate((self.starts, self.used + np.cumsum(lengths) - lengths))
        self.lengths = np.concatenate((self.lengths, lengths))
        self.used += len(ids)

    def encode_texts(self, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in order, and each text's number of ids; null is empty."""
        if self.size > self.limit:
            self.clear()
        codes = [self.codes(text or "") for text in texts]
        self.learn()
        flat = np.concatenate(codes) if codes else np.empty(0, np.int64)
        lengths = self.lengths[flat]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        cuts = np.concatenate(([0], np.cumsum([len(x) for x in codes], dtype=np.int64)))
        return ragged_take(self.ids, self.starts[flat], lengths), np.diff(ends[cuts])


def text_runs(texts: Sequence[str | None], most: int = 4_000_000) -> list[slice]:
    """Slices of consecutive texts of about ``most`` characters, so memory stays bounded."""
    runs, start, size = [], 0, 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= most:
            runs.append(slice(start, i + 1))
            start, size = i + 1, 0
    return runs + [slice(start, len(texts))] * (start < len(texts))
