"""Tokenizer files, read on the driver and shipped to tasks as plain values.

A function that needs a file takes its folder as an argument; without one the
environment variable ``TOKENIZER_DIR`` names it. Tasks get the file's content
with their code, so executors need no copy of the folder.
"""

from __future__ import annotations

import base64
import os
from pathlib import Path


def tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Path of a tokenizer file in ``folder``, or in ``$TOKENIZER_DIR``."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name)


def read_ranks(path: Path) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 tokens, one a line."""
    with path.open("rb") as lines:
        pairs = (line.split() for line in lines if line.strip())
        return {base64.b64decode(token): int(rank) for token, rank in pairs}
