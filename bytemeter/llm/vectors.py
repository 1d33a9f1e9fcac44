"""Columns of vectors as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def matrix(vectors: pa.ListArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``width`` entries of each vector, and which vectors are whole.

    Shorter vectors end with zeros. A vector is not whole if it is null or any of its
    entries is null or not finite.
    """
    lengths = vectors.value_lengths().fill_null(0).to_numpy()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    if (lengths == width).all():
        full = values.reshape(len(vectors), width)
    else:
        full = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
        full[np.arange(full.shape[1]) < lengths[:, None]] = values
    return full[:, :width], np.isfinite(full).all(axis=1) & vectors.is_valid().to_numpy(zero_copy_only=False)
