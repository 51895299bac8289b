"""Cutting columns of text into words with Arrow's vectorised kernels, without a Python object for each word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def byte_table(changes: dict[int, int]) -> bytes:
    """A table for ``translated``: A-Z become a-z, the bytes in ``changes`` what it says, and all others stay."""
    return bytes(changes.get(b, b + 32 if 65 <= b <= 90 else b) for b in range(256))


def translated(texts: pa.Array, table: bytes) -> pa.Array:
    """``texts`` with every byte replaced by ``table``, which must leave the bytes from 128 on alone; null becomes empty."""
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return texts
    # A slice shares the buffers of all rows, of which only its own are copied.
    ends = np.frombuffer(offsets, np.int64 if pa.types.is_large_string(texts.type) else np.int32)[texts.offset :][: len(texts) + 1]
    own = data.slice(int(ends[0]), int(ends[-1] - ends[0])).to_pybytes().translate(table)
    return type(texts).from_buffers(len(texts), pa.py_buffer(ends - ends[0]), pa.py_buffer(own))


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words (runs of anything but ASCII white space) in order, and for each the index of its text."""
    lists = pc.ascii_split_whitespace(texts)
    words, owner = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
    # Leading and trailing white space give empty strings.
    real = pc.greater(pc.binary_length(words), 0)
    return words.filter(real), owner[real.to_numpy(zero_copy_only=False)]


def pieces(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into runs of rows with about ``limit`` bytes of ``column`` each; a longer text is a piece of its own."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        piece = (np.cumsum(size) - size) // limit
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        yield from (batch.slice(a, b - a) for a, b in zip(cuts, cuts[1:]) if b > a)
