"""Executor-side helpers for ragged arrays and for splitting text into size-bounded chunks."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from rowmend.scaling.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

WHITESPACE_BOUNDARY = re.compile(rb"\s")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Group consecutive items into slices whose total size exceeds ``limit`` by less than one item."""
    split_points = np.flatnonzero(
        np.diff(lengths_to_offsets(sizes)[:-1] // limit, prepend=-1)
    ).tolist()
    return map(slice, split_points, [*split_points[1:], len(sizes)])


def iter_utf8_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield the UTF-8 bytes of each text, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_chunks(
    text: bytes, size: int, boundary: re.Pattern = WHITESPACE_BOUNDARY
) -> Iterator[bytes]:
    """Split the text into chunks, each ending at the first ``boundary`` match after ``size`` bytes."""
    start = 0
    while match := boundary.search(text, start + size):
        yield text[start : match.start()]
        start = match.start()
    yield text[start:]
