"""UTF-8 text columns as numpy bytes, in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at a time; a longer text is a chunk of its own.
CHUNK = 1 << 21
#: True for the bytes of ASCII white space; the others, also all of non-ASCII text, belong to words.
IS_BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: True for the first byte of every character.
IS_CHAR = np.arange(256) & 0xC0 != 0x80


def text_chunks(texts: pa.Array, size: int = CHUNK) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(bounds, data)`` of consecutive rows: the bytes of their texts, and where each begins, with the end of the last.

    Nulls are empty texts.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1)
        yield offsets[row:end + 1] - offsets[row], data[offsets[row]:offsets[end]]
        row = end


def text_array(bounds: np.ndarray, data: np.ndarray) -> pa.Array:
    """The string column whose texts are the ranges of ``data`` between ``bounds``."""
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]).cast(pa.string())


def word_bounds(bounds: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every run of bytes that aren't white space; no run spans two texts."""
    inside = np.append(~IS_BLANK[data], False)
    first, last = inside[:-1].copy(), inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    last &= ~inside[1:]
    edges = bounds[1:-1][(bounds[1:-1] > 0) & (bounds[1:-1] < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    return np.flatnonzero(first), np.flatnonzero(last) + 1


def count_between(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many ``marks`` are true in each range between two ``bounds``."""
    return np.diff(np.searchsorted(np.flatnonzero(marks), bounds))
