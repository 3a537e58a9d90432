"""Words of many texts at once, as arrays over Arrow's text buffers.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09 to 0x0D. Words are
identified by a 64-bit hash.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Bytes of text that are worked on at once; a longer text is taken alone.
SLICE_BYTES = 1 << 21

#: Every byte, with a to z in place of A to Z.
FOLDED = np.arange(256, dtype=np.uint8)
FOLDED[65:91] += 32
#: Longer spans are hashed one by one.
LONG = 256


def release_memory() -> None:
    """Gives freed memory back to the system: Python workers live on while other stages need it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches, cut so that each holds about `limit` bytes of the column or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        cut = np.cumsum(sizes.astype(np.int64)) // limit
        starts = np.flatnonzero(np.diff(cut, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(sizes)], strict=True):
            yield batch.slice(start, end - start)
    release_memory()


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offsets where each begins; null counts as empty."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]] if len(column) else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, taken eight bytes at a time by all spans together."""
    padded = np.append(data, np.zeros(8, np.uint8))
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from each place on
    size = end - start
    found = mix(size.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
    for one in np.flatnonzero(size > LONG).tolist():
        found[one] = int.from_bytes(blake2b(data[start[one]:end[one]].tobytes(), digest_size=8).digest(), "little")
    rest = np.flatnonzero(size <= LONG)
    at, left = start[rest], size[rest]
    while len(rest):
        unused = np.clip(8 - left, 0, 7).astype(np.uint64) * np.uint64(8)
        found[rest] = mix(found[rest] ^ (eights[at] << unused))
        more = left > 8
        rest, at, left = rest[more], at[more] + 8, left[more] - 8
    return found


@dataclass
class Words:
    """Words in order of the texts: row of the text, first byte, byte after the last, hash."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    def bounds(self, rows: int) -> np.ndarray:
        """Index of each row's first word, and the number of words at the end."""
        return np.searchsorted(self.row, np.arange(rows + 1))


def words(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> Words:
    """All words of the texts in `data`; their hashes tell A to Z from a to z only without `fold`."""
    inside = ~SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = inside[heads]
    ends = inside
    ends[:-1] &= ~inside[1:] | begins[1:]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return Words(np.searchsorted(offsets, start, "right") - 1, start, end, span_hashes(FOLDED[data] if fold else data, start, end))


def signed(values: np.ndarray) -> pa.Array:
    """Unsigned 64-bit numbers as the long of the same bits, which Spark can hold."""
    return pa.array(values.view(np.int64))


def lists(values: pa.Array, bounds: np.ndarray) -> pa.Array:
    """A list column from flat values and the bounds of each row's part."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), values)
