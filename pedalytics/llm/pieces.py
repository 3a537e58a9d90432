"""Token ids of many short pieces of text, each distinct piece encoded once."""

from __future__ import annotations

from array import array
from collections.abc import Callable

import numpy as np

#: Distinct pieces that a worker remembers before it starts afresh.
CACHE_PIECES = 200_000
#: Pieces that are encoded at once; an encoder needs far more memory for a piece than its ids do.
ENCODED_PIECES = 4096


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The runs values[start : start + count], one after the other."""
    ends = np.cumsum(counts)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)]


class PieceCache:
    """Looks up the ids of pieces by their hashes and encodes those not yet seen with `encode`.

    It remembers up to about `pieces` pieces of ordinary length, in flat arrays: some 30 bytes each.
    """

    def __init__(self, encode: Callable[[list[bytes]], list[list[int]]], pieces: int = CACHE_PIECES) -> None:
        self.encode, self.pieces = encode, pieces
        self.clear()

    def clear(self) -> None:
        self.hashes, self.start, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int32)
        self.ids = array("I")

    def tokens(self, data: np.ndarray, start: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces data[start:end] in a row, and how many each piece has."""
        if len(self.hashes) > self.pieces or len(self.ids) > 8 * self.pieces:
            self.clear()
        distinct, first, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        slots = np.searchsorted(self.hashes, distinct)
        new = np.flatnonzero(np.isin(distinct, self.hashes, assume_unique=True, invert=True))
        if len(new):
            found = [data[a:b].tobytes() for a, b in zip(start[first[new]], end[first[new]], strict=True)]
            before, counts = len(self.ids), []
            for at in range(0, len(found), ENCODED_PIECES):
                for ids in self.encode(found[at:at + ENCODED_PIECES]):
                    counts.append(len(ids))
                    self.ids.extend(ids)
            starts = before + np.cumsum([0, *counts[:-1]])
            self.start = np.insert(self.start, slots[new], starts)
            self.count = np.insert(self.count, slots[new], counts)
            self.hashes = np.insert(self.hashes, slots[new], distinct[new])
            slots = np.searchsorted(self.hashes, distinct)
        counts = self.count[slots].astype(np.int64)[inverse]
        return gather(np.array(self.ids, np.uint32), self.start[slots][inverse], counts), counts
