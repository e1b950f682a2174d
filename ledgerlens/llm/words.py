"""Words of a text as numbers, found without a loop over words."""

from __future__ import annotations

import numpy as np

PRIME = 0x9E3779B97F4A7C15
UNDO = pow(PRIME, -1, 1 << 64)
PIECE = 1 << 16
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the text hash's factor and of its inverse, as far as the longest piece of a text needs."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) >= n:
            return cls.up, cls.down
        size = max(n, PIECE)
        up, down = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(size, x, np.uint64)]) for x in (PRIME, UNDO))
        if n <= PIECE:
            cls.up, cls.down = up, down
        return up, down


def words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash of each word with A-Z lower-cased, the lower-cased bytes, and where words start and end.

    Words stand between ASCII white space.  The hash of a word is a difference of
    running totals over a piece of the text; it doesn't depend on where the piece starts.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    edge = np.diff(np.r_[True, SPACE[raw], True].astype(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    low = LOWER[raw]
    if not len(starts):
        return np.empty(0, np.uint64), low, starts, ends
    found = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        # As many whole words as a piece holds, or one that is longer.
        last = max(first + 1, int(np.searchsorted(ends, starts[first] + PIECE, side="right")))
        begin, end = starts[first:last] - starts[first], ends[first:last] - starts[first]
        piece = low[starts[first] : ends[last - 1]]
        up, down = _Powers.upto(len(piece))
        total = np.r_[np.uint64(0), np.cumsum((piece + np.uint64(1)) * up[: len(piece)], dtype=np.uint64)]
        found[first:last] = (total[end] - total[begin]) * down[begin] + (end - begin).astype(np.uint64)
        first = last
    return mix(found), low, starts, ends


def run_hashes(word: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each run of words ``first`` to before ``end``, from the words' hashes in their order."""
    up, down = _Powers.upto(len(word))
    total = np.r_[np.uint64(0), np.cumsum(word * up[: len(word)], dtype=np.uint64)]
    return mix((total[end] - total[first]) * down[first])
