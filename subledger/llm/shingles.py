"""Sets of word shingles as sorted arrays of 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, *range(9, 14)]] = True
BASE = 0x9E3779B97F4A7C15
TOGETHER_BYTES = 1 << 20


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


class Shingler:
    """Turns texts into sets of ``words``-word shingles.

    Words are separated by ASCII white space and compared with A-Z in lower
    case. A text with fewer words has its whole sequence as its only shingle; a
    text without words has an empty set.
    """

    def __init__(self, words: int):
        self.words = words
        self._up, self._down = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def sets(self, texts: list[str | None]) -> list[np.ndarray]:
        result, waiting, size = [], [], 0
        for text in texts:
            data = (text or "").encode("utf-8", "replace")
            waiting.append(data)
            size += len(data) + 1
            if size >= TOGETHER_BYTES:
                result += self._sets(b" ".join(waiting), [len(d) for d in waiting])
                waiting, size = [], 0
        return result + (self._sets(b" ".join(waiting), [len(d) for d in waiting]) if waiting else [])

    def _sets(self, joined: bytes, sizes: list[int]) -> list[np.ndarray]:
        data = LOWER[np.frombuffer(joined, dtype=np.uint8)]
        in_word = np.concatenate([[False], ~IS_SPACE[data], [False]])
        starts, ends = np.flatnonzero(in_word[1:] & ~in_word[:-1]), np.flatnonzero(~in_word[1:] & in_word[:-1])
        if len(self._up) <= len(data):
            self._up, self._down = _powers(BASE, len(data) + 1), _powers(pow(BASE, -1, 1 << 64), len(data) + 1)
        # A word's hash is a difference of prefix sums, shifted back to where the text begins.
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self._up[:len(data)], out=sums[1:])
        hashes = _mix((sums[ends] - sums[starts]) * self._down[starts])
        borders = np.searchsorted(starts, np.concatenate([[0], np.cumsum(np.array(sizes) + 1)]))
        factors = _powers(0xD6E8FEB86659FD93, self.words)
        count = len(hashes) - self.words + 1
        windows = _mix(sum(hashes[i:i + count] * f for i, f in enumerate(factors))) if count > 0 else hashes[:0]
        found = []
        for first, last in zip(borders[:-1].tolist(), borders[1:].tolist()):
            if last - first >= self.words:
                found.append(np.unique(windows[first:last - self.words + 1]))
            elif last > first:
                own = hashes[first:last]
                found.append(_mix((own * factors[:len(own)]).sum(keepdims=True) + np.uint64(len(own))))
            else:
                found.append(hashes[:0])
        return found


def similarity(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and the union of two sets."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if not len(small):
        return 0, len(large)
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    shared = int((large[at] == small).sum())
    return shared, len(a) + len(b) - shared
