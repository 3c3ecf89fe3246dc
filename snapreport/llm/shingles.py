"""Hashed word shingles of whole texts, in numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Bytes hashed at once; memory grows with it, not with the text.
SLICE_BYTES = 1 << 20

_BYTES = np.random.default_rng(12).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=4)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    up, down = np.full(n, _BASE, np.uint64), np.full(n, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each range of bytes, the same wherever its bytes stand."""
    up, down = _powers(1 << max(16, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * up[: len(data)], out=sums[1:])
    h = (sums[ends] - sums[starts]) * down[starts]
    h ^= h >> np.uint64(32)
    h *= _MIX
    return h ^ (h >> np.uint64(29))


def shingles(text: str | None, words: int) -> np.ndarray:
    """Hashes of the different shingles, ascending.

    A-Z count as lower case, and any white space between words as one blank. With fewer words
    the whole text is one shingle; without any there is none.
    """
    data = np.frombuffer(b" ".join((text or "").encode("utf-8", "replace").lower().split()), np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    blanks = np.flatnonzero(data == 32)
    n = max(1, len(blanks) + 2 - words)
    starts, ends = np.append(0, blanks + 1)[:n], np.append(blanks, len(data))[-n:]
    found, i = [], 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + SLICE_BYTES)))
        found.append(range_hashes(data[starts[i] : ends[j - 1]], starts[i:j] - starts[i], ends[i:j] - starts[i]))
        i = j
    return np.unique(np.concatenate(found))
