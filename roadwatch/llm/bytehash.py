"""Hashes of every substring of a byte buffer, vectorised.

A text is a sum of byte codes times powers of an odd base, modulo 2**64, so
that the hash of any substring is a difference of two prefix sums.  The codes
are fixed: hashes agree between tasks, executors and runs.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(BASE, -1, 2**64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, BASE, np.uint64), np.full(size, _INVERSE, np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


class SubstringHashes:
    """Hashes of the substrings of ``buffer`` (an array of bytes)."""

    def __init__(self, buffer: np.ndarray):
        size = 1 << max(20, int(len(buffer) + 1).bit_length())
        powers, self._inverse = _powers(size)
        self._sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum(BYTE_CODES[buffer] * powers[: len(buffer)], out=self._sums[1:])

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``buffer[start:end]`` for each pair of offsets; equal bytes give equal hashes."""
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start] + (end - start).astype(np.uint64))

    def factors(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The prefix sum and the inverse power at some offsets.

        ``(sum at end - sum at start) * inverse at start`` is a plain hash of
        the bytes between two of them, for comparing many substrings cheaply.
        """
        return self._sums[at], self._inverse[at]

    def of_length(self, length: int) -> np.ndarray:
        """Hash of every substring of ``length`` bytes, by start offset."""
        count = len(self._sums) - length
        if count <= 0:
            return np.zeros(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:count]) * self._inverse[:count] + np.uint64(length))


def joined(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: empty) in one array, and the offsets between texts."""
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    offsets = np.zeros(len(encoded) + 1, np.int64)
    np.cumsum([len(e) for e in encoded], out=offsets[1:])
    return np.frombuffer(b"".join(encoded), np.uint8), offsets
