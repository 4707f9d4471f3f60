"""Words and word windows of a text as 64-bit hashes, computed with NumPy.

Words are runs of characters other than ASCII white space.  A window of words
hashes the same wherever it stands, whatever white space separates its words.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range; different inputs stay different."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def join_words(text: bytes) -> bytes:
    """The words of a UTF-8 text, one space between them."""
    return b" ".join(text.split())


class WindowHasher:
    """Hashes word windows through prefix sums of a polynomial in an odd base modulo 2**64.

    The hash of a byte range is a difference of two prefix sums, shifted back to
    position 0 by the inverse of the base, so each window costs the same at any length.
    """

    def __init__(self) -> None:
        self._bytes = mix(np.arange(1, 257, dtype=np.uint64))
        self._grow(1 << 12)

    def _grow(self, n: int) -> None:
        self._up = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]))
        self._down = np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, _INVERSE)]))

    def windows(self, joined: bytes, size: int) -> np.ndarray:
        """One hash for each window of ``size`` words of a text from ``join_words``.

        A text with fewer words has one window, the whole text; one without words has none.
        """
        if not joined:
            return np.empty(0, np.uint64)
        raw = np.frombuffer(joined, np.uint8)
        if len(raw) >= len(self._up):
            self._grow(2 * len(raw))
        spaces = np.flatnonzero(raw == 32)
        starts = np.concatenate([[0], spaces + 1])
        ends = np.concatenate([spaces, [len(raw)]])
        size = min(size, len(starts))
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(self._bytes[raw] * self._up[: len(raw)], out=sums[1:])
        first, last = starts[: len(starts) - size + 1], ends[size - 1 :]
        return mix((sums[last] - sums[first]) * self._down[first])
