"""Minimum-hash signatures of sets in one pass over their elements.

Every element's hash picks one bucket, and each bucket keeps its smallest hash,
so two sets agree in a bucket with a chance equal to their Jaccard similarity.
An empty bucket borrows from the first non-empty one in an order of its own,
which keeps that chance for sets smaller than the signature.
"""

from __future__ import annotations

import numpy as np


class BucketMinimum:
    """Signatures of ``2**bits`` buckets."""

    def __init__(self, bits: int) -> None:
        self.bits, self.size = np.uint64(bits), 1 << bits
        self._orders = np.random.default_rng(7).permuted(np.tile(np.arange(self.size), (self.size, 1)), axis=1)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """The smallest hash of each bucket, without the bits that name the bucket.

        ``hashes`` are distinct, sorted and not empty.
        """
        buckets = (hashes >> (np.uint64(64) - self.bits)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1]]))
        minima = np.zeros(self.size, np.uint64)
        minima[buckets[first]] = hashes[first] << self.bits
        if len(first) < self.size:
            full = np.zeros(self.size, bool)
            full[buckets[first]] = True
            empty = np.flatnonzero(~full)
            orders = self._orders[empty]
            source = orders[np.arange(len(empty)), full[orders].argmax(axis=1)]
            minima[empty] = minima[source]
        return minima
