"""Similarity sketches of sets, with banding for locality-sensitive hashing (LSH).

Implements Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (FOCS 2017). Each round
hashes every element into one of ``num_bins`` bins, and a bin keeps the minimum value from the
first round that hits it. After ``num_bins`` random rounds, round ``num_bins + i`` assigns every
element to bin ``i``, so no bin stays empty. Two sketches match in a bin with probability equal to
the sets' Jaccard similarity, and the fraction of matching bins obeys Chernoff bounds.
"""

import math
from typing import NamedTuple, Self

import numpy as np

from unitbook.llm.arrays import GOLDEN_RATIO_64, mix64

_EMPTY = np.iinfo(np.uint64).max
_VALUE_BITS = 48
# Use the longest band in which a pair at the threshold collides with at least this probability.
_BAND_AGREEMENT = 0.25
_MAX_BAND_ROWS = 16


class Banding(NamedTuple):
    """LSH banding parameters. Sets that match in all ``rows`` bins of any band are candidates."""

    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, miss_rate: float = 1e-6) -> Self:
        """Choose a banding whose false negative rate at ``threshold`` is about ``miss_rate``."""
        band_sizes = range(1, _MAX_BAND_ROWS + 1)
        rows = max(
            (rows for rows in band_sizes if threshold**rows >= _BAND_AGREEMENT),
            default=1,
        )
        mismatch_prob = 1 - threshold**rows
        return cls(
            math.ceil(math.log(miss_rate, mismatch_prob)) if mismatch_prob else 1, rows
        )

    def keys(
        self, hashes: np.ndarray, set_ids: np.ndarray, num_sets: int
    ) -> np.ndarray:
        """Return one LSH bucket key per set and band."""
        sketches = compute_sketches(hashes, set_ids, num_sets, self.bands * self.rows)
        keys = np.tile(mix64(np.arange(self.bands)), (num_sets, 1))
        for row in sketches.reshape(num_sets, self.bands, self.rows).transpose(2, 0, 1):
            keys = mix64(keys * GOLDEN_RATIO_64 + row)
        return keys.view(np.int64)


def compute_sketches(
    hashes: np.ndarray, set_ids: np.ndarray, num_sets: int, num_bins: int
) -> np.ndarray:
    """Compute one sketch per set, given the hash and set id of each element.

    A set is skipped once all its bins are filled. That takes one round for a large set, and about
    ``num_bins * log(num_bins)`` bin assignments for any set.
    """
    bins = np.full((num_sets, num_bins), _EMPTY, np.uint64)
    is_active = np.bincount(set_ids, minlength=num_sets) > 0
    for round_idx, salt in enumerate(mix64(np.arange(2 * num_bins))):
        if not len(hashes):
            break
        salted = mix64(hashes ^ salt)
        bin_ids = (
            ((salted >> 32) * num_bins >> 32).view(np.int64)
            if round_idx < num_bins
            else round_idx - num_bins
        )
        values = (salted * GOLDEN_RATIO_64) >> (64 - _VALUE_BITS) | np.uint64(
            round_idx << _VALUE_BITS
        )
        np.minimum.at(bins.reshape(-1), set_ids * num_bins + bin_ids, values)
        has_empty_bin = bins[is_active].max(axis=1) == _EMPTY
        if not has_empty_bin.all():
            is_active[np.flatnonzero(is_active)] = has_empty_bin
            remaining = is_active[set_ids]
            hashes = hashes[remaining]
            set_ids = set_ids[remaining]
    return bins
