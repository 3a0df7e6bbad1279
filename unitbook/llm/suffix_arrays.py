"""Suffix array construction by induced sorting (SA-IS), and longest common prefix (LCP) arrays.

Implements Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting"
(DCC 2009). A suffix is *S-type* if it sorts before the next suffix in the text, and *L-type*
otherwise. An S-type suffix preceded by an L-type one is *leftmost S-type* (LMS). The order of the
LMS suffixes induces the order of all others in two linear passes. To find it, the LMS substrings
are ranked and the suffixes of the reduced text, at most half as long, are sorted recursively.

LCP values are computed in text order, following Kärkkäinen, Manzini and Puglisi, "Permuted
longest-common-prefix array" (CPM 2009).

A text is an array of non-negative integers that ends in a sentinel smaller than all other symbols.
"""

import numpy as np

from unitbook.llm import arrays

_EMPTY = -1
# Limit the batch size so that its arrays fit in the CPU cache.
_BATCH_BITS = np.int64(14)
_MAX_BATCH_SIZE = 1 << int(_BATCH_BITS)
_BATCH_INDICES = np.arange(_MAX_BATCH_SIZE)


def concat_with_sentinels(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Concatenate the byte strings delimited by ``offsets``, ending each with a unique sentinel.

    The sentinels stop common prefixes from crossing string boundaries.
    """
    num_strings = len(offsets) - 1
    return np.insert(
        data.astype(np.int32) + num_strings, offsets[1:], np.arange(num_strings)[::-1]
    )


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int64)
    runs = arrays.run_starts(text)
    is_s_run = np.append(np.diff(text[runs]) > 0, True)
    is_s_type = np.repeat(is_s_run, np.diff(runs, append=len(text)))
    # Among suffixes with the same first symbol, L-type sorts before S-type.
    buckets = 2 * text + is_s_type
    lms_starts = np.flatnonzero(is_s_type[1:] & ~is_s_type[:-1]) + 1
    ranks = _rank_lms_substrings(buckets, lms_starts)
    lms_order = (
        np.argsort(ranks)
        if ranks.max() == len(ranks) - 1
        else build_suffix_array(ranks)
    )
    return _induced_sort(buckets, is_s_type, lms_starts[lms_order])


def build_plcp_array(text: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, in text order, each suffix's LCP length with its predecessor in the suffix array.

    If both suffixes are preceded by the same symbol, their LCP is one less than at the previous
    position, so only the remaining (irreducible) pairs are compared.
    """
    predecessors = np.empty(len(text), np.int32)
    predecessors[suffix_array] = np.roll(suffix_array, 1)
    ends = np.arange(len(text), dtype=np.int32)
    starts = pos = np.flatnonzero(np.roll(text, 1) != text.take(predecessors - 1))
    pred_pos = predecessors[starts].astype(np.int64)
    while len(starts):
        matches = np.flatnonzero(text[pos] == text[pred_pos])
        starts = starts[matches]
        pos = pos[matches] + 1
        pred_pos = pred_pos[matches] + 1
        ends[starts] = pos
    return np.maximum.accumulate(ends) - np.arange(len(text), dtype=np.int32)


def _rank_lms_substrings(buckets: np.ndarray, lms_starts: np.ndarray) -> np.ndarray:
    """Return the dense rank of each LMS substring.

    Each pass breaks ties using as many symbols as fit in one integer alongside the current rank.
    """
    ranks = np.zeros(len(lms_starts), np.int64)
    symbol_bits = int(buckets.max()).bit_length()
    tied = np.arange(len(lms_starts))
    pos = lms_starts
    last_pos = np.append(lms_starts[1:], lms_starts[-1])
    while len(tied):
        keys = old_ranks = ranks[tied]
        for _ in range((63 - int(old_ranks.max()).bit_length()) // symbol_bits):
            keys = keys << symbol_bits | buckets[np.minimum(pos, last_pos)]
            pos = pos + 1
        order = np.argsort(keys)
        old_runs = arrays.run_starts(old_ranks)
        new_runs = arrays.run_starts(keys[order])
        sizes = np.diff(new_runs, append=len(tied))
        bases = np.repeat(
            old_ranks[old_runs] - old_runs, np.diff(old_runs, append=len(tied))
        )
        ranks[tied[order]] = bases + np.repeat(new_runs, sizes)
        order = order[
            np.repeat((sizes > 1) & (pos <= last_pos)[order[new_runs]], sizes)
        ]
        tied = tied[order]
        pos = pos[order]
        last_pos = last_pos[order]
    return np.cumsum(np.bincount(ranks) > 0, dtype=np.int32)[ranks] - 1


def _induced_sort(
    buckets: np.ndarray, is_s_type: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Induce the L-type suffixes from the sorted LMS suffixes, then the S-type from the L-type."""
    sizes = np.bincount(buckets)
    is_s_bucket = np.arange(len(sizes)) % 2 == 1
    prev_is_s = np.roll(is_s_type, 1)
    prev_buckets = np.roll(buckets, 1)
    prev_buckets[0] = _EMPTY
    # A pass need not wait for a bucket that holds one suffix or whose suffixes induce no others.
    # Any suffix from such a bucket serves as a placeholder until it is filled.
    placeholders = np.zeros(len(sizes), np.int64)
    placeholders[buckets] = np.arange(len(buckets))
    has_dependents = np.bincount(buckets, is_s_type == prev_is_s) > 0
    placeholders[has_dependents & (sizes > 1)] = _EMPTY

    initial_sizes = np.where(
        is_s_bucket, np.bincount(buckets[sorted_lms], minlength=len(sizes)), sizes
    )
    ascending = np.repeat(placeholders, initial_sizes)
    is_lms = np.repeat(is_s_bucket, initial_sizes)
    ascending[is_lms] = sorted_lms
    _induce_pass(
        ascending,
        arrays.counts_to_offsets(initial_sizes),
        np.where(prev_is_s, _EMPTY, prev_buckets),
    )

    descending = np.repeat(placeholders[::-1], sizes[::-1])
    descending[::-1][np.repeat(~is_s_bucket, sizes)] = ascending[~is_lms]
    _induce_pass(
        descending,
        len(buckets) - np.cumsum(sizes),
        np.where(prev_is_s, prev_buckets, _EMPTY),
    )
    return descending[::-1].copy()


def _induce_pass(
    suffix_array: np.ndarray, bucket_heads: np.ndarray, prev_buckets: np.ndarray
) -> None:
    """Scan ``suffix_array``, inserting each entry's preceding suffix at the head of its bucket.

    Entries marked ``_EMPTY`` in ``prev_buckets`` are skipped. Slots up to the first empty one are
    processed as one vectorised batch.
    """
    offset, batch_size = 0, _MAX_BATCH_SIZE
    while len(batch := suffix_array[offset : offset + batch_size]):
        if batch[gap := batch.argmin()] == _EMPTY:
            batch = batch[:gap]
        offset = offset + len(batch)
        batch_size = min(3 * len(batch) + 512, _MAX_BATCH_SIZE)
        keys = prev_buckets[batch] << _BATCH_BITS
        keys += _BATCH_INDICES[: len(keys)]
        keys.sort()
        keys = keys[keys.searchsorted(0) :]
        buckets = keys >> _BATCH_BITS
        slots = bucket_heads[buckets] + _BATCH_INDICES[: len(keys)]
        slots -= buckets.searchsorted(buckets)
        suffix_array[slots] = batch[keys & _MAX_BATCH_SIZE - 1] - 1
        bucket_heads[buckets] = slots + 1
