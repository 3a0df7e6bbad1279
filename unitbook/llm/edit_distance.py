"""Bounded Levenshtein distance check for pairs of strings."""

import numpy as np


def within_edit_distance(first: str, second: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``.

    Uses the banded bit-parallel method of Hyyrö, "A bit-vector algorithm for computing
    Levenshtein and Damerau edit distances" (2003). Bit vectors hold the vertical deltas of one
    column of the distance matrix, restricted to the ``2 * max_edits + 1`` diagonals that an
    alignment within the limit can reach.
    """
    if abs(len(first) - len(second)) > max_edits:
        return False
    row_chars, col_chars = _strip_common_affixes(
        code_points(first), code_points(second)
    )
    band_width = 2 * max_edits + 1
    band_mask = (1 << band_width) - 1
    last_diagonal = 1 << (max_edits + len(row_chars) - len(col_chars))
    # In the first column, distances decrease towards the main diagonal and increase below it.
    vert_neg = (1 << max_edits) - 1
    vert_pos = band_mask & ~vert_neg
    distance = abs(len(row_chars) - len(col_chars))
    for match_mask in _band_match_masks(row_chars, col_chars, max_edits):
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        ) & band_mask
        if not diag_zero & last_diagonal:
            distance += 1
            if distance > max_edits:
                return False
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = diag_zero & vert_pos
        shifted = diag_zero >> 1
        vert_pos = (horiz_neg | ~(shifted | horiz_pos)) & band_mask
        vert_neg = shifted & horiz_pos
    return True


def code_points(text: str) -> np.ndarray:
    """Convert text to an array of Unicode code points."""
    return np.frombuffer(text.encode("utf-32-le"), "<i4")


def _strip_common_affixes(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Strip the common prefix and suffix, which do not affect the edit distance."""
    for _ in ("beginning", "end"):
        min_length = min(len(first), len(second))
        common_length = np.append(
            first[:min_length] != second[:min_length], True
        ).argmax()
        first = first[common_length:][::-1]
        second = second[common_length:][::-1]
    return first, second


def _band_match_masks(
    row_chars: np.ndarray, col_chars: np.ndarray, max_edits: int
) -> list[int]:
    """Return one bitmask per column, marking the band rows whose character matches the column's."""
    padded_rows = np.full(len(col_chars) + 2 * max_edits + 1, -1)
    padded_rows[max_edits : max_edits + len(row_chars)] = row_chars
    masks = np.zeros(len(col_chars), np.int64)
    for bit in range(2 * max_edits + 1):
        masks |= (padded_rows[bit : bit + len(col_chars)] == col_chars).astype(
            np.int64
        ) << bit
    return masks.tolist()
