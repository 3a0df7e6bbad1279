"""Select the index and probe substrings of each line for a partition-based similarity join.

Each edit changes at most one segment of a line. By the pigeonhole principle, at least one of any
``max_edits + 1`` segments appears unchanged, near its original offset, in every similar line. Each
line probes for the segments of lines up to ``max_edits`` shorter than itself. Segment width is
derived from line length and quantized coarsely enough that two widths cover all of those lines.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_COARSE_WIDTH_BITS = 4
# A fine partition has at least this multiple of the required segment count, and under twice that.
_FINENESS = 4


class Substrings(NamedTuple):
    """Substrings grouped by line, each with the number of the segment it probes for.

    ``is_segment`` marks the substrings that are also segments of their own line.
    """

    lines: np.ndarray
    starts: np.ndarray
    widths: np.ndarray
    numbers: np.ndarray
    is_segment: np.ndarray


def coarse_substrings(lengths: np.ndarray, max_edits: int) -> Substrings:
    """Return exactly ``max_edits + 1`` segments per line, followed by its other probe substrings.

    If all segments are indexed, some segment ``i`` is unchanged with at most ``i`` edits before it
    and ``max_edits - i`` after it, which leaves few offsets to probe. The last segment is aligned
    to the end of the line, so it never shifts.
    """
    probes = [
        (segment, shift)
        for segment in range(max_edits)
        for shift in range(-min(segment, max_edits - segment), segment + 1)
    ]
    probes = sorted([*probes, (max_edits, 0)], key=lambda probe: probe[1] != 0)
    substrings = _enumerate_substrings(
        lengths,
        max_edits,
        probes,
        lambda n: _leading_bits(n // (max_edits + 1), _COARSE_WIDTH_BITS),
    )
    suffix_starts = lengths[substrings.lines] - substrings.widths
    return substrings._replace(
        starts=np.where(
            substrings.numbers == max_edits, suffix_starts, substrings.starts
        )
    )


def fine_substrings(lengths: np.ndarray, max_edits: int) -> Substrings:
    """Return many short segments, with enough probes that any ``max_edits + 1`` can be indexed."""
    min_segments = _FINENESS * (max_edits + 1)
    shifts = range(-(max_edits // 2), max_edits + 1)
    probes = [
        (segment, shift) for segment in range(2 * min_segments) for shift in shifts
    ]
    return _enumerate_substrings(
        lengths,
        max_edits,
        probes,
        lambda n: np.maximum(_leading_bits(n // min_segments, 1), n > max_edits),
    )


def _enumerate_substrings(
    lengths: np.ndarray,
    max_edits: int,
    probes: list[tuple[int, int]],
    width_fn: Callable[[np.ndarray], np.ndarray],
) -> Substrings:
    """List in-bounds ``(segment, shift)`` probes at a line's own width and shorter lines' width."""
    lengths = lengths[:, None]
    own_width = width_fn(lengths)
    shorter_width = width_fn(np.maximum(lengths - max_edits, 0))
    segments, shifts = np.array(2 * probes).T
    uses_own_width = np.arange(len(segments)) < len(probes)
    widths = np.where(uses_own_width, own_width, shorter_width)
    starts = segments * widths + shifts
    # Lines too short to partition have empty segments, and only max_edits + 1 of those are needed.
    is_valid = (
        (starts >= 0)
        & (starts + widths <= lengths)
        & ((widths > 0) | (segments <= max_edits))
    )
    selected = lines, probe_indices = np.nonzero(
        is_valid & (uses_own_width | (own_width != shorter_width))
    )
    is_segment = uses_own_width & (shifts == 0)
    return Substrings(
        lines,
        starts[selected],
        widths[selected],
        segments[probe_indices],
        is_segment[probe_indices],
    )


def _leading_bits(values: np.ndarray, bits: int) -> np.ndarray:
    shift = np.maximum(np.frexp(values)[1] - bits, 0)
    return values >> shift << shift
