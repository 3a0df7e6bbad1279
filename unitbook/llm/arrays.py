"""NumPy and Arrow array utilities shared by the operators' tasks."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(8)], np.uint64)
# Arrow's binary view layout stores values of up to this many bytes inline.
_INLINE_BYTES = 12


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    values ^= values >> 30
    values *= _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the total size."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Expand group sizes into one group id per element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers between consecutive offsets. Empty groups sum to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_start)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions in any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def count_pairs(major: np.ndarray, minor: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct pairs and their counts. Values must be below 2**31."""
    packed = np.sort(major.astype(np.int64) << 32 | minor)
    starts = run_starts(packed)
    return (
        packed[starts] >> 32,
        packed[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(packed)),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, deterministic across tasks."""
    lengths = ends - starts
    block_counts = (lengths >> 3) + 1
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    block_indices = concat_ranges(0, block_counts)
    last_blocks = np.cumsum(block_counts) - 1
    blocks = uint64_view[np.repeat(starts, block_counts) + (block_indices << 3)]
    blocks[last_blocks] &= _LOW_BYTE_MASKS[lengths & 7]
    prefix_sums = np.cumsum(
        mix64(blocks + block_indices.view(np.uint64) * GOLDEN_RATIO_64)
    )[last_blocks]
    return mix64(np.diff(prefix_sums, prepend=np.uint64(0)) + lengths.astype(np.uint64))


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each full sliding window of ``length`` values."""
    n_windows = max(len(hashes) - length + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for shift in range(length):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += hashes[shift : shift + n_windows]
    return window_hashes


def name_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Dictionary-encode possibly overlapping spans. Only spans with equal bytes share an id."""
    lengths = ends - starts
    padded = np.concatenate([data, np.zeros(_INLINE_BYTES, np.uint8)])
    views = np.zeros((len(starts), 4), "<i4")
    views[:, 0] = lengths
    views[:, 1] = np.ndarray(len(data) + 1, "<i4", padded, strides=(1,))[starts]
    views[:, 3] = starts
    inline_indices = np.flatnonzero(lengths <= _INLINE_BYTES)
    byte_offsets = np.arange(_INLINE_BYTES)
    inline_data = padded[starts[inline_indices, None] + byte_offsets] * (
        byte_offsets < lengths[inline_indices, None]
    )
    views[inline_indices, 1:] = inline_data.view("<i4")
    buffers = [None, pa.py_buffer(views.reshape(-1)), pa.py_buffer(padded)]
    spans = pa.Array.from_buffers(pa.binary_view(), len(starts), buffers)
    return pc.dictionary_encode(spans).indices.to_numpy()


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and zero-based offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from data and offsets. The inverse of :func:`to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)


def binaries_from_buffers(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of the values between consecutive offsets."""
    return strings_from_buffers(values, offsets * values.itemsize).view(
        pa.large_binary()
    )


def concat_groups(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the strings or binaries between consecutive offsets into one binary per group."""
    data, byte_offsets = to_byte_buffers(values)
    return binaries_from_buffers(data, byte_offsets[offsets])


def lists_from_group_ids(
    values: pa.Array, group_ids: np.ndarray, n_groups: int
) -> pa.Array:
    """Collect values into ``n_groups`` lists. ``group_ids`` must be sorted in ascending order."""
    offsets = counts_to_offsets(np.bincount(group_ids, minlength=n_groups))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
