"""Recompression: a parse that maps identical passages to the same symbols at any position.

Each round replaces runs of one symbol, then pairs of a "left" and a "right" symbol, with new
symbols (Jeż, "Recompression: a simple and powerful technique for word equations", 2016). This
module implements the per-task part of a round; :mod:`~unitbook.llm.naming` assigns corpus-wide
symbol names.

The parse near a passage's boundaries depends on the surrounding text. Each symbol therefore tracks
its *context*, the range of words examined to build it: any text containing those words has the same
symbol there. A window's *interior* symbols are those whose context lies inside the window, so they
are identical for every occurrence of that window.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from unitbook.llm import arrays
from unitbook.llm.arrays import mix64

PARSE_SCHEMA = (
    "symbols binary, stretches array<struct<anchor: bigint, first: int, windows: int>>"
)

# Symbols with this many words rarely match by chance, so longer ones rank no higher as anchors.
_MIN_DISTINCTIVE_WORDS = 8
_LENGTH_SHIFT = 60
# Longer runs of windows with the same anchor are split into multiple spans.
_MAX_SPAN_WINDOWS = 1024
# A position packs the word offset into this many low bits and the text index into the high bits.
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_SYMBOL_DTYPE = np.dtype(
    [
        ("name", "<u8"),
        ("first_word", "<u2"),
        ("last_word", "<u2"),
        ("place", "<i4"),
        ("words", "<i4"),
        ("context_before", "<i4"),
        ("context_after", "<i4"),
        ("is_new", "?"),
    ]
)


class _Symbols(NamedTuple):
    """Symbols sorted by position, with short hashes of their first and last words."""

    names: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray
    first_words: np.ndarray
    last_words: np.ndarray
    is_new: np.ndarray

    def take(self, indices: np.ndarray) -> _Symbols:
        return _Symbols(*(column.take(indices) for column in self))

    def touches_next(self) -> np.ndarray:
        return self.ends[:-1] == self.starts[1:]


@dataclass(frozen=True)
class Parse:
    """The remaining duplicate-candidate (*live*) windows of a batch of texts, and their symbols.

    Each live window has an *anchor*: its top interior symbol so far, ranked by capped length and
    then by name. Identical windows get the same anchor, and overlapping windows usually do. A
    window with no merged interior symbol falls back to its first word.
    """

    texts: int
    window: int
    symbols: _Symbols
    live: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of_words(cls, hashes: np.ndarray, counts: np.ndarray, window: int) -> Parse:
        """Initialize from texts of ``counts`` words: one symbol per word, all windows live."""
        text_starts = np.arange(len(counts)) << _POSITION_BITS
        window_counts = np.maximum(counts - window + 1, 0)
        starts = arrays.concat_ranges(text_starts, counts)
        short_hashes = hashes.astype(np.uint16)
        ends = starts + 1
        is_new = np.zeros(len(hashes), bool)
        symbols = _Symbols(
            hashes, starts, ends, starts, ends, short_hashes, short_hashes, is_new
        )
        first_words = hashes[
            arrays.concat_ranges(arrays.counts_to_offsets(counts)[:-1], window_counts)
        ]
        anchors = first_words >> (64 - _LENGTH_SHIFT)
        return cls(
            len(counts),
            window,
            symbols,
            arrays.concat_ranges(text_starts, window_counts),
            anchors,
        )

    @classmethod
    def of_columns(cls, batch: pa.RecordBatch, window: int) -> Parse:
        """Deserialize a parse from the output of :meth:`columns`."""
        text_starts = np.arange(len(batch)) << _POSITION_BITS
        data, byte_offsets = arrays.to_byte_buffers(batch["symbols"])
        records = data.view(_SYMBOL_DTYPE)
        starts = (
            np.repeat(text_starts, np.diff(byte_offsets) // records.itemsize)
            + records["place"]
        )
        ends = starts + records["words"]
        context = starts - records["context_before"], ends + records["context_after"]
        metadata = records["first_word"], records["last_word"], records["is_new"]
        symbols = _Symbols(records["name"], starts, ends, *context, *metadata)

        spans = batch["stretches"]
        anchors, word_offsets, window_counts = (
            field.to_numpy() for field in spans.flatten().flatten()
        )
        span_starts = (
            np.repeat(text_starts, spans.value_lengths().to_numpy()) + word_offsets
        )
        anchors = np.repeat(anchors.view(np.uint64), window_counts)
        return cls(
            len(batch),
            window,
            symbols,
            arrays.concat_ranges(span_starts, window_counts),
            anchors,
        )

    def columns(self) -> dict[str, pa.Array]:
        """Serialize to one ``PARSE_SCHEMA`` row per text.

        ``stretches`` holds spans of consecutive live windows that share an anchor.
        """
        symbols = self.symbols
        records = np.empty(len(symbols.names), _SYMBOL_DTYPE)
        records["name"], records["is_new"] = symbols.names, symbols.is_new
        records["first_word"], records["last_word"] = (
            symbols.first_words,
            symbols.last_words,
        )
        records["place"] = symbols.starts & _POSITION_MASK
        records["words"] = symbols.ends - symbols.starts
        records["context_before"] = symbols.starts - symbols.context_starts
        records["context_after"] = symbols.context_ends - symbols.ends
        sizes = (
            np.bincount(symbols.starts >> _POSITION_BITS, minlength=self.texts)
            * records.itemsize
        )

        cumulative_gaps = self.live - np.arange(len(self.live))
        run_starts = arrays.run_starts(
            cumulative_gaps, self.anchors, self.live // _MAX_SPAN_WINDOWS
        )
        span_starts = self.live[run_starts]
        window_counts = np.diff(run_starts, append=len(self.live))
        fields = [
            self.anchors[run_starts].view(np.int64),
            span_starts & _POSITION_MASK,
            window_counts,
        ]
        spans = pa.StructArray.from_arrays(fields, ["anchor", "first", "windows"])
        return {
            "symbols": arrays.binaries_from_buffers(
                records.view(np.uint8), arrays.counts_to_offsets(sizes)
            ),
            "stretches": arrays.lists_from_group_ids(
                spans, span_starts >> _POSITION_BITS, self.texts
            ),
        }

    def merged(self, round_number: int) -> Parse:
        """Return a parse with runs, then pairs, merged into new symbols that are not yet named."""
        salt = _salt(round_number)
        symbols = self.symbols._replace(is_new=np.zeros_like(self.symbols.is_new))
        return replace(self, symbols=_merge_pairs(_merge_runs(symbols, salt), ~salt))

    def definitions(self) -> pa.Array:
        """Return, per text, a hash of the components of each new interior symbol."""
        new_indices, _, _ = self._new_interior()
        hashes = pa.array(self.symbols.names[new_indices].view(np.int64))
        return arrays.lists_from_group_ids(
            hashes, self.symbols.starts[new_indices] >> _POSITION_BITS, self.texts
        )

    def named(
        self,
        round_number: int,
        text_indices: np.ndarray,
        offsets: np.ndarray,
        entries: np.ndarray,
    ) -> Parse:
        """Return a parse with the new symbols named from their dictionary ``entries``.

        ``text_indices`` and ``offsets`` locate each entry in the output of :meth:`definitions`.
        A symbol without an entry occurs in no other text, so the windows it is interior to cannot
        be duplicates. Those windows are pruned, along with any symbols no longer in a live window.
        """
        new_indices, range_starts, range_ends = self._new_interior()
        matched = (
            np.searchsorted(
                self.symbols.starts[new_indices], text_indices << _POSITION_BITS
            )
            + offsets
        )
        shared = new_indices[matched]
        names = self.symbols.names.copy()
        names[shared] = mix64(entries.view(np.uint64) ^ _salt(round_number))
        symbols = self.symbols._replace(names=names)

        lengths = np.minimum(
            symbols.ends[shared] - symbols.starts[shared], _MIN_DISTINCTIVE_WORDS
        )
        ranks = lengths.astype(np.uint64) << _LENGTH_SHIFT | names[shared] >> (
            64 - _LENGTH_SHIFT
        )
        anchors = _apply_range_max(
            self.anchors, range_starts[matched], range_ends[matched], ranks
        )

        is_live = ~arrays.coverage_mask(
            np.delete(range_starts, matched),
            np.delete(range_ends, matched),
            len(self.live),
        )
        live = self.live[is_live]
        windows_before = np.searchsorted(live, symbols.starts - self.window, "right")
        retained = np.flatnonzero(np.searchsorted(live, symbols.ends) > windows_before)
        return replace(
            self, symbols=symbols.take(retained), live=live, anchors=anchors[is_live]
        )

    def _new_interior(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the indices of new interior symbols and each one's range of live windows."""
        new_indices = np.flatnonzero(self.symbols.is_new)
        range_starts = np.searchsorted(
            self.live, self.symbols.context_ends[new_indices] - self.window
        )
        range_ends = np.searchsorted(
            self.live, self.symbols.context_starts[new_indices], "right"
        )
        is_interior = range_ends > range_starts
        return (
            new_indices[is_interior],
            range_starts[is_interior],
            range_ends[is_interior],
        )


def _salt(round_number: int) -> np.uint64:
    return mix64(np.array([round_number]))[0]


def _merge_runs(symbols: _Symbols, salt: np.uint64) -> _Symbols:
    """Merge runs of identical adjacent symbols.

    Each symbol is compared with both neighbours, and one word of each usually tells them apart.
    The context of a symbol next to a gap thus extends into the gap, which is in no live window.
    """
    names = symbols.names
    first_words = symbols.first_words
    last_words = symbols.last_words
    is_adjacent = symbols.touches_next()
    starts = np.minimum(symbols.context_starts, symbols.starts - 1)
    ends = np.maximum(symbols.context_ends, symbols.ends + 1)
    matches_next = np.flatnonzero(is_adjacent & (first_words[:-1] == first_words[1:]))
    matches_prev = np.flatnonzero(is_adjacent & (last_words[:-1] == last_words[1:])) + 1
    for ambiguous, neighbour in (
        (matches_next, matches_next + 1),
        (matches_prev, matches_prev - 1),
    ):
        starts[ambiguous] = np.minimum(
            starts[ambiguous], symbols.context_starts[neighbour]
        )
        ends[ambiguous] = np.maximum(ends[ambiguous], symbols.context_ends[neighbour])
    widened = symbols._replace(context_starts=starts, context_ends=ends)
    return _merge(widened, is_adjacent & (names[:-1] == names[1:]), salt)


def _merge_pairs(symbols: _Symbols, salt: np.uint64) -> _Symbols:
    """Merge adjacent left-right symbol pairs.

    A left symbol depends only on the next symbol, and a right symbol only on the previous one.
    """
    is_left = mix64(symbols.names ^ salt).view(np.int64) < 0
    is_adjacent = symbols.touches_next()
    looks_ahead = is_adjacent & is_left[:-1]
    next_looks_back = is_adjacent & ~is_left[1:]
    neighbours = np.arange(len(is_left))
    neighbours[:-1] += looks_ahead
    neighbours[1:] -= next_looks_back
    widened = symbols._replace(
        context_starts=np.minimum(
            symbols.context_starts, symbols.context_starts.take(neighbours)
        ),
        context_ends=np.maximum(
            symbols.context_ends, symbols.context_ends.take(neighbours)
        ),
    )
    return _merge(widened, looks_ahead & next_looks_back, salt)


def _merge(symbols: _Symbols, merge_with_next: np.ndarray, salt: np.uint64) -> _Symbols:
    """Merge flagged symbols with their successors, identifying each by a hash of its components."""
    successors = np.flatnonzero(merge_with_next) + 1
    if not len(successors):
        return symbols
    boundaries = np.flatnonzero(np.concatenate([[True], ~merge_with_next, [True]]))
    merged = symbols.take(boundaries[:-1])
    targets = successors - np.arange(1, len(successors) + 1)
    np.add.at(merged.names, targets, mix64(symbols.names[successors] + salt))
    np.minimum.at(merged.context_starts, targets, symbols.context_starts[successors])
    np.maximum.at(merged.context_ends, targets, symbols.context_ends[successors])
    last_indices = boundaries[targets + 1] - 1
    merged.names[targets], merged.is_new[targets] = mix64(merged.names[targets]), True
    merged.ends[targets], merged.last_words[targets] = (
        symbols.ends[last_indices],
        symbols.last_words[last_indices],
    )
    return merged


def _apply_range_max(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower_bounds: np.ndarray
) -> np.ndarray:
    """Return the max of each value and the lower bounds of all half-open ranges covering it."""
    levels = np.frexp(ends - starts)[1].astype(np.int64) - 1
    # Sparse table: row k bounds the 2**k values from each index. Two such blocks cover a range.
    table = np.zeros((levels.max(initial=0) + 1, len(values)), np.uint64)
    table[0] = values
    for block_starts in (starts, ends - (1 << levels)):
        np.maximum.at(
            table.reshape(-1), levels * len(values) + block_starts, lower_bounds
        )
    for level in range(len(table) - 1, 0, -1):
        half = 1 << (level - 1)
        parent_row = table[level]
        child_row = table[level - 1]
        np.maximum(child_row, parent_row, out=child_row)
        np.maximum(child_row[half:], parent_row[:-half], out=child_row[half:])
    return table[0]
