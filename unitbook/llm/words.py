"""Vectorized word splitting for text batches that avoids creating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from unitbook.llm import arrays

WHITESPACE = string.whitespace.encode()
ASCII_NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_SPACE = ord(" ")


@dataclass(frozen=True)
class Words:
    """The words of a text batch, stored contiguously in ``data`` with one space after each.

    Word ``i`` starts at byte ``bounds[i]``, so consecutive words form a slice of ``data`` that is
    independent of the original separators. Text ``t`` spans word indices ``offsets[t]`` up to
    ``offsets[t + 1]``. ``origins`` holds each word's byte offset in the original text buffer.
    """

    texts: pa.Array
    data: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray

    @classmethod
    def split(
        cls, texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
    ) -> Words:
        """Split texts on the ASCII ``separators``, lowercasing A-Z if ``lower`` is set."""
        table = bytes.maketrans(separators, b" " * len(separators))
        raw, text_bounds = arrays.to_byte_buffers(
            pad_texts(texts, after=chr(separators[0]))
        )
        data = np.frombuffer(
            raw.tobytes().translate(table.lower() if lower else table), np.uint8
        )
        keep_mask = data != _SPACE
        boundaries = np.flatnonzero(np.diff(keep_mask, prepend=False))
        starts, ends = boundaries[0::2], boundaries[1::2]
        keep_mask[ends] = True
        offsets = np.searchsorted(starts, text_bounds)
        origins = starts - arrays.counts_to_group_ids(np.diff(offsets))
        data = data if keep_mask.all() else data[keep_mask]
        return cls(
            texts, data, arrays.counts_to_offsets(ends - starts + 1), offsets, origins
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return arrays.counts_to_group_ids(self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return arrays.hash_spans(self.data, self.bounds[:-1], self.bounds[1:] - 1)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index."""
        encoded = pc.dictionary_encode(
            arrays.strings_from_buffers(self.data, self.bounds)
        )
        return pc.ascii_rtrim(encoded.dictionary, " "), encoded.indices.to_numpy()

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index and half-open word range of every ``length``-word shingle.

        A shorter text produces a single shingle, unless it has no words.
        """
        sizes = np.minimum(self.counts, length)
        n_shingles = np.where(sizes > 0, self.counts - sizes + 1, 0)
        text_indices = arrays.counts_to_group_ids(n_shingles)
        starts = arrays.concat_ranges(self.offsets[:-1], n_shingles)
        return text_indices, starts, starts + sizes[text_indices]

    def passages(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each half-open range, with a space after every word."""
        data = self.data.tobytes()
        spans = zip(self.bounds[starts].tolist(), self.bounds[ends].tolist())
        return [data[start:end] for start, end in spans]

    def texts_without(self, is_removed: np.ndarray) -> pa.Array:
        """Return the original texts without the flagged words and their trailing separators."""
        removed_indices = np.flatnonzero(is_removed)
        if not len(removed_indices):
            return self.texts
        raw, text_bounds = arrays.to_byte_buffers(self.texts)
        text_indices = self.owners[removed_indices]
        starts = self.origins[removed_indices]
        next_starts = np.append(self.origins, len(raw))[removed_indices + 1]
        lengths = np.minimum(next_starts, text_bounds[text_indices + 1]) - starts
        bytes_removed = np.bincount(text_indices, lengths, len(self.texts)).astype(
            np.int64
        )
        data = np.delete(raw, arrays.concat_ranges(starts, lengths))
        return arrays.strings_from_buffers(
            data, text_bounds - arrays.counts_to_offsets(bytes_removed)
        )


def pad_texts(texts: pa.Array, before: str = "", after: str = "") -> pa.Array:
    """Add the prefix ``before`` and the suffix ``after`` to each text."""
    before, after, separator = (
        pa.scalar(part, texts.type) for part in (before, after, "")
    )
    return pc.binary_join_element_wise(before, texts, after, separator)
