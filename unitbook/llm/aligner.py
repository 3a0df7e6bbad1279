"""Align two tokenizations of a batch of texts.

Neither tokenizer merges a word with the following space, so both have a token boundary there. Texts
are split at these boundaries into *segments*, which are tokenized and aligned independently. Most
segments recur, so their token ids are cached.
"""

from array import array
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from unitbook.llm import arrays
from unitbook.llm.byte_tokenizers import ByteTokenizer
from unitbook.llm.tasks import Columns
from unitbook.llm.words import pad_texts

SCHEMA = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, links binary, groups string"

# Segment cache capacity. Each entry takes about 200 bytes.
_REMEMBERED_SEGMENTS = 600_000
_MAX_CACHED_LENGTH = 40
_SEGMENT_BATCH_SIZE = 1024
_A_ENDS, _B_ENDS = 1, 2
# The last two UTF-8 bytes of each non-ASCII whitespace character. There are none above U+3000.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]


class _Tokens(NamedTuple):
    """The concatenated token ``ids`` of a batch of segments, and the token count per segment."""

    ids: np.ndarray
    counts: np.ndarray


@dataclass(frozen=True)
class Aligner:
    """Aligns the tokens of two tokenizers, ``a`` and ``b``, by byte offset."""

    a: ByteTokenizer
    b: ByteTokenizer

    @property
    def link_type(self) -> np.dtype:
        """The dtype of a link, which packs ``a``'s id in the high half and ``b``'s in the low."""
        return np.dtype("<u4" if max(self.a.size, self.b.size) <= 2**16 else "<u8")

    def align(self, texts: pa.Array) -> Columns:
        """Align the texts and return the ``SCHEMA`` columns.

        A text yields no tokens unless it round-trips through both tokenizers.
        """
        data, text_offsets = arrays.to_byte_buffers(pad_texts(texts, before=" "))
        starts = np.append(_word_boundary_mask(data) & self._goes_by_words, False)
        # Keep a trailing space with its word, since SentencePiece emits no tokens for it alone.
        starts[text_offsets[1:] - 1] = False
        starts[text_offsets] = True
        starts = np.flatnonzero(starts)
        segments = pc.dictionary_encode(arrays.binaries_from_buffers(data, starts))
        a, b = self._tokenize(segments.dictionary)
        n_links, links, groups = self._align_segments(a, b)

        indices, offsets = segments.indices.to_numpy(), np.searchsorted(
            starts, text_offsets
        )
        is_valid = (arrays.group_sums(a.counts[indices] == 0, offsets) == 0) & (
            np.diff(text_offsets) > 1
        )
        indices = indices[np.repeat(is_valid, np.diff(offsets))]
        offsets = arrays.counts_to_offsets(np.diff(offsets) * is_valid)
        n_a, n_b, n_links = (
            arrays.group_sums(counts[indices], offsets)
            for counts in (a.counts, b.counts, n_links)
        )
        serialized_groups = arrays.concat_groups(groups.take(indices), offsets).view(
            pa.large_string()
        )
        return {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_a + n_b - n_links,
            "n_links": n_links,
            "links": arrays.concat_groups(links.take(indices), offsets),
            "groups": pc.ascii_rtrim(serialized_groups, ";"),
        }

    def _align_segments(
        self, a: _Tokens, b: _Tokens
    ) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Return each segment's link count, links and semicolon-terminated groups.

        A link ends at every token boundary, and a group at every boundary both tokenizers share.
        """
        a_ends, b_ends = (
            np.cumsum(pc.binary_length(tokenizer.spellings).to_numpy()[tokens.ids])
            for tokenizer, tokens in ((self.a, a), (self.b, b))
        )
        end_flags = np.zeros(a_ends.max(initial=0) + 1, np.uint8)
        end_flags[a_ends] = _A_ENDS
        end_flags[b_ends] |= _B_ENDS
        link_ends = np.flatnonzero(end_flags > 0)
        link_flags = end_flags[link_ends]
        a_ids, b_ids = (
            tokens.ids[arrays.counts_to_offsets(link_flags & flag > 0)[:-1]].astype(
                self.link_type
            )
            for tokens, flag in ((a, _A_ENDS), (b, _B_ENDS))
        )
        segment_ends = np.append(0, a_ends)[arrays.counts_to_offsets(a.counts)]
        offsets = np.searchsorted(link_ends, segment_ends, "right")
        links = arrays.binaries_from_buffers(
            a_ids << 4 * a_ids.itemsize | b_ids, offsets
        )

        a_ends_group, b_ends_group = (
            end_flags[ends] == _A_ENDS | _B_ENDS for ends in (a_ends, b_ends)
        )
        sizes = [
            np.diff(np.flatnonzero(mask), prepend=-1)
            for mask in (a_ends_group, b_ends_group)
        ]
        is_a = np.repeat(
            np.tile([True, False], len(sizes[0])), np.column_stack(sizes).reshape(-1)
        )
        entry_indices = np.empty(len(is_a), np.uint32)
        entry_indices[is_a], entry_indices[~is_a] = (
            3 * a.ids + a_ends_group,
            3 * b.ids + 2 * b_ends_group,
        )
        groups = arrays.concat_groups(
            self._entries.take(entry_indices),
            arrays.counts_to_offsets(a.counts + b.counts),
        )
        return np.diff(offsets), links, groups

    def _tokenize(self, segments: pa.Array) -> list[_Tokens]:
        """Run both tokenizers. A segment that fails either round trip gets no tokens in either."""
        data, offsets = arrays.to_byte_buffers(self._recall(segments))
        records = data.view(np.uint32)
        starts = offsets[:-1] // 4 + 1
        n_a = records[starts - 1].astype(np.int64)
        n_b = offsets[1:] // 4 - starts - n_a
        a = _Tokens(records[arrays.concat_ranges(starts, n_a)], n_a)
        b = _Tokens(records[arrays.concat_ranges(starts + n_a, n_b)], n_b)
        is_valid = _round_trip_mask(self.a, a, segments) & _round_trip_mask(
            self.b, b, segments
        )
        return [_Tokens(ids[np.repeat(is_valid, n)], n * is_valid) for ids, n in (a, b)]

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Look up each segment's token record, tokenizing on a cache miss.

        A record holds ``a``'s token count, ``a``'s ids and ``b``'s ids as 32-bit integers. A full
        cache evicts its newest quarter, which holds the rarest segments.
        """
        cache = self._memory
        keys = segments.to_numpy(zero_copy_only=False).tolist()
        if len(cache) > _REMEMBERED_SEGMENTS:
            for _ in range(len(cache) - _REMEMBERED_SEGMENTS * 3 // 4):
                cache.popitem()
        records = list(map(cache.get, keys))
        misses = [index for index, record in enumerate(records) if record is None]
        for start in range(0, len(misses), _SEGMENT_BATCH_SIZE):
            batch = misses[start : start + _SEGMENT_BATCH_SIZE]
            texts = [keys[index][1:].decode(errors="replace") for index in batch]
            for index, a_ids, b_ids in zip(
                batch, self.a.encode(texts), self.b.encode(texts)
            ):
                records[index] = array("I", [len(a_ids), *a_ids, *b_ids]).tobytes()
                if len(keys[index]) <= _MAX_CACHED_LENGTH:
                    cache[keys[index]] = records[index]
        return pa.array(records, pa.large_binary())

    @cached_property
    def _memory(self) -> dict[bytes, bytes]:
        return {}

    @cached_property
    def _goes_by_words(self) -> bool:
        """False if either vocabulary has a multi-word token. Each text is then a single segment."""
        for tokenizer in (self.a, self.b):
            data, offsets = arrays.to_byte_buffers(tokenizer.spellings)
            if not np.isin(np.flatnonzero(_word_boundary_mask(data)), offsets).all():
                return False
        return True

    @cached_property
    def _entries(self) -> pa.Array:
        """Lookup table of each token id serialized with each of three delimiters.

        Within a group, "|" follows ``a``'s last token, ";" follows ``b``'s, and "," the others.
        """
        ids = range(max(self.a.size, self.b.size))
        return pa.array(
            [f"{id_}{sep}" for id_ in ids for sep in ",|;"], pa.large_string()
        )


def _round_trip_mask(
    tokenizer: ByteTokenizer, tokens: _Tokens, segments: pa.Array
) -> np.ndarray:
    decoded = arrays.concat_groups(
        tokenizer.spellings.take(tokens.ids), arrays.counts_to_offsets(tokens.counts)
    )
    return pc.equal(decoded, segments).to_numpy(zero_copy_only=False)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the space bytes not preceded by whitespace or a control character."""
    is_boundary = data == ord(" ")
    is_boundary[1:] &= data[:-1] > ord(" ")
    after_multibyte = np.flatnonzero(is_boundary[2:] & (data[1:-1] > 0x7F)) + 2
    is_boundary[after_multibyte] = ~np.isin(
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1],
        _MULTIBYTE_SPACE_SUFFIXES,
    )
    return is_boundary
