"""BIO (begin, inside, outside) sequence tagging for secret detection."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from unitbook.llm import arrays
from unitbook.llm.crf import LinearChainCrf
from unitbook.llm.words import pad_texts

OUTSIDE, BEGIN, INSIDE = range(3)

Span = tuple[int, int]

_LOWER, _UPPER, _DIGIT, _NOT_HEX, _FOREIGN, _MARK, _BREAK = (
    1 << bit for bit in range(7)
)
_CASES = _LOWER | _UPPER | _DIGIT
_NUM_SHAPES = 2 * _BREAK
_LENGTH_BOUNDARIES = (2, 4, 8, 12, 16, 20, 24, 32, 48)
_NUM_LENGTH_CLASSES = len(_LENGTH_BOUNDARIES) + 1
_NUM_LEVELS = 5
_CONTEXT_OFFSETS = (-4, -3, -2, -1, 0, 1, 2)
_VOCABULARY_SIZE = 400
# Context features extend this many tokens, so texts are separated by the same number of newlines.
_CONTEXT_RADIUS = max(map(abs, _CONTEXT_OFFSETS))


def _byte_class(character: str) -> int:
    if not character.isascii():
        return _FOREIGN
    if not character.isalnum():
        return (
            _BREAK
            if character == "\n"
            else _MARK * (character not in string.whitespace)
        )
    case = _DIGIT if character.isdigit() else _LOWER if character.islower() else _UPPER
    return case | _NOT_HEX * (character not in string.hexdigits)


_BYTE_CLASSES = bytes(_byte_class(chr(code)) for code in range(256))
_LENGTH_CLASSES = np.searchsorted(
    _LENGTH_BOUNDARIES, range(_LENGTH_BOUNDARIES[-1] + 1), "right"
)


class _Tokens:
    """Texts split into alphanumeric runs, punctuation and newlines. Each line is one sequence."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.text_bounds = arrays.to_byte_buffers(
            pad_texts(texts, after="\n" * _CONTEXT_RADIUS)
        )
        raw = self.data.tobytes()
        self.classes = np.frombuffer(raw.translate(_BYTE_CLASSES), np.uint8)
        is_token = self.classes > 0
        in_word = is_token & (self.classes < _MARK)
        self.goes_on = in_word & np.roll(in_word, 1)
        self.starts = np.flatnonzero(is_token & ~self.goes_on)
        self.ends = np.flatnonzero(is_token & ~np.roll(self.goes_on, -1)) + 1
        self.shapes = np.bitwise_or.reduceat(self.classes, self.starts).astype(np.int16)
        lowercased = np.frombuffer(raw.lower(), np.uint8)
        self.words = arrays.hash_spans(lowercased, self.starts, self.ends)
        self.line_lengths = np.diff(np.flatnonzero(self.shapes == _BREAK), prepend=-1)

    def features(self, vocabulary: pa.Array) -> tuple[np.ndarray, int]:
        """Return one row of feature IDs per feature template, and the total number of features."""
        shapes = self.shapes
        sizes = self.ends - self.starts
        length_classes = _length_class(sizes)
        cases = self.classes & _CASES
        transitions = np.add.reduceat(
            self.goes_on & (cases != np.roll(cases, 1)), self.starts
        )
        transition_levels = (transitions * _NUM_LEVELS // sizes).astype(np.int16)

        # A chunk is a whitespace-delimited string, which may contain several tokens.
        is_newline = shapes == _BREAK
        is_attached = (
            (self.starts == np.roll(self.ends, 1))
            & ~is_newline
            & ~np.roll(is_newline, 1)
        )
        chunk_starts = np.flatnonzero(~is_attached)
        chunk_ids = np.cumsum(~is_attached) - 1
        chunk_shapes = np.bitwise_or.reduceat(shapes, chunk_starts)
        chunk_length_classes = _length_class(np.add.reduceat(sizes, chunk_starts))

        word_ids = pc.index_in(pa.array(self.words), vocabulary).fill_null(
            len(vocabulary)
        )
        word_ids, shape_length_ids = (
            word_ids.to_numpy().astype(np.int16),
            shapes * _NUM_LENGTH_CLASSES + length_classes,
        )
        next_attached = np.roll(is_attached, -1)
        templates = [
            (shape_length_ids, _NUM_SHAPES * _NUM_LENGTH_CLASSES),
            (
                np.roll(shape_length_ids, 1) * is_attached,
                _NUM_SHAPES * _NUM_LENGTH_CLASSES,
            ),
            (
                np.roll(shape_length_ids, -1) * next_attached,
                _NUM_SHAPES * _NUM_LENGTH_CLASSES,
            ),
            (
                (chunk_shapes * _NUM_LENGTH_CLASSES + chunk_length_classes).take(
                    chunk_ids
                ),
                _NUM_SHAPES * _NUM_LENGTH_CLASSES,
            ),
            (
                transition_levels * _NUM_LENGTH_CLASSES + length_classes,
                _NUM_LEVELS * _NUM_LENGTH_CLASSES,
            ),
            (shapes * 4 + is_attached * 2 + next_attached, _NUM_SHAPES * 4),
            (
                self._file_kinds() * _NUM_LENGTH_CLASSES + length_classes,
                _NUM_LEVELS**2 * _NUM_LENGTH_CLASSES,
            ),
            *(
                (np.roll(word_ids, -offset), len(vocabulary) + 1)
                for offset in _CONTEXT_OFFSETS
            ),
        ]
        feature_offsets = arrays.counts_to_offsets(
            [size for _, size in templates]
        ).astype(np.int16)
        feature_ids = (
            np.array([values for values, _ in templates], np.int16)
            + feature_offsets[:-1, None]
        )
        return feature_ids, int(feature_offsets[-1])

    def _file_kinds(self) -> np.ndarray:
        """Bucket each token's document by punctuation and digit ratio to tell code from prose."""
        offsets = np.searchsorted(self.starts, self.text_bounds)
        counts = np.diff(offsets)

        def bucketize_ratio(class_mask: int, max_ratio: float) -> np.ndarray:
            ratio = np.add.reduceat(self.shapes & class_mask > 0, offsets[:-1]) / counts
            return np.minimum(ratio / max_ratio * _NUM_LEVELS, _NUM_LEVELS - 1).astype(
                np.int16
            )

        return np.repeat(
            bucketize_ratio(_MARK, 0.6) * _NUM_LEVELS + bucketize_ratio(_DIGIT, 0.3),
            counts,
        )


@dataclass(frozen=True)
class SecretTagger:
    """A CRF tagger with token shape, context word and document type features."""

    known_words: pa.Array
    crf: LinearChainCrf

    @classmethod
    def fit(cls, examples: Sequence[tuple[str, Sequence[Span]]]) -> SecretTagger:
        """Train on texts labelled with the half-open code point ranges of their secrets."""
        if not examples:
            raise ValueError("There are no examples to learn from")
        tokens = _Tokens(pa.array([text for text, _ in examples]))
        tags = np.full(len(tokens.starts), OUTSIDE)
        for text_start, (text, spans) in zip(tokens.text_bounds, examples):
            for span in spans:
                byte_span = [
                    text_start + len(text[:offset].encode()) for offset in span
                ]
                span_tags = tags[slice(*np.searchsorted(tokens.starts, byte_span))]
                span_tags[:], span_tags[:1] = INSIDE, BEGIN
        words, counts = np.unique(tokens.words, return_counts=True)
        vocabulary = pa.array(
            words[np.argsort(-counts, kind="stable")[:_VOCABULARY_SIZE]]
        )
        features, num_features = tokens.features(vocabulary)
        return cls(
            vocabulary,
            LinearChainCrf.fit(
                features, tags, tokens.line_lengths, (num_features, INSIDE + 1)
            ),
        )

    def find(self, texts: pa.Array) -> list[list[Span]]:
        """Return the half-open code point ranges tagged as secrets in each text."""
        tokens = _Tokens(texts)
        tags = self.crf.decode(
            tokens.features(self.known_words)[0], tokens.line_lengths
        )
        tagged = np.flatnonzero((tags != OUTSIDE) & (tokens.shapes != _BREAK))
        is_span_start = (tags[tagged] == BEGIN) | (np.diff(tagged, prepend=-2) > 1)
        starts, ends = (
            tokens.starts[tagged[is_span_start]],
            tokens.ends[tagged[np.roll(is_span_start, -1)]],
        )
        text_indices = np.searchsorted(tokens.text_bounds, starts, "right") - 1

        continuation_bytes = np.flatnonzero(tokens.data & 0xC0 == 0x80)
        text_starts, starts, ends = (
            byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)
            for byte_offsets in (tokens.text_bounds[text_indices], starts, ends)
        )
        spans: list[list[Span]] = [[] for _ in range(len(texts))]
        for text_index, start, end in zip(
            text_indices, starts - text_starts, ends - text_starts
        ):
            spans[text_index].append((int(start), int(end)))
        return spans


def _length_class(sizes: np.ndarray) -> np.ndarray:
    return _LENGTH_CLASSES.take(sizes, mode="clip").astype(np.int16)
