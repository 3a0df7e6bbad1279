"""Encode text as token ids with a pretrained tokenizer."""

import os
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from unitbook.llm import arrays
from unitbook.llm.words import Words, pad_texts

# Word cache eviction threshold. Each entry takes about 150 bytes.
_REMEMBERED_WORDS = 1_000_000
_MAX_CACHED_WORD_LENGTH = 40
_TEXT_BATCH_SIZE = 256
_LETTER, _STOP = 1, 2
_BYTE_CLASSES = bytes(
    _LETTER if bytes([code]).isalpha() else _STOP * (code in b",.;:!?")
    for code in range(256)
)
_PROBE_TEXT = "One two\tthree\nfour\r\n\n5 6  it's, (so) \x0b\x0c é; 日本 a.b c:d why?! no... end. "


@dataclass(frozen=True)
class TextEncoder:
    """Encoder built from a ``tokenizers`` JSON definition and an end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> Self:
        """Load the tokenizer definition on the driver so that executors do not need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    @cached_property
    def id_type(self) -> np.dtype:
        """The token id dtype: uint16 if every id fits, otherwise uint32."""
        max_id = max(self.end_id, *self._tokenizer.get_vocab().values())
        return np.dtype("<u2" if max_id < 2**16 else "<u4")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text counts, appending ``end_id`` to each text."""
        if self._goes_by_words:
            words = Words.split(_separate_punctuation(texts))
            vocabulary, indices = words.vocabulary()
            distinct = (
                arrays.to_byte_buffers(pad_texts(vocabulary, after=" "))[0]
                .tobytes()
                .split()
            )
            data, bounds = arrays.to_byte_buffers(self._recall(distinct).take(indices))
            bounds = bounds[words.offsets]
        else:
            encoded = pa.array(self._tokenize(texts.to_pylist()), pa.large_binary())
            data, bounds = arrays.to_byte_buffers(encoded)
        bounds = bounds // self.id_type.itemsize
        return (
            np.insert(data.view(self.id_type), bounds[1:], self.end_id),
            np.diff(bounds) + 1,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core, so disable tokenizer parallelism by default.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _goes_by_words(self) -> bool:
        """Whether per-word and whole-text tokenization match on a probe, allowing word caching."""
        added = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " ".join([_PROBE_TEXT, *added])
        probe_words = _separate_punctuation(pa.array([probe]))[0].as_py().split()
        encoded_text, *encoded_words = self._tokenize([probe, *probe_words])
        return encoded_text == b"".join(encoded_words)

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """A boolean mask, indexed by token id, of tokens with the end-of-word suffix."""
        vocabulary = self._tokenizer.get_vocab()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        word_end_ids = [
            i for token, i in vocabulary.items() if suffix and token.endswith(suffix)
        ]
        return np.isin(np.arange(max(vocabulary.values()) + 1), word_end_ids)

    @cached_property
    def _memory(self) -> dict[bytes, bytes]:
        return {}

    def _recall(self, words: list[bytes]) -> pa.Array:
        """Look up each word's token ids in the cache, tokenizing on a miss.

        A full cache evicts its newer half, which holds the rarer words.
        """
        cache = self._memory
        if len(cache) > _REMEMBERED_WORDS:
            for _ in range(len(cache) // 2):
                cache.popitem()
        encoded = list(map(cache.get, words))
        miss_indices = [i for i, ids in enumerate(encoded) if ids is None]
        miss_indices.sort(key=lambda i: words[i].decode().isalpha())
        for start in range(0, len(miss_indices), _TEXT_BATCH_SIZE):
            batch_indices = miss_indices[start : start + _TEXT_BATCH_SIZE]
            uncached_words = [words[i].decode() for i in batch_indices]
            for i, ids in zip(batch_indices, self._tokenize_words(uncached_words)):
                encoded[i] = ids
                if len(words[i]) <= _MAX_CACHED_WORD_LENGTH:
                    cache[words[i]] = ids
        return pa.array(encoded, pa.large_binary())

    def _tokenize_words(self, words: list[str]) -> list[bytes]:
        """Return the token ids of each word.

        Joining alphabetic words and splitting the result at end-of-word tokens halves the cost.
        """
        if all(map(str.isalpha, words)) and self._ends_word.any():
            [joined] = self._tokenize([" ".join(words)])
            ends = (
                np.flatnonzero(self._ends_word[np.frombuffer(joined, self.id_type)]) + 1
            )
            if len(ends) == len(words):
                spans = pairwise([0, *(ends * self.id_type.itemsize).tolist()])
                return [joined[start:end] for start, end in spans]
        return self._tokenize(words)

    def _tokenize(self, texts: list[str]) -> list[bytes]:
        return [
            np.array(encoding.ids, self.id_type).tobytes()
            for start in range(0, len(texts), _TEXT_BATCH_SIZE)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _TEXT_BATCH_SIZE], add_special_tokens=False
            )
        ]


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a letter and any of ``,.;:!?`` to reduce the distinct word count."""
    data, bounds = arrays.to_byte_buffers(texts)
    byte_classes = np.frombuffer(data.tobytes().translate(_BYTE_CLASSES), np.uint8)
    positions = (
        np.flatnonzero((byte_classes[:-1] == _LETTER) & (byte_classes[1:] == _STOP)) + 1
    )
    spaced = np.insert(data, positions, ord(" "))
    return arrays.strings_from_buffers(
        spaced, bounds + np.searchsorted(positions, bounds)
    )
