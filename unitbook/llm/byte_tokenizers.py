"""Wrappers for pretrained BPE tokenizers that expose each token's bytes for alignment.

Tokenizer files are read once on the driver, so executors do not need a copy.
"""

import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Byte-level vocabularies map these bytes to the same code point, and the rest to U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPACE_MARK = "▁"


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A byte-level tokenizer from the ``tokenizers`` library, with a vocabulary of ``size`` ids."""

    definition: bytes
    size: int

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode each text with a leading space. Special tokens are treated as plain text."""
        prefixed = [f" {text}" for text in texts]
        return [
            encoding.ids
            for encoding in self._model.encode_batch_fast(
                prefixed, add_special_tokens=False
            )
        ]

    @cached_property
    def spellings(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""
        remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
        byte_decoder = dict(enumerate(remapped_bytes, 0x100))
        tokens = (
            (self._model.id_to_token(id_) or "").translate(byte_decoder)
            for id_ in range(self.size)
        )
        return pa.array(
            [token.encode("latin-1", "ignore") for token in tokens], pa.large_binary()
        )

    @cached_property
    def _model(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        model = Tokenizer.from_buffer(self.definition)
        model.encode_special_tokens = True
        model.no_truncation()
        model.no_padding()
        return model


@dataclass(frozen=True)
class PieceTokenizer:
    """A SentencePiece model with a vocabulary of ``size`` ids. It adds the leading space itself."""

    definition: bytes
    size: int

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Encode each text with a leading space. Special tokens are treated as plain text."""
        return self._model.encode(texts, num_threads=1)

    @cached_property
    def spellings(self) -> pa.Array:
        """The bytes of each token, indexed by token id."""

        def decode_token(id_: int) -> bytes:
            piece = self._model.id_to_piece(id_)
            if self._model.is_byte(id_):
                return bytes.fromhex(piece.removeprefix("<0x").removesuffix(">"))
            return piece.replace(_SPACE_MARK, " ").encode()

        return pa.array(map(decode_token, range(self.size)), pa.large_binary())

    @cached_property
    def _model(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)


ByteTokenizer = ByteLevelTokenizer | PieceTokenizer


def load_tokenizer(path: str) -> ByteTokenizer:
    """Load a ``.json`` file as a byte-level tokenizer, or any other as a SentencePiece model."""
    definition = Path(path).read_bytes()
    if Path(path).suffix == ".json":
        vocab_size = max(Tokenizer.from_buffer(definition).get_vocab().values()) + 1
        return ByteLevelTokenizer(definition, vocab_size)
    return PieceTokenizer(
        definition, len(SentencePieceProcessor(model_proto=definition))
    )
