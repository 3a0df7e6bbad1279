import io
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, edge_case_rows, generate_text, rank
from unitbook.llm import tokenizing
from unitbook.llm.seekable import (
    DOCUMENT_DTYPE,
    CorruptShardError,
    ShardReader,
    write_shard,
)
from unitbook.llm.token_shards import read_token_shards, write_token_shards
from unitbook.llm.tokenizing import TextEncoder

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x01\x0b\x1c\x85 aΣİ'.,)5é́🏠\0",
    "'s",
    "<|endoftext|>",
    "word",
]


def load_encoder_and_tokenizer(
    filename: str, end_id: int = 1
) -> tuple[TextEncoder, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], filename)
    return TextEncoder.from_file(path, end_id), Tokenizer.from_file(path)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def encoders(request):
    return load_encoder_and_tokenizer(request.param, end_id=70_000)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [
        tokenizer.encode(text, add_special_tokens=False).ids + [70_000]
        for text in texts
    ]
    ids, counts = encoder.encode(pa.array(texts))
    assert [
        sequence.tolist() for sequence in np.split(ids, np.cumsum(counts)[:-1])
    ] == expected


def test_word_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 20)
    (encoder, tokenizer), rng = load_encoder_and_tokenizer(
        "word_bpe_49k.json"
    ), random.Random(0)
    for text in (generate_text(rng, 50) for _ in range(5)):
        assert encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(
            text
        ).ids + [1]


def test_shards_round_trip_all_documents_in_order(spark, tmp_path):
    (encoder, tokenizer), rng = load_encoder_and_tokenizer(
        "word_bpe_49k.json"
    ), random.Random(0)
    rows = [
        (doc_id, generate_text(rng, rng.randrange(200)))
        for doc_id in rng.sample(range(999), 200)
    ]
    rows += edge_case_rows()
    path = str(tmp_path / "a store")
    manifest_df = write_token_shards(
        documents(spark, rows), path, encoder, shards=5, frame_tokens=300
    )
    stored_rows = sorted(
        read_token_shards(spark, path).collect(), key=lambda row: row.start
    )

    def encode_to_bytes(text):
        return np.array(tokenizer.encode(text or "").ids + [1], "<u4").tobytes()

    assert manifest_df.count() == 5
    assert [row.doc_id for row in stored_rows] == sorted(
        (doc_id for doc_id, _ in rows), key=rank
    )
    assert [row.start for row in stored_rows] == [
        0,
        *np.cumsum([row.n_tokens for row in stored_rows])[:-1],
    ]
    actual = sorted((rank(row.doc_id), bytes(row.ids)) for row in stored_rows)
    assert actual == sorted(
        (rank(doc_id), encode_to_bytes(text)) for doc_id, text in rows
    )
    subset_df = read_token_shards(spark, path, [rows[0][0], 9001, 5000]).select(
        "doc_id", "ids"
    )
    assert_rows_equal(
        subset_df,
        [(rows[0][0], encode_to_bytes(rows[0][1])), (9001, encode_to_bytes(None))],
    )


def test_empty_store_reads_as_empty_and_rejects_overwrite(spark, tmp_path):
    encoder, _ = load_encoder_and_tokenizer("word_bpe_49k.json")
    write_token_shards(documents(spark, []), str(tmp_path), encoder)
    (tmp_path / "shard-000000-stray.zst").write_bytes(b"left by a lost task")
    assert_rows_equal(read_token_shards(spark, str(tmp_path)), [])
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, [(1, "a")]), str(tmp_path), encoder)


@pytest.fixture(scope="module")
def shard() -> tuple[bytes, np.ndarray]:
    """Return the bytes and token IDs of a shard with 100 documents of 500 tokens each."""
    ids = np.random.default_rng(0).integers(50_000, size=(100, 500))
    doc_table = np.array([(n, True, 500) for n in range(100)], DOCUMENT_DTYPE)
    buffer = io.BytesIO()
    batches = [
        (doc_table[:33], ids[:33].reshape(-1)),
        (doc_table[33:], ids[33:].reshape(-1)),
    ]
    write_shard(buffer, batches, id_bytes=2, frame_tokens=768, level=3)
    return buffer.getvalue(), ids


def test_shard_is_readable_by_standard_zstd_decoder(shard):
    content, ids = shard
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(content, read_across_frames=True)
        .read()
    )
    assert decompressed == ids.astype("<u2").tobytes()


def test_document_lookup_reads_only_required_frames(shard):
    content, ids = shard
    read_sizes = []

    class CountingFile(io.BytesIO):
        def read(self, size):
            read_sizes.append(size)
            return super().read(size)

    assert np.array_equal(
        ShardReader(CountingFile(content), len(content)).ids(41), ids[41]
    )
    assert sum(read_sizes) < len(content) / 15


def test_corruption_is_detected_and_other_frames_stay_readable(shard):
    content, ids = shard

    # The shard is corrupted on purpose for the test.
    def open_corrupted_shard(offset: int) -> ShardReader:
        corrupted = bytearray(content)
        corrupted[offset] ^= 1
        return ShardReader(io.BytesIO(corrupted), len(corrupted))

    assert np.array_equal(open_corrupted_shard(100).ids(2), ids[2])
    with pytest.raises(CorruptShardError):
        open_corrupted_shard(100).ids(0)
    with pytest.raises(CorruptShardError):
        open_corrupted_shard(-1000)
    with pytest.raises(CorruptShardError):
        ShardReader(io.BytesIO(content[:-1]), len(content) - 1)
