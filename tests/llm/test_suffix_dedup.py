import hashlib
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import documents, edge_case_rows, generate_text
from unitbook.llm import arrays, queries
from unitbook.llm.documents import read_table
from unitbook.llm.suffix_arrays import (
    build_plcp_array,
    build_suffix_array,
    concat_with_sentinels,
)
from unitbook.llm.suffix_dedup import remove_repeated_bytes


def reference_suffix_dedup(rows: list[tuple], length: int) -> list[tuple]:
    def hash_windows(data: bytes) -> list[int]:
        return [
            hash(data[start : start + length])
            for start in range(len(data) - length + 1)
        ]

    texts = [(text or "").encode() for _, text in rows]
    hashes_per_doc = list(map(hash_windows, texts))
    counts = Counter(window_hash for hashes in hashes_per_doc for window_hash in hashes)
    expected = []
    for (doc_id, _), data, hashes in zip(rows, texts, hashes_per_doc):
        mask, window_mask = bytearray(len(data)), b"x" * length
        for start in [
            start for start, window_hash in enumerate(hashes) if counts[window_hash] > 1
        ]:
            mask[start : start + length] = window_mask
        spans = [
            {"start": run.start(), "end": run.end()} for run in re.finditer(b"x+", mask)
        ]
        kept_bytes = b"".join(
            data[run.start() : run.end()] for run in re.finditer(b"\0+", mask)
        )
        expected.append(
            (doc_id, len(data), len(data) - len(kept_bytes), spans, kept_bytes)
        )
    return expected


def assert_matches_reference(spark, rows: list[tuple], length: int, **options) -> None:
    actual = collect_rows(
        remove_repeated_bytes(documents(spark, rows), length, **options)
    )
    assert sorted(map(repr, actual)) == sorted(
        map(repr, reference_suffix_dedup(rows, length))
    )


def assert_suffix_and_lcp_arrays(strings: list[bytes]) -> None:
    text = concat_with_sentinels(
        *arrays.to_byte_buffers(pa.array(strings, pa.binary()))
    )
    symbols = "".join(map(chr, text))
    max_suffix_len = max(map(len, strings)) + 1
    suffixes = [symbols[start : start + max_suffix_len] for start in range(len(text))]
    suffix_array = build_suffix_array(text)
    assert suffix_array.tolist() == sorted(range(len(text)), key=suffixes.__getitem__)
    sorted_suffixes = [suffixes[start] for start in suffix_array]
    expected_lcp = [
        len(os.path.commonprefix(pair))
        for pair in zip(["", *sorted_suffixes], sorted_suffixes)
    ]
    assert build_plcp_array(text, suffix_array)[suffix_array].tolist() == expected_lcp


@settings(deadline=None)
@given(
    st.lists(
        st.binary(max_size=30) | st.text("ab").map(str.encode), min_size=1, max_size=4
    )
)
def test_suffix_and_lcp_arrays_match_brute_force(strings):
    assert_suffix_and_lcp_arrays(strings)


def test_suffix_array_handles_deep_recursion_long_runs_and_many_strings():
    rng, fibonacci = random.Random(0), ["b", "a"]
    while len(fibonacci[-1]) < 300:
        fibonacci.append(fibonacci[-1] + fibonacci[-2])
    assert_suffix_and_lcp_arrays(
        [text.encode() for text in (*fibonacci, "a" * 300, "z" * 200 + "a", "abc" * 90)]
    )
    assert_suffix_and_lcp_arrays([generate_text(rng, 4).encode() for _ in range(2000)])


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(1, 300), (13, 1 << 20), (40, 200)]
)
def test_removed_bytes_match_brute_force(spark, length, shard_bytes):
    rng = random.Random(length)
    passages = [
        generate_text(rng, rng.randint(1, 14), rng.choice(["en", "ru"]))
        for _ in range(12)
    ]
    passages += ["=" * 700, "ab" * 300, "".join(rng.choices("01", k=900))]

    def generate_fragment() -> str:
        return (
            rng.choice(passages)[rng.randrange(4) :]
            if rng.random() < 0.5
            else generate_text(rng, 3)
        )

    rows = [
        (doc_id, "".join(generate_fragment() for _ in range(rng.randrange(6))))
        for doc_id in range(120)
    ]
    assert_matches_reference(
        spark, [*rows, (500, "Q")], length, shard_bytes=shard_bytes
    )


def test_matches_can_overlap_but_not_cross_document_boundaries(spark):
    rng = random.Random(1)
    full_text, at_threshold, below_threshold = (
        generate_text(rng, 200)[:size] for size in (300, 200, 199)
    )
    texts = [
        "x" * 201,
        "y" * 200,
        "abc" * 68,
        full_text,
        full_text[:150],
        full_text[150:],
    ]
    texts += [
        f"<{at_threshold}>",
        f"[{at_threshold}]",
        f"<{below_threshold}>",
        f"[{below_threshold}]",
    ]
    deduped = remove_repeated_bytes(documents(spark, enumerate(texts)).coalesce(1))
    expected_removed = [201, 0, 204, 0, 0, 0, 200, 200, 0, 0]
    assert_rows_equal(
        deduped.select("doc_id", "n_removed"), enumerate(expected_removed)
    )


def test_handles_edge_case_rows(spark):
    assert_matches_reference(spark, edge_case_rows(), 200)


def test_empty_input_returns_no_rows_and_zero_length_raises(spark):
    assert_rows_equal(remove_repeated_bytes(documents(spark, [])), [])
    with pytest.raises(ValueError, match="positive"):
        remove_repeated_bytes(documents(spark, []), length=0)


def test_deduplicated_bytes_query_hashes_remaining_bytes(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (*fields, len(spans), hashlib.sha256(kept_bytes).hexdigest())
        for *fields, spans, kept_bytes in reference_suffix_dedup(rows, 200)
    ]
    assert any(n_removed for _, _, n_removed, _, _ in expected)
    assert_rows_equal(queries.deduplicated_bytes(spark, data_dir), expected)
