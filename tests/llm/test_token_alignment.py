import hashlib
import json
import os
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import documents, edge_case_rows, generate_text
from unitbook.llm import queries
from unitbook.llm.aligner import Aligner
from unitbook.llm.byte_tokenizers import load_tokenizer
from unitbook.llm.documents import read_table
from unitbook.llm.token_alignment import align_corpus

EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\0\x1c\x85\xa0 ᠎  　﻿�",
    *"aZ1.,'é🏠日",
    *[
        "  ",
        " ",
        " ",
        "'s",
        " the",
        "é",
        ";\r",
        "<|endoftext|>",
        "<s>",
        "<unk>",
        "<0x41>",
    ],
]


def tokenizer_paths() -> list[str]:
    return [
        os.path.join(os.environ["TOKENIZER_DIR"], name)
        for name in queries.ALIGNED_TOKENIZER_FILES
    ]


def build_aligner() -> Aligner:
    return Aligner(*map(load_tokenizer, tokenizer_paths()))


@pytest.fixture(scope="module")
def aligner() -> Aligner:
    return build_aligner()


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_tokenizer = Tokenizer.from_file(tokenizer_paths()[0])
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(model_file=tokenizer_paths()[1])


@cache
def aligned_whole(text: str) -> tuple[int, int, list[tuple[int, int]], str]:
    """Return the reference token counts, links and groups by mapping each byte to its token."""
    byte_tokenizer, sp_tokenizer = libraries()
    a_encoding = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    b_ids = sp_tokenizer.encode(text)
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if sp_tokenizer.is_byte(id_)
            else piece.replace("▁", " ").encode()
        )
        for id_, piece in zip(b_ids, sp_tokenizer.encode(text, out_type=str))
    ]
    if b"".join(b_bytes) != f" {text}".encode():
        return 0, 0, [], ""
    # Byte-level tokens use one character per byte.
    a_indices, b_indices = (
        [i for i, token in enumerate(side) for _ in token]
        for side in (a_encoding.tokens, b_bytes)
    )
    a_ids = a_encoding.ids
    links = list(dict.fromkeys(zip(a_indices, b_indices, strict=True)))
    groups = []
    for (a_prev, b_prev), (a_curr, b_curr) in zip([(-1, -1), *links], links):
        if a_curr != a_prev and b_curr != b_prev:
            groups.append(({}, {}))
        groups[-1][0][a_curr], groups[-1][1][b_curr] = str(a_ids[a_curr]), str(
            b_ids[b_curr]
        )
    serialized_groups = ";".join(
        "|".join(",".join(side.values()) for side in group) for group in groups
    )
    return (
        len(a_ids),
        len(b_ids),
        [(a_ids[i], b_ids[j]) for i, j in links],
        serialized_groups,
    )


def reference_alignments(rows: list[tuple]) -> tuple[list[tuple], Counter]:
    alignments = [aligned_whole(text or "") for _, text in rows]
    counts = Counter(link for _, _, links, _ in alignments for link in set(links))
    max_counts, expected = defaultdict(int), []
    for (a_id, _), count in counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    for (doc_id, _), (n_a, n_b, links, groups) in zip(rows, alignments):
        n_best = sum(counts[link] == max_counts[link[0]] for link in links)
        metrics = (
            n_a,
            n_b,
            groups.count("|"),
            len(links),
            n_best,
            sum(map(counts.get, links)),
        )
        expected.append((doc_id, *metrics, groups))
    return expected, counts


def assert_batch_matches_reference(aligner: Aligner, texts: list[str]) -> None:
    actual = pa.table(dict(aligner.align(pa.array(texts, pa.string())))).to_pylist()
    for text, row in zip(texts, actual, strict=True):
        links = [
            divmod(link, 2**16) for link in np.frombuffer(row["links"], "<u4").tolist()
        ]
        assert (row["n_a"], row["n_b"], links, row["groups"]) == aligned_whole(text)
        assert (row["n_links"], row["n_groups"]) == (
            len(links),
            row["groups"].count("|"),
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_segmented_alignment_matches_full_text_alignment(aligner, texts):
    assert_batch_matches_reference(aligner, texts)


def test_lossy_tokenization_yields_empty_alignment(aligner):
    actual = aligner.align(pa.array(["fine", "a ▁ that becomes a space", ""]))
    assert actual["n_links"].tolist() == [1, 0, 0] and actual["groups"].to_pylist()[
        1:
    ] == ["", ""]


def test_segment_cache_eviction_preserves_alignment(monkeypatch):
    monkeypatch.setattr("unitbook.llm.aligner._REMEMBERED_SEGMENTS", 40)
    rng, aligner = random.Random(0), build_aligner()
    for _ in range(4):
        assert_batch_matches_reference(
            aligner, [generate_text(rng, 60, "de"), "w" * 90]
        )
        assert len(aligner._memory) <= 30 + 60


def test_large_vocabulary_with_multiword_tokens_aligns_without_segmenting(
    aligner, tmp_path
):
    definition = json.loads(aligner.a.definition)
    definition["model"]["vocab"]["ĠofĠthe"] = 70_000
    definition["model"]["merges"].append(["Ġof", "Ġthe"])
    definition["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "phrases.json").write_text(json.dumps(definition))
    phrase_aligner = Aligner(load_tokenizer(f"{tmp_path}/phrases.json"), aligner.a)
    actual = phrase_aligner.align(pa.array(["of the"]))
    assert actual["groups"].to_pylist() == ["70000|286,262"]
    links = np.frombuffer(actual["links"][0].as_py(), phrase_aligner.link_type)
    assert links.tolist() == [70_000 << 32 | 286, 70_000 << 32 | 262]


def test_corpus_with_duplicates_and_edge_cases_matches_reference(spark):
    rng = random.Random(5)
    texts = [
        generate_text(rng, rng.randint(1, 40), rng.choice(["en", "de", "ru"]))
        for _ in range(40)
    ]
    rows = [
        *enumerate(rng.choices([*texts, *[texts[0]] * 20, "▁"], k=150)),
        *edge_case_rows(),
    ]
    expected, counts = reference_alignments(rows)
    alignment = align_corpus(documents(spark, rows), build_aligner())
    assert alignment.texts.count() == len({text or "" for _, text in rows})
    for head_pairs in (0, 200):
        assert_rows_equal(alignment.report(head_pairs), expected)
    ranked_links = sorted(counts, key=lambda link: (counts[link], -link[1]))
    best_links = [(*link, counts[link]) for link in dict(ranked_links).items()]
    assert_rows_equal(alignment.vocabulary_map(), best_links)


def test_empty_corpus_yields_empty_report(spark):
    assert_rows_equal(align_corpus(documents(spark, []), build_aligner()).report(), [])


def test_tokenizer_alignment_query_hashes_groups(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = [
        (*fields, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *fields, groups in reference_alignments(rows)[0]
    ]
    assert_rows_equal(queries.tokenizer_alignment(spark, data_dir), expected)
