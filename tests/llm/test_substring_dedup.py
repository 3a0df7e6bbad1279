import random

import numpy as np
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    rank,
    split_words,
)
from unitbook.llm.arrays import mix64, run_starts
from unitbook.llm.documents import keyed_texts
from unitbook.llm.naming import find_candidate_spans
from unitbook.llm.recompression import Parse
from unitbook.llm.substring_dedup import ROUNDS, remove_repeated_passages
from unitbook.operators.skew import HEAVY_KEY_ROWS


def reference_substring_dedup(rows, window):
    sorted_rows = sorted(rows, key=lambda row: rank(row[0]))
    tokenized = [(doc_id, split_words(text)) for doc_id, text in sorted_rows]
    first_seen_rank = {}
    for doc_id, words in tokenized:
        kept_words, removed_end = [], 0
        for pos, word in enumerate(words):
            if pos + window <= len(words):
                passage = " ".join(words[pos : pos + window])
                if first_seen_rank.setdefault(passage, rank(doc_id)) < rank(doc_id):
                    removed_end = pos + window
            if pos >= removed_end:
                kept_words.append(word)
        yield doc_id, len(words), len(words) - len(kept_words), kept_words


def assert_matches_reference(spark, rows, window, **options):
    actual = collect_rows(
        remove_repeated_passages(documents(spark, rows), window, **options)
    )
    tokenized = [(*fields, split_words(text)) for *fields, text in actual]
    assert sorted(tokenized, key=repr) == sorted(
        reference_substring_dedup(rows, window), key=repr
    )


def shared_passage_rows(window: int):
    """Build rows from shared passages of about `window` words, single-word runs and periodic sequences."""
    rng = random.Random(window)
    source = generate_text(rng, 600).split()

    def generate_fragment() -> list[str]:
        length = rng.randint(window - 2, window + 2)
        start = rng.randrange(500)
        return rng.choice(
            [
                generate_text(rng, rng.randrange(30)).split(),
                source[start : start + length],
                source[: 2 * window],
                ["la"] * rng.choice([length, 1500]),
                (source[: rng.randint(2, 7)] * length)[:length],
                rng.choices("ab", k=length),
            ]
        )

    separators = [" ", "\n", " \t"]
    texts = [
        rng.choice(separators).join(
            generate_fragment() + generate_fragment() + generate_fragment()
        )
        for _ in range(150)
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


@pytest.mark.parametrize(
    ("window", "group_words"), [(50, 100_000), (50, 200), (7, 200)]
)
def test_removed_words_match_reference(spark, window, group_words):
    assert_matches_reference(
        spark, shared_passage_rows(window), window, group_words=group_words
    )


def test_single_round_with_salted_keys_matches_reference(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure(HEAVY_KEY_ROWS, 20)
    assert_matches_reference(spark, shared_passage_rows(50), 50, rounds=1)


def test_candidate_spans_prune_windows_unique_to_one_document(spark):
    def unique_words(doc_id, prefix):
        return [f"{prefix}{doc_id}-{pos}" for pos in range(300)]

    passage = [f"shared{pos}" for pos in range(80)]
    rows = [
        (n, " ".join(unique_words(n, "before") + passage + unique_words(n, "after")))
        for n in (1, 2)
    ]
    texts = keyed_texts(
        documents(spark, [*rows, (3, " ".join(unique_words(3, "alone") * 2))])
    )
    anchors = {1: {}, 2: {}, 3: {}}
    for span in find_candidate_spans(texts.drop("doc_id"), 50, rounds=2).collect():
        positions = range(span.first, span.first + span.windows)
        anchors[span["_id"]].update(dict.fromkeys(positions, span.anchor))
    assert all(anchors[1][pos] == anchors[2][pos] for pos in range(300, 331))
    assert len(anchors[1]) < 70 and len(anchors[2]) < 70 and not anchors[3]


def test_handles_edge_case_rows(spark):
    assert_matches_reference(spark, edge_case_rows(), 50)


def test_preserves_whitespace_in_remaining_text(spark):
    docs = documents(spark, [(1, " a b c\n"), (2, "x\n\na  b c y\tz")])
    assert_rows_equal(
        remove_repeated_passages(docs, 3),
        [(1, 3, 0, " a b c\n"), (2, 6, 3, "x\n\ny\tz")],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(remove_repeated_passages(documents(spark, [])), [])


def window_anchors(words, window):
    """Return the anchor of each window in one text, assuming all its symbols are in the dictionary."""
    parse = Parse.of_words(words, np.array([len(words)]), window)
    for round_number in range(1, ROUNDS + 1):
        parse = parse.merged(round_number)
        entries = parse.definitions().flatten().to_numpy()
        parse = parse.named(
            round_number, np.zeros_like(entries), np.arange(len(entries)), entries
        )
    assert len(parse.anchors) == len(words) - window + 1
    return parse.anchors


@pytest.mark.parametrize("alphabet", [1, 2, 3, 10, 1000])
def test_identical_windows_share_anchor_regardless_of_context(alphabet):
    rng, anchors = np.random.default_rng(alphabet), {}
    passage = rng.integers(alphabet, size=400)
    for _ in range(100):
        start, (prefix_len, suffix_len) = rng.integers(300), rng.integers(40, size=2)
        noise = rng.integers(alphabet + 1, size=80)
        words = np.concatenate(
            [noise[:prefix_len], passage[start : start + 90], noise[80 - suffix_len :]]
        )
        for pos, anchor in enumerate(window_anchors(mix64(words), 50)):
            assert anchors.setdefault(words[pos : pos + 50].tobytes(), anchor) == anchor


def test_consecutive_windows_share_anchors():
    anchors = window_anchors(mix64(np.arange(50_000)), 50)
    assert len(run_starts(anchors)) < len(anchors) / 12
