import random
import string

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpora import documents, edge_case_rows, generate_text
from unitbook.llm import line_dedup
from unitbook.llm.edit_distance import within_edit_distance
from unitbook.llm.line_dedup import remove_repeated_lines
from unitbook.llm.segments import coarse_substrings, fine_substrings
from unitbook.llm.tiles import map_tiles


def levenshtein(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def apply_random_edits(rng: random.Random, line: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "a", "é", "🏠"])
            + line[pos + rng.randrange(2) :]
        )
    return line


def reference_line_dedup(rows, limit):
    def is_similar(line, other):
        is_candidate = (
            abs(len(line) - len(other)) <= limit
            and len(set(line) ^ set(other)) <= 2 * limit
        )
        return is_candidate and levenshtein(line, other) <= limit

    seen = set()
    for doc_id, text in sorted(rows):
        lines = text.split("\n") if text else []
        kept_lines = []
        for line in lines:
            if not line.strip() or not any(is_similar(line, other) for other in seen):
                kept_lines.append(line)
            if line.strip():
                seen.add(line)
        yield doc_id, len(lines), len(lines) - len(kept_lines), "\n".join(kept_lines)


@settings(deadline=None, database=None, max_examples=500)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 6))
def test_banded_edit_distance_matches_full_levenshtein(first, second, limit):
    assert within_edit_distance(first, second, limit) == (
        levenshtein(first, second) <= limit
    )


def test_counts_scattered_edits_up_to_max_band_width():
    rng = random.Random(0)
    for _ in range(30):
        line = generate_text(rng, 25)
        edited = apply_random_edits(rng, line, rng.randrange(1, 32))
        distance = levenshtein(line, edited)
        assert within_edit_distance(line, edited, distance) and within_edit_distance(
            line, edited, 31
        )
        assert not (distance and within_edit_distance(line, edited, distance - 1))


@pytest.mark.parametrize(
    ("limit", "tile_characters"), [(0, 10**6), (2, 10**6), (3, 1500)]
)
def test_similarity_join_matches_brute_force(spark, limit, tile_characters):
    rng = random.Random(limit)
    lines = [
        "",
        "  ",
        *(f"Posted by user {rng.randrange(10**4)} today" for _ in range(60)),
    ]
    letters = [chr(code) for code in range(400) if chr(code).isalpha()]
    for length in range(1, 130):
        line = "".join(rng.choices(letters, k=length))
        lines += [
            line,
            apply_random_edits(rng, line, limit),
            apply_random_edits(rng, line, limit + 1),
        ]
    lines += ["Share this page"] * 200
    rng.shuffle(lines)
    rows = [(doc_id, "\n".join(lines[doc_id::70])) for doc_id in range(70)]
    result = remove_repeated_lines(documents(spark, rows), limit, tile_characters)
    assert_rows_equal(result, reference_line_dedup(rows, limit))


@settings(deadline=None, database=None, max_examples=300)
@given(st.randoms(use_true_random=True), st.integers(0, 200), st.integers(0, 4))
def test_probes_miss_at_most_one_segment_per_edit(rng, length, limit):
    def get_join_keys(line, substring_fn):
        substrings = zip(*substring_fn(np.array([len(line)]), limit))
        keys = [
            ((n, line[start : start + width]), is_segment)
            for _, start, width, n, is_segment in substrings
        ]
        return {key for key, is_segment in keys if is_segment}, {key for key, _ in keys}

    line = "".join(rng.choices(string.ascii_letters, k=length))
    shorter, longer = sorted([line, apply_random_edits(rng, line, limit)], key=len)
    for substring_fn in (coarse_substrings, fine_substrings):
        segments = get_join_keys(shorter, substring_fn)[0]
        probes = get_join_keys(longer, substring_fn)[1]
        assert len(segments - probes) <= limit < len(segments)


def test_templated_lines_avoid_all_pairs_comparison(spark, monkeypatch):
    rng, replicated_counts = random.Random(0), []
    template = "This page was made for the visitor with the number {:030x} just now."
    rows = [(doc_id, template.format(rng.getrandbits(120))) for doc_id in range(5000)]
    rows.append((5000, apply_random_edits(rng, rows[17][1], 2) + "\n"))

    def map_tiles_spy(members, *args):
        replicated_counts.append(
            members.agg(F.sum(F.col("rows") + F.col("columns") - 1)).first()[0]
        )
        return map_tiles(members, *args)

    monkeypatch.setattr(line_dedup, "map_tiles", map_tiles_spy)
    result = remove_repeated_lines(documents(spark, rows), tile_characters=20_000)
    assert_rows_equal(result.filter("n_removed > 0"), [(5000, 2, 1, "")])
    # A grid keyed only on the shared prefix would replicate each line to about 140 tiles.
    assert replicated_counts[0] < 3 * len(rows)


def test_fully_splitting_large_buckets_preserves_results(spark):
    rng = random.Random(1)
    lines = [f"Order {rng.randrange(10**5)} is on its way" for _ in range(160)]
    lines += [apply_random_edits(rng, line, rng.randint(1, 3)) for line in lines[:40]]
    rows = [(doc_id, "\n".join(lines[doc_id::30])) for doc_id in range(30)]
    result = remove_repeated_lines(
        documents(spark, rows), tile_characters=1500, crowd_lines=4
    )
    assert_rows_equal(result, reference_line_dedup(rows, 2))


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows()
    texts = dict(rows)
    rows.append((9010, "?" + texts[9005] + "!"))
    duplicates = {
        (9010, rows[-1][1]),
        (2**63 - 2, texts[2**63 - 2]),
        (None, texts[2**63 - 2]),
    }
    expected = [
        (
            (doc_id, 1, 1, "")
            if (doc_id, text) in duplicates
            else (doc_id, len(text.split("\n")) if text else 0, 0, text or "")
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(remove_repeated_lines(documents(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(remove_repeated_lines(documents(spark, [])), [])
