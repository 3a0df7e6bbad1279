import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    ascii_lower,
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    rank,
    split_words,
)
from unitbook.llm.arrays import mix64
from unitbook.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from unitbook.llm.sketches import Banding, compute_sketches
from unitbook.llm.tiles import map_tiles, with_grid_shape


def reference_near_duplicates(rows, threshold: Fraction):
    doc_words = [split_words(ascii_lower(text)) for _, text in rows]
    shingle_sets = [
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for words in doc_words
    ]
    shingle_sets = [shingles - {()} for shingles in shingle_sets]
    groups = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for i in merged:
                groups[i] = merged
    for (doc_id, _), shingles, group in zip(rows, shingle_sets, groups):
        canonical_id = min((rows[i][0] for i in group), key=rank)
        yield doc_id, len(shingles), canonical_id, doc_id == canonical_id


def perturb_words(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_changes):
        words[pos] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def near_duplicate_rows():
    """Build a large cluster near the threshold, a transitive chain and unrelated texts sharing boilerplate."""
    rng = random.Random(0)
    base = generate_text(rng, 150)
    boilerplate = generate_text(rng, 100)
    chain = [generate_text(rng, 100)]
    for _ in range(15):
        chain.append(perturb_words(rng, chain[-1], 1))
    variants = [perturb_words(rng, base, 3) for _ in range(12)]
    threshold_words = [f"w{i}" for i in range(24)]
    texts = [
        *[base, base.upper(), base.replace(" ", "\n ")] * 20,
        *(perturb_words(rng, base, rng.randint(1, 3)) for _ in range(60)),
        *variants,
        *(perturb_words(rng, variant, 2) for variant in variants),
        *chain,
        *(f"{boilerplate} {generate_text(rng, rng.randint(3, 30))}" for _ in range(50)),
        *(" ".join(threshold_words[:size]) for size in (24, 21, 18)),
        *("a b c", "A  b c", "a b c d", "a"),
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_brute_force_with_small_tiles(spark):
    rows = near_duplicate_rows()
    actual = find_near_duplicates(
        documents(spark, rows), SimilarityConfig(0.85, tile_shingles=2500)
    )
    assert_rows_equal(actual, reference_near_duplicates(rows, Fraction(85, 100)))


def test_groups_match_brute_force_with_single_bucket(spark):
    rows = near_duplicate_rows()
    single_bucket_config = SimilarityConfig(0.85, banding=Banding(bands=1, rows=0))
    actual = find_near_duplicates(documents(spark, rows), single_bucket_config)
    assert_rows_equal(actual, reference_near_duplicates(rows, Fraction(85, 100)))


def test_comparisons_are_linear_for_templated_documents_below_threshold(
    spark, monkeypatch
):
    words = generate_text(random.Random(2), 300).split()
    n_docs = 600
    pair_counts = []

    def map_tiles_spy(members, *args):
        groups = members.groupBy("group").agg(
            (F.count("*") * F.count_if("is_target")).alias("n")
        )
        pair_counts.append(groups.agg(F.sum("n")).first()[0] or 0)
        return map_tiles(members, *args)

    def fill_template(doc_id: int) -> str:
        return " ".join(
            f"{doc_id}-{pos}" if pos % 50 == 25 else word
            for pos, word in enumerate(words)
        )

    monkeypatch.setattr("unitbook.llm.near_dedup.map_tiles", map_tiles_spy)
    docs = documents(
        spark, [(doc_id, fill_template(doc_id)) for doc_id in range(n_docs)]
    )
    assert (
        find_near_duplicates(docs, SimilarityConfig(0.85)).filter("kept").count()
        == n_docs
    )
    assert n_docs < sum(pair_counts) < n_docs * Banding.for_threshold(0.85).bands


def test_two_member_group_uses_one_tile_regardless_of_weight(spark):
    members = [(7, 1, True, 2_000_000), (7, 2, False, 2_000_000)]
    schema = "group bigint, member bigint, is_target boolean, weight bigint"
    grids = with_grid_shape(spark.createDataFrame(members, schema), capacity=50_000)
    assert_rows_equal(grids.select("rows", "columns"), [(1, 1), (1, 1)])


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows()
    assert_rows_equal(
        find_near_duplicates(documents(spark, rows)),
        reference_near_duplicates(rows, Fraction(4, 5)),
    )


def test_drop_near_duplicates_keeps_one_full_row_per_group(spark):
    docs = documents(
        spark, [(2, "a b"), (1, "A b"), (1, "A b"), (None, "c"), (3, None), (4, "")]
    )
    deduped = drop_near_duplicates(docs)
    assert_rows_equal(
        deduped.select("doc_id", "text"), [(1, "A b"), (None, "c"), (3, None), (4, "")]
    )
    assert_columns_preserved(deduped, docs)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_near_duplicates(documents(spark, [])), [])


@pytest.mark.parametrize("size", [5, 50, 5000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    n_pairs, overlap = 100, size * 4 // 5
    members = np.concatenate([np.arange(size), np.arange(overlap)])
    elements = mix64((np.arange(n_pairs)[:, None] * 10**6 + members).reshape(-1))
    set_ids = np.repeat(np.arange(2 * n_pairs), [size, overlap] * n_pairs)
    bins = compute_sketches(elements, set_ids, 2 * n_pairs, 256)
    agreement = (bins[0::2] == bins[1::2]).mean(axis=1)
    assert bins.max() < np.iinfo(np.uint64).max
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() < 1.2 * (0.8 * 0.2 / 256) ** 0.5


@pytest.mark.parametrize("threshold", [0.2, 0.8, 0.85, 1.0])
def test_banding_meets_target_miss_rate(threshold):
    bands, rows = Banding.for_threshold(threshold, miss_rate=1e-6)
    assert (1 - threshold**rows) ** bands <= 1e-6
