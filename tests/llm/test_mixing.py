import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    split_words,
)
from unitbook.llm.mixing import MixConfig, assign_cyclic_weights, plan_mix

RECIPE = MixConfig(block_words=16, blocks_per_shard=50)
WEIGHTS = {"B": 5, "a": 2, "hot": 1, "tiny": 5, "é": 2, None: 1}


def source_rows():
    rng = random.Random(0)
    sources = (
        ["hot"] * 150
        + ["B"] * 42
        + ["a"] * 40
        + ["é"] * 30
        + [None] * 30
        + ["tiny"] * 2
    )
    return [
        (doc_id, generate_text(rng, rng.randrange(60)), source)
        for doc_id, source in enumerate(sources)
    ]


def reference_redistributed_targets(sizes, weights):
    targets = {}
    while True:
        uncapped = [source for source in sizes if source not in targets]
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, uncapped)
        )
        capped = {
            source: 3.0 * sizes[source]
            for source in uncapped
            if weights[source] * scale > 3 * sizes[source]
        }
        if not capped:
            return targets | {source: weights[source] * scale for source in uncapped}
        targets |= capped


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, source_rows(), "source")


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), RECIPE)


def test_targets_are_capped_redistributed_and_met(mix):
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in source_rows():
        sizes[source] += len(split_words(text))
    targets = reference_redistributed_targets(sizes, WEIGHTS)
    assert targets["tiny"] == 3 * sizes["tiny"]
    report = mix.report().collect()
    assert len(report) == len(source_rows())
    for row in report:
        assert row.source_size == sizes[row.source] and 0 <= row.taken <= 3 * row.size
        assert row.target == pytest.approx(targets[row.source])
        sampled_words[row.source] += row.taken
    assert all(abs(sampled_words[source] - targets[source]) <= 0.5 for source in sizes)


def test_block_order_matches_sainte_lague_allocation(mix):
    sources = sorted(mix.targets.collect(), key=lambda row: row.stream)
    allocated, expected = Counter(), []
    while candidates := [
        row
        for row in sources
        if allocated[row] * RECIPE.block_words <= row.target - 0.5
    ]:
        slot = len(expected)
        selected = max(
            candidates, key=lambda row: row.target / (2 * allocated[row] + 1)
        )
        expected.append(
            (
                selected.source,
                allocated[selected],
                slot,
                slot // RECIPE.blocks_per_shard,
            )
        )
        allocated[selected] += 1
    assert_rows_equal(mix.blocks.drop("stream"), expected)
    quotas = Counter((shard, source) for source, _, _, shard in expected)
    assert_rows_equal(
        mix.quotas(), [(*key, n_blocks) for key, n_blocks in quotas.items()]
    )


def test_pieces_fill_blocks_without_gaps(mix):
    block_sizes = defaultdict(int)
    for piece in sorted(mix.pieces.collect(), key=lambda piece: piece.position):
        assert piece.position == block_sizes[piece.seat] and piece.n_words > 0
        block_sizes[piece.seat] += piece.n_words
    partial_slots = {
        slot for slot, n_words in block_sizes.items() if n_words != RECIPE.block_words
    }
    last_slots = dict(collect_rows(mix.blocks.groupBy("source").max("seat")))
    assert sorted(block_sizes) == list(range(len(block_sizes)))
    assert (
        partial_slots <= set(last_slots.values())
        and max(block_sizes.values()) == RECIPE.block_words
    )


def test_source_much_smaller_than_block_meets_target(spark):
    source = (
        F.when(F.col("id") == 0, "a").when(F.col("id") % 2 == 0, "b").otherwise("c")
    )
    text = F.repeat(F.lit("w "), F.when(F.col("id") == 0, 300).otherwise(20_000))
    docs = spark.range(201).select("id", text, source).toDF("doc_id", "text", "source")
    report = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1))).report()
    expected = [("a", 900), ("b", 2_666_267), ("c", 1_333_133)]
    assert_rows_equal(report.groupBy("source").sum("taken"), expected)


def test_sampling_depends_on_seed_not_partitioning(docs, mix):
    def get_sampled_counts(plan):
        return dict(collect_rows(plan.report().select("doc_id", "taken")))

    weights = assign_cyclic_weights(docs, (5, 2, 1))
    assert get_sampled_counts(
        plan_mix(docs.repartition(5), weights, RECIPE)
    ) == get_sampled_counts(mix)
    assert get_sampled_counts(
        plan_mix(docs, weights, MixConfig(block_words=16, seed=1))
    ) != get_sampled_counts(mix)


def test_apply_repeats_whole_rows_in_block_order(docs, mix):
    copies = {
        row.doc_id: int(row.taken / (row.size or 1) + 0.5)
        for row in mix.report().collect()
    }
    mixed = mix.apply(docs)
    expected = [row for row in source_rows() for _ in range(copies[row[0]])]
    assert_rows_equal(mixed.select("doc_id", "text", "source"), expected)
    assert_columns_preserved(mixed, docs)
    first_pieces = (
        mix.pieces.filter("first_word = 0").orderBy("seat", "position").collect()
    )
    expected_order = [
        (piece.doc_id,) for piece in first_pieces if piece.epoch < copies[piece.doc_id]
    ]
    assert collect_rows(mixed.select("doc_id")) == expected_order


def test_samples_edge_case_rows_and_excludes_unweighted_source(spark):
    rows = [(*row, None) for row in edge_case_rows()]
    n_words = sum(len(split_words(text)) for _, text, _ in rows)
    docs = documents(spark, [*rows, (1, "word " * n_words, "unweighted")], "source")
    weights = spark.createDataFrame(
        [(None, 2.0), ("absent", 1.0)], "source string, weight double"
    )
    mix = plan_mix(docs, weights, MixConfig(max_repeats=1, block_words=n_words))
    assert_rows_equal(
        mix.apply(docs).select("doc_id", "text"),
        [r[:2] for r in rows if split_words(r[1])],
    )
    assert mix.report().count() == len(rows) + 1


def test_empty_input_returns_empty_mix(spark):
    docs = documents(spark, [], "source")
    assert_rows_equal(plan_mix(docs, assign_cyclic_weights(docs, [1])).report(), [])
