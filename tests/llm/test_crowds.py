import random
from collections import defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from unitbook.llm.crowds import MAX_GROUP_TARGETS, split_oversized_groups
from unitbook.llm.edit_distance import within_edit_distance


def build_single_group(spark, lines):
    """Return the entries and texts DataFrames for one group in which every line is a target."""
    texts_df = spark.createDataFrame(
        list(enumerate(lines)), "member bigint, text string"
    )
    entry_exprs = "0L AS group", "member", "true AS is_target", "length(text) AS length"
    return texts_df.selectExpr(*entry_exprs), texts_df


def group_sizes(entries_df):
    return entries_df.groupBy("group").agg(
        F.count_if("is_target").alias("targets"), F.count("*").alias("members")
    )


@pytest.mark.parametrize("limit", [1, 2, 3])
def test_similar_lines_share_a_group_after_splitting(spark, limit):
    rng = random.Random(limit)
    fields = {"".join(rng.choices("01é🏠", k=rng.randrange(8))) for _ in range(200)}
    lines = sorted({"", "a", "b", "c", *(f"No. {field}!" for field in fields)})
    groups_by_member = defaultdict(set)
    groups_by_target = defaultdict(set)
    for entry in split_oversized_groups(
        *build_single_group(spark, lines), limit, crowd_lines=2
    ).collect():
        groups_by_member[entry.member].add(entry.group)
        if entry.is_target:
            groups_by_target[entry.member].add(entry.group)

    similar_pairs = [
        (target, member)
        for (target, shorter), (member, longer) in permutations(enumerate(lines), 2)
        if len(shorter) <= len(longer) and within_edit_distance(shorter, longer, limit)
    ]
    assert len(similar_pairs) > len(lines)
    assert all(
        groups_by_target[target] & groups_by_member[member]
        for target, member in similar_pairs
    )


def test_splitting_on_short_field_bounds_group_size_despite_outliers(spark):
    rng = random.Random(0)
    lines = [
        f"Order {rng.randrange(10**9):09} has been shipped to you"
        for _ in range(20_000)
    ]
    lines += [line[:i] + "#" + line[i + 1 :] for i, line in enumerate(lines[:39])]
    sizes_df = group_sizes(
        split_oversized_groups(*build_single_group(spark, lines), 2, crowd_lines=16)
    )
    max_targets, num_pairs = sizes_df.agg(
        F.max("targets"), F.sum(F.expr("targets * (members - 1)"))
    ).first()
    assert max_targets <= 16
    assert num_pairs < 50 * len(lines)


def test_splitting_stops_when_it_does_not_reduce_cost(spark):
    lines = ["-" * i + "#" + "-" * (900 - i) for i in range(901)]
    sizes_df = group_sizes(split_oversized_groups(*build_single_group(spark, lines), 2))
    max_targets, num_entries = sizes_df.agg(F.max("targets"), F.sum("members")).first()
    assert max_targets > MAX_GROUP_TARGETS
    assert num_entries < 20 * len(lines)


def test_empty_input_returns_no_rows(spark):
    assert split_oversized_groups(*build_single_group(spark, []), 2).isEmpty()
