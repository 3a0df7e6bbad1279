import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.builders import day
from tests.compare import assert_rows_equal, collect_rows
from unitbook import Registry
from unitbook.operators import groups, measures, skew
from unitbook.operators.components import connected_components
from unitbook.operators.joins import join_as_of, join_parent, mark_not_in
from unitbook.operators.picks import (
    first_by_date,
    latest_by_id,
    latest_with_ties,
    with_serial_number,
)


def skewed_rows() -> list[tuple]:
    """Generate rows with two heavy keys (one null), many light keys and random 64-bit IDs."""
    rng = random.Random(0)
    return [
        (
            rng.choice(["busy", None, f"k{rng.randrange(80)}"]),
            rng.choice([None, day("2024-01-01"), day("2024-01-02")]),
            rng.randrange(-(2**63), 2**63),
            rng.randrange(-50, 50),
        )
        for _ in range(900)
    ]


def assert_measures_match_reference(spark) -> None:
    rows, value_col = skewed_rows(), F.col("value")
    rows_by_key = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[1] is not None, row[1], row[2])):
        rows_by_key[row[0]].append(row)
    expected = []
    for group_rows in rows_by_key.values():
        values = [row[3] for row in group_rows]
        padded = [None, *values, None]
        for index, row in enumerate(group_rows):
            prefix = values[: index + 1]
            prefix_max = max((x for x in prefix if x > 45), default=None)
            lag_lead = padded[index], padded[index + 2]
            expected.append(
                (
                    *row,
                    index + 1,
                    sum(prefix),
                    prefix_max,
                    min(values[index:]),
                    *lag_lead,
                )
            )

    result_df = groups.with_measures(
        spark.createDataFrame(rows, "key string, day date, id bigint, value int"),
        ["key"],
        ["day", "id"],
        number=measures.running_count(),
        total=measures.running_sum(value_col),
        high=measures.running_max(F.when(value_col > 45, value_col)),
        low_to_come=measures.running_min(value_col, backwards=True),
        before=measures.previous_value(value_col),
        after=measures.next_value(value_col),
    )
    assert_rows_equal(result_df, expected)


def test_measures_match_reference_implementation(spark, any_group_size):
    assert_measures_match_reference(spark)


def test_measures_handle_many_heavy_keys_without_broadcast(spark, configure):
    configure(skew.HEAVY_KEY_ROWS, 8)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert_measures_match_reference(spark)


def test_totals_aggregate_over_entire_group(spark, any_group_size):
    rows = skewed_rows()
    totals = defaultdict(int)
    for key, row_date, _, value in rows:
        totals[key, row_date] += value
    df = spark.createDataFrame(rows, "key string, day date, id bigint, value int")
    result_df = groups.with_totals(df, ["key", "day"], total=F.sum("value"))
    assert_rows_equal(result_df, [(*row, totals[row[:2]]) for row in rows])


def test_heavy_key_detection_uses_configured_threshold(spark, messy_dir, configure):
    registry = Registry.from_parquet(spark, messy_dir)
    assert skew.find_heavy_keys(registry.unit_orders, ["account_id"]) is None
    configure(skew.HEAVY_KEY_ROWS, 20)
    assert skew.find_heavy_keys(registry.unit_orders, ["account_id"])
    assert skew.find_heavy_keys(registry.unit_stock, ["order_id"])
    assert skew.find_heavy_keys(registry.order_changes, ["order_id"])


@pytest.mark.parametrize("size", [60_000, 600_000])
def test_block_size_is_bounded_regardless_of_group_size(spark, configure, size):
    configure(skew.HEAVY_KEY_ROWS, 2000)
    df = spark.range(size).withColumn("key", F.greatest("id", F.lit(size // 3)))

    def count_rows_per_window(grouped):
        numbered_df = grouped.with_measures(number=measures.running_count()).rows
        partition_cols = [
            column for column in numbered_df.columns if column not in ("id", "number")
        ]
        return numbered_df.groupBy(*partition_cols).count()

    sizes_df = groups.apply_over_groups(df, ["key"], ["id"], count_rows_per_window)
    max_block_rows, total_rows = sizes_df.agg(F.max("count"), F.sum("count")).first()
    assert total_rows == size
    assert max_block_rows < 3000


def test_heavy_key_is_detected_in_highly_compressed_data(spark, tmp_path):
    spark.range(1_500_000).select(F.lit(7).alias("key")).write.parquet(
        str(tmp_path / "rows")
    )
    heavy_keys = skew.find_heavy_keys(
        spark.read.parquet(str(tmp_path / "rows")), ["key"]
    )
    assert heavy_keys.table.count() == 1
    assert 5 <= heavy_keys.blocks <= 11


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, any_group_size, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.createDataFrame(
        skewed_rows(), "key string, day date, id bigint, value int"
    )
    parent_df = spark.createDataFrame(
        [("busy", 1), ("k1", 2), (None, 3)], "key string, parent int"
    )
    salted_df = join_parent(df, parent_df, "key", how, row_id="id")
    assert_rows_equal(salted_df, collect_rows(df.join(parent_df, "key", how)))


def test_salted_join_balances_skewed_key_across_partitions(spark, configure):
    configure(skew.HEAVY_KEY_ROWS, 2000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", "false")
    df = spark.range(150_000).withColumn("key", F.greatest("id", F.lit(50_000)))
    joined_df = join_parent(df, spark.range(150_000).toDF("key"), "key", row_id="id")
    partition_sizes = [
        count
        for _, count in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 150_000
    assert max(partition_sizes) < 1.5 * 150_000 / len(partition_sizes)


@pytest.fixture
def entries(spark):
    rows = [
        (1, 10, day("2024-03-01"), "a"),
        (1, 11, day("2024-03-01"), "b"),
        (1, 12, day("2024-02-01"), None),
        (2, 20, day("2024-01-01"), "c"),
        (2, 21, None, "d"),
    ]
    return spark.createDataFrame(rows, "key int, id int, day date, note string")


def test_latest_by_id_ignores_dates_and_keeps_nulls(entries):
    assert_rows_equal(
        latest_by_id(entries, "key", "id").select("id", "note"), [(12, None), (21, "d")]
    )


def test_first_by_date_sorts_null_dates_first(entries):
    assert_rows_equal(
        first_by_date(entries, "key", "day", "id").select("id"), [(12,), (21,)]
    )


def test_latest_with_ties_keeps_every_tied_row(entries):
    assert_rows_equal(
        latest_with_ties(entries, "key", "day").select("id"), [(10,), (11,), (20,)]
    )


def test_serial_numbers_have_no_gaps(spark, any_group_size):
    numbered_df = with_serial_number(spark.range(500), [-F.col("id")], "serial")
    assert_rows_equal(numbered_df, [(500 - value, value) for value in range(500)])


def test_as_of_join_matches_latest_entry_on_or_before_date(spark):
    history_df = spark.createDataFrame(
        [
            (1, day("2024-01-31"), "a"),
            (1, day("2024-04-01"), "b"),
            (2, day("2024-02-10"), "c"),
        ],
        "key int, since date, value string",
    )
    expected = [
        (1, day("2024-01-30"), None),
        (1, day("2024-01-31"), "a"),
        (1, day("2024-03-31"), "a"),
        (1, day("2024-04-01"), "b"),
        (2, day("2031-01-01"), "c"),
        (2, None, None),
        (3, day("2024-04-01"), None),
        (None, day("2024-04-01"), None),
    ]
    df = spark.createDataFrame([row[:2] for row in expected], "key int, day date")
    assert_rows_equal(
        join_as_of(df, history_df, ["key"], F.col("day"), "since").drop("since"),
        expected,
    )


@pytest.mark.parametrize(
    ("others", "not_in"),
    [
        ([], [True, True, True]),
        ([2, 2], [True, False, None]),
        ([2, None], [None, False, None]),
    ],
)
def test_not_in_uses_three_valued_logic(spark, others, not_in):
    keys = [1, 2, None]
    df = spark.createDataFrame([(key,) for key in keys], "key int")
    marked_df = mark_not_in(
        df, spark.createDataFrame([(key,) for key in others], "key int"), "key"
    )
    assert_rows_equal(
        marked_df, zip(keys, not_in, [flag is not False for flag in not_in])
    )


def test_connected_components_handle_long_chains_stars_and_cycles(spark):
    chain = [(node, node + 1) for node in range(300)]
    star = [(node, 1000) for node in range(1001, 1400)]
    cycle = [(-1, -2), (-2, -3), (-3, -1), (-1, -3)]
    edges_df = spark.createDataFrame(
        [*chain, *star, *cycle, (5000, 5000)], "a bigint, b bigint"
    )
    nodes_by_component = defaultdict(list)
    for node, component in sorted(collect_rows(connected_components(edges_df))):
        nodes_by_component[component].append(node)
    assert sorted(nodes_by_component.values()) == [
        [-3, -2, -1],
        [*range(301)],
        [*range(1000, 1400)],
    ]


def test_connected_components_avoid_python_udfs_and_single_partition(
    spark, configure, written_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    edges_df = spark.range(20).selectExpr("id AS a", "id + 2 AS b")
    labels = dict(collect_rows(connected_components(edges_df)))
    assert (
        labels == {node: labels[node % 2] for node in range(22)}
        and labels[0] != labels[1]
    )
    forbidden_ops = ("Coalesce", "SinglePartition", "Arrow")
    assert not [op for op in forbidden_ops for plan in written_plans if op in plan]


def test_graph_without_valid_edges_has_no_components(spark):
    edges_df = spark.createDataFrame([(1, 1), (2, None)], "a bigint, b bigint")
    assert_rows_equal(connected_components(edges_df), [])
    assert_rows_equal(connected_components(edges_df.limit(0)), [])
