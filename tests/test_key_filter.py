"""Tests that key filters keep all matching rows and avoid shuffling idle accounts' history."""

import pytest
from pyspark.sql import functions as F

from tests.builders import RegistryBuilder
from tests.compare import assert_matches_sql_definition, get_physical_plan
from tests.event_log import logged_tasks
from unitbook.operators.key_filter import KEY_FILTER_BYTES, prefilter_by_keys
from unitbook.plans import queries as ledger
from unitbook.reports import figures
from unitbook.reports import queries as reports

IDLE_ACCOUNTS = 20_000


@pytest.mark.parametrize("data_type", ["bigint", "string"])
def test_filter_has_no_false_negatives_and_few_false_positives(spark, data_type):
    df = spark.range(200_000).withColumn("key", F.xxhash64("id").cast(data_type))
    is_match = F.col("id") % 10 == 0
    filtered_df = prefilter_by_keys(df, df.filter(is_match), "key")
    matches, false_positives = filtered_df.agg(
        F.count_if(is_match), F.count_if(~is_match)
    ).first()
    assert matches == 20_000 and false_positives < 0.01 * 180_000
    plan = get_physical_plan(filtered_df)
    assert "Exchange" not in plan and "Join" not in plan and len(plan) < 10_000


@pytest.mark.parametrize(("most_bytes", "least_share"), [(1, 0.99), (8192, 0.1)])
def test_undersized_filter_has_more_false_positives(
    spark, configure, most_bytes, least_share
):
    configure(KEY_FILTER_BYTES, most_bytes)
    df = spark.range(200_000)
    is_match = F.col("id") % 10 == 0
    filtered_df = prefilter_by_keys(df, df.filter(is_match), "id")
    matches, false_positives = filtered_df.agg(
        F.count_if(is_match), F.count_if(~is_match)
    ).first()
    assert matches == 20_000 and false_positives > least_share * 180_000


@pytest.mark.parametrize("keys", [[], [None], [None, 7, 7]])
def test_filter_drops_nulls_and_widens_key_types(spark, keys):
    df = spark.createDataFrame([(None,), (7,), (2**63 - 1,)], "key bigint")
    keys_df = spark.createDataFrame([(key,) for key in keys], "key int")
    assert {row.key for row in prefilter_by_keys(df, keys_df, "key").collect()} == set(
        keys
    ) - {None}


def test_filter_skips_files_outside_key_range(spark, tmp_path):
    spark.range(100_000, numPartitions=10).write.parquet(f"{tmp_path}/rows")
    filtered_df = prefilter_by_keys(
        spark.read.parquet(f"{tmp_path}/rows"), spark.range(91_000, 92_000), "id"
    )
    with logged_tasks(spark, tmp_path) as tasks:
        assert filtered_df.count() == 1000
    assert sum(task.rows_from_files for task in tasks) <= 10_000


@pytest.fixture(scope="module")
def mostly_idle_dir(tmp_path_factory) -> str:
    """Write a registry of mostly idle accounts, with a few exits spread across the ID range."""
    book = RegistryBuilder()
    idle_investor = book.investor()
    for index in range(IDLE_ACCOUNTS + 1):
        for exit_date in ("2024-12-10", "2025-02-18") if index % 5000 == 0 else ():
            exited_account = book.account()
            book.deal(exited_account, on="2023-01-10")
            book.deal(exited_account, "surr", balance=0, on=exit_date)
            book.cash(exited_account, exit_date)
        idle_account = book.account(idle_investor, plan_type_id=2)
        book.deal(idle_account, on="2023-01-10")
        book.cash(idle_account, "2023-01-10")
    return book.write(tmp_path_factory.mktemp("idle"))


@pytest.mark.parametrize(
    "query",
    [
        ledger.full_exits,
        figures.no_of_full_surrender_investor,
        reports.full_surrender_details,
        reports.sip_surrenders,
    ],
)
def test_shuffle_size_scales_with_exits(
    spark, mostly_idle_dir, configure, tmp_path, query
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    with logged_tasks(spark, tmp_path) as tasks:
        assert_matches_sql_definition(
            query(spark, mostly_idle_dir), query, mostly_idle_dir
        )
    assert 10 < sum(task.rows_from_shuffle for task in tasks) < IDLE_ACCOUNTS / 20
