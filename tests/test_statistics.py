"""Tests that heavy-key sampling runs once per table version, or never if statistics are stored."""

import shutil

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.compare import assert_matches_sql_definition, assert_rows_equal
from tests.event_log import logged_tasks
from unitbook import Registry
from unitbook.analytics import queries as analytics
from unitbook.cli import main
from unitbook.operators.skew import HEAVY_KEY_ROWS
from unitbook.plans import queries as ledger
from unitbook.reports import queries as reports
from unitbook.sources.schemas import UNIT_ORDERS, UNIT_STOCK
from unitbook.storage.scratch import scratch_scope
from unitbook.upkeep.load import store_statistics


@pytest.fixture
def samples(monkeypatch) -> list[list[str]]:
    """Record the columns of every DataFrame sampled during the test."""
    sampled_columns = []
    original_sample = DataFrame.sample

    def record_sample(df: DataFrame, *args, **kwargs) -> DataFrame:
        sampled_columns.append(df.columns)
        return original_sample(df, *args, **kwargs)

    monkeypatch.setattr(DataFrame, "sample", record_sample)
    return sampled_columns


def test_jobs_skip_sampling_when_statistics_are_stored(
    spark, messy_dir, tmp_path, configure, samples
):
    configure(HEAVY_KEY_ROWS, 200)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    assert (
        main(["analyse", "--data", shutil.copytree(messy_dir, f"{tmp_path}/first")])
        == 0
    )
    assert len(samples) == 4
    copy_dir = shutil.copytree(f"{tmp_path}/first", f"{tmp_path}/copy")
    assert (
        Registry.from_parquet(spark, copy_dir)
        .statistics(UNIT_STOCK)
        .heavy_keys(["order_id"])
    )
    for query in (ledger.current_free_units, analytics.account_statement):
        assert_matches_sql_definition(query(spark, copy_dir), query, copy_dir)
    assert len(samples) == 4


def test_statistics_are_cached_per_table_version_and_heavy_key_threshold(
    spark, book, tmp_path, configure, samples
):
    def get_heavy_account_keys():
        statistics = Registry.from_parquet(spark, str(tmp_path)).statistics(UNIT_ORDERS)
        return statistics.heavy_keys(["account_id"])

    configure(HEAVY_KEY_ROWS, 8)
    skewed_account = book.account()
    book.order(skewed_account)
    Registry.from_parquet(spark, book.write(tmp_path)).statistics(UNIT_ORDERS).store(
        ["account_id"]
    )
    assert get_heavy_account_keys() is None and len(samples) == 1

    for _ in range(30):
        book.order(skewed_account)
    book.write(tmp_path)
    with scratch_scope():
        assert get_heavy_account_keys().blocks == 4
    assert_rows_equal(get_heavy_account_keys().table, [(skewed_account, 31)])
    assert len(samples) == 2

    configure(HEAVY_KEY_ROWS, 1_000_000)
    assert get_heavy_account_keys() is None and len(samples) == 3


def test_store_statistics_requires_file_backed_tables(spark, messy_dir):
    with pytest.raises(ValueError, match="beside a table's files"):
        store_statistics(Registry(spark, Registry.from_parquet(spark, messy_dir).raw))


def test_investor_demographics_scans_stock_once(spark, book, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    for account in (book.account(), book.account()):
        earlier_order = book.order(account, on="2024-01-10")
        for _ in range(5000):
            book.stock(earlier_order, 10, "2024-01-10")
        book.deal(account, balance=20)
    book.price("2024-12-30", 3)
    data_dir = book.write(tmp_path / "registry")
    query = reports.investor_demographics
    store_statistics(Registry.from_parquet(spark, data_dir))
    with logged_tasks(spark, tmp_path) as tasks:
        assert_rows_equal(
            query(spark, data_dir).select("current_investment"), [(60,), (60,)]
        )
    assert 10_000 < sum(task.rows_from_files for task in tasks) < 10_100
