"""Tests that a rerun from stored opening balances matches a full backfill, even if data changed."""

import shutil
from datetime import date
from functools import partial

import pytest

from tests.builders import RegistryBuilder, day, build_messy_registry
from tests.compare import (
    assert_matches_sql_definition,
    assert_rows_equal,
    connect,
    collect_rows,
)
from tests.event_log import logged_tasks
from unitbook.defaults import MONTH
from unitbook.reports.queries import kpi_backfill


def build_registry_with_backdated_entry() -> RegistryBuilder:
    """Build a messy registry whose last account has a November stock entry for a January order."""
    book = build_messy_registry(seed=1)
    account = book.account(book.investor(registered_on="2024-01-01"))
    book.deal(account, on="2024-09-10")
    book.stock(book.order(account, "surr", on="2025-01-20"), 0, "2024-11-20")
    return book


def leave_unchanged(book: RegistryBuilder) -> date:
    return MONTH.start


def delete_order_with_backdated_entry(book: RegistryBuilder) -> date:
    book.rows["unit_orders"].pop()
    book.order(book.rows["accounts"][0]["account_id"], "surr", on=None)
    book.cash(book.rows["accounts"][1]["account_id"], on=None)
    return MONTH.start


def update_historical_order(book: RegistryBuilder) -> date:
    book.rows["unit_orders"][-2]["units"] = 11
    book.stock(book.rows["unit_orders"][-2]["order_id"], 11, "2024-10-05")
    return day("2024-09-01")


@pytest.fixture(scope="module")
def full_run(spark, tmp_path_factory) -> str:
    base_dir = tmp_path_factory.mktemp("backfill")
    data_dir = build_registry_with_backdated_entry().write(base_dir / "registry")
    history = kpi_backfill(spark, data_dir, output_dir=f"{base_dir}/out")
    assert_matches_sql_definition(history, kpi_backfill, data_dir)
    return f"{base_dir}/out"


def test_rerun_does_not_shuffle_earlier_history(spark, book, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    accounts = [book.account() for _ in range(10)]
    for index in range(20_000):
        business_date = date.fromordinal(MONTH.start.toordinal() - index // 10)
        book.deal(accounts[index % 10], on=business_date)
        book.cash(accounts[index % 10], business_date)
    backfill = partial(
        kpi_backfill, spark, book.write(tmp_path), MONTH, f"{tmp_path}/out"
    )
    initial_rows = collect_rows(backfill())
    with logged_tasks(spark, tmp_path) as tasks:
        assert_rows_equal(backfill(), initial_rows)
    assert (
        initial_rows[0][1] == 10
        and sum(task.rows_from_shuffle for task in tasks) < 2000
    )
