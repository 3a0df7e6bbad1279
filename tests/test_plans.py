"""Tests for the physical plan properties that the jobs rely on at scale."""

import re
from functools import partial

import pytest

from tests.compare import get_physical_plan
from unitbook.analytics import queries as analytics
from unitbook.audits import queries as audits
from unitbook.defaults import CONTACT_PERIOD, EXIT_WEEK
from unitbook.plans import queries as ledger
from unitbook.reports import figures
from unitbook.reports import queries as reports


@pytest.fixture
def plan(spark, sample_dir, configure):
    """Return a function that gets a query's physical plan with auto-broadcast disabled."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    return lambda query: get_physical_plan(query(spark, sample_dir))


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan(figures.total_surrender_amount)
    assert "GreaterThanOrEqual(business_date,2024-12-01)" in plan_text
    assert (
        "struct<business_date:date,kind:string,amount:decimal(18,2),status:string>"
        in plan_text
    )


def test_snapshot_uses_pruned_scan_and_hash_aggregate(plan):
    plan_text = plan(ledger.active_holdings)
    assert (
        "LessThanOrEqual(business_date,2024-12-31)" in plan_text
        and "partial_max_by" in plan_text
    )
    assert not re.search("Window|SortAggregate|free_units|mailing_address", plan_text)


def test_daily_kpis_scan_stock_and_cash_once_without_window_or_expand(plan):
    plan_text = plan(reports.daily_kpis)
    assert (
        plan_text.count("unit_stock.parquet")
        == plan_text.count("cash_txns.parquet")
        == 1
    )
    assert not re.search("Window|Expand", plan_text)


@pytest.mark.parametrize(
    "query",
    [
        analytics.account_statement,
        analytics.fifo_redemption_lots,
        analytics.average_cost_basis,
        audits.order_amount_outliers,
        audits.repeated_orders,
        audits.cash_reconciliation,
    ],
)
def test_non_skewed_accounts_are_shuffled_once(plan, query):
    assert plan(query).count("Arguments: hashpartitioning") == 1


def test_top_holders_apply_partial_limit_before_shuffle(plan):
    assert "row_number(), 10, Partial" in plan(analytics.top_holders_per_fund)


def find_table_scans(table: str, plans: list[str]) -> list[str]:
    """Return the description of each scan of a registry table in the given plans."""
    return [
        node
        for plan in plans
        for node in plan.split("\n\n")
        if f"/{table}.parquet" in node
    ]


@pytest.mark.parametrize(
    ("query", "period"),
    [
        (reports.full_surrender_details, EXIT_WEEK),
        (reports.investor_contacts, CONTACT_PERIOD),
    ],
)
def test_period_is_pushed_down_to_main_and_sampling_stock_scans(
    plan, written_plans, query, period
):
    plan(query)
    scans = find_table_scans("unit_stock", written_plans)
    assert len(scans) == 2
    assert all(
        f"GreaterThanOrEqual(business_date,{period.start})" in scan for scan in scans
    )
    assert all(f"LessThanOrEqual(business_date,{period.end})" in scan for scan in scans)


@pytest.mark.parametrize(
    "query", [ledger.current_free_units, reports.investor_demographics]
)
def test_stock_is_filtered_before_window(plan, written_plans, query):
    plans = [plan(query), *written_plans]
    [window_plan] = [text for text in plans if "windowspecdefinition(order_id" in text]
    # Plan nodes are listed bottom-up from the scans. The join filters stock to the relevant orders.
    below_window = window_plan.partition("windowspecdefinition(order_id")[0]
    assert (
        "Left keys [1]: [order_id" in below_window.rpartition("/unit_stock.parquet")[2]
    )


def test_date_range_backfill_prunes_scans_and_aggregates_before_writing(
    plan, written_plans
):
    plan(partial(reports.kpi_backfill, dates=EXIT_WEEK))
    plans = [text for text in written_plans if "Sample" not in text]
    [accounts_plan] = [text for text in plans if find_table_scans("unit_stock", [text])]
    assert (
        len(find_table_scans("unit_stock", plans))
        == len(find_table_scans("cash_txns", plans))
        == 1
    )
    assert (
        "partial_max_by" in accounts_plan
        and "collect_list(holding_steps" in accounts_plan
    )
    [amounts_scan] = [
        scan for scan in find_table_scans("unit_orders", plans) if "amount" in scan
    ]
    assert "GreaterThanOrEqual(business_date,2025-02-01)" in amounts_scan
    assert "LessThanOrEqual(business_date,2025-02-22)" in amounts_scan
