"""Tests for the daily KPIs against hand-calculated cases. The period is December 2024."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import day
from tests.compare import assert_rows_equal, collect_rows
from unitbook import Period, Registry
from unitbook.defaults import MONTH
from unitbook.functions.codes import is_sip
from unitbook.plans import holdings, movements
from unitbook.plans.calendar import NoBusinessDayError
from unitbook.reports import queries
from unitbook.reports.kpis import AMOUNT_KPIS, COUNT_KPIS


@pytest.fixture
def figures(run):
    return lambda: run(queries.daily_kpis).first()


def add_empty_account(book, investor=None) -> int:
    account = book.account(investor)
    book.deal(account, "sell", 10, balance=10)
    book.deal(account, "surr", 10, balance=0)
    return account


def test_latest_balance_is_selected_by_id_not_date(book, figures):
    order = book.order(book.account())
    book.stock(order, 10, on="2024-12-20")
    book.stock(order, 0, on="2024-12-10")
    assert figures().total_investor == 0


def test_entries_after_period_end_are_excluded(book, figures):
    order = book.order(book.account())
    book.stock(order, 10, on="2024-12-20")
    book.stock(order, 0, on="2025-01-02")
    assert figures().total_investor == 1


def test_investor_counts_are_distinct_and_sip_counts_are_per_account(book, figures):
    investor = book.investor()
    book.deal(book.account(investor))
    book.deal(book.account(investor))
    row = figures()
    assert (row.total_investor, row.new_added_investor, row.total_sip_investor) == (
        1,
        1,
        2,
    )


def test_returning_investor_is_not_counted_as_new(book, figures):
    investor = book.investor()
    book.account(investor, opened_on="2024-11-30")
    book.deal(book.account(investor))
    assert figures().new_added_investor == 0


def test_backdated_or_undated_payment_moves_sip_start_out_of_period(book, figures):
    for second_payment_date in ("2024-12-04", "2024-11-30", None):
        account = book.account()
        book.deal(account)
        book.cash(account, "2024-12-05")
        book.cash(account, second_payment_date)
    assert figures().new_added_sip_investor == 1


def test_surrender_including_dividend_units_closes_sip_but_is_not_full_exit(
    book, figures
):
    account = book.account()
    book.deal(account, "sell", 10, balance=10)
    book.deal(account, "div", 1, balance=11)
    book.deal(account, "surr", 11, balance=0)
    row = figures()
    assert (
        row.no_of_full_surrender_investor,
        row.no_of_full_surrender_sip_investor,
    ) == (0, 1)


@pytest.mark.parametrize(
    ("last_dealt", "exits"), [("2024-06-01", 1), ("2024-12-02", 0)]
)
def test_second_account_prevents_full_exit_only_if_active(
    book, figures, last_dealt, exits
):
    add_empty_account(book, book.investor(client_code="C1"))
    book.deal(book.account(book.investor(client_code="C1")), on=last_dealt)
    assert figures().no_of_full_surrender_investor == exits


def test_exit_with_null_client_code_is_listed_but_not_counted(book, run, figures):
    book.cash(add_empty_account(book, book.investor(client_code=None)))
    book.deal(book.account(book.investor(client_code=None)))
    assert figures().no_of_full_surrender_investor == 0
    assert run(queries.full_surrender_details, period=MONTH).count() == 1


def test_single_order_with_null_units_is_not_full_surrender(book, figures):
    book.deal(book.account(), "sell", units=None, balance=0)
    row = figures()
    assert (
        row.no_of_full_surrender_investor,
        row.no_of_full_surrender_sip_investor,
    ) == (0, 0)


def test_amounts_filter_only_sales_by_settlement_and_allow_null_account(book, figures):
    book.order(None, "sell", amount=100, settlement="d")
    book.order(None, "surr", amount=40, settlement="d")
    row = figures()
    assert (row.total_sell_amount, row.total_surrender_amount) == (0, Decimal(40))


def test_run_date_without_prior_business_day_raises(run):
    with pytest.raises(NoBusinessDayError, match="2024-12-31"):
        run(queries.daily_kpis, run_date=day("2024-12-31"))


def test_backfill_overwrites_only_requested_dates(book, run, tmp_path):
    book.add("business_days", business_date="2024-12-15")
    book.order(None, amount=100)
    run(queries.kpi_backfill, output_dir=str(tmp_path))
    book.order(None, amount=5)
    late_december = Period(day("2024-12-20"), day("2024-12-31"))
    history = run(queries.kpi_backfill, dates=late_december, output_dir=str(tmp_path))
    expected = [(day("2024-12-15"), 100), (day("2024-12-31"), 105)]
    assert_rows_equal(history.select("period_end", "total_sell_amount"), expected)


@pytest.mark.parametrize("renames", range(3))
def test_backfill_preserves_earlier_dates_after_interrupted_run(
    book, run, tmp_path, dying_after, renames
):
    book.add("business_days", business_date="2024-12-15")
    options = {
        "dates": Period(day("2024-12-20"), day("2024-12-31")),
        "output_dir": str(tmp_path),
    }
    run(queries.kpi_backfill, output_dir=str(tmp_path))
    with dying_after(renames):
        run(queries.kpi_backfill, **options)
    history = run(queries.kpi_backfill, **options)
    assert_rows_equal(
        history.select("period_end"), [(day("2024-12-15"),), (day("2024-12-31"),)]
    )


@pytest.mark.parametrize("source", ["sample_dir", "messy_dir"])
def test_date_range_backfill_matches_full_backfill(spark, request, source):
    data_dir = request.getfixturevalue(source)
    dates = Period(day("2024-11-20"), day("2024-12-12"))
    expected = collect_rows(
        queries.kpi_backfill(spark, data_dir).filter(dates.contains("period_end"))
    )
    assert expected
    assert_rows_equal(queries.kpi_backfill(spark, data_dir, dates), expected)


@pytest.mark.parametrize("source", ["sample_dir", "messy_dir", "empty_dir"])
def test_breakdown_sums_to_daily_kpis(spark, request, source):
    data_dir = request.getfixturevalue(source)
    breakdown = queries.kpis_by_fund_and_manager(spark, data_dir).collect()
    total = queries.daily_kpis(spark, data_dir).first()
    assert [row[5:] for row in breakdown if row.level == "total"] == [tuple(total)]
    for level in ("fund", "manager", "fund_and_manager"):
        for kpi in (*AMOUNT_KPIS, *(kpi for kpi in COUNT_KPIS if "sip" in kpi)):
            assert (
                sum(row[kpi] for row in breakdown if row.level == level) == total[kpi]
            )


def test_fund_breakdown_matches_distinct_counts_of_detail_rows(spark, messy_dir):
    registry = Registry.from_parquet(spark, messy_dir)
    breakdown = (
        queries.kpis_by_fund_and_manager(spark, messy_dir)
        .filter("level = 'fund'")
        .collect()
    )
    holders = holdings.active_holdings(registry, MONTH.end)
    new_accounts = movements.new_investor_accounts(registry, MONTH).filter(
        "has_approved_order"
    )
    details_by_kpi = {
        "total_investor": (holders, "investor_id"),
        "total_sip_investor": (holders.filter(is_sip()), "account_id"),
        "new_added_investor": (
            new_accounts.join(registry.accounts, "account_id"),
            "client_code",
        ),
        "no_of_full_surrender_investor": (
            movements.get_full_exits(registry, MONTH),
            "client_code",
        ),
    }
    for kpi, (df, key_col) in details_by_kpi.items():
        counts = (
            df.dropna(subset=key_col).groupBy("fund_id").agg(F.count_distinct(key_col))
        )
        assert {row.fund_id: row[kpi] for row in breakdown if row[kpi]} == dict(
            collect_rows(counts)
        )
