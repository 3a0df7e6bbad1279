"""Tests for the six reports: business rules, CSV exports and the report runner."""

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import day
from tests.compare import assert_rows_equal, connect
from unitbook import Period
from unitbook.defaults import RUN_DATE
from unitbook.reports import queries
from unitbook.reports.catalogue import REPORTS
from unitbook.reports.run import run_reports
from unitbook.storage.queries import export_address_book


def read_report_lines(report_dir: Path) -> list[list[str]]:
    """Return the header and all data rows of a report published for the default run date."""
    files = sorted(report_dir.glob("sheet-01-01-2025/*.csv"))
    parts = [list(csv.reader(file.read_text().splitlines())) for file in files]
    return [parts[0][0], *(line for part in parts for line in part[1:])]


def test_summary_csv_applies_digit_grouping_to_amounts_only(book, run, tmp_path):
    account = book.account()
    book.deal(account, amount="1234567.50")
    run(queries.daily_summary, output_dir=str(tmp_path))
    book.deal(account, "surr", 1, amount=2_000_000)
    run(queries.daily_summary, output_dir=str(tmp_path))
    assert read_report_lines(tmp_path / "daily_summary") == [
        ["Item", "Number/Sale", "Added", "Surrendered", "Net"],
        ["Total Client", "1", "1", "0", "1"],
        ["Total SIP", "1", "0", "0", "0"],
        ["Sale", "12,34,567.5", "-", "20,00,000", "-7,65,432.5"],
    ]


def test_summary_run_date_defaults_to_today(book, run, tmp_path):
    dates = [date.today()]
    run(queries.daily_summary, run_date=None, output_dir=str(tmp_path))
    [export_dir] = tmp_path.glob("daily_summary/sheet-*")
    assert export_dir.name in [
        f"sheet-{today:%d-%m-%Y}" for today in [*dates, date.today()]
    ]


HEADER_LINES = {
    queries.full_surrender_details: "INVESTOR_NAME,PORTFOLIO_CODE,RM_NAME,MOBILE,EMAIL,FUND_NAME,"
    "INVESTMENT_TYPE,FIRST_DATE_OF_INVESTMENT,SURRENDER_AMOUNT,TOTAL_RETURN",
    queries.sip_surrenders: "Reg,Name,Name of Fund,First Date of Investment,Duration in Month,"
    "Surrender Amount,Unit Held,RM",
    queries.investor_demographics: "INVESTOR_NAME,PORTFOLIO_CODE,OCCUPATION,INVESTOR_REG_NO,"
    "FUND_NAME,AGE,GENDER,MAILING_ADDRESS,TOTAL_INVESTMENT,CURRENT_INVESTMENT,"
    "MONTHS_OF_INVESTMENT,FUND_TYPE,SURR_FREQUENCY",
    queries.investor_contacts: "Client Name,Portfolio Code,Mobile,Email",
    export_address_book: "Investor Id,Client Name,Portfolio Code,Registered On,Mailing Address,"
    "Mobile,Email",
}


@pytest.mark.parametrize("query", HEADER_LINES, ids=lambda query: query.__name__)
def test_csv_export_has_expected_headers(run, tmp_path, query):
    run(query, output_dir=str(tmp_path))
    assert {file.read_text() for file in tmp_path.rglob("*.csv")} == {
        HEADER_LINES[query] + "\n"
    }


def test_sip_ranking_counts_instalments_and_writes_sorted_rows(book, run, tmp_path):
    book.order(book.account(book.investor(agent_id=None)), amount=None)
    book.order(book.account(book.investor(employee_code="other")), amount=-5)
    sip_account = book.account()
    for payment_date in ("2024-12-10", "2025-01-10", "2025-02-10"):
        book.order(sip_account, on=payment_date, amount=500)
    run(queries.sip_ranking, output_dir=str(tmp_path))
    assert read_report_lines(tmp_path / "sip_ranking") == [
        ["Serial No", "Name", "Conversion", "Amount"],
        ["1", "Mira", "3", "1,500"],
        ["2", "Mira", "1", "-5"],
        ["3", "", "1", ""],
    ]


def test_sip_surrenders_returns_one_row_per_stock_row_and_manager(book, run):
    book.add("managers", user_id=2, employee_code="E1", user_name="Mira")
    order = book.deal(book.account(opened_on="2024-10-31"), "Surr ", status="rejected")
    book.stock(order, 10)
    assert_rows_equal(
        run(queries.sip_surrenders).select("duration_in_months"), [(2,)] * 4
    )


def test_current_investment_fans_out_on_tied_prices_and_is_null_after_later_order(
    book, run
):
    for price in (2, 2, 3):
        book.price("2025-03-31", price)
    book.deal(book.account(reg_no="idle"), balance=10)
    active_account = book.account(reg_no="active")
    book.deal(active_account, balance=10)
    book.order(active_account, on="2025-01-05")
    investments_df = run(queries.investor_demographics).select(
        "reg_no", "current_investment"
    )
    assert_rows_equal(investments_df, [("idle", 20), ("idle", 30), ("active", None)])


def test_blank_contacts_are_filled_after_deduplication(book, run):
    for mobile in (None, None, "", " "):
        book.deal(book.account(book.investor(client_code="C1", mobile=mobile)))
    assert_rows_equal(
        run(queries.investor_contacts).select("mobile"), [("N/A",), ("N/A",), (" ",)]
    )


def test_full_surrenders_with_same_details_are_grouped_and_returns_summed(book, run):
    investor = book.investor()
    for proceeds in (130, 90):
        account = book.account(investor)
        book.deal(account, amount=100)
        book.deal(account, "surr", balance=0, on="2025-02-22", amount=proceeds)
        book.cash(account, amount=7)
    details_df = run(queries.full_surrender_details)
    assert_rows_equal(details_df.select("surrender_amount", "total_return"), [(7, 20)])


def test_missing_business_day_fails_only_daily_summary(book, run):
    book.rows["business_days"].clear()
    log_df = run(queries.daily_report_run)
    assert_rows_equal(
        log_df.filter("outcome = 'failed'"),
        [("daily_summary", None, None, "failed", None)],
    )
    assert log_df.filter("outcome = 'written' AND rows_written = 0").count() == 5


def test_resumed_run_skips_completed_reports(spark, book, tmp_path, monkeypatch):
    book.deal(book.account())
    args = (
        book.write(tmp_path / "data"),
        str(tmp_path),
        ["investor_contacts", "sip_ranking"],
    )

    def interrupt_run(*_):
        raise SystemExit

    with monkeypatch.context() as patch, pytest.raises(SystemExit):
        patch.setitem(
            REPORTS,
            "sip_ranking",
            replace(REPORTS["sip_ranking"], compute=interrupt_run),
        )
        run_reports(spark, *args, RUN_DATE)
    completed_files = set(tmp_path.glob("2025-01-01/investor_contacts/*/*"))
    assert completed_files and not (tmp_path / "2025-01-01/sip_ranking").exists()

    log_df = run_reports(spark, *args, RUN_DATE)
    assert_rows_equal(log_df.select("outcome", "rows_written"), [("written", 1)] * 2)
    assert set(tmp_path.glob("2025-01-01/investor_contacts/*/*")) == completed_files

    period_overrides = {"investor_contacts": Period.month_to_date(day("2024-06-30"))}
    log_df = run_reports(spark, *args, RUN_DATE, period_overrides).select(
        "report", "rows_written"
    )
    assert_rows_equal(log_df, [("investor_contacts", 0), ("sip_ranking", 1)])


def test_failed_report_is_logged_and_retried_on_next_run(spark, book, tmp_path):
    data_dir = book.write(tmp_path / "data")
    args = data_dir, str(tmp_path), ["investor_contacts", "sip_ranking"], RUN_DATE
    pq.write_table(pa.table({"user_id": [1]}), f"{data_dir}/managers.parquet")
    log_by_report = {row.report: row for row in run_reports(spark, *args).collect()}
    assert log_by_report["investor_contacts"].outcome == "written"
    assert (
        log_by_report["sip_ranking"].outcome == "failed"
        and "user_name" in log_by_report["sip_ranking"].error
    )

    book.write(tmp_path / "data")
    assert_rows_equal(
        run_reports(spark, *args).select("outcome", "error"), [("written", None)] * 2
    )
