"""Predefined report queries over a registry folder.

Queries that publish a result write it under ``output_dir`` (default: the shared scratch folder)
and return the written data.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitbook.defaults import (
    CONTACT_PERIOD,
    EXIT_WEEK,
    MONTH,
    RECENT_RUNS,
    RUN_DATE,
    YEAR_END,
)
from unitbook.period import Period
from unitbook.plans.balances import unit_balance
from unitbook.plans.calendar import reporting_period
from unitbook.plans.openings import OpeningBalances
from unitbook.reports import backfill, catalogue, kpis, rankings, restatements
from unitbook.reports.run import run_reports
from unitbook.sources.registry import Registry
from unitbook.storage.scratch import resolve_output_path, scratch_scope

_OPENING_BALANCES = "opening_balances"


def daily_summary(
    spark: SparkSession,
    data_dir: str,
    run_date: date | None = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the daily sales and investor report: clients, savings plans and amounts.

    Pass ``run_date=None`` to use today's date.
    """
    return _publish_report(
        catalogue.DAILY_SUMMARY, spark, data_dir, output_dir, run_date=run_date
    )


def full_surrender_details(
    spark: SparkSession,
    data_dir: str,
    period: Period = EXIT_WEEK,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the list of clients who fully exited in the period."""
    return _publish_report(
        catalogue.FULL_SURRENDER_DETAILS, spark, data_dir, output_dir, period
    )


def sip_surrenders(
    spark: SparkSession,
    data_dir: str,
    period: Period = MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the period's redemptions from savings plans."""
    return _publish_report(
        catalogue.SIP_SURRENDERS, spark, data_dir, output_dir, period
    )


def sip_ranking(
    spark: SparkSession,
    data_dir: str,
    period: Period = MONTH,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the ranking of managers by sales on savings plans opened in the period."""
    return _publish_report(catalogue.SIP_RANKING, spark, data_dir, output_dir, period)


def investor_demographics(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = YEAR_END,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the profile and value of each account held by a named investor as of the cutoff."""
    period = Period.month_to_date(cutoff)
    return _publish_report(
        catalogue.INVESTOR_DEMOGRAPHICS, spark, data_dir, output_dir, period, run_date
    )


def investor_contacts(
    spark: SparkSession,
    data_dir: str,
    period: Period = CONTACT_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the contact details of holders who registered in the period."""
    return _publish_report(
        catalogue.INVESTOR_CONTACTS, spark, data_dir, output_dir, period
    )


def daily_report_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = RUN_DATE,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish all six reports and return the run log.

    The summary is published first, in a separate run. The full run then resumes from that run's
    log and produces only the remaining five reports.
    """
    periods = {
        catalogue.FULL_SURRENDER_DETAILS.name: EXIT_WEEK,
        catalogue.SIP_SURRENDERS.name: MONTH,
        catalogue.SIP_RANKING.name: MONTH,
        catalogue.INVESTOR_DEMOGRAPHICS.name: MONTH,
        catalogue.INVESTOR_CONTACTS.name: CONTACT_PERIOD,
    }
    reports_dir = resolve_output_path(spark, output_dir, "reports")
    run_reports(spark, data_dir, reports_dir, [catalogue.DAILY_SUMMARY.name], run_date)
    return run_reports(
        spark, data_dir, reports_dir, run_date=run_date, periods=periods
    ).drop("error")


def daily_kpis(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the eight month-to-date KPIs as one row."""
    return kpis.compute_daily_kpis(Registry.from_parquet(spark, data_dir), run_date)


def kpis_by_fund_and_manager(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the eight KPIs by fund and relationship manager, with totals."""
    registry = Registry.from_parquet(spark, data_dir)
    return kpis.kpis_by_fund_and_manager(registry, reporting_period(registry, run_date))


def kpi_backfill(
    spark: SparkSession,
    data_dir: str,
    dates: Period | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the eight KPIs for every business day.

    If ``output_dir`` is given, opening balances are also saved there so that a rerun for specific
    ``dates`` can resume from them.
    """
    path = resolve_output_path(spark, output_dir, "kpi_history")
    balances_path = output_dir and f"{output_dir}/{_OPENING_BALANCES}"
    return backfill.backfill_kpis(
        Registry.from_parquet(spark, data_dir), path, dates, balances_path
    )


def opening_balances(
    spark: SparkSession,
    data_dir: str,
    month: date = MONTH.start,
    output_dir: str | None = None,
) -> DataFrame:
    """Write every month's opening balances for backfill reruns and return those for ``month``.

    The result has each account's recorded balance, order-derived unit balance and first transaction
    date, computed from rows dated before the month. A stock entry is included only if its order is
    also dated before the month.
    """
    path = resolve_output_path(spark, output_dir, _OPENING_BALANCES)
    store = OpeningBalances(Registry.from_parquet(spark, data_dir), path)
    with scratch_scope():
        store.rebuild()
    return store.at(month.replace(day=1)).select(
        "account_id",
        F.col("snapshot_id").alias("stock_id"),
        F.col("snapshot_units").alias("remaining_units"),
        unit_balance(F.col("held_change"), F.col("held_sides")).alias("units_held"),
        "first_txn_date",
    )


def flows_as_published(
    spark: SparkSession, data_dir: str, run_dates: Period = RECENT_RUNS
) -> DataFrame:
    """Return each daily report's sales and redemptions, both as published and as restated."""
    return restatements.compute_flows_as_published(
        Registry.from_parquet(spark, data_dir), run_dates
    )


def manager_sip_sales(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return each manager's sales on savings plans opened in the period, unranked."""
    return rankings.compute_manager_sip_sales(
        Registry.from_parquet(spark, data_dir), period
    )


def manager_monthly_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank managers by savings plan sales for every historical month."""
    return rankings.build_manager_monthly_ranking(
        Registry.from_parquet(spark, data_dir)
    )


def _publish_report(
    report: catalogue.Report,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    period: Period | None = None,
    run_date: date | None = RUN_DATE,
) -> DataFrame:
    path = resolve_output_path(spark, output_dir, report.name)
    return report.publish(
        Registry.from_parquet(spark, data_dir), path, run_date, period
    )
