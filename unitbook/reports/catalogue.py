"""Catalogue of the six reports, defining how each is computed, formatted and published.

A published report is a folder containing ``rows``, the typed result as Parquet for downstream
jobs, and ``sheet``, the same rows as a human-readable CSV with display headers.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitbook.functions.numbers import format_indian
from unitbook.period import Period, resolve_run_date
from unitbook.plans.calendar import reporting_period
from unitbook.reports import investors, kpis, rankings, surrenders
from unitbook.sources.registry import Registry
from unitbook.storage.files import publishing
from unitbook.storage.scratch import scratch_scope
from unitbook.storage.sheets import select_with_headers, write_csv


@dataclass(frozen=True)
class Report:
    """A report's computation and CSV layout. ``headers`` maps display labels to column names."""

    name: str
    compute: Callable[[Registry, Period, date], DataFrame]
    headers: Mapping[str, str]
    for_display: Callable[[DataFrame], DataFrame] = lambda df: df
    is_as_of: bool = False

    def publish(
        self,
        registry: Registry,
        path: str,
        run_date: date | None = None,
        period: Period | None = None,
    ) -> DataFrame:
        """Compute the report, overwrite any previous version at ``path``, and return its rows.

        ``run_date`` defaults to today and ``period`` to month to date. As-of reports use only the
        period end. The CSV folder name includes the run date, e.g. ``sheet-01-01-2025``.
        """
        spark = registry.spark
        run_date = resolve_run_date(run_date)
        with scratch_scope(), publishing(spark, path) as staging_path:
            report_df = self.compute(
                registry, period or reporting_period(registry, run_date), run_date
            )
            report_df.write.parquet(f"{staging_path}/rows")
            staged_df = spark.read.schema(report_df.schema).parquet(
                f"{staging_path}/rows"
            )
            csv_df = select_with_headers(self.for_display(staged_df), self.headers)
            write_csv(csv_df, f"{staging_path}/{get_csv_folder_name(run_date)}")
        return spark.read.schema(report_df.schema).parquet(f"{path}/rows")


def get_csv_folder_name(run_date: date) -> str:
    """Return the name of a published report's CSV folder."""
    return f"sheet-{run_date:%d-%m-%Y}"


def _format_summary(grid: DataFrame) -> DataFrame:
    """Format counts as integers, amounts with Indian digit grouping, and nulls as a dash."""

    def format_cell(name: str) -> Column:
        amount = format_indian(F.col(name))
        count = F.floor(name).cast("string")
        text = F.when(F.col("item") == kpis.SALE_ITEM, amount).otherwise(count)
        return F.coalesce(text, F.lit("-"))

    return grid.withColumns(
        {name: format_cell(name) for name in grid.columns if name != "item"}
    )


DAILY_SUMMARY = Report(
    "daily_summary",
    lambda registry, period, _: kpis.build_summary_grid(
        kpis.compute_period_kpis(registry, period)
    ),
    {
        "Item": "item",
        "Number/Sale": "number_or_sale",
        "Added": "added",
        "Surrendered": "surrendered",
        "Net": "net",
    },
    for_display=_format_summary,
)
FULL_SURRENDER_DETAILS = Report(
    "full_surrender_details",
    lambda registry, period, _: surrenders.build_full_surrender_details(
        registry, period
    ),
    {
        "INVESTOR_NAME": "investor_name",
        "PORTFOLIO_CODE": "client_code",
        "RM_NAME": "rm_name",
        "MOBILE": "mobile",
        "EMAIL": "email",
        "FUND_NAME": "fund_name",
        "INVESTMENT_TYPE": "investment_type",
        "FIRST_DATE_OF_INVESTMENT": "first_date_of_investment",
        "SURRENDER_AMOUNT": "surrender_amount",
        "TOTAL_RETURN": "total_return",
    },
)
SIP_SURRENDERS = Report(
    "sip_surrenders",
    lambda registry, period, _: surrenders.build_sip_surrenders(registry, period),
    {
        "Reg": "reg_no",
        "Name": "investor_name",
        "Name of Fund": "fund_name",
        "First Date of Investment": "first_date_of_investment",
        "Duration in Month": "duration_in_months",
        "Surrender Amount": "surrender_amount",
        "Unit Held": "unit_held",
        "RM": "rm_name",
    },
)
SIP_RANKING = Report(
    "sip_ranking",
    lambda registry, period, _: rankings.sip_ranking(registry, period),
    {
        "Serial No": "serial_no",
        "Name": "name",
        "Conversion": "conversion",
        "Amount": "amount",
    },
    for_display=lambda df: df.orderBy("serial_no"),
)
INVESTOR_DEMOGRAPHICS = Report(
    "investor_demographics",
    lambda registry, period, run_date: investors.build_investor_demographics(
        registry, period.end, run_date
    ),
    {
        "INVESTOR_NAME": "investor_name",
        "PORTFOLIO_CODE": "client_code",
        "OCCUPATION": "occupation",
        "INVESTOR_REG_NO": "reg_no",
        "FUND_NAME": "fund_name",
        "AGE": "age",
        "GENDER": "gender",
        "MAILING_ADDRESS": "mailing_address",
        "TOTAL_INVESTMENT": "total_investment",
        "CURRENT_INVESTMENT": "current_investment",
        "MONTHS_OF_INVESTMENT": "months_of_investment",
        "FUND_TYPE": "fund_type",
        "SURR_FREQUENCY": "surr_frequency",
    },
    is_as_of=True,
)
INVESTOR_CONTACTS = Report(
    "investor_contacts",
    lambda registry, period, _: investors.investor_contacts(registry, period),
    {
        "Client Name": "client_name",
        "Portfolio Code": "client_code",
        "Mobile": "mobile",
        "Email": "email",
    },
)

REPORTS = {
    report.name: report
    for report in (
        DAILY_SUMMARY,
        FULL_SURRENDER_DETAILS,
        SIP_SURRENDERS,
        SIP_RANKING,
        INVESTOR_DEMOGRAPHICS,
        INVESTOR_CONTACTS,
    )
}
