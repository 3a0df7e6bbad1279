"""Business calendar lookups and month-to-date reporting periods.

The calendar has at most one row per day, so unpartitioned windows over it stay small.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitbook.functions.dates import format_iso_date, format_report_date, month_start
from unitbook.operators.joins import join_as_of
from unitbook.period import Period, resolve_run_date
from unitbook.sources.registry import Registry


class NoBusinessDayError(LookupError):
    """Raised when no business day precedes the run date, so there is no period to report on."""


def previous_business_date(registry: Registry, run_date: date) -> date | None:
    """Return the last business day strictly before the run date, or None if there is none."""
    prior_days = registry.business_days.filter(F.col("business_date") < run_date)
    latest_row = prior_days.orderBy(F.desc("business_date")).first()
    return latest_row.business_date if latest_row else None


def reporting_period(registry: Registry, run_date: date | None = None) -> Period:
    """Return the month-to-date period ending on the last business day before the run date.

    The run date defaults to today. A run on the first of a month covers the previous month.
    """
    run_date = resolve_run_date(run_date)
    end = previous_business_date(registry, run_date)
    if end is None:
        raise NoBusinessDayError(f"The calendar has no business day before {run_date}")
    return Period.month_to_date(end)


def reporting_periods(registry: Registry, run_dates: Period | None = None) -> DataFrame:
    """Return the reporting period and labels for each run date that has a prior business day.

    If ``run_dates`` is omitted, the run dates end one day after the last business day.
    """
    next_business_date = F.lead("business_date").over(Window.orderBy("business_date"))
    first_run = F.date_add("business_date", 1)
    last_run = F.coalesce(next_business_date, first_run)
    if run_dates:
        first_run = F.greatest(first_run, F.lit(run_dates.start))
        last_run = F.least(next_business_date, F.lit(run_dates.end))
    days = registry.business_days.withColumn("last_run", last_run)
    days = days.filter(first_run <= F.col("last_run"))
    return days.withColumn(
        "run_date", F.explode(F.sequence(first_run, "last_run"))
    ).select(
        "run_date",
        month_start("business_date").alias("period_start"),
        F.col("business_date").alias("period_end"),
        format_iso_date("business_date").alias("period_end_text"),
        format_report_date("run_date").alias("report_label"),
    )


def with_business_day_number(
    registry: Registry, df: DataFrame, date_column: str, output_column: str
) -> DataFrame:
    """Add the number of business days up to and including each row's date."""
    numbered_days = registry.business_days.select(
        F.col("business_date").alias("_open_on"),
        F.row_number().over(Window.orderBy("business_date")).alias(output_column),
    )
    joined = join_as_of(df, numbered_days, [], F.col(date_column), since="_open_on")
    return joined.drop("_open_on").fillna({output_column: 0})


def calendar_bounds(registry: Registry) -> tuple[Column, Column]:
    """Return the first and last business day as literals, both null if the calendar is empty."""
    min_date, max_date = registry.business_days.agg(
        F.min("business_date"), F.max("business_date")
    ).first()
    return F.lit(min_date).cast("date"), F.lit(max_date).cast("date")
