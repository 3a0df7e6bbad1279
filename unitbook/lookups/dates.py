"""Age, tenure and anniversary queries. ``run_date`` defaults to year-end 2024; None means today."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitbook.defaults import RUN_DATE
from unitbook.functions.codes import PENDING
from unitbook.functions.dates import (
    add_years,
    age_years,
    month_diff,
    month_start,
    year_diff,
)
from unitbook.period import resolve_run_date
from unitbook.sources.registry import Registry


def account_tenure(
    spark: SparkSession, data_dir: str, run_date: date | None = RUN_DATE
) -> DataFrame:
    """Count the calendar month boundaries crossed since each account was opened."""
    months = month_diff("opened_on", F.lit(resolve_run_date(run_date)))
    accounts = Registry.from_parquet(spark, data_dir).accounts
    return accounts.select("account_id", months.alias("months_open"))


def investor_tenure(
    spark: SparkSession, data_dir: str, run_date: date | None = RUN_DATE
) -> DataFrame:
    """Count the calendar year boundaries crossed since each investor registered."""
    years = year_diff("registered_on", F.lit(resolve_run_date(run_date)))
    investors = Registry.from_parquet(spark, data_dir).investors
    return investors.select("investor_id", years.alias("years_registered"))


def investor_ages(
    spark: SparkSession, data_dir: str, run_date: date | None = RUN_DATE
) -> DataFrame:
    """Return each investor's age in completed years."""
    age = age_years("birth_date", F.lit(resolve_run_date(run_date)))
    return Registry.from_parquet(spark, data_dir).investors.select(
        "investor_id", age.alias("age")
    )


def pending_order_ages(
    spark: SparkSession, data_dir: str, run_date: date | None = RUN_DATE
) -> DataFrame:
    """Return the age in days of each pending order placed before the run date."""
    as_of = F.lit(resolve_run_date(run_date))
    orders = Registry.from_parquet(spark, data_dir).unit_orders
    pending = orders.filter(
        (F.col("status") == PENDING) & (F.col("business_date") < as_of)
    )
    return pending.select(
        "order_id", F.datediff(as_of, "business_date").alias("days_waiting")
    )


def retirement_dates(spark: SparkSession, data_dir: str, age: int = 65) -> DataFrame:
    """Return the date on which each investor reaches retirement age."""
    investors = Registry.from_parquet(spark, data_dir).investors
    return investors.select(
        "investor_id", add_years("birth_date", age).alias("retires_on")
    )


def monthly_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts opened in each month."""
    accounts = Registry.from_parquet(spark, data_dir).accounts
    by_month = accounts.groupBy(month_start("opened_on").alias("month_start"))
    return by_month.agg(F.count("*").alias("accounts_opened"))
