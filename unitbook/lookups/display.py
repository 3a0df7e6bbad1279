"""Format registry values for display on letters and statements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitbook.functions.codes import plan_label, strict_plan_label
from unitbook.functions.dates import format_iso_date, format_report_date
from unitbook.functions.numbers import (
    format_indian,
    market_value,
    round_half_ceiling,
    zero_if_null,
)
from unitbook.functions.text import client_name, fill_na_text
from unitbook.plans.prices import with_price_as_of
from unitbook.sources.registry import Registry


def client_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each investor's display name."""
    investors = Registry.from_parquet(spark, data_dir).investors
    return investors.select("investor_id", client_name().alias("client_name"))


def printed_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each investor's mobile and email, filling missing values with ``N/A``."""
    contact_cols = (
        fill_na_text(F.col(name)).alias(name) for name in ("mobile", "email")
    )
    return Registry.from_parquet(spark, data_dir).investors.select(
        "investor_id", *contact_cols
    )


def plan_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's plan labels as used in the exit and demographic reports."""
    return Registry.from_parquet(spark, data_dir).accounts.select(
        "account_id",
        plan_label().alias("investment_type"),
        strict_plan_label().alias("fund_type"),
    )


def printed_account_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's registration number, falling back to its id as a string."""
    account_number = F.coalesce("reg_no", F.col("account_id").cast("string"))
    accounts = Registry.from_parquet(spark, data_dir).accounts
    return accounts.select("account_id", account_number.alias("account_number"))


def printed_opening_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each account's opening date as an ISO date."""
    accounts = Registry.from_parquet(spark, data_dir).accounts
    return accounts.select(
        "account_id", format_iso_date("opened_on").alias("opened_on_text")
    )


def printed_payment_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each cash transaction's date in day-month-year order."""
    cash_txns = Registry.from_parquet(spark, data_dir).cash_txns
    return cash_txns.select(
        "txn_id", format_report_date("business_date").alias("date_text")
    )


def printed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each cash transaction's amount with Indian digit grouping (lakhs and crores)."""
    cash_txns = Registry.from_parquet(spark, data_dir).cash_txns
    return cash_txns.select(
        "txn_id", format_indian(F.col("amount")).alias("amount_text")
    )


def whole_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each cash transaction's amount to whole currency units."""
    cash_txns = Registry.from_parquet(spark, data_dir).cash_txns
    return cash_txns.select(
        "txn_id", round_half_ceiling(F.col("amount")).alias("whole_amount")
    )


def printed_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock row's balances, filling nulls with 0."""
    balances = (
        zero_if_null(name).alias(name) for name in ("remaining_units", "free_units")
    )
    return Registry.from_parquet(spark, data_dir).unit_stock.select(
        "stock_id", *balances
    )


def valued_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the market value of each stock row's balance, priced as of its business date."""
    registry = Registry.from_parquet(spark, data_dir)
    value = market_value(F.col("remaining_units"), F.col("price"))
    priced = with_price_as_of(registry, registry.unit_stock, F.col("business_date"))
    return priced.select("stock_id", "price", value.alias("market_value"))
