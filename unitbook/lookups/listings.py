"""Single-table listing queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitbook.defaults import MONTH, YEAR_END
from unitbook.functions.codes import (
    HONOURED,
    SELL,
    SURRENDER,
    is_approved,
    is_kind,
    is_redemption,
)
from unitbook.operators.picks import (
    first_by_date,
    latest_by_id,
    latest_with_ties,
    with_serial_number,
)
from unitbook.period import Period
from unitbook.plans.balances import account_activity
from unitbook.sources.registry import Registry


def pledged_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock row's pledged units (remaining minus free units)."""
    return Registry.from_parquet(spark, data_dir).unit_stock.select(
        "stock_id",
        F.col("business_date").alias("stock_date"),
        (F.col("remaining_units") - F.col("free_units")).alias("pledged_units"),
    )


def failed_settlements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved sells and surrenders with a non-null settlement other than honoured."""
    orders = Registry.from_parquet(spark, data_dir).unit_orders
    has_failed = F.col("settlement") != HONOURED
    return orders.filter(is_approved() & is_kind(SELL, SURRENDER) & has_failed)


def cash_book(spark: SparkSession, data_dir: str, period: Period = MONTH) -> DataFrame:
    """Return the cash transactions in the period."""
    return Registry.from_parquet(spark, data_dir).cash_txns.filter(
        period.contains("business_date")
    )


def accounts_opened_by(
    spark: SparkSession, data_dir: str, cutoff: date = YEAR_END
) -> DataFrame:
    """Return accounts opened on or before the cutoff."""
    return Registry.from_parquet(spark, data_dir).accounts.filter(
        F.col("opened_on") <= cutoff
    )


def redeemable_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock rows with a positive free unit balance."""
    return Registry.from_parquet(spark, data_dir).unit_stock.filter(
        F.col("free_units") > 0
    )


def institutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return investors with an institution name and a null investor name."""
    is_institution = (
        F.col("investor_name").isNull() & F.col("institution_name").isNotNull()
    )
    investors = Registry.from_parquet(spark, data_dir).investors
    return investors.filter(is_institution).select(
        "investor_id", "client_code", "institution_name"
    )


def investor_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of investor, fund and plan type."""
    accounts = Registry.from_parquet(spark, data_dir).accounts
    return accounts.select("investor_id", "fund_id", "plan_type_id").distinct()


def last_cash_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest cash transaction for each account, by transaction id."""
    cash_txns = Registry.from_parquet(spark, data_dir).cash_txns.dropna(
        subset="account_id"
    )
    return latest_by_id(cash_txns, "account_id", "txn_id")


def first_cash_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest cash transaction for each account, by business date."""
    cash_txns = Registry.from_parquet(spark, data_dir).cash_txns.dropna(
        subset="account_id"
    )
    return first_by_date(cash_txns, "account_id", "business_date", "txn_id")


def latest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders on each account's latest order date."""
    orders = Registry.from_parquet(spark, data_dir).unit_orders
    return latest_with_ties(orders, "account_id", "business_date")


def busiest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all accounts that have orders by descending order count."""
    activity = account_activity(Registry.from_parquet(spark, data_dir).unit_orders)
    counts = activity.select("account_id", "order_count")
    return with_serial_number(
        counts, [-F.col("order_count"), F.col("account_id")], "serial_no"
    )


def largest_redemptions(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Return the ``top`` redemptions by amount, breaking ties by lowest order id."""
    orders = Registry.from_parquet(spark, data_dir).unit_orders.filter(is_redemption())
    largest = orders.orderBy(F.desc_nulls_last("amount"), "order_id").limit(top)
    return largest.select("order_id", "account_id", "business_date", "amount")
