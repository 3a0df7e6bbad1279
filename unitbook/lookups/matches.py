"""Listing queries that join registry tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitbook.defaults import MONTH
from unitbook.functions.codes import is_redemption, is_sip
from unitbook.operators.joins import join_parent
from unitbook.period import Period
from unitbook.plans.balances import account_activity
from unitbook.plans.holdings import with_investor
from unitbook.sources.registry import Registry


def account_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join accounts to their investor, fund and manager details, dropping unmatched accounts."""
    registry = Registry.from_parquet(spark, data_dir)
    return (
        with_investor(registry, registry.accounts, registry.investors)
        .join(registry.funds, "fund_id")
        .join(registry.managers, F.col("agent_id") == F.col("user_id"))
        .select("account_id", "reg_no", "client_code", "fund_name", "user_name")
    )


def investor_occupations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each investor's occupation, or null if it is unknown."""
    registry = Registry.from_parquet(spark, data_dir)
    investors = registry.investors.join(registry.occupations, "occupation_id", "left")
    return investors.select("investor_id", "occupation")


def same_day_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock rows posted on the same business date as their order."""
    registry = Registry.from_parquet(spark, data_dir)
    join_keys = ["order_id", "business_date"]
    postings = join_parent(
        registry.unit_stock, registry.unit_orders, join_keys, row_id="stock_id"
    )
    return postings.select("stock_id", "order_id", "account_id", "business_date")


def payments_before_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cash transactions on savings plans (SIPs) dated before the account was opened."""
    registry = Registry.from_parquet(spark, data_dir)
    cash_txns = join_parent(
        registry.cash_txns, registry.accounts, "account_id", row_id="txn_id"
    )
    pre_opening_txns = cash_txns.filter(
        is_sip() & (F.col("business_date") < F.col("opened_on"))
    )
    return pre_opening_txns.select("txn_id", "account_id", "business_date", "opened_on")


def redeeming_accounts(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Return accounts with a redemption in the period."""
    registry = Registry.from_parquet(spark, data_dir)
    redemptions = registry.unit_orders.filter(
        is_redemption() & period.contains("business_date")
    )
    account_ids = redemptions.select("account_id").distinct()
    return registry.accounts.join(account_ids, "account_id", "left_semi")


def orphaned_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock rows that have no account because their order id is null or unmatched."""
    registry = Registry.from_parquet(spark, data_dir)
    stock = registry.unit_stock
    orphans = join_parent(
        stock, registry.unit_orders, "order_id", "left_anti", row_id="stock_id"
    )
    return orphans.select(*stock.columns)


def account_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's total investment (null if it has no orders) and surrender count."""
    registry = Registry.from_parquet(spark, data_dir)
    return (
        registry.accounts.join(
            account_activity(registry.unit_orders), "account_id", "left"
        )
        .select("account_id", "reg_no", "total_investment", "surr_frequency")
        .fillna({"surr_frequency": 0})
    )
