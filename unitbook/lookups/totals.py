"""Control totals and counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitbook.functions.codes import DIVIDEND, SELL, SURRENDER, is_kind
from unitbook.functions.numbers import count_total, unit_total
from unitbook.functions.text import has_content
from unitbook.operators.joins import union_by_name
from unitbook.plans.balances import filter_orders_with_account, net_units
from unitbook.plans.flows import (
    filter_purchases_and_redemptions,
    net_change,
    total_purchased,
    total_redeemed,
)
from unitbook.sources.registry import Registry
from unitbook.sources.schemas import REGISTRY_TABLES


def cash_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total amount of all cash transactions, or null if there are none."""
    return Registry.from_parquet(spark, data_dir).cash_txns.agg(
        F.sum("amount").alias("turnover")
    )


def contact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all investors, those with a non-blank mobile and those with a non-blank email."""
    return Registry.from_parquet(spark, data_dir).investors.agg(
        F.count("*").alias("investors"),
        F.count_if(has_content(F.col("mobile"))).alias("with_mobile"),
        F.count_if(has_content(F.col("email"))).alias("with_email"),
    )


def client_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact count of distinct client codes."""
    investors = Registry.from_parquet(spark, data_dir).investors
    return investors.agg(F.count_distinct("client_code").alias("clients"))


def units_dealt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units ordered by order kind, regardless of status."""
    kinds = {
        "sold_units": SELL,
        "dividend_units": DIVIDEND,
        "surrendered_units": SURRENDER,
    }
    return Registry.from_parquet(spark, data_dir).unit_orders.agg(
        *(
            unit_total(F.when(is_kind(kinds[name]), F.col("units"))).alias(name)
            for name in kinds
        )
    )


def orders_by_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order count and amount by kind, status and settlement, including null groups."""
    orders = Registry.from_parquet(spark, data_dir).unit_orders
    return orders.groupBy("kind", "status", "settlement").agg(
        F.count("*").alias("order_count"), F.sum("amount").alias("total_amount")
    )


def posting_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each fund's stock posting high-water marks: the latest date and the highest id."""
    stock = Registry.from_parquet(spark, data_dir).unit_stock
    return stock.groupBy("fund_id").agg(
        F.max("business_date").alias("last_date"),
        F.max("stock_id").alias("last_stock_id"),
    )


def overdrawn_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that surrendered more units than they bought, e.g. by redeeming dividends."""
    orders = filter_orders_with_account(
        Registry.from_parquet(spark, data_dir).unit_orders
    )
    balances = orders.groupBy("account_id").agg(net_units().alias("net_units"))
    return balances.filter(F.col("net_units") < 0)


def table_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts of the ten registry tables as one row with a column per table."""
    registry = Registry.from_parquet(spark, data_dir)
    counts = (
        registry.raw(table).agg(F.count("*").alias(table.name))
        for table in REGISTRY_TABLES
    )
    unioned = union_by_name(*counts)
    return unioned.agg(*(count_total(name).alias(name) for name in unioned.columns))


def daily_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchase, redemption and net amounts by business date."""
    return (
        filter_purchases_and_redemptions(
            Registry.from_parquet(spark, data_dir).unit_orders
        )
        .groupBy("business_date")
        .agg(
            total_purchased().alias("sell_amount"),
            total_redeemed().alias("surrender_amount"),
        )
        .withColumn("net_amount", net_change("sell_amount", "surrender_amount"))
    )
