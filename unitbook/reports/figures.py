"""Standalone queries for the daily report's eight KPIs, each returning one row and one column.

Each query aggregates the underlying rows and reads only the tables it needs. The results match the
columns of :func:`unitbook.reports.kpis.compute_period_kpis`, which computes all eight in one pass.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitbook.defaults import MONTH
from unitbook.functions.numbers import count_total
from unitbook.period import Period
from unitbook.plans.flows import total_purchased, total_redeemed
from unitbook.plans.holdings import active_holders
from unitbook.plans.movements import (
    get_full_exits,
    new_investor_accounts,
    sip_movement_dates,
)
from unitbook.sources.registry import Registry


def total_investor(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Count the investors who hold units at the end of the period."""
    holders = active_holders(Registry.from_parquet(spark, data_dir), period.end)
    return holders.agg(F.count("*").alias("total_investor"))


def total_sip_investor(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Count the savings plans that hold units at the end of the period."""
    holders = active_holders(Registry.from_parquet(spark, data_dir), period.end)
    return holders.agg(count_total("sip_accounts").alias("total_sip_investor"))


def new_added_investor(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Count the clients whose first accounts opened in the period and have an approved order."""
    accounts = new_investor_accounts(Registry.from_parquet(spark, data_dir), period)
    client_count = F.count_distinct("client_code").alias("new_added_investor")
    return accounts.filter("has_approved_order").agg(client_count)


def new_added_sip_investor(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Count the savings plans that started in the period."""
    plans = sip_movement_dates(Registry.from_parquet(spark, data_dir), period)
    return plans.agg(F.count("started").alias("new_added_sip_investor"))


def no_of_full_surrender_investor(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Count the clients who fully exited in the period."""
    exits = get_full_exits(Registry.from_parquet(spark, data_dir), period)
    return exits.agg(
        F.count_distinct("client_code").alias("no_of_full_surrender_investor")
    )


def no_of_full_surrender_sip_investor(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Count the savings plans that were fully redeemed in the period."""
    plans = sip_movement_dates(Registry.from_parquet(spark, data_dir), period)
    return plans.agg(F.count("closed").alias("no_of_full_surrender_sip_investor"))


def total_sell_amount(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Sum the purchase amounts in the period."""
    orders = Registry.from_parquet(spark, data_dir).unit_orders
    period_orders = orders.filter(period.contains("business_date"))
    return period_orders.agg(total_purchased().alias("total_sell_amount"))


def total_surrender_amount(
    spark: SparkSession, data_dir: str, period: Period = MONTH
) -> DataFrame:
    """Sum the redemption amounts in the period."""
    orders = Registry.from_parquet(spark, data_dir).unit_orders
    period_orders = orders.filter(period.contains("business_date"))
    return period_orders.agg(total_redeemed().alias("total_surrender_amount"))
