"""Reconcile orders against unit stock balances and cash transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitbook.functions.codes import is_booked, is_purchase, is_redemption, signed_units
from unitbook.functions.numbers import MONEY_TOTAL, UNIT_TOTAL, unit_total, zero_if_null
from unitbook.operators.joins import union_by_name
from unitbook.plans.balances import filter_orders_with_account
from unitbook.plans.holdings import get_latest_snapshots
from unitbook.sources.registry import Registry


def unit_reconciliation(registry: Registry) -> DataFrame:
    """Return accounts whose latest recorded balance differs from the sum of their booked orders."""
    recorded_units = zero_if_null("remaining_units")
    return (
        filter_orders_with_account(registry.unit_orders)
        .groupBy("account_id")
        .agg(unit_total(F.when(is_booked(), signed_units())).alias("order_units"))
        .join(get_latest_snapshots(registry), "account_id", "left")
        .select(
            "account_id", "order_units", "stock_id", recorded_units.alias("stock_units")
        )
        .withColumn(
            "difference", (F.col("stock_units") - F.col("order_units")).cast(UNIT_TOTAL)
        )
        .filter(F.col("difference") != 0)
    )


def cash_reconciliation(registry: Registry) -> DataFrame:
    """Return (account, amount) pairs whose order and cash transaction counts differ.

    Transactions have no foreign key to orders, so both are unioned and counted by account and exact
    amount in one aggregation. A join would fan out, pairing every instalment of a plan with every
    payment.
    """
    columns = ["account_id", "amount", "business_date"]
    orders = registry.unit_orders.filter(is_purchase() | is_redemption())
    is_order = F.col("is_order")
    orders_and_txns = union_by_name(
        orders.select(*columns, F.lit(True).alias("is_order")),
        registry.cash_txns.select(*columns, F.lit(False).alias("is_order")),
    )
    count_diff = F.count_if(~is_order) - F.count_if(is_order)
    return (
        orders_and_txns.groupBy("account_id", "amount")
        .agg(
            F.count_if(is_order).alias("order_count"),
            F.count_if(~is_order).alias("txn_count"),
            (F.col("amount") * count_diff)
            .cast(MONEY_TOTAL)
            .alias("unexplained_amount"),
            F.max(F.when(is_order, F.col("business_date"))).alias("last_order_date"),
            F.max(F.when(~is_order, F.col("business_date"))).alias("last_txn_date"),
        )
        .filter(F.col("order_count") != F.col("txn_count"))
    )
