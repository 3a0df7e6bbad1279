"""Cash inflows (purchases) and outflows (redemptions)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitbook.functions.codes import is_purchase, is_redemption
from unitbook.functions.dates import month_start
from unitbook.functions.numbers import MONEY_TOTAL, money_total
from unitbook.operators.joins import join_parent


def filter_purchases_and_redemptions(unit_orders: DataFrame) -> DataFrame:
    """Return purchases and redemptions with a non-null business date."""
    has_date = F.col("business_date").isNotNull()
    return unit_orders.filter(has_date & (is_purchase() | is_redemption()))


def with_account(
    orders: DataFrame, accounts: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join individual orders to their accounts. Prefer aggregating per account before a join."""
    return join_parent(orders, accounts, "account_id", how, row_id="order_id")


def order_month() -> Column:
    """Return the first day of an order's month, aliased as ``month_start``."""
    return month_start("business_date").alias("month_start")


def total_purchased() -> Column:
    """Return an aggregate expression for the total purchase amount, 0 if there are none."""
    return money_total(F.when(is_purchase(), F.col("amount")))


def total_redeemed() -> Column:
    """Return an aggregate expression for the total redemption amount, 0 if there are none."""
    return money_total(F.when(is_redemption(), F.col("amount")))


def net_change(inflow_column: str, outflow_column: str) -> Column:
    """Return inflow minus outflow, cast to ``MONEY_TOTAL``."""
    return (F.col(inflow_column) - F.col(outflow_column)).cast(MONEY_TOTAL)
