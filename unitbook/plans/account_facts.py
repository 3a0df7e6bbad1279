"""Account-level facts for the daily metrics, with one row per account.

Orders, stock entries and cash transactions are aggregated per account using sums, minima and
maxima. Partial aggregates can therefore be merged in any order, so the batch report and the
streaming job share these definitions, and high-volume accounts are reduced before the shuffle.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from unitbook.functions.codes import is_approved, is_sip
from unitbook.functions.numbers import UNIT_TOTAL
from unitbook.period import Period
from unitbook.plans.balances import (
    HELD_KINDS,
    NET_KINDS,
    known_sides_mask,
    unit_balance,
    unit_change,
)
from unitbook.plans.holdings import get_registry_stock_entries
from unitbook.sources.registry import Registry

# Aggregate function for each fact column.
_FACT_AGGREGATORS = {
    "has_order": F.bool_or,
    "has_approved_order": F.bool_or,
    "net_change": F.sum,
    "net_sides": F.bit_or,
    "held_change": F.sum,
    "held_sides": F.bit_or,
    "snapshot_id": F.max,
    "snapshot_units": lambda units: F.max_by(units, "snapshot_id"),
    "has_stock_in_period": F.bool_or,
    "last_posted_order_date": F.max,
    "first_txn_date": F.min,
    "has_undated_txn": F.bool_or,
}


def order_facts(
    unit_orders: DataFrame, period: Period | None, extra_columns: Sequence[Column] = ()
) -> DataFrame:
    """Map each order to partial account facts. If ``period`` is None, no end date applies."""
    business_date = F.col("business_date")
    within_cutoff = business_date <= period.end if period else business_date.isNotNull()
    return unit_orders.select(
        "account_id",
        *extra_columns,
        F.lit(True).alias("has_order"),
        is_approved().alias("has_approved_order"),
        unit_change(NET_KINDS).alias("net_change"),
        known_sides_mask(NET_KINDS).alias("net_sides"),
        F.when(within_cutoff, unit_change(HELD_KINDS)).alias("held_change"),
        F.when(within_cutoff, known_sides_mask(HELD_KINDS)).alias("held_sides"),
    )


def stock_facts(entries: DataFrame, period: Period) -> DataFrame:
    """Map each row of :func:`~unitbook.plans.holdings.stock_entries` to partial account facts."""
    within_cutoff = F.col("stock_date") <= period.end
    return entries.select(
        "account_id",
        F.when(within_cutoff, F.col("stock_id")).alias("snapshot_id"),
        F.when(within_cutoff, F.col("remaining_units")).alias("snapshot_units"),
        period.contains("stock_date").alias("has_stock_in_period"),
        F.when(period.contains("order_date"), F.col("order_date")).alias(
            "last_posted_order_date"
        ),
    )


def cash_facts(cash_txns: DataFrame, extra_columns: Sequence[Column] = ()) -> DataFrame:
    """Map each cash transaction to partial account facts."""
    return cash_txns.select(
        "account_id",
        *extra_columns,
        F.col("business_date").alias("first_txn_date"),
        F.col("business_date").isNull().alias("has_undated_txn"),
    )


def combine_facts(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate partial or previously combined facts by account and the ``by`` columns."""
    return facts.groupBy("account_id", *by).agg(*fact_aggregates(facts.columns))


def running_facts(
    facts: DataFrame, window: WindowSpec, but: Collection[str] = ()
) -> DataFrame:
    """Replace fact columns not listed in ``but`` with their running aggregates over ``window``."""
    names = [
        name for name in _FACT_AGGREGATORS if name in facts.columns and name not in but
    ]
    totals = fact_aggregates(
        names, window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return facts.withColumns(dict(zip(names, totals)))


def fact_aggregates(
    columns: Collection[str], window: WindowSpec | None = None
) -> list[Column]:
    """Return aggregate expressions for the facts in ``columns``, optionally over ``window``."""

    def build_aggregate(name: str) -> Column:
        expr = (
            _FACT_AGGREGATORS[name](name).over(window)
            if window
            else _FACT_AGGREGATORS[name](name)
        )
        return (
            expr.cast(UNIT_TOTAL) if _FACT_AGGREGATORS[name] is F.sum else expr
        ).alias(name)

    return [build_aggregate(name) for name in _FACT_AGGREGATORS if name in columns]


def account_facts(registry: Registry, period: Period) -> DataFrame:
    """Return the facts for every account with at least one order.

    All three aggregates are already partitioned by account, so the joins add no shuffle.
    """
    return (
        combine_facts(order_facts(registry.unit_orders, period))
        .join(
            combine_facts(stock_facts(get_registry_stock_entries(registry), period)),
            "account_id",
            "left",
        )
        .join(combine_facts(cash_facts(registry.cash_txns)), "account_id", "left")
    )


def starts_sip(period: Period) -> Column:
    """Match SIP accounts that have an order and whose first cash transaction is in the period.

    A transaction with a null date counts as the first, which excludes the account.
    """
    first_in_period = period.contains("first_txn_date") & ~F.col("has_undated_txn")
    return is_sip() & F.col("has_order") & first_in_period


def closes_sip() -> Column:
    """Match SIP accounts with an order posted in the period and no units at period end."""
    has_zero_balance = unit_balance(F.col("held_change"), F.col("held_sides")) == 0
    return is_sip() & has_zero_balance & F.col("last_posted_order_date").isNotNull()
