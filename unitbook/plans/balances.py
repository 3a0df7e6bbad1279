"""Per-account aggregations over orders and cash transactions.

The reports derive a unit balance from orders in two ways, both ignoring status and settlement.
*Net units* are all-time sells minus surrenders, excluding dividends. *Units held* include
dividends and stop at a cutoff date. An account that also redeemed its dividend units therefore
has negative net units and zero units held.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitbook.functions.codes import DIVIDEND, SELL, SURRENDER, is_kind, signed_units
from unitbook.functions.numbers import UNIT_TOTAL, zero_if_null
from unitbook.sources.registry import Registry

# Order kinds that increase net units and units held, respectively.
NET_KINDS = (SELL,)
HELD_KINDS = (SELL, DIVIDEND)

_GAINS, _LOSSES = 0b01, 0b10


def filter_orders_with_account(unit_orders: DataFrame) -> DataFrame:
    """Return orders with a non-null ``account_id``, whether or not that account exists."""
    return unit_orders.filter(F.col("account_id").isNotNull())


def unit_change(inflow_kinds: Sequence[str]) -> Column:
    """Return an order's signed units for the given kinds and surrenders, otherwise 0."""
    return zero_if_null(F.when(is_kind(*inflow_kinds, SURRENDER), signed_units()))


def known_sides_mask(inflow_kinds: Sequence[str]) -> Column:
    """Return a bitmask of the balance sides (inflow, outflow) that are non-null for an order.

    An order contributes 0 to any side it does not belong to. The bit for its own side is unset
    if its units are null. Aggregate the masks with bitwise OR.
    """
    return (
        F.when(F.col("units").isNotNull(), _GAINS | _LOSSES)
        .when(is_kind(*inflow_kinds), _LOSSES)
        .when(is_kind(SURRENDER), _GAINS)
        .otherwise(_GAINS | _LOSSES)
    )


def unit_balance(total_change: Column, sides_mask: Column) -> Column:
    """Return the summed changes as a balance, or null unless both bits of the mask are set.

    An account whose only order is a sell with null units has neither a zero nor a positive balance.
    """
    return F.when(sides_mask == (_GAINS | _LOSSES), total_change).cast(UNIT_TOTAL)


def net_units() -> Column:
    """Return an aggregate expression for sell units minus surrender units."""
    return unit_balance(
        F.sum(unit_change(NET_KINDS)), F.bit_or(known_sides_mask(NET_KINDS))
    )


def units_held(cutoff: date) -> Column:
    """Aggregate sell and dividend minus surrender units as of the cutoff; null if no orders."""
    within_cutoff = F.col("business_date") <= cutoff
    change = F.when(within_cutoff, unit_change(HELD_KINDS))
    sides_mask = F.when(within_cutoff, known_sides_mask(HELD_KINDS))
    return unit_balance(F.sum(change), F.bit_or(sides_mask))


def unit_balances(registry: Registry, cutoff: date) -> DataFrame:
    """Compute net units and units held for every account that has an order."""
    return (
        filter_orders_with_account(registry.unit_orders)
        .groupBy("account_id")
        .agg(net_units().alias("net_units"), units_held(cutoff).alias("units_held"))
    )


def activity_aggregates() -> dict[str, Column]:
    """Return named aggregate expressions for an account's lifetime orders, in any status.

    ``total_investment`` sums every order kind except surrenders, so it includes dividends.
    """
    return {
        "order_count": F.count("*"),
        "total_investment": F.sum(F.when(~is_kind(SURRENDER), F.col("amount"))),
        "surr_frequency": F.count_if(is_kind(SURRENDER)),
        "last_order_date": F.max("business_date"),
    }


def account_activity(unit_orders: DataFrame) -> DataFrame:
    """Compute :func:`activity_aggregates` for every account that has an order."""
    agg_exprs = (expr.alias(name) for name, expr in activity_aggregates().items())
    return filter_orders_with_account(unit_orders).groupBy("account_id").agg(*agg_exprs)


def first_and_last_txns(cash_txns: DataFrame) -> DataFrame:
    """Return each account's first cash transaction by date and its last by id.

    For the first, null dates sort earliest and the lowest id breaks ties. The last is the one with
    the highest id, regardless of date.
    """
    first_txn = F.min(F.struct("business_date", "txn_id", "amount"))
    # Only the struct minimum needs a sort, so callers that select just the date avoid it.
    first_date = F.when(
        F.count("business_date") == F.count("*"), F.min("business_date")
    )
    return (
        cash_txns.filter(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .agg(
            first_txn["txn_id"].alias("first_txn_id"),
            first_date.alias("first_date"),
            first_txn["amount"].alias("first_amount"),
            F.max("txn_id").alias("last_txn_id"),
            F.max_by("business_date", "txn_id").alias("last_date"),
            F.max_by("amount", "txn_id").alias("last_amount"),
            F.count("*").alias("txn_count"),
        )
    )
