"""Match orders to the cash transactions that paid them, which the registry does not record.

Orders and transactions are matched in one FIFO queue per account and amount. Each day's orders
therefore match a contiguous range of transactions, and its bounds can be computed from daily
counts alone. No order is ever joined to multiple candidates, and the only sequential step
processes one row per calendar day, regardless of the account's volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitbook.functions.codes import is_purchase, is_redemption
from unitbook.functions.numbers import zero_if_null
from unitbook.operators.groups import with_measures
from unitbook.operators.joins import join_parent, union_by_name
from unitbook.operators.measures import running_count
from unitbook.sources.registry import Registry

CLEARING_DAYS = 7

_QUEUE_KEY = ["account_id", "amount"]
_QUEUE_DAY_KEY = [*_QUEUE_KEY, "business_date"]
_MATCH_RANGES_TYPE = (
    "array<struct<business_date: date, after: bigint, through: bigint>>"
)


def link_payments(registry: Registry, allowed_days: int = CLEARING_DAYS) -> DataFrame:
    """Return every purchase and redemption with its matching cash transaction, if any.

    A transaction is eligible if it has the order's account and amount and is dated 0 to
    ``allowed_days`` days after it. Orders are processed by date, then id. Each takes the earliest
    eligible transaction that is still unmatched, with ties broken by lowest id. Rows with a null
    account, amount or date never match.
    """
    if allowed_days < 0:
        raise ValueError(f"The allowed days cannot be negative, but are {allowed_days}")
    trades = registry.unit_orders.filter(is_purchase() | is_redemption())
    orders = trades.select("order_id", *_QUEUE_DAY_KEY)
    txns = registry.cash_txns.select("txn_id", *_QUEUE_DAY_KEY).dropna()

    ranked = with_measures(orders, _QUEUE_DAY_KEY, ["order_id"], turn=running_count())
    ranges = _daily_match_ranges(orders.dropna(), txns, allowed_days)
    joined = join_parent(
        ranked, ranges, _QUEUE_DAY_KEY, "left", row_id="order_id", keys_of=orders
    )
    position = F.col("after") + F.col("turn")
    # Unpaid orders get distinct negative positions that never match. Nulls would skew the join.
    join_position = F.when(position <= F.col("through"), position).otherwise(
        -F.col("turn")
    )

    ranked_txns = with_measures(
        txns, _QUEUE_KEY, ["business_date", "txn_id"], place=running_count()
    )
    return (
        joined.withColumn("place", join_position)
        .join(
            ranked_txns.withColumnRenamed("business_date", "paid_on"),
            [*_QUEUE_KEY, "place"],
            "left",
        )
        .withColumn("days_to_clear", F.datediff("paid_on", "business_date"))
        .select(
            "order_id",
            "account_id",
            "business_date",
            "amount",
            "txn_id",
            "days_to_clear",
        )
    )


def _daily_match_ranges(
    orders: DataFrame, txns: DataFrame, allowed_days: int
) -> DataFrame:
    """Return the (after, through] range of transaction positions matched to each day's orders."""
    grouped = union_by_name(orders, txns).groupBy(*_QUEUE_DAY_KEY)
    counts = grouped.agg(
        F.count("order_id").alias("orders"), F.count("txn_id").alias("movements")
    )
    window = Window.partitionBy(*_QUEUE_KEY).orderBy(
        F.unix_date("business_date").cast("bigint")
    )

    def count_txns_through(day_offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, day_offset)
        return zero_if_null(F.sum("movements").over(frame))

    bounds = {
        "too_early": count_txns_through(-1),
        "not_too_late": count_txns_through(allowed_days),
    }
    can_match = (F.col("orders") > 0) & (F.col("not_too_late") > F.col("too_early"))
    order_days = F.sort_array(
        F.collect_list(F.struct("business_date", "orders", *bounds))
    )
    queues = (
        counts.withColumns(bounds)
        .filter(can_match)
        .groupBy(*_QUEUE_KEY)
        .agg(order_days.alias("days"))
    )
    ranges = F.aggregate(
        "days", F.array().cast(_MATCH_RANGES_TYPE), _append_match_range
    )
    return queues.select(*_QUEUE_KEY, F.inline(ranges))


def _append_match_range(earlier: Column, day: Column) -> Column:
    """Append the match range for ``day`` to the ranges accumulated in ``earlier``.

    Skip transactions that are already matched or predate the orders, then assign one per order
    until the clearing window is exhausted.
    """
    after = F.greatest(
        F.try_element_at(earlier, F.lit(-1))["through"], day["too_early"]
    )
    through = F.least(after + day["orders"], day["not_too_late"])
    match_range = F.struct(
        day["business_date"].alias("business_date"),
        after.alias("after"),
        through.alias("through"),
    )
    return F.array_append(earlier, match_range)
