"""Active investor counts and order size statistics, computed in bounded memory per group."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitbook.functions.codes import (
    DIVIDEND,
    SELL,
    SURRENDER,
    is_approved,
    is_kind,
    is_purchase,
)
from unitbook.plans.flows import order_month, with_account
from unitbook.sources.registry import Registry

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_SKETCH_BITS = 14
# A KLL sketch of this size has a rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def active_investors(registry: Registry) -> DataFrame:
    """Estimate each fund's distinct active investors per month and over the trailing 12 months.

    The trailing estimate merges the monthly sketches, so orders are scanned only once.
    """
    month_index = F.year("month_start") * 12 + F.month("month_start")
    trailing_window = (
        Window.partitionBy("fund_id").orderBy(month_index).rangeBetween(-11, 0)
    )
    orders = registry.unit_orders.filter(is_approved() & is_kind(SELL, SURRENDER))
    monthly_sketches = (
        orders.dropna(subset="business_date")
        .groupBy("account_id", order_month())
        .agg(F.count("*").alias("order_count"))
        .join(registry.accounts.dropna(subset="fund_id"), "account_id")
        .groupBy("fund_id", "month_start")
        .agg(
            F.sum("order_count").alias("order_count"),
            F.hll_sketch_agg("investor_id", _SKETCH_BITS).alias("sketch"),
        )
    )
    return monthly_sketches.withColumns(
        {
            "month_investors": F.hll_sketch_estimate("sketch"),
            "year_investors": F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(trailing_window)
            ),
        }
    ).drop("sketch")


def order_size_quantiles(registry: Registry) -> DataFrame:
    """Estimate the p50, p90 and p99 of approved order amounts by fund and kind.

    Amounts are sketched as integer cents rather than doubles, so each estimate is an actual amount.
    """
    cents = (F.col("amount") * 100).cast("bigint")

    def estimate_quantile(quantile: float) -> Column:
        quantile_cents = F.kll_sketch_get_quantile_bigint("sketch", F.lit(quantile))
        return (quantile_cents.cast("decimal(18,0)") / 100).cast("decimal(18,2)")

    orders = registry.unit_orders.filter(
        is_approved() & is_kind(SELL, DIVIDEND, SURRENDER)
    )
    return (
        with_account(orders.dropna(subset="amount"), registry.accounts)
        .groupBy("fund_id", "kind")
        .agg(
            F.count("*").alias("order_count"),
            F.kll_sketch_agg_bigint(cents, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
        .withColumns(
            {name: estimate_quantile(quantile) for name, quantile in _QUANTILES.items()}
        )
        .drop("sketch")
    )


def common_ticket_sizes(registry: Registry, min_share: float = 0.0015) -> DataFrame:
    """Return the amounts that occur in at least ``min_share`` of all purchases, with their counts.

    The counts are exact. Partial aggregation combines frequent amounts before the shuffle, so a
    sketch would save little and would have to be merged in a single task.
    """
    purchases = registry.unit_orders.filter(is_purchase()).dropna(subset="amount")
    counts = purchases.groupBy("amount").agg(F.count("*").alias("estimated_count"))
    return counts.withColumn(
        "purchase_total", counts.select(F.sum("estimated_count")).scalar()
    ).filter(F.col("estimated_count") >= F.col("purchase_total") * min_share)
