"""Unit price lookups and valuations.

The reports use the latest published prices, including ties and nulls. As-of valuations use the
effective price instead: the latest positive price, taking the highest if a date has several.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitbook.operators.groups import with_totals
from unitbook.operators.joins import join_as_of, join_parent
from unitbook.operators.picks import latest_with_ties
from unitbook.sources.registry import Registry
from unitbook.sources.schemas import UNIT_ORDERS, UNIT_STOCK
from unitbook.storage.scratch import materialise


def get_latest_navs(registry: Registry) -> DataFrame:
    """Return all NAV rows on each fund's latest ``nav_date``."""
    latest_dates = registry.navs.groupBy("fund_id").agg(
        F.max("nav_date").alias("nav_date")
    )
    return registry.navs.join(latest_dates, ["fund_id", "nav_date"], "left_semi")


def get_price_history(
    registry: Registry, price_column: str = "sell_price"
) -> DataFrame:
    """Return the highest positive ``price`` per fund and ``nav_date``."""
    valid_navs = registry.navs.dropna(subset=["fund_id", "nav_date"]).filter(
        F.col(price_column) > 0
    )
    return valid_navs.groupBy("fund_id", "nav_date").agg(
        F.max(price_column).alias("price")
    )


def get_prices_as_of(registry: Registry, as_of_date: date) -> DataFrame:
    """Return the effective sell ``price`` as of a date, for each fund that has one."""
    history = get_price_history(registry).filter(F.col("nav_date") <= as_of_date)
    return history.groupBy("fund_id").agg(F.max_by("price", "nav_date").alias("price"))


def with_price_as_of(
    registry: Registry, df: DataFrame, as_of_date: Column
) -> DataFrame:
    """Add the fund's effective sell ``price`` and its ``nav_date`` as of each row's date."""
    return join_as_of(
        df, get_price_history(registry), ["fund_id"], as_of_date, since="nav_date"
    )


def join_stock_to_orders(
    registry: Registry, stock: DataFrame, orders: DataFrame, **totals: Column
) -> DataFrame:
    """Join a subset of the registry's ``stock`` to ``orders`` and add per-order ``totals``."""
    stock_stats = registry.statistics(UNIT_STOCK)
    joined = join_parent(
        stock, orders, "order_id", row_id="stock_id", keys_of=stock_stats
    )
    if stock_stats.heavy_keys(["order_id"]):
        # Skewed keys are aggregated separately; materialise so both branches reuse the join.
        joined = materialise(joined)
    return with_totals(joined, ["order_id"], stock_stats, **totals)


def get_current_free_units(registry: Registry) -> DataFrame:
    """Return the unpledged units after each account's latest orders, valued at the latest price.

    Orders, stock rows and prices that tie on the latest date are all kept, so the joins fan out.
    """
    orders = registry.unit_orders.select("account_id", "order_id", "business_date")
    order_stats = registry.statistics(UNIT_ORDERS)
    latest_orders = latest_with_ties(
        orders, "account_id", "business_date", order_stats
    ).drop("business_date")
    stock = registry.unit_stock.drop("remaining_units")
    return (
        join_stock_to_orders(
            registry, stock, latest_orders, last_date=F.max("business_date")
        )
        .filter(
            (F.col("business_date") == F.col("last_date")) & (F.col("free_units") > 0)
        )
        .join(get_latest_navs(registry), "fund_id", "left")
        .select(
            "account_id",
            "order_id",
            "stock_id",
            "fund_id",
            "free_units",
            "nav_date",
            "sell_price",
            (F.col("free_units") * F.col("sell_price")).alias("market_value"),
        )
    )
