"""Streaming fund flow aggregates: monthly totals, restated totals and sliding weekly windows."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitbook.functions.codes import DELETE, is_purchase, is_redemption
from unitbook.functions.dates import month_start
from unitbook.functions.numbers import MONEY_TOTAL, count_total, money_total
from unitbook.operators.joins import union_by_name
from unitbook.plans.flows import (
    filter_purchases_and_redemptions,
    net_change,
    order_month,
    total_purchased,
    total_redeemed,
)
from unitbook.sources.registry import Registry
from unitbook.sources.schemas import ORDER_CHANGES, UNIT_ORDERS
from unitbook.streaming.destination import StreamDestination, LiveTable

_TOTAL_COLUMNS = ("total_sell_amount", "total_surrender_amount")
_REVISION_COLUMNS = ("sell_revision", "surrender_revision")


def monthly_flows(orders: DataFrame, destination: StreamDestination) -> LiveTable:
    """Maintain monthly sales, redemptions and net flow. A late order updates its own month.

    Each order must arrive once, in its final status. Use :func:`revised_flows` otherwise.
    """
    totals = (
        filter_purchases_and_redemptions(UNIT_ORDERS.normalise(orders))
        .groupBy(order_month())
        .agg(
            total_purchased().alias("total_sell_amount"),
            total_redeemed().alias("total_surrender_amount"),
        )
        .withColumn("net_amount", net_change(*_TOTAL_COLUMNS))
    )
    monthly_table = destination.small_table("monthly_flows", ["month_start"])
    # Each task emits one row per month, so a single state partition is enough.
    query = replace(destination, state_partitions=1).on_updates(
        totals, monthly_table.upsert
    )
    return LiveTable(query, monthly_table.read)


def revised_flows(
    changes: DataFrame, registry: Registry, destination: StreamDestination
) -> LiveTable:
    """Maintain monthly totals from the order change feed, with the amount restated per month.

    The totals are initialised from the registry's orders on the first start. Each change retracts
    the order's previous version from its month and adds the new version to its own month.
    """
    monthly_table = destination.small_table("revised_flows", ["month_start"])
    changed_orders = destination.table("changed_orders", ["order_id"])
    initial_versions = _build_flow_versions(
        registry.unit_orders, F.lit(None).cast("bigint"), exists=F.lit(True)
    )
    original_orders = destination.table("original_orders", ["order_id"])
    original_orders.upsert(
        initial_versions.filter(F.col("version.month_start").isNotNull()), "initial"
    )
    initial_entries = _build_signed_entries(
        original_orders.read(), "version", 1
    ).withColumns(
        {
            "original_orders": F.col("orders"),
            **{name: F.lit(0) for name in _REVISION_COLUMNS},
        }
    )
    monthly_table.upsert(_aggregate_by_month(initial_entries), "initial")

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        stored_versions = original_orders.lookup(batch_df)
        if changed_orders.exists():
            stored_versions = union_by_name(
                stored_versions, changed_orders.lookup(batch_df)
            )
        updates = (
            union_by_name(
                stored_versions.withColumn("before", F.col("version")), batch_df
            )
            .groupBy("order_id")
            .agg(F.max("before").alias("before"), F.max("version").alias("version"))
        )
        is_empty_month = (F.col("orders") == 0) & (F.col("original_orders") == 0)
        with destination.staged(updates) as staged_df:
            entries = union_by_name(
                _build_signed_entries(staged_df, "version", 1),
                _build_signed_entries(staged_df, "before", -1),
            )
            # Write the totals first: a retried batch must still find the versions it replaces.
            monthly_table.accumulate(
                _aggregate_by_month(entries),
                _aggregate_by_month,
                batch_name,
                delete_when=is_empty_month,
            )
            changed_orders.upsert(staged_df.drop("before"), batch_name)

    exists = F.col("change_type") != DELETE
    versions = _build_flow_versions(
        ORDER_CHANGES.normalise(changes), F.col("change_id"), exists
    )
    query = destination.on_rows(versions, process_batch)
    return LiveTable(
        query,
        lambda: monthly_table.read().select(
            "month_start", *_TOTAL_COLUMNS, *_REVISION_COLUMNS
        ),
    )


def redemption_windows(
    orders: DataFrame, registry: Registry, destination: StreamDestination, days: int = 7
) -> LiveTable:
    """Maintain each fund's redemptions over a window of ``days`` that slides by one day.

    Windows use dates, so they are independent of the time zone. Each batch is pre-aggregated by
    account and day before the accounts join, and by fund and day before exploding into windows.
    """
    windows_table = destination.small_table(
        "redemption_windows", ["fund_id", "window_end"]
    )
    account_funds = registry.accounts.select("account_id", "fund_id").dropna()
    accounts = destination.fixed_table(
        "accounts", "account_id", [account_funds], lambda: account_funds
    )

    def aggregate(
        df: DataFrame, keys: tuple[str, str] = ("fund_id", "window_end")
    ) -> DataFrame:
        return df.groupBy(*keys).agg(
            F.sum("order_count").alias("order_count"),
            F.sum("surrender_amount").cast(MONEY_TOTAL).alias("surrender_amount"),
            F.max("largest_amount").alias("largest_amount"),
        )

    def process_batch(batch_df: DataFrame, batch_name: str) -> None:
        account_totals = aggregate(batch_df, ("account_id", "business_date"))
        with_funds = account_totals.join(accounts.lookup(batch_df), "account_id")
        window_ends = F.explode(
            F.sequence("business_date", F.date_add("business_date", days - 1))
        )
        fund_totals = aggregate(with_funds, ("fund_id", "business_date"))
        windows_table.accumulate(
            aggregate(fund_totals.withColumn("window_end", window_ends)),
            aggregate,
            batch_name,
        )

    redemptions = filter_purchases_and_redemptions(
        UNIT_ORDERS.normalise(orders)
    ).filter(is_redemption())
    order_metrics = redemptions.select(
        "account_id",
        "business_date",
        F.lit(1).alias("order_count"),
        F.col("amount").alias("surrender_amount"),
        F.col("amount").alias("largest_amount"),
    )
    return LiveTable(
        destination.on_rows(order_metrics, process_batch), windows_table.read
    )


def _build_flow_versions(
    orders: DataFrame, change_id: Column, exists: Column
) -> DataFrame:
    """Build each order's contribution to the totals. Versions sort by change id, original first."""
    is_included = exists & (is_purchase() | is_redemption())
    version = F.struct(
        change_id.alias("change_id"),
        F.when(is_included, month_start("business_date")).alias("month_start"),
        F.when(is_purchase(), F.col("amount")).alias("total_sell_amount"),
        F.when(is_redemption(), F.col("amount")).alias("total_surrender_amount"),
    )
    return orders.select("order_id", version.alias("version"))


def _build_signed_entries(orders: DataFrame, version_col: str, sign: int) -> DataFrame:
    """Build entries that add each order version to its month (``sign`` 1) or retract it (-1)."""
    amounts = [F.col(f"{version_col}.{name}") * sign for name in _TOTAL_COLUMNS]
    return orders.select(
        f"{version_col}.month_start",
        F.lit(sign).alias("orders"),
        F.lit(0).alias("original_orders"),
        *(amount.alias(name) for name, amount in zip(_TOTAL_COLUMNS, amounts)),
        *(amount.alias(name) for name, amount in zip(_REVISION_COLUMNS, amounts)),
    ).dropna(subset="month_start")


def _aggregate_by_month(flows: DataFrame) -> DataFrame:
    return flows.groupBy("month_start").agg(
        *(count_total(name).alias(name) for name in ("orders", "original_orders")),
        *(
            money_total(name).alias(name)
            for name in (*_TOTAL_COLUMNS, *_REVISION_COLUMNS)
        ),
    )
