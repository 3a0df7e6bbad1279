"""Unit holdings derived from the balances recorded in the stock table.

An account's balance as of a date comes from its stock row with the highest id dated on or before
that date. A backdated row therefore overrides all earlier entries from its own date onward, and
rows with a null date are ignored. The row is selected before its balance is checked: a zero or
null balance does not fall back to an earlier row.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitbook.functions.codes import is_approved, is_sip
from unitbook.functions.numbers import unit_total
from unitbook.operators.joins import join_parent
from unitbook.operators.key_filter import prefilter_by_keys
from unitbook.operators.picks import latest_by_id
from unitbook.operators.skew import KeySource
from unitbook.sources.registry import Registry
from unitbook.sources.schemas import ACCOUNTS, UNIT_STOCK


def stock_entries(
    unit_stock: DataFrame,
    unit_orders: DataFrame,
    key_source: KeySource | None = None,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Join stock rows to their orders, adding ``account_id``, ``stock_date`` and ``order_date``.

    ``extra_columns`` lists additional order columns to include. ``key_source`` provides the
    skewed ``order_id`` keys of the stock table.
    """
    order_accounts = unit_orders.filter(F.col("account_id").isNotNull()).select(
        "order_id",
        "account_id",
        F.col("business_date").alias("order_date"),
        *extra_columns
    )
    stock = unit_stock.withColumnRenamed("business_date", "stock_date")
    return join_parent(
        stock, order_accounts, "order_id", row_id="stock_id", keys_of=key_source
    )


def get_registry_stock_entries(
    registry: Registry, end: date | None = None, start: date | None = None
) -> DataFrame:
    """Return the registry's :func:`stock_entries`, reading only stock within the given bounds.

    If ``start`` is set, only the orders referenced by the filtered stock are shuffled. Unless
    statistics are stored, only that stock is scanned for skewed keys.
    """
    stock = registry.unit_stock.filter(is_in_date_range("business_date", start, end))
    stock_stats = registry.statistics(UNIT_STOCK)
    if not start:
        return stock_entries(stock, registry.unit_orders, stock_stats)
    key_source = stock_stats if stock_stats.is_stored(["order_id"]) else None
    return stock_entries(
        stock, prefilter_by_keys(registry.unit_orders, stock, "order_id"), key_source
    )


def with_investor(
    registry: Registry, accounts: DataFrame, investors: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join accounts to their investors, handling skew on ``investor_id``."""
    account_stats = registry.statistics(ACCOUNTS)
    return join_parent(
        accounts,
        investors,
        "investor_id",
        how,
        row_id="account_id",
        keys_of=account_stats,
    )


def get_latest_snapshots(
    registry: Registry, end: date | None = None, start: date | None = None
) -> DataFrame:
    """Return each account's stock entry with the highest id within the given date bounds.

    Without bounds, all entries are considered, including those with a null date.
    """
    return latest_by_id(
        get_registry_stock_entries(registry, end, start), "account_id", "stock_id"
    )


def holding_accounts(
    registry: Registry, end: date, start: date | None = None
) -> DataFrame:
    """Return accounts joined to their latest snapshot, keeping only positive balances."""
    positive_snapshots = get_latest_snapshots(registry, end, start).filter(
        F.col("remaining_units") > 0
    )
    return registry.accounts.join(positive_snapshots.drop("fund_id"), "account_id")


def active_investors(
    registry: Registry, end: date, start: date | None = None
) -> DataFrame:
    """Return approved investors who registered within the date bounds."""
    return registry.investors.filter(
        is_approved() & is_in_date_range("registered_on", start, end)
    )


def active_holdings(
    registry: Registry, end: date, start: date | None = None
) -> DataFrame:
    """Return the holding accounts of :func:`active_investors`, with the investor's details."""
    investors = active_investors(registry, end, start)
    return with_investor(registry, holding_accounts(registry, end, start), investors)


def active_holders(
    registry: Registry, end: date, start: date | None = None
) -> DataFrame:
    """Return the investors in :func:`active_holdings` with their account and SIP counts."""
    account_counts = (
        holding_accounts(registry, end, start)
        .groupBy("investor_id")
        .agg(
            F.count("*").alias("holder_accounts"),
            F.count_if(is_sip()).alias("sip_accounts"),
        )
    )
    return account_counts.join(active_investors(registry, end, start), "investor_id")


def fund_holdings(registry: Registry, cutoff: date) -> DataFrame:
    """Sum the ``units`` held per fund and investor across accounts, as of the cutoff."""
    accounts = holding_accounts(registry, cutoff).filter(F.col("fund_id").isNotNull())
    return accounts.groupBy("fund_id", "investor_id").agg(
        unit_total("remaining_units").alias("units")
    )


def get_daily_closing_entries(entries: DataFrame) -> DataFrame:
    """Return the highest stock id and its balance for each account and ``stock_date``."""
    return entries.groupBy("account_id", "stock_date").agg(
        F.max("stock_id").alias("stock_id"),
        F.max_by("remaining_units", "stock_id").alias("remaining_units"),
    )


def holding_spans(
    entries: DataFrame, end: date | None = None, effective_date: Column | None = None
) -> DataFrame:
    """Return the validity interval (span) of each positive account balance in the stock entries.

    A span runs from ``since`` (inclusive) to ``until`` (exclusive, null if open-ended). This
    supports point-in-time lookups without cross joining accounts and dates.

    ``effective_date`` can roll a ``stock_date`` forward to the next date of interest, such as month
    end. Entries are first deduplicated to one per account and effective date, so an account's
    window partition is bounded by the calendar regardless of its entry count.
    """
    valid_from = F.col("stock_date") if effective_date is None else effective_date
    dated_entries = entries.filter(
        F.col("stock_date").isNotNull() & is_in_date_range("stock_date", None, end)
    )
    daily_entries = get_daily_closing_entries(
        dated_entries.withColumn("stock_date", valid_from)
    )
    daily_entries = daily_entries.withColumnRenamed("stock_date", "since")
    account_window = Window.partitionBy("account_id").orderBy("since")
    return (
        daily_entries.withColumn("_newest", F.max("stock_id").over(account_window))
        .filter(F.col("stock_id") == F.col("_newest"))
        .withColumn("until", F.lead("since").over(account_window))
        .filter(F.col("remaining_units") > 0)
        .drop("_newest")
    )


def spans_to_deltas(spans: DataFrame) -> DataFrame:
    """Convert spans to deltas: ``step`` is +1 on the start ``day`` and -1 on the end ``day``."""
    boundaries = F.array(
        F.struct(F.col("since").alias("day"), F.lit(1).alias("step")),
        F.struct(F.col("until").alias("day"), F.lit(-1).alias("step")),
    )
    return (
        spans.select("*", F.inline(boundaries))
        .filter(F.col("day").isNotNull())
        .drop("since", "until")
    )


def holding_deltas(spans: DataFrame) -> DataFrame:
    """Return the days on which an account starts (``step`` +1) or stops (-1) holding units."""
    deltas = (
        spans_to_deltas(spans)
        .groupBy("account_id", "day")
        .agg(F.sum("step").alias("step"))
    )
    return deltas.filter(F.col("step") != 0)


def holder_deltas(account_deltas: DataFrame) -> DataFrame:
    """Return the days on which an investor starts (+1) or stops (-1) holding units in any account.

    ``is_first`` flags the first time the investor becomes a holder.
    """
    investor_window = Window.partitionBy("investor_id").orderBy("day")
    daily_changes = account_deltas.groupBy("investor_id", "day").agg(
        F.sum("step").alias("change")
    )
    running_count = F.sum("change").over(investor_window)
    previous_count = running_count - F.col("change")
    return daily_changes.select(
        "investor_id",
        "day",
        (
            (running_count > 0).cast("bigint") - (previous_count > 0).cast("bigint")
        ).alias("step"),
        (F.count_if(F.col("change") != 0).over(investor_window) == 1).alias("is_first"),
    ).filter(F.col("step") != 0)


def is_in_date_range(column: str, start: date | None, end: date | None) -> Column:
    """Return whether a date column is within the inclusive bounds. None means unbounded."""
    on_or_after_start = F.col(column) >= start if start else F.lit(True)
    on_or_before_end = F.col(column) <= end if end else F.lit(True)
    return on_or_after_start & on_or_before_end
