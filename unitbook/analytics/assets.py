"""Units outstanding and market value by fund, investor and manager."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitbook.functions.codes import DIVIDEND, SELL, SURRENDER, is_booked, is_kind
from unitbook.functions.dates import months_spanned
from unitbook.functions.numbers import (
    UNIT_TOTAL,
    market_value,
    unit_total,
    zero_if_null,
)
from unitbook.period import Period
from unitbook.plans.calendar import calendar_bounds
from unitbook.plans.flows import order_month
from unitbook.plans.holdings import (
    get_registry_stock_entries,
    holding_accounts,
    holding_spans,
    spans_to_deltas,
    with_investor,
)
from unitbook.plans.prices import get_price_history, get_prices_as_of, with_price_as_of
from unitbook.sources.registry import Registry
from unitbook.storage.snapshots import replace_date_partitions


def fund_assets_daily(registry: Registry) -> DataFrame:
    """Return the holding account count, units outstanding and assets per fund and business day.

    Balances are converted to deltas and aggregated per fund before being forward-filled, which
    avoids a cross join of accounts and days.
    """
    first_day, last_day = calendar_bounds(registry)
    accounts = registry.accounts.dropna(subset="fund_id")
    spans = holding_spans(get_registry_stock_entries(registry)).join(
        accounts, "account_id"
    )
    fund_deltas = (
        spans_to_deltas(spans)
        .groupBy("fund_id", "day")
        .agg(
            F.sum("step").alias("accounts_change"),
            unit_total(F.col("step") * F.col("remaining_units")).alias("units_change"),
        )
    )
    fund_window = Window.partitionBy("fund_id").orderBy("day")
    running_totals = fund_deltas.select(
        "fund_id",
        F.sum("accounts_change").over(fund_window).alias("holder_accounts"),
        F.sum("units_change").over(fund_window).cast(UNIT_TOTAL).alias("units"),
        F.greatest("day", first_day).alias("first_day"),
        F.least(F.date_sub(F.lead("day").over(fund_window), 1), last_day).alias(
            "last_day"
        ),
    )
    daily_totals = (
        running_totals.filter(
            (F.col("holder_accounts") > 0) & (F.col("first_day") <= F.col("last_day"))
        )
        .withColumn("business_date", F.explode(F.sequence("first_day", "last_day")))
        .join(registry.business_days, "business_date", "left_semi")
    )
    return with_price_as_of(registry, daily_totals, F.col("business_date")).select(
        "fund_id",
        "business_date",
        "holder_accounts",
        "units",
        "price",
        market_value(F.col("units"), F.col("price")).alias("assets"),
    )


def month_end_holdings(registry: Registry, months: Period) -> DataFrame:
    """Return positive balances at each month end in ``months``, forward-filling inactive months."""
    next_month_end = F.last_day(F.greatest("stock_date", F.lit(months.start)))
    last_month = F.coalesce(F.add_months("until", -1), F.lit(months.end))
    return (
        holding_spans(
            get_registry_stock_entries(registry, months.end), months.end, next_month_end
        )
        .withColumn("month", F.explode(months_spanned("since", last_month)))
        .select(
            "account_id",
            F.last_day("month").alias("month_end"),
            "stock_id",
            "remaining_units",
        )
        .filter(months.contains("month_end"))
    )


def store_month_end_holdings(
    registry: Registry, path: str, months: Period
) -> DataFrame:
    """Overwrite the month-end partitions for ``months`` and return the full table."""
    # Rebalance to avoid small files: every task has rows for every month.
    holdings = month_end_holdings(registry, months).hint("rebalance", "month_end")
    return replace_date_partitions(
        holdings, path, "month_end", covered=months.month_ends()
    )


def investor_portfolio_value(registry: Registry, cutoff: date) -> DataFrame:
    """Return each investor's portfolio value and largest fund by value as of the cutoff."""
    positions = (
        holding_accounts(registry, cutoff)
        .groupBy("investor_id", "fund_id")
        .agg(F.count("*").alias("accounts"), F.sum("remaining_units").alias("units"))
        .join(get_prices_as_of(registry, cutoff), "fund_id", "left")
        .withColumn("value", market_value(F.col("units"), F.col("price")))
    )
    is_priced = F.col("price").isNotNull()
    value_desc_key = F.when(is_priced, F.struct(-F.col("value"), "fund_id"))
    return positions.groupBy("investor_id").agg(
        F.sum("accounts").alias("holder_accounts"),
        F.sum(F.when(is_priced, 0).otherwise(F.col("accounts"))).alias(
            "unpriced_accounts"
        ),
        F.sum("value").alias("market_value"),
        F.min(value_desc_key)["fund_id"].alias("main_fund_id"),
    )


def manager_average_book(registry: Registry, period: Period) -> DataFrame:
    """Return each agent's assets under management, averaged over all calendar days in the period.

    Each unit delta is multiplied by the sum of daily prices over the rest of the period, so a
    balance needs only two rows (start and end) instead of one per day.
    """
    start = F.lit(period.start)
    end = F.lit(period.end)
    entries = get_registry_stock_entries(registry, period.end)
    spans = holding_spans(entries, period.end, F.greatest("stock_date", start))
    step = F.col("step")
    account_totals = (
        spans_to_deltas(spans.join(registry.accounts, "account_id"))
        .join(_remaining_price_sums(registry, period), ["fund_id", "day"], "left")
        .withColumn("value", F.col("remaining_units") * F.col("prices_to_come"))
        .groupBy("account_id", "investor_id")
        .agg(
            F.sum(step * (F.datediff(end, "day") + 1)).alias("days"),
            F.sum(F.when(step > 0, F.col("value")).otherwise(-F.col("value"))).alias(
                "value"
            ),
        )
    )
    return (
        with_investor(
            registry,
            account_totals,
            registry.investors.select("investor_id", "agent_id"),
        )
        .groupBy("agent_id")
        .agg(
            F.count("*").alias("holder_accounts"),
            F.sum("days").alias("holding_days"),
            (zero_if_null(F.sum("value")).cast("double") / period.days).alias(
                "average_assets"
            ),
        )
    )


def fund_unit_rollforward(registry: Registry) -> DataFrame:
    """Return opening, sold, dividend, redeemed and closing booked units per fund and month.

    Months with no orders are included if they fall between a fund's first and last active months.
    """
    kinds = {
        "sold_units": SELL,
        "dividend_units": DIVIDEND,
        "redeemed_units": SURRENDER,
    }
    monthly_movements = (
        registry.unit_orders.filter(is_booked() & F.col("business_date").isNotNull())
        .groupBy("account_id", order_month())
        .agg(
            *(
                F.sum(F.when(is_kind(kinds[name]), F.col("units"))).alias(name)
                for name in kinds
            )
        )
        .join(registry.accounts.dropna(subset="fund_id"), "account_id")
        .groupBy("fund_id", F.col("month_start").alias("active_month"))
        .agg(*(unit_total(name).alias(name) for name in kinds))
    )
    fund_window = Window.partitionBy("fund_id").orderBy("active_month")
    net_units = F.col("sold_units") + F.col("dividend_units") - F.col("redeemed_units")
    last_inactive_month = F.add_months(F.lead("active_month").over(fund_window), -1)
    is_active = F.col("month_start") == F.col("active_month")
    return (
        monthly_movements.withColumn(
            "closing_units", F.sum(net_units).over(fund_window).cast(UNIT_TOTAL)
        )
        .withColumn("last_month", F.coalesce(last_inactive_month, "active_month"))
        .withColumn(
            "month_start", F.explode(months_spanned("active_month", "last_month"))
        )
        .withColumns(
            {name: F.when(is_active, F.col(name)).otherwise(0) for name in kinds}
        )
        .withColumn(
            "opening_units", (F.col("closing_units") - net_units).cast(UNIT_TOTAL)
        )
        .select("fund_id", "month_start", "opening_units", *kinds, "closing_units")
    )


def _remaining_price_sums(registry: Registry, period: Period) -> DataFrame:
    """Sum each fund's daily prices from each day through the end of the period."""
    days = F.explode(F.sequence(F.lit(period.start), F.lit(period.end)))
    fund_days = (
        get_price_history(registry).select("fund_id").distinct().withColumn("day", days)
    )
    reverse_window = Window.partitionBy("fund_id").orderBy(F.desc("day"))
    # Limit precision so that multiplying by a balance preserves all eight decimal places.
    price_sum = F.sum("price").over(reverse_window).cast("decimal(19,4)")
    daily_prices = with_price_as_of(registry, fund_days, F.col("day"))
    return daily_prices.select("fund_id", "day", price_sum.alias("prices_to_come"))
