"""Purchases and redemptions by fund, plan, account and time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitbook.functions.codes import (
    CANCELLED,
    DISHONOURED,
    HONOURED,
    SELL,
    is_approved,
    is_kind,
    is_purchase,
    is_redemption,
    plan_label,
)
from unitbook.functions.dates import format_report_date, month_start
from unitbook.functions.numbers import (
    MONEY_TOTAL,
    format_indian,
    money_total,
    ratio,
    round_half_ceiling,
    zero_if_null,
)
from unitbook.operators.joins import join_parent
from unitbook.plans.balances import filter_orders_with_account
from unitbook.plans.calendar import calendar_bounds
from unitbook.plans.flows import (
    filter_purchases_and_redemptions,
    net_change,
    order_month,
    total_purchased,
    total_redeemed,
    with_account,
)
from unitbook.sources.registry import Registry
from unitbook.storage.scratch import materialise

_AMOUNT_COLUMNS = ("sell_amount", "surrender_amount")


def flow_rollup(registry: Registry) -> DataFrame:
    """Roll up flow amounts and distinct investor counts by fund, plan and month, with subtotals.

    ``total_level`` is the number of grouping columns rolled up from the right: 3 is the grand
    total.
    """
    rollup_cols = ["fund_id", "plan_label", "month_start"]
    return (
        _aggregate_flows(
            filter_purchases_and_redemptions(registry.unit_orders),
            "account_id",
            order_month(),
        )
        .join(registry.accounts, "account_id")
        .withColumn("plan_label", plan_label())
        .rollup(*rollup_cols)
        .agg(
            F.bit_count(F.grouping_id()).alias("total_level"),
            F.count_distinct("investor_id").alias("investor_count"),
            *(money_total(name).alias(name) for name in _AMOUNT_COLUMNS),
        )
        .select("total_level", *rollup_cols, "investor_count", *_AMOUNT_COLUMNS)
        .withColumn("net_amount", net_change(*_AMOUNT_COLUMNS))
    )


def month_to_date_flows(registry: Registry) -> DataFrame:
    """Return month-to-date flows per fund and business day, with the net amount a month earlier."""
    first_day, last_day = calendar_bounds(registry)
    all_days = F.sequence(F.add_months(month_start(first_day), -1), last_day)
    fund_days = registry.funds.select(
        "fund_id", F.explode(all_days).alias("business_date")
    )
    orders = with_account(
        filter_purchases_and_redemptions(registry.unit_orders), registry.accounts
    )
    daily_flows = fund_days.join(
        _aggregate_flows(orders, *fund_days.columns), fund_days.columns, "left"
    )

    mtd_window = Window.partitionBy("fund_id", month_start("business_date")).orderBy(
        "business_date"
    )
    mtd_flows = daily_flows.withColumns(
        {
            name: zero_if_null(F.sum(name).over(mtd_window)).cast(MONEY_TOTAL)
            for name in _AMOUNT_COLUMNS
        }
    ).withColumn("net_amount", net_change(*_AMOUNT_COLUMNS))
    previous_mtd_flows = mtd_flows.select(
        "fund_id",
        F.col("business_date").alias("month_ago"),
        F.col("net_amount").alias("previous_net_amount"),
    )
    return (
        mtd_flows.join(registry.business_days, "business_date", "left_semi")
        .withColumn("month_ago", F.add_months("business_date", -1))
        .join(previous_mtd_flows, ["fund_id", "month_ago"])
        .select(*mtd_flows.columns, "previous_net_amount")
    )


def rounded_account_flows(registry: Registry) -> DataFrame:
    """Return monthly flows per account, rounded to whole amounts and formatted for reports."""
    monthly_flows = (
        filter_purchases_and_redemptions(
            filter_orders_with_account(registry.unit_orders)
        )
        .groupBy("account_id", order_month())
        .agg(*_amount_totals(), F.max("business_date").alias("last_date"))
    )
    net_amount = net_change(*_AMOUNT_COLUMNS)
    return monthly_flows.select(
        "account_id",
        "month_start",
        round_half_ceiling(F.col("sell_amount")).alias("sell_rounded"),
        round_half_ceiling(F.col("surrender_amount")).alias("surrender_rounded"),
        round_half_ceiling(net_amount).alias("net_rounded"),
        format_indian(net_amount).alias("net_text"),
        format_report_date("last_date").alias("last_date_text"),
    )


def settlement_outcomes(registry: Registry) -> DataFrame:
    """Summarise each fund's monthly sell orders by settlement outcome.

    Only honoured orders are reported as sales.
    """
    settlement = F.col("settlement")
    outcome = (
        F.when(~is_approved().eqNullSafe(True), "unapproved")
        .when(settlement == HONOURED, "honoured")
        .when(settlement == DISHONOURED, "dishonoured")
        .when(settlement == CANCELLED, "cancelled")
        .otherwise("unsettled")
    )

    def has_outcome(*outcomes: str) -> Column:
        return F.col("outcome").isin(*outcomes)

    outcome_totals = [
        money_total(F.when(has_outcome(name), F.col("amount"))).alias(f"{name}_amount")
        for name in ("honoured", "dishonoured", "cancelled", "unsettled", "unapproved")
    ]
    dishonour_rate = ratio(
        F.count_if(has_outcome("dishonoured")),
        F.count_if(has_outcome("honoured", "dishonoured")),
    )
    sell_orders = registry.unit_orders.filter(
        is_kind(SELL) & F.col("business_date").isNotNull()
    )
    return (
        with_account(
            sell_orders.withColumn("outcome", outcome), registry.accounts, "left"
        )
        .groupBy("fund_id", order_month())
        .agg(
            F.count("*").alias("order_count"),
            *outcome_totals,
            dishonour_rate.alias("dishonour_rate"),
        )
    )


def fund_switches(registry: Registry, within_days: int = 7) -> DataFrame:
    """Match each redemption to its investor's first purchase of another fund in ``within_days``.

    For each investor and day, only the first purchase and the first in a different fund can match.
    These candidates are range-joined on date buckets, so a redemption joins to at most two
    purchases per day regardless of the investor's order volume.
    """
    orders = filter_purchases_and_redemptions(registry.unit_orders)
    accounts = registry.accounts.dropna(subset="fund_id")

    def to_date_bucket(day: Column | str) -> Column:
        return F.floor(F.unix_date(day) / (within_days + 1))

    investor_day_window = Window.partitionBy("investor_id", "bought_on").orderBy(
        "purchase_id"
    )
    purchases = (
        with_account(orders.filter(is_purchase()), accounts)
        .groupBy(
            "investor_id",
            F.col("business_date").alias("bought_on"),
            F.col("fund_id").alias("to_fund_id"),
        )
        .agg(
            F.min("order_id").alias("purchase_id"),
            F.min_by("amount", "order_id").alias("purchased_amount"),
        )
        .withColumn("place", F.row_number().over(investor_day_window))
        .filter(F.col("place") <= 2)
        .withColumn("bucket", to_date_bucket("bought_on"))
    )
    buckets = F.sequence(
        to_date_bucket("business_date"),
        to_date_bucket(F.date_add("business_date", within_days)),
    )
    redemptions = with_account(orders.filter(is_redemption()), accounts)
    redemptions = materialise(
        redemptions.select(
            "order_id", "investor_id", "fund_id", "business_date", "amount"
        ).withColumn("bucket", F.explode(buckets))
    )
    first_purchase = F.min(
        F.struct("days_between", "purchase_id", "to_fund_id", "purchased_amount")
    )
    return (
        join_parent(
            redemptions, purchases, ["investor_id", "bucket"], row_id="order_id"
        )
        .withColumn("days_between", F.datediff("bought_on", "business_date"))
        .filter(F.col("days_between").between(0, within_days))
        .filter(F.col("fund_id") != F.col("to_fund_id"))
        .groupBy("order_id", "investor_id", "fund_id", "amount")
        .agg(first_purchase.alias("first"))
        .select(
            F.col("order_id").alias("redemption_id"),
            "first.purchase_id",
            "investor_id",
            F.col("fund_id").alias("from_fund_id"),
            "first.to_fund_id",
            "first.days_between",
            F.col("amount").alias("redeemed_amount"),
            "first.purchased_amount",
        )
    )


def _amount_totals() -> list[Column]:
    return [
        total_purchased().alias("sell_amount"),
        total_redeemed().alias("surrender_amount"),
    ]


def _aggregate_flows(orders: DataFrame, *keys: Column | str) -> DataFrame:
    return orders.groupBy(*keys).agg(*_amount_totals())
