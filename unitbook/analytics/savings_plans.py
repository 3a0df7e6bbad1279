"""Savings plan (SIP) cohort retention, payment streaks and arrears."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitbook.functions.codes import DISHONOURED, SELL, is_kind, is_purchase, is_sip
from unitbook.functions.dates import month_diff
from unitbook.functions.numbers import money_total, ratio
from unitbook.plans.flows import order_month
from unitbook.plans.holdings import holding_accounts
from unitbook.sources.registry import Registry


def sip_cohort_retention(registry: Registry, cutoff: date) -> DataFrame:
    """Compute monthly savings plan retention by first-payment cohort, up to ``cutoff``."""
    cohort_month = F.min("month_start").over(Window.partitionBy("account_id"))
    payer_counts = (
        _paid_months(registry, F.col("business_date") <= cutoff)
        .withColumn("cohort_month", cohort_month)
        .groupBy(
            "cohort_month",
            month_diff("cohort_month", "month_start").alias("paid_after"),
        )
        .agg(F.count("*").alias("payers"))
    )
    # Fill gaps by exploding each month with payers over the following months that have none.
    cohort_window = Window.partitionBy("cohort_month").orderBy("paid_after")
    max_month_offset = month_diff("cohort_month", F.lit(cutoff))
    payers = F.when(
        F.col("months_since") == F.col("paid_after"), F.col("payers")
    ).otherwise(0)
    return (
        payer_counts.withColumn("cohort_size", F.first("payers").over(cohort_window))
        .withColumn(
            "covers",
            F.coalesce(F.lead("paid_after").over(cohort_window) - 1, max_month_offset),
        )
        .withColumn("months_since", F.explode(F.sequence("paid_after", "covers")))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            payers.alias("paying_accounts"),
        )
        .withColumn("retention", ratio(F.col("paying_accounts"), F.col("cohort_size")))
    )


def sip_payment_streaks(registry: Registry) -> DataFrame:
    """Return each plan's streaks of consecutive paid months and the months missed between them."""
    account_window = Window.partitionBy("account_id").orderBy("month_start")
    # Gaps and islands: the month minus its row number is constant within a streak.
    streak_key = F.add_months("month_start", -F.row_number().over(account_window))
    next_start = F.lead("first_month").over(
        Window.partitionBy("account_id").orderBy("first_month")
    )
    return (
        _paid_months(registry, F.col("business_date").isNotNull())
        .withColumn("streak", streak_key)
        .groupBy("account_id", "streak")
        .agg(
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
            F.count("*").cast("int").alias("months_paid"),
            money_total("amount").alias("paid_amount"),
        )
        .drop("streak")
        .withColumn("months_missed_after", month_diff("last_month", next_start) - 1)
    )


def sip_arrears(registry: Registry, cutoff: date) -> DataFrame:
    """Return plans that still hold units but have missed at least one full month, for follow-up.

    ``months_missed`` counts complete calendar months between the last payment and the cutoff.
    ``payment_failed`` distinguishes plans with a later dishonoured payment from those whose
    investor stopped paying. Plans that were never paid are excluded.
    """
    paid_on = F.when(is_purchase(), F.col("business_date"))
    dishonoured_on = F.when(F.col("settlement") == DISHONOURED, F.col("business_date"))
    overdue = (
        registry.unit_orders.filter(is_kind(SELL) & (F.col("business_date") <= cutoff))
        .groupBy("account_id")
        .agg(
            F.max(paid_on).alias("last_paid_on"),
            (month_diff(F.max(paid_on), F.date_add(F.lit(cutoff), 1)) - 1).alias(
                "months_missed"
            ),
            (F.max(dishonoured_on) > F.max(paid_on))
            .eqNullSafe(True)
            .alias("payment_failed"),
        )
        .filter(F.col("months_missed") > 0)
    )
    plans = holding_accounts(registry, cutoff).filter(is_sip())
    return plans.select("account_id", "investor_id", "remaining_units").join(
        overdue, "account_id"
    )


def _paid_months(registry: Registry, date_filter: Column) -> DataFrame:
    """Aggregate purchases to one row per plan and month, which keeps window partitions small."""
    return (
        registry.unit_orders.filter(is_purchase() & date_filter)
        .groupBy("account_id", order_month())
        .agg(F.sum("amount").alias("amount"))
        .join(registry.accounts.filter(is_sip()).select("account_id"), "account_id")
    )
