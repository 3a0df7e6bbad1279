"""Fund holder analytics: top holders, concentration, overlap, demographics and churn."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from unitbook.functions.codes import SELL, SURRENDER, is_kind
from unitbook.functions.dates import age_years, month_diff
from unitbook.functions.numbers import count_total, ratio
from unitbook.functions.text import client_name
from unitbook.operators.groups import Groups, apply_over_groups
from unitbook.operators.joins import join_summary, union_by_name
from unitbook.operators.measures import is_median_row, running_count, running_sum
from unitbook.period import Period
from unitbook.plans.holdings import (
    active_holders,
    get_registry_stock_entries,
    fund_holdings,
    holder_deltas,
    holding_accounts,
    holding_spans,
    holding_deltas,
)
from unitbook.plans.portfolios import (
    count_common_holders,
    count_portfolios,
    build_portfolios,
)
from unitbook.sources.registry import Registry
from unitbook.storage.scratch import materialise


def top_holders_per_fund(
    registry: Registry, cutoff: date, top_n: int = 10
) -> DataFrame:
    """Return each fund's largest holders and their share of its units, breaking ties by lowest id.

    Filtering directly after ranking lets Spark keep only each task's top rows before the shuffle,
    so no single task receives all of a fund's holders.
    """
    holdings = fund_holdings(registry, cutoff)
    fund_totals = holdings.groupBy("fund_id").agg(F.sum("units").alias("fund_units"))
    rank_window = Window.partitionBy("fund_id").orderBy(F.desc("units"), "investor_id")
    return (
        holdings.withColumn("holder_rank", F.row_number().over(rank_window))
        .filter(F.col("holder_rank") <= top_n)
        .join(fund_totals, "fund_id")
        .join(registry.investors, "investor_id", "left")
        .select(
            "fund_id",
            "holder_rank",
            "investor_id",
            client_name().alias("client_name"),
            "units",
            ratio(F.col("units"), F.col("fund_units")).alias("fund_share"),
        )
    )


def holder_concentration(registry: Registry, cutoff: date) -> DataFrame:
    """Return each fund's median holding, fewest holders owning half its units, and Gini index.

    All three are computed exactly from ranked holdings. In the sum of pairwise differences, the
    ``i``-th smallest of ``n`` holdings has weight ``2i - n - 1``, so no self-join is needed.
    """
    rank = F.col("rank")
    holders = F.col("holders")
    units = F.col("units")

    def compute_concentration(fund_groups: Groups) -> DataFrame:
        with_fund_totals = fund_groups.with_totals(
            holders=F.count("*"), fund_units=F.sum(units)
        )
        ranked = with_fund_totals.with_measures(
            rank=running_count(), units_so_far=running_sum(units)
        )
        # Count a holding in holders_for_half if all larger holdings sum to less than half the fund.
        larger_holdings_units = F.col("fund_units") - F.col("units_so_far")
        pairwise_diff_sum = F.sum((2 * rank - holders - 1) * units)
        return ranked.rows.groupBy("fund_id", "holders").agg(
            F.avg(F.when(is_median_row(rank, holders), units))
            .cast("double")
            .alias("median_units"),
            F.count_if(larger_holdings_units < F.col("units_so_far")).alias(
                "holders_for_half"
            ),
            (ratio(pairwise_diff_sum, F.sum(units)) / holders).alias("gini"),
        )

    holdings = materialise(fund_holdings(registry, cutoff))
    return apply_over_groups(
        holdings, ["fund_id"], ["units", "investor_id"], compute_concentration
    )


def fund_holder_overlap(registry: Registry, cutoff: date) -> DataFrame:
    """Return the common holder count and Jaccard similarity for each pair of funds."""
    holdings = holding_accounts(registry, cutoff).dropna(subset="fund_id")
    fund_pairs = materialise(
        count_common_holders(count_portfolios(build_portfolios(holdings)))
    )
    holder_counts = fund_pairs.filter(F.col("fund_a") == F.col("fund_b")).select(
        "fund_a", "common_holders"
    )
    union_size = F.col("holders_a") + F.col("holders_b") - F.col("common_holders")
    return (
        fund_pairs.filter(F.col("fund_a") < F.col("fund_b"))
        .join(holder_counts.toDF("fund_a", "holders_a"), "fund_a")
        .join(holder_counts.toDF("fund_b", "holders_b"), "fund_b")
        .select("fund_a", "fund_b", "holders_a", "holders_b", "common_holders")
        .withColumn("overlap", ratio(F.col("common_holders"), union_size))
    )


def demographic_breakdown(
    registry: Registry, cutoff: date, run_date: date
) -> DataFrame:
    """Count holders as of the cutoff by ten-year age band, gender and occupation."""
    gender_initial = F.upper(F.substring("gender", 1, 1))
    age_band = F.floor(age_years("birth_date", F.lit(run_date)) / 10) * 10
    segments = (
        active_holders(registry, cutoff)
        .join(registry.occupations, "occupation_id", "left")
        .groupBy(
            age_band.cast("int").alias("age_band"),
            F.when(gender_initial.isin("M", "F"), gender_initial).alias("gender"),
            "occupation",
        )
        .agg(
            F.count("*").alias("holders"),
            F.sum("holder_accounts").alias("holder_accounts"),
            F.sum("sip_accounts").alias("sip_accounts"),
        )
    )
    # An unpartitioned window is safe here: at most one row per age band, gender and occupation.
    total_holders = F.sum("holders").over(Window.partitionBy())
    return segments.withColumn("holder_share", ratio(F.col("holders"), total_holders))


def dormant_holdings(registry: Registry, period: Period) -> DataFrame:
    """Return accounts with units at the end of ``period`` whose investor was inactive during it.

    Purchase and redemption orders of any status, on any of the investor's accounts, count as
    activity. Dividends do not.
    """
    activity_filter = is_kind(SELL, SURRENDER) & (F.col("business_date") <= period.end)
    last_activity = (
        registry.unit_orders.filter(activity_filter)
        .groupBy("account_id")
        .agg(F.max("business_date").alias("business_date"))
        .join(registry.accounts, "account_id")
        .groupBy("investor_id")
        .agg(F.max("business_date").alias("last_dealing_date"))
    )
    last_dealing_date = F.col("last_dealing_date")
    return (
        join_summary(
            holding_accounts(registry, period.end), last_activity, "investor_id", "left"
        )
        .filter(last_dealing_date.isNull() | (last_dealing_date < period.start))
        .select("account_id", "investor_id", "remaining_units", last_dealing_date)
        .withColumn("idle_months", month_diff(last_dealing_date, F.lit(period.end)))
    )


def investor_movement_monthly(registry: Registry, months: Period) -> DataFrame:
    """Count total, first-time, returning and departed holders at each month end.

    Only month ends in ``months`` are considered, so all holders at the first count as first-time.
    """
    next_month_end = F.last_day(F.greatest("stock_date", F.lit(months.start)))
    entries = get_registry_stock_entries(registry, months.end)
    account_deltas = holding_deltas(holding_spans(entries, months.end, next_month_end))
    investor_deltas = holder_deltas(
        account_deltas.join(registry.accounts, "account_id")
    )
    month_ends = F.explode(F.lit(months.month_ends()).cast("array<date>"))
    calendar = registry.spark.range(1, numPartitions=1).select(month_ends.alias("day"))
    starts_holding = F.col("step") > 0
    monthly_changes = (
        union_by_name(calendar, investor_deltas.filter(months.contains("day")))
        .groupBy(F.col("day").alias("month_end"))
        .agg(
            count_total("step").alias("change"),
            F.count_if(starts_holding & F.col("is_first")).alias("first_time"),
            F.count_if(starts_holding & ~F.col("is_first")).alias("returned"),
            F.count_if(~starts_holding).alias("departed"),
        )
    )
    # An unpartitioned window is safe here: one row per month.
    holders = F.sum("change").over(Window.orderBy("month_end")).alias("holders")
    return monthly_changes.select(
        "month_end", holders, "first_time", "returned", "departed"
    )
