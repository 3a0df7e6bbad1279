"""Backfill the daily report's KPIs for every historical business day in a single job.

Running the report once per day would rescan the full history each time. Instead, each KPI is
expressed as dated deltas: +1 on the day an entity starts to qualify and -1 on the day it stops.
The deltas are aggregated by day and then summed cumulatively, so the history is scanned once
regardless of how many days are requested.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitbook.functions.codes import is_approved, is_sip
from unitbook.functions.dates import month_start
from unitbook.functions.numbers import MONEY_TOTAL
from unitbook.operators.joins import union_by_name
from unitbook.period import ONE_DAY, Period
from unitbook.plans.account_facts import combine_facts, fact_aggregates, running_facts
from unitbook.plans.balances import unit_balance
from unitbook.plans.flows import (
    filter_purchases_and_redemptions,
    total_purchased,
    total_redeemed,
)
from unitbook.plans.holdings import holder_deltas, spans_to_deltas, with_investor
from unitbook.plans.openings import OpeningBalances, build_ledger_facts
from unitbook.reports.kpis import AMOUNT_KPIS, COUNT_KPIS, build_kpi_aggregates
from unitbook.sources.registry import Registry
from unitbook.storage.files import Folder
from unitbook.storage.scratch import materialise, scratch_scope
from unitbook.storage.snapshots import replace_table

# These two KPIs accumulate across months. The others reset to zero each month.
_CUMULATIVE_KPIS = ("total_investor", "total_sip_investor")
# These facts are aggregated over an account's full history, regardless of the reporting day.
_LIFETIME_FACTS = (
    "has_order",
    "has_approved_order",
    "net_change",
    "net_sides",
    "first_txn_date",
    "has_undated_txn",
)


def compute_kpi_history(
    registry: Registry, dates: Period | None = None, facts: DataFrame | None = None
) -> DataFrame:
    """Compute month-to-date KPIs for each business day in ``dates`` (default: all business days).

    ``facts`` defaults to the output of :func:`~unitbook.plans.openings.build_ledger_facts`.
    """
    facts = build_ledger_facts(registry) if facts is None else facts
    days = registry.business_days
    orders = registry.unit_orders
    if dates:
        months = Period(dates.start.replace(day=1), dates.end)
        days = days.filter(dates.contains("business_date"))
        orders = orders.filter(months.contains("business_date"))
        # Only totals are needed outside this range, so clamp dates to one day on either side.
        day = F.greatest("day", F.lit(months.start - ONE_DAY))
        facts = facts.withColumn("day", F.least(day, F.date_add(F.lit(months.end), 1)))
    accounts = materialise(
        _get_eligible_accounts(registry, _build_account_histories(facts))
    )
    deltas = union_by_name(
        days.select(
            F.col("business_date").alias("day"), F.lit(True).alias("is_wanted")
        ),
        _compute_holding_deltas(accounts),
        _compute_new_client_deltas(registry, accounts),
        _compute_plan_deltas(accounts),
        _compute_client_exit_deltas(accounts),
        _aggregate_daily_amounts(orders),
    )
    daily = deltas.groupBy("day").agg(
        F.bool_or("is_wanted").alias("is_wanted"), *build_kpi_aggregates()
    )

    # The data is down to one row per calendar day, so the unpartitioned window is small.
    cumulative_window = Window.orderBy("day")
    month_window = Window.partitionBy(month_start("day")).orderBy("day")
    kpi_columns = {
        name: F.sum(name).over(
            cumulative_window if name in _CUMULATIVE_KPIS else month_window
        )
        for name in COUNT_KPIS
    } | {name: F.sum(name).over(month_window).cast(MONEY_TOTAL) for name in AMOUNT_KPIS}
    requested_days = daily.withColumns(kpi_columns).filter("is_wanted")
    return requested_days.select(F.col("day").alias("period_end"), *kpi_columns)


def backfill_kpis(
    registry: Registry,
    path: str,
    dates: Period | None = None,
    balances_path: str | None = None,
) -> DataFrame:
    """Write :func:`compute_kpi_history` to ``path``, preserving existing rows outside ``dates``.

    The table has only one row per business day, so it is fully rewritten rather than partitioned.

    If ``balances_path`` is given, a full backfill or the first run saves opening balances there.
    A later run over ``dates`` resumes from the opening balances of its first month. If the ledger
    has changed before that month, it resumes from the latest unaffected month.
    """
    with scratch_scope():
        facts = None
        if balances_path:
            openings = OpeningBalances(registry, balances_path)
            can_resume = dates and openings.exists()
            facts = (
                openings.facts_from(dates.start) if can_resume else openings.rebuild()
            )
        history = compute_kpi_history(registry, dates, facts)
        if dates and Folder(registry.spark, path).recovered().exists():
            existing = registry.spark.read.schema(history.schema).parquet(path)
            history = existing.filter(~dates.contains("period_end")).unionByName(
                history
            )
        return replace_table(history, path)


def _build_account_histories(facts: DataFrame) -> DataFrame:
    """Aggregate each account's lifetime facts and collect its dated state changes.

    ``holding_steps`` tracks when the account holds units, and ``closing_steps`` when it is empty
    after an order posted in the same month. ``first_entries`` lists each month's first stock entry
    date. Facts are pre-aggregated by day, so window and array sizes are bounded by the number of
    calendar days, even for high-volume accounts.
    """
    by_day = Window.partitionBy("account_id").orderBy("day")
    month = month_start("day")
    entry_day = F.when(F.col("snapshot_id").isNotNull(), F.col("day"))
    daily = combine_facts(facts, by=["day"]).withColumn("entry_day", entry_day)
    is_empty = unit_balance(F.col("held_change"), F.col("held_sides")) == 0
    states = running_facts(daily, by_day, but=_LIFETIME_FACTS).withColumns(
        {
            "holds": (F.col("snapshot_units") > 0).eqNullSafe(True).cast("int"),
            "closed_in": F.when(
                is_empty & (F.col("last_posted_order_date") >= month), month
            ),
        }
    )

    def to_delta_event(delta: Column) -> Column:
        return F.when(delta != 0, F.struct("day", delta.alias("step")))

    was_closed = F.lag("closed_in").over(by_day).eqNullSafe(month)
    prev_entry_day = F.max("entry_day").over(
        by_day.rowsBetween(Window.unboundedPreceding, -1)
    )
    events = {
        "holding_steps": to_delta_event(
            F.col("holds") - F.lag("holds", default=0).over(by_day)
        ),
        "closing_steps": to_delta_event(
            F.col("closed_in").isNotNull().cast("int") - was_closed.cast("int")
        ),
        "first_entries": F.when(
            ~(prev_entry_day >= month).eqNullSafe(True), F.col("entry_day")
        ),
    }
    aggregates = [
        *fact_aggregates(_LIFETIME_FACTS),
        *(F.collect_list(name).alias(name) for name in events),
    ]
    return states.withColumns(events).groupBy("account_id").agg(*aggregates)


def _get_eligible_accounts(registry: Registry, histories: DataFrame) -> DataFrame:
    """Return the accounts that have at least one order and a known investor."""
    accounts = registry.accounts.join(histories.filter("has_order"), "account_id")
    return with_investor(registry, accounts, registry.investors).select(
        "investor_id",
        "client_code",
        "opened_on",
        "registered_on",
        "has_approved_order",
        "holding_steps",
        "closing_steps",
        "first_entries",
        unit_balance(F.col("net_change"), F.col("net_sides")).alias("net_units"),
        F.when(~F.col("has_undated_txn"), F.col("first_txn_date")).alias(
            "first_paid_on"
        ),
        is_sip().alias("is_sip"),
        is_approved().alias("is_approved"),
    )


def _compute_holding_deltas(accounts: DataFrame) -> DataFrame:
    """Compute deltas for the number of holders and their savings plans.

    Changes dated before an investor's registration take effect on the registration date.
    """
    deltas = (
        accounts.filter(F.col("is_approved") & F.col("registered_on").isNotNull())
        .select("*", F.inline("holding_steps"))
        .select(
            "investor_id",
            "is_sip",
            F.greatest("day", "registered_on").alias("day"),
            "step",
        )
    )
    return union_by_name(
        holder_deltas(deltas).select("day", F.col("step").alias("total_investor")),
        deltas.filter("is_sip").select(
            "day", F.col("step").alias("total_sip_investor")
        ),
    )


def _compute_new_client_deltas(registry: Registry, accounts: DataFrame) -> DataFrame:
    """Emit +1 when a client opens their first qualifying account in an investor's first month."""
    first_opened = registry.accounts.groupBy("investor_id").agg(
        F.min("opened_on").alias("first")
    )
    return (
        accounts.filter(F.col("has_approved_order") & F.col("client_code").isNotNull())
        .groupBy("investor_id")
        .agg(
            F.any_value("client_code").alias("client_code"),
            F.min("opened_on").alias("day"),
        )
        .join(first_opened, "investor_id")
        .filter(month_start("day") == month_start("first"))
        .groupBy("client_code", month_start("day"))
        .agg(F.min("day").alias("day"))
        .select("day", F.lit(1).alias("new_added_investor"))
    )


def _compute_plan_deltas(accounts: DataFrame) -> DataFrame:
    """Compute deltas for the number of new and closed savings plans."""
    plans = accounts.filter("is_sip")
    return union_by_name(
        plans.select("first_paid_on", F.lit(1))
        .toDF("day", "new_added_sip_investor")
        .dropna(),
        plans.select(F.inline("closing_steps")).toDF(
            "day", "no_of_full_surrender_sip_investor"
        ),
    )


def _compute_client_exit_deltas(accounts: DataFrame) -> DataFrame:
    """Compute deltas for the number of fully exited clients.

    Within each month, a client counts as exited from the first stock entry on an account with zero
    net units until the first entry on an account with positive net units.
    """
    exit_spans = (
        accounts.filter(F.col("is_approved") & F.col("client_code").isNotNull())
        .select("client_code", "net_units", F.explode("first_entries").alias("day"))
        .groupBy("client_code", month_start("day").alias("month"))
        .agg(
            F.min(F.when(F.col("net_units") == 0, F.col("day"))).alias("since"),
            F.min(F.when(F.col("net_units") > 0, F.col("day"))).alias("until"),
        )
        .filter(F.coalesce(F.col("since") < F.col("until"), F.col("since").isNotNull()))
    )
    return spans_to_deltas(exit_spans).select(
        "day", F.col("step").alias("no_of_full_surrender_investor")
    )


def _aggregate_daily_amounts(orders: DataFrame) -> DataFrame:
    return (
        filter_purchases_and_redemptions(orders)
        .groupBy(F.col("business_date").alias("day"))
        .agg(
            total_purchased().alias("total_sell_amount"),
            total_redeemed().alias("total_surrender_amount"),
        )
    )
