"""Daily sales and redemption totals as of each report run, compared with their current values.

Orders are never joined to run dates. Each order version is valid for a contiguous range of runs, so
it emits a delta at the first run and a reversal after the last. The deltas are aggregated by date
before being joined to the runs, so the size of that join depends only on the calendar.
"""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitbook.functions.codes import DELETE, INSERT, is_purchase, is_redemption
from unitbook.functions.dates import month_start
from unitbook.functions.numbers import count_total, money_total
from unitbook.operators.groups import Groups, apply_over_groups
from unitbook.operators.joins import union_by_name
from unitbook.operators.measures import next_value, running_max, running_min
from unitbook.period import ONE_DAY, Period
from unitbook.plans.calendar import previous_business_date, reporting_periods
from unitbook.plans.flows import filter_purchases_and_redemptions
from unitbook.sources.registry import Registry

# When the daily report runs, in UTC.
RUN_TIME = time(15, 45)

_AMOUNT_COLUMNS = (
    "published_sell",
    "published_surrender",
    "current_sell",
    "current_surrender",
)
_RESTATED_COLUMN = "restated_orders"
_METRIC_COLUMNS = (*_AMOUNT_COLUMNS, _RESTATED_COLUMN)
_MICROSECOND = timedelta(microseconds=1)


def compute_flows_as_published(
    registry: Registry, run_dates: Period, run_time: time = RUN_TIME
) -> DataFrame:
    """Compute as-published and current sales and redemptions for each run's reporting period.

    As of a run, an order takes its values from the highest change id recorded by then, falling
    back to ``unit_orders``. ``restated_orders`` counts the orders whose contribution to either
    total has changed since. Run dates with no prior business day are omitted. ``run_time`` is in
    UTC unless it is timezone-aware.
    """
    first_period_end = (
        previous_business_date(registry, run_dates.start) or run_dates.start
    )
    covered_period = Period(Period.month_to_date(first_period_end).start, run_dates.end)
    deltas = _entries(
        _build_flow_versions(registry, covered_period, run_dates, run_time), run_dates
    )
    runs = reporting_periods(registry, run_dates)
    join_conditions = [
        month_start("business_date") == F.col("period_start"),
        F.col("business_date") <= F.col("period_end"),
        F.col("known_on") <= F.col("run_date"),
    ]
    totals = [money_total(name).alias(name) for name in _AMOUNT_COLUMNS]
    return (
        union_by_name(runs, runs.join(deltas, join_conditions))
        .groupBy("run_date", "period_end")
        .agg(*totals, count_total(_RESTATED_COLUMN).alias(_RESTATED_COLUMN))
    )


def _build_flow_versions(
    registry: Registry, covered_period: Period, run_dates: Period, run_time: time
) -> DataFrame:
    """Build each order's flow versions, with validity range ``[since, until)`` and latest flow.

    The flow is null when the order contributes nothing to the covered period, which is equivalent
    to the order being absent. Such stored orders are therefore filtered out on read.
    """
    in_scope = covered_period.contains("business_date") & (F.col("amount") != 0)
    base_orders = (
        filter_purchases_and_redemptions(registry.unit_orders)
        .filter(in_scope)
        .withColumn("change_type", F.lit(INSERT))
    )
    flow = F.struct(
        "business_date",
        F.when(is_purchase(), F.col("amount")).alias("sell"),
        F.when(is_redemption(), F.col("amount")).alias("surrender"),
    )
    has_flow = (
        (F.col("change_type") != DELETE) & (is_purchase() | is_redemption()) & in_scope
    )
    flow_columns = ["order_id", F.when(has_flow, flow).alias("flow")]
    known_on = _first_run_at_or_after("changed_at", run_dates, run_time).alias(
        "known_on"
    )
    versions = union_by_name(
        base_orders.select(*flow_columns, F.lit(run_dates.start).alias("known_on")),
        registry.order_changes.select(*flow_columns, known_on, "change_id").distinct(),
    )

    def add_validity_range(orders: Groups) -> DataFrame:
        # A version expires once any higher change id is visible, regardless of timestamp order.
        with_valid_from = orders.with_measures(
            since=running_min(F.col("known_on"), backwards=True),
            last=running_max(F.struct("change_id", "flow"), backwards=True),
        )
        return with_valid_from.with_measures(until=next_value(F.col("since"))).rows

    return apply_over_groups(versions, ["order_id"], ["change_id"], add_validity_range)


def _first_run_at_or_after(column: str, run_dates: Period, run_time: time) -> Column:
    """Return the first run date at or after a timestamp, or else the day after the last run."""
    first_run = datetime.combine(run_dates.start, run_time, run_time.tzinfo or UTC)
    elapsed_micros = F.unix_micros(column) - F.unix_micros(F.lit(first_run))
    day_offset = F.ceil(elapsed_micros / (ONE_DAY // _MICROSECOND))
    clamped_offset = F.least(F.greatest(day_offset, F.lit(0)), F.lit(run_dates.days))
    return F.date_add(F.lit(run_dates.start), clamped_offset.cast("int"))


def _entries(versions: DataFrame, run_dates: Period) -> DataFrame:
    """Aggregate metric deltas by business date and the run that first sees them (``known_on``).

    An order counts as restated once for its published flow and once for its current flow. When a
    report covers both flows, the count is reduced by one, or by two if their amounts match.
    """
    published_flow = F.col("flow")
    current_flow = F.col("last.flow")
    valid_until = F.col("until")
    same_month = month_start(published_flow.business_date) == month_start(
        current_flow.business_date
    )
    overlap_start = F.when(
        same_month, F.greatest(published_flow.business_date, current_flow.business_date)
    )
    amounts_match = published_flow.sell.eqNullSafe(
        current_flow.sell
    ) & published_flow.surrender.eqNullSafe(current_flow.surrender)
    one = F.lit(1)

    published_metrics = {
        "published_sell": published_flow.sell,
        "published_surrender": published_flow.surrender,
        _RESTATED_COLUMN: one,
    }
    current_metrics = {
        "current_sell": current_flow.sell,
        "current_surrender": current_flow.surrender,
        _RESTATED_COLUMN: one,
    }
    overlap_adjustment = {_RESTATED_COLUMN: F.when(amounts_match, -2).otherwise(-1)}
    deltas = F.array(
        _build_delta_struct(
            F.when(valid_until.isNull(), current_flow.business_date),
            run_dates.start,
            current_metrics,
        ),
        _build_delta_struct(
            published_flow.business_date, F.col("since"), published_metrics
        ),
        _build_delta_struct(
            published_flow.business_date, valid_until, published_metrics, sign=-1
        ),
        _build_delta_struct(overlap_start, F.col("since"), overlap_adjustment),
        _build_delta_struct(overlap_start, valid_until, overlap_adjustment, sign=-1),
    )
    date_columns = ["business_date", "known_on"]
    deltas_df = versions.select(F.inline(deltas)).dropna(subset=date_columns)
    return deltas_df.groupBy(*date_columns).agg(
        *(F.sum(name).alias(name) for name in _METRIC_COLUMNS)
    )


def _build_delta_struct(
    business_date: Column,
    known_on: Column | date,
    metrics: dict[str, Column],
    sign: int = 1,
) -> Column:
    values = (
        (F.lit(metrics.get(name, 0)) * sign).alias(name) for name in _METRIC_COLUMNS
    )
    date_columns = business_date.alias("business_date"), F.lit(known_on).alias(
        "known_on"
    )
    return F.struct(*date_columns, *values)
