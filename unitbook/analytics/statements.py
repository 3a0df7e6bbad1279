"""Account statements, tax lots and cost basis, computed from each account's booked orders.

Orders are sorted by date, then by id. Each job uses running sums, minima and maxima instead of
iterating over an account's orders, so a large pooled account is distributed across many tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitbook.functions.codes import (
    SURRENDER,
    is_booked,
    is_kind,
    signed_amount,
    signed_units,
)
from unitbook.functions.numbers import (
    MONEY_TOTAL,
    UNIT_TOTAL,
    money_total,
    ratio,
    unit_total,
    zero_if_null,
)
from unitbook.operators.groups import Groups, apply_over_groups, with_measures
from unitbook.operators.joins import union_by_name
from unitbook.operators.measures import (
    running_count,
    running_max,
    running_min,
    running_sum,
)
from unitbook.plans.flows import net_change
from unitbook.sources.registry import Registry
from unitbook.sources.schemas import UNIT_ORDERS
from unitbook.storage.scratch import materialise

_ACCOUNT_KEY = ["account_id"]
_SORT_COLUMNS = ["business_date", "order_id"]


def account_statement(registry: Registry) -> DataFrame:
    """Return a numbered line per booked order with the running unit balance and net investment."""
    lines = _booked_orders(registry).select(
        *_ACCOUNT_KEY,
        *_SORT_COLUMNS,
        zero_if_null(signed_units()).alias("unit_change"),
        zero_if_null(signed_amount()).alias("invested"),
    )
    running_totals = with_measures(
        lines,
        _ACCOUNT_KEY,
        _SORT_COLUMNS,
        registry.statistics(UNIT_ORDERS),
        line_no=running_count(),
        running_units=running_sum(F.col("unit_change")),
        running_invested=running_sum(F.col("invested")),
    )
    return running_totals.select(
        "order_id",
        "account_id",
        "business_date",
        "line_no",
        "unit_change",
        F.col("running_units").cast(UNIT_TOTAL),
        F.col("running_invested").cast(MONEY_TOTAL),
    )


def fifo_redemption_lots(registry: Registry) -> DataFrame:
    """Match redeemed units to purchase and dividend lots in FIFO order.

    ``cost`` and ``proceeds`` are the two orders' amounts, prorated by the matched units.
    ``days_held`` is negative if an account redeemed units before acquiring them.
    """
    return _match_fifo_lots(registry).drop("redeemed_on")


def realized_gains_by_year(registry: Registry, long_term_days: int = 365) -> DataFrame:
    """Compute FIFO realized gains per investor and year for tax reporting.

    ``term`` is ``long`` for units held more than ``long_term_days`` and ``short`` otherwise. Units
    redeemed before they were acquired are ``uncovered`` and have no gain, so a later purchase
    never restates a prior year. If either order has a null amount, the units are counted as
    ``unpriced_units`` and excluded from cost and proceeds.
    """
    units = F.col("units")
    is_priced = F.col("cost").isNotNull() & F.col("proceeds").isNotNull()
    measures = {
        "units": units,
        "unpriced_units": F.when(~is_priced, units),
        "cost": F.when(is_priced, F.col("cost").cast("decimal(19,2)")),
        "proceeds": F.when(is_priced, F.col("proceeds").cast("decimal(19,2)")),
    }
    term = F.when(F.col("days_held") > long_term_days, "long").otherwise("short")
    covered = materialise(
        _match_fifo_lots(registry)
        .filter(F.col("days_held") >= 0)
        .groupBy("account_id", F.year("redeemed_on").alias("year"), term.alias("term"))
        .agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))
    )
    redeemed = (
        _unit_movements(registry)
        .filter("is_out")
        .withColumn("year", F.year("business_date"))
    )
    uncovered = (
        union_by_name(redeemed, covered.withColumn("units", -units))
        .groupBy("account_id", "year", F.lit("uncovered").alias("term"))
        .agg(F.sum(units).alias("units"))
        .filter(units > 0)
    )
    return (
        union_by_name(covered, uncovered)
        .join(registry.accounts, "account_id")
        .groupBy("investor_id", "year", "term")
        .agg(
            *(unit_total(name).alias(name) for name in ("units", "unpriced_units")),
            *(money_total(name).alias(name) for name in ("cost", "proceeds")),
        )
        .withColumn("gain", net_change("proceeds", "cost"))
    )


def average_cost_basis(registry: Registry) -> DataFrame:
    """Compute the moving-average cost basis of each account's remaining units.

    A redemption reduces cost and units by the same fraction, and one that exceeds the balance
    reduces both to zero. The balance is therefore the running sum of units, offset by its largest
    deficit so far. Each purchase's cost is scaled by the product of the fractions retained after
    later redemptions, computed as a reverse running sum of logarithms.
    """
    is_out, units = F.col("is_out"), F.col("units")
    unit_change = F.when(is_out, -units).otherwise(units)
    cost = F.when(
        ~is_out & (F.col("amount") > 0), F.col("amount").cast("double")
    ).otherwise(0.0)

    def get_shortfall(min_net_units: Column) -> Column:
        return F.greatest(-min_net_units, F.lit(0))

    def compute_cost_basis(accounts: Groups) -> DataFrame:
        units_held = F.col("net") + get_shortfall(F.col("lowest"))
        log_fraction_retained = (
            F.when(~is_out, 0.0)
            .when(units_held == 0, float("-inf"))
            .otherwise(-F.log1p(ratio(units, units_held)))
        )
        orders = (
            accounts.with_measures(net=running_sum(unit_change))
            .with_measures(lowest=running_min(F.col("net")))
            .with_measures(log_kept=running_sum(log_fraction_retained, backwards=True))
        )
        return orders.rows.groupBy("account_id").agg(
            (F.sum(unit_change) + get_shortfall(F.min("net")))
            .cast(UNIT_TOTAL)
            .alias("units_left"),
            F.sum(cost * F.exp("log_kept")).alias("cost_basis"),
        )

    cost_bases = _apply_over_unit_movements(registry, compute_cost_basis)
    return cost_bases.withColumn(
        "average_cost", ratio(F.col("cost_basis"), F.col("units_left"))
    )


def _match_fifo_lots(registry: Registry) -> DataFrame:
    """Return one row per (redemption, lot) pair matched in FIFO order.

    Lots and redemptions are each mapped to consecutive intervals of cumulative units. Every overlap
    begins at the start of an interval, so it is enough to scan those start points and pair the
    latest lot with the latest redemption. Units redeemed beyond the last lot are left unmatched.
    """
    is_out, units = F.col("is_out"), F.col("units")

    def match_intervals(accounts: Groups) -> DataFrame:
        running_totals = accounts.with_measures(
            gained=running_sum(F.when(is_out, 0).otherwise(units)),
            redeemed=running_sum(F.when(is_out, units).otherwise(0)),
        )
        end = F.when(is_out, F.col("redeemed")).otherwise(F.col("gained"))
        intervals = running_totals.transform(
            lambda df: df.withColumns({"start": end - units, "end": end}).drop(
                "gained", "redeemed"
            )
        )
        interval = F.struct("end", "order_id", "business_date", "units", "amount")
        paired = intervals.reordered(["start", "is_out"]).with_measures(
            lot=running_max(F.when(~is_out, interval)),
            redemption=running_max(F.when(is_out, interval)),
        )
        overlap = F.least("lot.end", "redemption.end") - F.col("start")
        return paired.rows.select(
            "account_id", "lot", "redemption", overlap.alias("overlap")
        ).dropna(subset=["lot", "redemption"])

    def prorate_amount(order_col: str) -> Column:
        fraction = ratio(F.col("overlap"), F.col(f"{order_col}.units"))
        return F.col(f"{order_col}.amount").cast("double") * fraction

    matches = _apply_over_unit_movements(registry, match_intervals)
    return matches.filter(F.col("overlap") > 0).select(
        F.col("redemption.order_id").alias("redemption_id"),
        F.col("lot.order_id").alias("lot_id"),
        "account_id",
        F.col("overlap").cast("decimal(18,4)").alias("units"),
        F.datediff("redemption.business_date", "lot.business_date").alias("days_held"),
        prorate_amount("lot").alias("cost"),
        prorate_amount("redemption").alias("proceeds"),
        F.col("redemption.business_date").alias("redeemed_on"),
    )


def _booked_orders(registry: Registry) -> DataFrame:
    return registry.unit_orders.filter(is_booked()).dropna(
        subset=["account_id", "business_date"]
    )


def _unit_movements(registry: Registry) -> DataFrame:
    movements = _booked_orders(registry).filter(F.col("units") > 0)
    is_out = is_kind(SURRENDER).alias("is_out")
    return movements.select(*_ACCOUNT_KEY, *_SORT_COLUMNS, is_out, "units", "amount")


def _apply_over_unit_movements(
    registry: Registry, func: Callable[[Groups], DataFrame]
) -> DataFrame:
    stats = registry.statistics(UNIT_ORDERS)
    return apply_over_groups(
        _unit_movements(registry), _ACCOUNT_KEY, _SORT_COLUMNS, func, stats
    )
