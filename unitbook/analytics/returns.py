"""Money-weighted returns, which make savings plans and lump sums comparable."""

from collections.abc import Callable
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitbook.functions.codes import is_booked, signed_amount, signed_units
from unitbook.functions.numbers import market_value, money_total, unit_total
from unitbook.plans.prices import get_prices_as_of
from unitbook.sources.registry import Registry

# Search bounds for the annual growth factor: a 99% loss to a 1,000% gain.
MIN_GROWTH = 0.01
MAX_GROWTH = 11.0
_BISECTION_STEPS = 48
_DAYS_PER_YEAR = 365


def money_weighted_return(registry: Registry, cutoff: date) -> DataFrame:
    """Find the annual growth factor that compounds each account's cash flows to its closing value.

    1.08 means 8% a year. The result is null if the account has units but no price, or if the
    search bounds do not bracket a root. Flows are netted per day first, so each account's cash
    flow array has at most one element per day.
    """
    years = F.datediff(F.lit(cutoff), "business_date") / _DAYS_PER_YEAR
    cash_flow = F.struct(
        years.alias("years"), F.col("paid_in").cast("double").alias("paid_in")
    )
    units = F.col("units")
    accounts = (
        registry.unit_orders.filter(is_booked() & (F.col("business_date") <= cutoff))
        .groupBy("account_id", "business_date")
        .agg(
            money_total(signed_amount()).alias("paid_in"),
            F.sum(signed_units()).alias("units"),
        )
        .groupBy("account_id")
        .agg(
            F.sort_array(F.collect_list(cash_flow)).alias("flows"),
            unit_total(units).alias("units"),
        )
        .join(registry.accounts, "account_id")
        .join(get_prices_as_of(registry, cutoff), "fund_id", "left")
        .withColumn(
            "closing_value",
            F.when(units > 0, market_value(units, F.col("price"))).otherwise(0),
        )
    )
    growth = _make_growth_solver()(
        "flows.years", "flows.paid_in", F.col("closing_value").cast("double")
    )
    return accounts.select("account_id", "closing_value", growth.alias("annual_growth"))


def _make_growth_solver() -> Callable[..., Column]:
    """Build an Arrow UDF that solves for a batch's growth factors by vectorised bisection.

    With native expressions, Spark would interpret each exponentiation in each step individually.
    The UDF is defined locally so that it is serialised by value and executors do not need this
    package installed.
    """

    @F.arrow_udf("double")
    def solve(
        years: pa.Array, cash_flows: pa.Array, closing_value: pa.Array
    ) -> pa.Array:
        closing = closing_value.to_numpy(zero_copy_only=False)
        account_indices = np.repeat(
            np.arange(len(closing)), years.value_lengths().to_numpy()
        )
        flow_years = years.flatten().to_numpy()
        amounts = cash_flows.flatten().to_numpy()

        def residual_sign(growth: np.ndarray) -> np.ndarray:
            compounded = amounts * np.exp(flow_years * np.log(growth)[account_indices])
            return np.sign(
                closing - np.bincount(account_indices, compounded, len(closing))
            )

        low = np.full(len(closing), MIN_GROWTH)
        high = np.full(len(closing), MAX_GROWTH)
        low_sign = residual_sign(low)
        has_root = low_sign * residual_sign(high) == -1
        for _ in range(_BISECTION_STEPS):
            mid = (low + high) / 2
            is_below_root = residual_sign(mid) == low_sign
            low = np.where(is_below_root, mid, low)
            high = np.where(is_below_root, high, mid)
        return pa.array((low + high) / 2, mask=~has_root)

    return solve
