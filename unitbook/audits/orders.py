"""Data quality checks for orders: missing fields, duplicates, outliers and price mismatches."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitbook.functions.codes import (
    DIVIDEND,
    SELL,
    SURRENDER,
    is_approved,
    is_kind,
    is_purchase,
)
from unitbook.functions.numbers import zero_if_null
from unitbook.operators.groups import Groups, apply_over_groups, with_totals
from unitbook.operators.joins import join_as_of, union_by_name
from unitbook.operators.measures import is_median_row, running_count
from unitbook.plans.balances import filter_orders_with_account
from unitbook.plans.flows import with_account
from unitbook.plans.prices import get_price_history
from unitbook.sources.registry import Registry
from unitbook.storage.files import publishing
from unitbook.storage.scratch import materialise, scratch_scope


class QuarantineResult(NamedTuple):
    """The stored valid and quarantined orders. Quarantined rows include their ``reasons``."""

    clean: DataFrame
    quarantine: DataFrame


def with_rule_violations(registry: Registry) -> DataFrame:
    """Return all orders with a ``reasons`` array naming the validation rules that each one fails.

    Orphaned account ids are found first, using only the id column. Full order rows are shuffled
    only if there are too many orphaned ids for Spark to broadcast.
    """

    def is_invalid_quantity(column: str) -> Column:
        return is_approved() & (zero_if_null(column) <= 0)

    rules = {
        "no_account": F.col("account_id").isNull() | F.col("is_unknown").isNotNull(),
        "no_date": F.col("business_date").isNull(),
        "closed_day": F.col("business_date").isNotNull() & F.col("is_open").isNull(),
        "unknown_kind": F.col("kind").isNull() | ~is_kind(SELL, DIVIDEND, SURRENDER),
        "bad_units": is_invalid_quantity("units"),
        "bad_amount": is_invalid_quantity("amount"),
    }
    violations = (
        F.when(is_violated, name).otherwise("") for name, is_violated in rules.items()
    )
    reasons = F.array_remove(F.array(*violations), "")
    account_ids = (
        filter_orders_with_account(registry.unit_orders).select("account_id").distinct()
    )
    orphans = materialise(
        account_ids.join(registry.accounts, "account_id", "left_anti")
    )
    business_days = registry.business_days.withColumn("is_open", F.lit(True))
    return (
        with_account(
            registry.unit_orders, orphans.withColumn("is_unknown", F.lit(True)), "left"
        )
        .join(business_days, "business_date", "left")
        .select(*registry.unit_orders.columns, reasons.alias("reasons"))
    )


def quarantine_orders(registry: Registry, path: str) -> QuarantineResult:
    """Write each order to either ``<path>/verdict=clean`` or ``<path>/verdict=quarantine``.

    Both partitions are computed from the same input files and published together, so every order
    is in exactly one. They are written separately because a partitioned write would sort all the
    orders in each task.
    """
    verdict = F.when(F.size("reasons") > 0, "quarantine").otherwise("clean")
    with scratch_scope(), publishing(registry.spark, path) as staging_path:
        validated = with_rule_violations(registry).withColumn("verdict", verdict)
        for partition in ("clean", "quarantine"):
            partition_df = validated.filter(F.col("verdict") == partition).drop(
                "verdict"
            )
            partition_df.write.parquet(f"{staging_path}/verdict={partition}")
    stored = registry.spark.read.schema(validated.schema).parquet(path)
    return QuarantineResult(
        clean=stored.filter(F.col("verdict") == "clean").drop("verdict", "reasons"),
        quarantine=stored.filter(F.col("verdict") == "quarantine").drop("verdict"),
    )


def repeated_orders(registry: Registry) -> DataFrame:
    """Return approved orders that duplicate an earlier order's account, date, kind and amount."""
    dedup_key = ["account_id", "business_date", "kind", "amount"]
    orders = (
        registry.unit_orders.filter(is_approved())
        .select("order_id", *dedup_key)
        .dropna()
    )
    return (
        with_totals(
            orders, dedup_key, original_id=F.min("order_id"), copies=F.count("*")
        )
        .filter(F.col("order_id") != F.col("original_id"))
        .select("order_id", "original_id", *dedup_key, "copies")
    )


def order_amount_outliers(
    registry: Registry, factor: int = 10, min_purchases: int = 5
) -> DataFrame:
    """Return purchases that exceed ``factor`` times their account's exact median purchase."""
    amount = F.col("amount")
    count = F.col("purchase_count")

    def find_outliers(accounts: Groups) -> DataFrame:
        median = F.avg(F.when(is_median_row(F.col("rank"), count), amount))
        with_median = (
            accounts.with_totals(purchase_count=F.count("*"))
            .transform(lambda df: df.filter(count >= min_purchases))
            .with_measures(rank=running_count())
            .with_totals(median_amount=median)
        )
        return with_median.rows.filter(amount > F.col("median_amount") * factor)

    purchases = filter_orders_with_account(registry.unit_orders).filter(
        is_purchase() & (amount > 0)
    )
    amounts = purchases.select("order_id", "account_id", amount)
    return apply_over_groups(
        amounts, ["account_id"], ["amount", "order_id"], find_outliers
    ).select(*amounts.columns, count, F.col("median_amount").cast("decimal(19,3)"))


def order_price_check(
    registry: Registry, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return approved orders that have no effective price or deviate from it by over ``tolerance``.

    A sell is checked against the selling price and a surrender against the surrender price.
    """
    prices = union_by_name(
        get_price_history(registry, "sell_price").withColumn("kind", F.lit(SELL)),
        get_price_history(registry, "surrender_price").withColumn(
            "kind", F.lit(SURRENDER)
        ),
    )
    is_eligible = is_approved() & is_kind(SELL, SURRENDER) & (F.col("units") > 0)
    eligible = registry.unit_orders.filter(is_eligible).dropna(
        subset=["business_date", "amount"]
    )
    orders = with_account(eligible, registry.accounts)
    expected = F.col("expected_amount")
    return (
        join_as_of(
            orders,
            prices,
            ["fund_id", "kind"],
            F.col("business_date"),
            since="nav_date",
        )
        .withColumn("expected_amount", F.col("units") * F.col("price"))
        .filter(
            expected.isNull()
            | (F.abs(F.col("amount") - expected) > expected * tolerance)
        )
        .select("order_id", "fund_id", "nav_date", "price", "amount", expected)
    )
