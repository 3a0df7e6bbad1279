"""Built-in audit queries over a registry directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitbook.audits import links, orders, payments, postings, reconciliation
from unitbook.sources.registry import Registry
from unitbook.storage.scratch import resolve_output_path, scratch_scope
from unitbook.storage.snapshots import replace_table


def order_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid orders and return one row per order and failed rule."""
    path = resolve_output_path(spark, output_dir, "validated_orders")
    quarantine = orders.quarantine_orders(
        Registry.from_parquet(spark, data_dir), path
    ).quarantine
    return quarantine.select("order_id", F.explode("reasons").alias("rule"))


def repeated_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved orders that are likely duplicates."""
    return orders.repeated_orders(Registry.from_parquet(spark, data_dir))


def order_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchases that exceed ten times their account's median."""
    return orders.order_amount_outliers(Registry.from_parquet(spark, data_dir))


def order_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approved orders that have no effective price or deviate from it by over 1%."""
    return orders.order_price_check(Registry.from_parquet(spark, data_dir))


def unit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts whose recorded balance does not reconcile with their orders."""
    return reconciliation.unit_reconciliation(Registry.from_parquet(spark, data_dir))


def cash_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (account, amount) pairs whose order and cash transaction counts differ."""
    return reconciliation.cash_reconciliation(Registry.from_parquet(spark, data_dir))


def order_payment_links(
    spark: SparkSession,
    data_dir: str,
    allowed_days: int = payments.CLEARING_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return each purchase and redemption with its matching cash transaction."""
    with scratch_scope():
        payment_links = payments.link_payments(
            Registry.from_parquet(spark, data_dir), allowed_days
        )
        return replace_table(
            payment_links, resolve_output_path(spark, output_dir, "payment_links")
        )


def backdated_stock_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balance entries dated before a previously posted entry."""
    return postings.backdated_stock_entries(Registry.from_parquet(spark, data_dir))


def posting_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the business days from an order to its unit posting, by month and kind."""
    return postings.posting_delay(Registry.from_parquet(spark, data_dir))


def registry_link_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that a join on each foreign key would drop or duplicate."""
    return links.registry_link_audit(Registry.from_parquet(spark, data_dir))


def manager_assignment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return investors whose manager assignment is missing or inconsistent across reports."""
    return links.manager_assignment_conflicts(Registry.from_parquet(spark, data_dir))
