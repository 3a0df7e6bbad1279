"""Archive the history of closed accounts so that reports scan less data.

The ``live`` folder is a complete registry that any report can run on. Its sibling ``archive`` holds
the orders, stock and cash of closed accounts. Excluding those rows does not affect reports for
dates after the cutoff, since a closed account has no holdings and no later transactions.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from unitbook.concurrency import map_concurrently
from unitbook.functions.numbers import zero_if_null
from unitbook.operators.joins import join_parent, union_by_name
from unitbook.plans.holdings import get_registry_stock_entries
from unitbook.sources.registry import Registry
from unitbook.sources.schemas import (
    CASH_TXNS,
    LEDGER_TABLES,
    REGISTRY_TABLES,
    UNIT_ORDERS,
    UNIT_STOCK,
    Table,
)
from unitbook.storage.files import Folder, publishing
from unitbook.storage.scratch import materialise, scratch_scope

LIVE, ARCHIVE = "live", "archive"


def archive_closed_accounts(source: Registry, store_dir: str, cutoff: date) -> None:
    """Upsert the source's ledger rows, then archive the accounts closed as of the cutoff.

    ``source`` holds the current accounts and other tables, plus any new orders, stock and cash.
    Ledger rows are upserted by key, so a load may overlap earlier ones or be retried after an
    interruption. Rows are stored unmodified, and an account with new activity returns to the live
    store. Both stores are published in one rename, so readers never see a partly moved account.
    """
    spark = source.spark
    with scratch_scope(), publishing(spark, store_dir) as staging_dir:
        registry = _with_stored_ledger(source, store_dir)
        closed_accounts = materialise(find_closed_accounts(registry, cutoff))

        def write_table(table: Table) -> None:
            if table in (UNIT_ORDERS, CASH_TXNS):
                _split_and_write_table(registry, table, closed_accounts, staging_dir)
            elif table != UNIT_STOCK:
                registry.raw(table).write.parquet(
                    table.path_in(f"{staging_dir}/{LIVE}")
                )

        map_concurrently(spark, write_table, REGISTRY_TABLES)
        archived_orders = Registry.from_parquet(
            spark, f"{staging_dir}/{ARCHIVE}"
        ).unit_orders
        _split_and_write_table(
            registry, UNIT_STOCK, archived_orders.select("order_id"), staging_dir
        )


def find_closed_accounts(registry: Registry, cutoff: date) -> DataFrame:
    """Return the ``account_id`` of each known account whose latest stock entry has no units.

    The account's opening date and all its ledger rows must be on or before the cutoff. A row with
    a null date keeps the account open. Statuses are ignored.
    """
    entries = get_registry_stock_entries(registry).withColumnRenamed(
        "stock_date", "business_date"
    )
    ledger = union_by_name(
        registry.unit_orders.select("account_id", "business_date"),
        registry.cash_txns.select("account_id", "business_date"),
        entries.select("account_id", "business_date", "stock_id", "remaining_units"),
    )
    is_inactive = F.every((F.col("business_date") <= cutoff).eqNullSafe(True))
    has_zero_balance = F.max_by(zero_if_null("remaining_units"), "stock_id") == 0
    states = ledger.groupBy("account_id").agg(
        (is_inactive & has_zero_balance).alias("is_closed")
    )
    opened_accounts = registry.accounts.filter(F.col("opened_on") <= cutoff).select(
        "account_id"
    )
    return opened_accounts.join(states.filter("is_closed"), "account_id", "left_semi")


def count_stored_rows(spark: SparkSession, store_dir: str) -> DataFrame:
    """Count orders, stock rows and cash transactions per store and account.

    A stock row with no matching order in its store is counted under a null ``account_id``.
    """

    def get_row_counts(store: str) -> DataFrame:
        registry = Registry.from_parquet(spark, f"{store_dir}/{store}")
        orders = registry.unit_orders.select(
            "order_id", "account_id", F.lit(1).alias("order_rows")
        )
        stock = registry.unit_stock.groupBy("order_id").agg(
            F.count("*").alias("stock_rows")
        )
        cash = registry.cash_txns.select("account_id", F.lit(1).alias("cash_rows"))
        return union_by_name(orders.join(stock, "order_id", "full"), cash).withColumn(
            "store", F.lit(store)
        )

    counts = (
        zero_if_null(F.sum(name)).alias(name)
        for name in ("order_rows", "stock_rows", "cash_rows")
    )
    return (
        union_by_name(get_row_counts(LIVE), get_row_counts(ARCHIVE))
        .groupBy("store", "account_id")
        .agg(*counts)
    )


def _with_stored_ledger(source: Registry, store_dir: str) -> Registry:
    spark = source.spark
    if Folder(spark, store_dir).is_empty():
        return source
    stores = [
        Registry.from_parquet(spark, f"{store_dir}/{store}")
        for store in (LIVE, ARCHIVE)
    ]

    def merge_table(table: Table) -> tuple[str, DataFrame]:
        new_df = source.raw(table)
        stored_df = union_by_name(*(store.raw(table) for store in stores))
        return table.name, materialise(
            union_by_name(new_df, stored_df.join(new_df, table.key, "left_anti"))
        )

    merged = dict(map_concurrently(spark, merge_table, LEDGER_TABLES))
    return Registry(
        spark,
        lambda table: (
            merged[table.name] if table in LEDGER_TABLES else source.raw(table)
        ),
    )


def _split_and_write_table(
    registry: Registry, table: Table, archive_keys: DataFrame, staging_dir: str
) -> None:
    """Write a table to both stores in one pass, archiving rows by parent key (``archive_keys``)."""
    df, [join_key] = registry.raw(table), archive_keys.columns
    parents = archive_keys.withColumn("store", F.lit(ARCHIVE))
    statistics = registry.statistics(table)
    routed_df = join_parent(
        df, parents, join_key, "left", row_id=table.key, keys_of=statistics
    )
    routed_df = routed_df.select(
        *table.columns, F.coalesce("store", F.lit(LIVE)).alias("store")
    )
    root = Folder(registry.spark, staging_dir)
    with root.staging_child() as temp_dir:
        routed_df.write.partitionBy("store").parquet(str(temp_dir))
        for store in (LIVE, ARCHIVE):
            partition_dir, target_dir = (
                temp_dir / f"store={store}",
                root / table.path_in(store),
            )
            if partition_dir.exists():
                partition_dir.move_to(target_dir)
            else:
                df.limit(0).write.parquet(str(target_dir))
