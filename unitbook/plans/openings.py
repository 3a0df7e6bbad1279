"""Dated ledger facts, and persisted opening balances that pre-aggregate earlier months.

An account's facts can be aggregated in any order (see :mod:`unitbook.plans.account_facts`). One row
summarising all activity before a month can therefore replace those rows in any later metric.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitbook.functions.dates import month_start
from unitbook.operators.joins import union_by_name
from unitbook.operators.key_filter import might_contain
from unitbook.plans.account_facts import (
    cash_facts,
    combine_facts,
    order_facts,
    running_facts,
)
from unitbook.plans.holdings import stock_entries
from unitbook.sources.registry import Registry
from unitbook.sources.schemas import LEDGER_TABLES, UNIT_STOCK
from unitbook.storage.files import Folder, publishing
from unitbook.storage.scratch import materialise

_CHECKSUM_SCHEMA = "ledger string, month date, row_count bigint, checksum bigint"
_PAGE_ROW_LIMIT = 2000


def build_ledger_facts(
    registry: Registry, start_month: date | None = None
) -> DataFrame:
    """Build account fact rows, dated by ``day``, from orders, stock entries and cash transactions.

    A fact is *settled* in the ``month`` of its latest source row, or never if any source row has a
    null date. Facts settled before ``start_month`` (the first day of a month) may be omitted.
    """
    orders, stock, cash = registry.unit_orders, registry.unit_stock, registry.cash_txns
    parent_orders = orders
    business_date = F.col("business_date")
    if start_month:
        orders, cash = (
            df.filter(business_date.isNull() | (business_date >= start_month))
            for df in (orders, cash)
        )
        # Stock facts are aggregated with max, so including a few settled ones again is harmless.
        order_prefilter = might_contain(
            union_by_name(orders, stock.filter(business_date >= start_month)),
            "order_id",
        )
        stock = stock.filter(order_prefilter)
        parent_orders = parent_orders.filter(order_prefilter)
    date_columns = [
        business_date.alias("day"),
        month_start(business_date).alias("month"),
    ]
    entries = stock_entries(stock, parent_orders, registry.statistics(UNIT_STOCK))
    facts = union_by_name(
        order_facts(orders, None, date_columns),
        _build_stock_entry_facts(entries),
        cash_facts(cash, date_columns),
    )
    return facts.filter(F.col("account_id").isNotNull())


class OpeningBalances:
    """A store of each account's cumulative facts as of the start of every month.

    There is one row per account and month with activity, valid until the next such month. Monthly
    checksums of the source ledger are stored alongside, so rows that are later backdated, updated
    or deleted are detected and stale balances are never used.
    """

    def __init__(self, registry: Registry, path: str) -> None:
        self._registry = registry
        self._path = path

    def exists(self) -> bool:
        """Return whether balances have been stored."""
        return (
            Folder(self._registry.spark, self._path).recovered() / "balances"
        ).exists()

    def rebuild(self) -> DataFrame:
        """Rebuild the stored balances from the full ledger and return its daily facts."""
        facts = materialise(
            combine_facts(build_ledger_facts(self._registry), by=["day", "month"])
        )
        account_window = Window.partitionBy("account_id").orderBy("month")
        settled_facts = facts.drop("last_posted_order_date").dropna(subset="month")
        monthly_facts = combine_facts(
            settled_facts.repartition("account_id"), by=["month"]
        )
        valid_until = F.lead("month").over(account_window)
        balances = running_facts(monthly_facts, account_window).withColumn(
            "until", valid_until
        )
        with publishing(self._registry.spark, self._path) as staging_dir:
            # Sorting clusters a month's opening rows into Parquet pages, so reads skip the rest.
            writer = balances.sortWithinPartitions("month", "until").write
            writer.option("parquet.page.row.count.limit", _PAGE_ROW_LIMIT).parquet(
                f"{staging_dir}/balances"
            )
            self._checksums(F.col("business_date").isNotNull()).write.parquet(
                f"{staging_dir}/checksums"
            )
        return facts

    def at(self, month: date) -> DataFrame:
        """Return each account's cumulative facts before a month, with its last active ``month``."""
        balances = self._registry.spark.read.parquet(f"{self._path}/balances")
        is_effective = F.col("until").isNull() | (F.col("until") >= month)
        return balances.filter((F.col("month") < month) & is_effective).drop("until")

    def last_valid_month(self, target_month: date) -> date:
        """Return the earliest prior month with a checksum mismatch, or ``target_month`` if none.

        Earlier ledger rows are scanned, but not joined or shuffled.
        """
        stored = self._registry.spark.read.schema(_CHECKSUM_SCHEMA)
        stored = stored.parquet(f"{self._path}/checksums").filter(
            F.col("month") < target_month
        )
        all_checksums = stored.union(
            self._checksums(F.col("business_date") < target_month)
        )
        mismatches = (
            all_checksums.groupBy(*all_checksums.columns)
            .count()
            .filter(F.col("count") == 1)
        )
        return mismatches.agg(F.min("month")).first()[0] or target_month

    def facts_from(self, start_date: date) -> DataFrame:
        """Return the latest valid opening balances unioned with subsequent ledger facts.

        From the first of ``start_date``'s month onward, these aggregate to the same results as
        the full output of :func:`build_ledger_facts`.
        """
        start_month = self.last_valid_month(start_date.replace(day=1))
        opening_balances = self.at(start_month).withColumn("day", F.col("month"))
        return union_by_name(
            opening_balances, build_ledger_facts(self._registry, start_month)
        )

    def _checksums(self, predicate: Column) -> DataFrame:
        def hash_rows(table_name: str) -> DataFrame:
            df = getattr(self._registry, table_name).filter(predicate)
            # xxhash64 skips nulls, so also hash a null indicator for each column.
            checksum = F.xxhash64(*df.columns, *map(F.isnull, df.columns)).alias(
                "checksum"
            )
            month = month_start("business_date").alias("month")
            return df.select(F.lit(table_name).alias("ledger"), month, checksum)

        monthly_groups = union_by_name(
            *(hash_rows(table.name) for table in LEDGER_TABLES)
        ).groupBy("ledger", "month")
        return monthly_groups.agg(
            F.count("*").alias("row_count"), F.bit_xor("checksum").alias("checksum")
        )


def _build_stock_entry_facts(entries: DataFrame) -> DataFrame:
    """Emit each entry's balance on its stock date and a posted-order marker on its order date."""
    is_stock_date, is_order_date = (
        F.col("day") == F.col(column) for column in ("stock_date", "order_date")
    )
    has_both_dates = F.col("stock_date").isNotNull() & F.col("order_date").isNotNull()
    fact_dates = F.when(
        F.col("stock_date") == F.col("order_date"), F.array("stock_date")
    )
    fact_dates = fact_dates.otherwise(F.array("stock_date", "order_date"))
    return entries.withColumn("day", F.explode(fact_dates)).select(
        "account_id",
        "day",
        F.when(
            has_both_dates, month_start(F.greatest("stock_date", "order_date"))
        ).alias("month"),
        F.when(is_stock_date, F.col("stock_id")).alias("snapshot_id"),
        F.when(is_stock_date, F.col("remaining_units")).alias("snapshot_units"),
        F.when(is_order_date, F.col("day")).alias("last_posted_order_date"),
    )
