"""DataFrame access to the unit registry, independent of the storage backend."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import Context
from functools import cache, cached_property
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from unitbook.operators.skew import KeyStatistics
from unitbook.sources import schemas
from unitbook.sources.jdbc import JdbcSettings, read_registry_table
from unitbook.sources.parquet import get_key_statistics, read_table
from unitbook.sources.schemas import Table
from unitbook.storage.scratch import materialise


class Registry:
    """Lazily loaded registry tables with normalised flags.

    The main join path is ``investors`` 1:N ``accounts`` 1:N ``unit_orders`` 1:N ``unit_stock``.
    Only primary keys are trusted: other columns may contain nulls, duplicates or orphaned foreign
    keys. No rows are dropped on read, because each report applies its own status filter.
    """

    def __init__(
        self,
        spark: SparkSession,
        read: Callable[[Table], DataFrame],
        folder: str | None = None,
    ) -> None:
        self.spark = spark
        self._read = read
        self._folder = folder
        self._statistics: dict[str, KeyStatistics] = {}

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> Registry:
        """Read ``<folder>/<table>.parquet``, whether unpartitioned, partitioned or bucketed.

        Opening a table raises ``SchemaError`` if any of its files has a missing or mistyped column.
        """
        return cls(
            spark, lambda table: read_table(spark, table.path_in(folder), table), folder
        )

    @classmethod
    def from_jdbc(cls, spark: SparkSession, settings: JdbcSettings) -> Registry:
        """Read over JDBC, using the declared table names or the configured statements.

        Each table is materialised once in the shared scratch folder, one table at a time, so the
        connection limit holds no matter how many tables a report joins.
        """
        fetch_lock = Lock()

        @cache
        def fetch(name: str) -> DataFrame:
            df = read_registry_table(spark, settings, schemas.TABLES_BY_NAME[name])
            # Run outside the caller's scratch scope, since later jobs reuse the copy.
            return Context().run(materialise, df)

        def read(table: Table) -> DataFrame:
            with fetch_lock:
                return fetch(table.name)

        return cls(spark, read)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Registry:
        """Read tables by their declared names from a Spark catalog database."""

        def read(table: Table) -> DataFrame:
            df = spark.read.table(f"{database}.{table.name}")
            table.check_schema(df)
            return df.select(*table.columns)

        return cls(spark, read)

    def raw(self, table: Table) -> DataFrame:
        """Read a table without normalising its flags."""
        return self._read(table)

    def normalised(self, table: Table) -> DataFrame:
        """Read a table with its flags lowercased and stripped of trailing spaces."""
        return table.normalise(self.raw(table))

    def statistics(self, table: Table) -> KeyStatistics:
        """Return a table's hot-key statistics. For Parquet, they persist until the files change."""
        if table.name not in self._statistics:
            self._statistics[table.name] = (
                get_key_statistics(self.spark, table.path_in(self._folder), table)
                if self._folder
                else KeyStatistics(self.spark, lambda: self.raw(table))
            )
        return self._statistics[table.name]

    @cached_property
    def investors(self) -> DataFrame:
        """Individuals and institutions. A client who re-registered has multiple rows."""
        return self.normalised(schemas.INVESTORS)

    @cached_property
    def accounts(self) -> DataFrame:
        """Investors' plan accounts, each in a single fund."""
        return self.normalised(schemas.ACCOUNTS)

    @cached_property
    def unit_orders(self) -> DataFrame:
        """Purchases, dividends and redemptions."""
        return self.normalised(schemas.UNIT_ORDERS)

    @cached_property
    def unit_stock(self) -> DataFrame:
        """Account balances after an order. Rows join to accounts only through the order."""
        return self.normalised(schemas.UNIT_STOCK)

    @cached_property
    def cash_txns(self) -> DataFrame:
        """Cash transactions. There is no foreign key to orders."""
        return self.normalised(schemas.CASH_TXNS)

    @cached_property
    def navs(self) -> DataFrame:
        """Unit prices by date. A fund may have multiple rows for one date."""
        return self.normalised(schemas.NAVS)

    @cached_property
    def funds(self) -> DataFrame:
        """Funds offered by the fund house."""
        return self.normalised(schemas.FUNDS)

    @cached_property
    def managers(self) -> DataFrame:
        """Relationship managers."""
        return self.normalised(schemas.MANAGERS)

    @cached_property
    def occupations(self) -> DataFrame:
        """Lookup table of occupation names."""
        return self.normalised(schemas.OCCUPATIONS)

    @cached_property
    def business_days(self) -> DataFrame:
        """The fund house's business day calendar."""
        return self.normalised(schemas.BUSINESS_DAYS)

    @cached_property
    def order_changes(self) -> DataFrame:
        """Inserts, updates and deletes of orders since the ``unit_orders`` snapshot."""
        return self.normalised(schemas.ORDER_CHANGES)
