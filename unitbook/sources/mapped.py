"""Schema mapping for sources that store the registry under different table and column names.

One configured SELECT per table returns the declared columns. The source is either a relational
database, which runs the statements itself, or a folder of Parquet extracts queried with Spark SQL.
Access is read-only in both cases.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from unitbook.concurrency import DEFAULT_CONCURRENCY
from unitbook.sources.jdbc import (
    JdbcSettings,
    get_configured_statements,
    read_registry_table,
)
from unitbook.sources.parquet import read_table
from unitbook.sources.registry import Registry
from unitbook.sources.schemas import SchemaError, Table
from unitbook.storage.files import Folder

FILES_PREFIX = "spark.unitbook.files."
_PARQUET_SUFFIX = ".parquet"


@dataclass(frozen=True)
class MappedSource:
    """Source tables mapped to the declared schemas, with a concurrency limit for copying them."""

    tables: Registry
    concurrency: int

    @classmethod
    def from_session(
        cls, spark: SparkSession, folder: str | None = None
    ) -> MappedSource:
        """Create a source from the given or configured folder, or else the configured database."""
        folder = folder or spark.conf.get(f"{FILES_PREFIX}folder", None)
        if folder:
            return cls.of_files(
                spark, folder, get_configured_statements(spark, FILES_PREFIX)
            )
        return cls.of_database(spark, JdbcSettings.from_session(spark))

    @classmethod
    def of_database(cls, spark: SparkSession, settings: JdbcSettings) -> MappedSource:
        """Create a JDBC source. Tables load serially, as each may use all allowed connections."""
        return cls(
            Registry(spark, partial(read_registry_table, spark, settings)),
            concurrency=1,
        )

    @classmethod
    def of_files(
        cls, spark: SparkSession, folder: str, statements: Mapping[str, str]
    ) -> MappedSource:
        """Create a file source whose statements query ``<folder>/<name>.parquet`` as ``name``.

        A table without a statement is read directly from the path matching its declared name.
        """

        def read(table: Table) -> DataFrame:
            if table.name not in statements:
                return read_table(spark, table.path_in(folder), table)
            return _select_from_files(
                Folder(spark, folder), statements[table.name], table
            )

        return cls(Registry(spark, read), DEFAULT_CONCURRENCY)


def _select_from_files(folder: Folder, statement: str, table: Table) -> DataFrame:
    """Run a statement with the files exposed as CTEs, so no views are left in the catalog."""
    names = [
        entry.removesuffix(_PARQUET_SUFFIX)
        for entry in folder.names()
        if entry.endswith(_PARQUET_SUFFIX)
    ]
    ctes = [
        f"{_quote_identifier(name)} AS (SELECT * FROM parquet.{_quote_identifier(f'{folder}/{name}{_PARQUET_SUFFIX}')})"
        for name in names
        if re.search(rf"\b{re.escape(name)}\b", statement, re.IGNORECASE)
    ]
    with_clause = f"WITH {', '.join(ctes)} " if ctes else ""
    try:
        df = folder.spark.sql(f"{with_clause}SELECT * FROM ({statement}\n)")
    except AnalysisException as error:
        raise SchemaError(
            f"Table {table.name}: its statement fails: {error}"
        ) from error
    return table.declared_columns(df)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
