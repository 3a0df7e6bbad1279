"""Parallel JDBC reads from the registry's relational database."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from unitbook.sources.schemas import TABLES_BY_NAME, Table

# Limits the registry database imposes on reporting clients.
MAX_CONNECTIONS = 10
REQUEST_TIMEOUT_SECONDS = 600

SETTING_PREFIX = "spark.unitbook.jdbc."


@dataclass(frozen=True)
class JdbcSettings:
    """JDBC connection settings. The database must be reachable from every executor.

    If a source table's names or types differ from the declared schema, ``statements`` maps the
    table name to a SELECT statement that returns the declared columns.
    """

    url: str = field(repr=False)
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = MAX_CONNECTIONS
    statements: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not 1 <= self.connections <= MAX_CONNECTIONS:
            raise ValueError(
                f"Use 1 to {MAX_CONNECTIONS} connections, not {self.connections}"
            )

    @classmethod
    def from_session(cls, spark: SparkSession) -> JdbcSettings:
        """Build settings from the Spark session config.

        Reads ``url``, ``user``, ``password``, ``connections`` and each ``statement.<table>``.
        """

        def get_setting(name: str) -> str | None:
            return spark.conf.get(SETTING_PREFIX + name, None)

        url = get_setting("url")
        if not url:
            raise ValueError(
                f"Set {SETTING_PREFIX}url to the address of the registry's database"
            )
        connections = int(get_setting("connections") or MAX_CONNECTIONS)
        statements = get_configured_statements(spark, SETTING_PREFIX)
        return cls(
            url, get_setting("user"), get_setting("password"), connections, statements
        )

    def options(self) -> dict[str, str]:
        """Return these settings as Spark JDBC data source options."""
        options = {
            "url": self.url,
            "user": self.user,
            "password": self.password,
            "numPartitions": self.connections,
            "queryTimeout": REQUEST_TIMEOUT_SECONDS,
            "fetchsize": 10_000,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }


def get_configured_statements(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session's ``<prefix>statement.<table>`` settings, keyed by table name."""
    queries = {
        name: spark.conf.get(f"{prefix}statement.{name}", None)
        for name in TABLES_BY_NAME
    }
    return {name: query for name, query in queries.items() if query}


def read_jdbc(
    spark: SparkSession,
    settings: JdbcSettings,
    *,
    table: str | None = None,
    statement: str | None = None,
    split_by: str | None = None,
) -> DataFrame:
    """Read a table or the result of a SELECT statement over JDBC.

    ``split_by`` names an integer or date column used to range-partition the read across
    connections. The first and last partitions are open-ended and the first includes nulls, so no
    row is dropped or duplicated. Spark closes each connection when its task ends and propagates
    any database error.
    """
    if (table is None) == (statement is None):
        raise ValueError("Give either a table or a statement")
    relation = table or f"({statement}) fetched"

    def read_relation(source: str, **partition_options: str) -> DataFrame:
        return spark.read.load(
            format="jdbc", dbtable=source, **settings.options(), **partition_options
        )

    if split_by is None:
        return read_relation(relation)
    bounds_query = (
        f"SELECT MIN({split_by}) AS lowest, MAX({split_by}) AS highest FROM {relation}"
    )
    lower_bound, upper_bound = read_relation(f"({bounds_query}) bounds").first()
    if lower_bound is None:
        return read_relation(relation)
    return read_relation(
        relation,
        partitionColumn=split_by,
        lowerBound=str(lower_bound),
        upperBound=str(upper_bound),
    )


def read_registry_table(
    spark: SparkSession, settings: JdbcSettings, table: Table
) -> DataFrame:
    """Read a registry table, range-partitioned by its key and conformed to its declared schema."""
    statement = settings.statements.get(table.name)
    source = {"statement": statement} if statement else {"table": table.name}
    # Validate the schema first, without fetching rows: a key column that is missing or has the
    # wrong type would break the partitioned read.
    table.declared_columns(read_jdbc(spark, settings, **source))
    return table.declared_columns(
        read_jdbc(spark, settings, **source, split_by=table.key)
    )
