"""Load the registry into a validated, normalised store for reporting."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from unitbook.concurrency import map_concurrently
from unitbook.functions.codes import normalise_flag
from unitbook.functions.numbers import zero_if_null
from unitbook.operators.joins import union_by_name
from unitbook.sources.mapped import MappedSource
from unitbook.sources.parquet import write_table
from unitbook.sources.registry import Registry
from unitbook.sources.schemas import REGISTRY_TABLES, Table
from unitbook.storage.files import publishing

_CONTROL_TOTAL = "decimal(38,4)"


class KeyViolationError(ValueError):
    """Raised when a table has a null or duplicate primary key."""


def load_registry(
    source: Registry, store_dir: str, concurrency: int = 1, buckets: int | None = None
) -> DataFrame:
    """Copy the ten tables to ``store_dir`` with normalised flags, and profile the stored data.

    Each source table is read once, which matters for a live database; keys are validated on the
    copy. The store is replaced only if every table passes. ``concurrency`` tables are copied at a
    time. Leave it at 1 for a database, where each copy may use all allowed connections. Set
    ``buckets`` to give a few hundred megabytes of orders per bucket, and downstream jobs join
    stock to orders without a shuffle. :func:`store_statistics` is also run on the store.

    Returns one row per column with its row count, null count and number of changed values.
    """
    changed_counts = _store_tables(source, store_dir, concurrency, buckets)

    def build_changed_count(table: Table, column: str) -> Column:
        return (
            F.lit(changed_counts[table.name].get(column, 0))
            .cast("bigint")
            .alias("changed_count")
        )

    return _profile_tables(
        Registry.from_parquet(source.spark, store_dir), build_changed_count
    )


def import_registry(
    source: MappedSource, store_dir: str, buckets: int | None = None
) -> DataFrame:
    """Store a source's tables as :func:`load_registry` does, and return their control totals."""
    _store_tables(source.tables, store_dir, source.concurrency, buckets)
    return compute_control_totals(Registry.from_parquet(source.tables.spark, store_dir))


def store_statistics(registry: Registry) -> None:
    """Save the skewed investor, account and order keys alongside the registry's files.

    Jobs can then handle skew without first scanning for hot keys, until a table's files change.
    """
    child_tables = [table for table in REGISTRY_TABLES if table.link]
    map_concurrently(
        registry.spark,
        lambda table: registry.statistics(table).store([table.link]),
        child_tables,
    )


def compute_control_totals(registry: Registry) -> DataFrame:
    """Return each column's row count, null count and exact sum, to reconcile with the source.

    Numbers and ids are summed directly, dates as days since 1970-01-01, and strings as their length
    in UTF-8 bytes. An empty or all-null column sums to 0.
    """
    return _profile_tables(registry, _build_control_total)


def _store_tables(
    source: Registry, store_dir: str, concurrency: int, buckets: int | None
) -> dict[str, dict[str, int]]:
    """Publish the store and return the number of changed values per table and flag column."""
    spark = source.spark
    with publishing(spark, store_dir) as staging_dir:

        def copy_and_validate(table: Table) -> tuple[str, dict[str, int]]:
            flag_counts = _copy_table(source, table, staging_dir, buckets)
            _validate_primary_key(
                Registry.from_parquet(spark, staging_dir).raw(table), table
            )
            return table.name, flag_counts

        changed_counts = dict(
            map_concurrently(spark, copy_and_validate, REGISTRY_TABLES, concurrency)
        )
        store_statistics(Registry.from_parquet(spark, staging_dir))
    return changed_counts


def _copy_table(
    source: Registry, table: Table, output_dir: str, buckets: int | None
) -> dict[str, int]:
    """Normalise and write one table, counting the changed values per flag in the same pass."""
    df = source.raw(table)
    table.check_schema(df)
    observation = Observation()
    counts = [
        F.count_if(F.col(flag) != normalise_flag(flag)).alias(flag)
        for flag in table.flags
    ]
    if counts:
        df = df.observe(observation, *counts)
    write_table(table.normalise(df), table.path_in(output_dir), table, buckets)
    return observation.get if counts else {}


def _validate_primary_key(df: DataFrame, table: Table) -> None:
    if table.key is None:
        return
    key_counts = df.groupBy(table.key).count()
    violation = key_counts.filter(
        F.col(table.key).isNull() | (F.col("count") > 1)
    ).first()
    if violation:
        value, count = violation
        display_value = "null" if value is None else value
        raise KeyViolationError(
            f"Table {table.name}: key {table.key} is {display_value} in {count} row(s)"
        )


def _build_control_total(table: Table, column: str) -> Column:
    to_numeric = {"date": F.unix_date, "string": F.octet_length}.get(
        table.columns[column], F.col
    )
    total = F.sum(to_numeric(column).cast(_CONTROL_TOTAL))
    return zero_if_null(total).cast(_CONTROL_TOTAL).alias("control_total")


def _profile_tables(
    registry: Registry, build_metric: Callable[[Table, str], Column]
) -> DataFrame:
    """Return each column's row count, null count and one extra metric, in one pass per table."""

    def profile_table(table: Table) -> DataFrame:
        column_stats = [
            F.struct(
                F.lit(table.name).alias("table_name"),
                F.lit(column).alias("column_name"),
                F.count("*").alias("row_count"),
                (F.count("*") - F.count(column)).alias("null_count"),
                build_metric(table, column),
            )
            for column in table.columns
        ]
        return (
            registry.raw(table)
            .agg(F.array(*column_stats).alias("columns"))
            .select(F.inline("columns"))
        )

    return union_by_name(*map(profile_table, REGISTRY_TABLES))
