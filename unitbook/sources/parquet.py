"""Parquet I/O for registry tables, with schema validation on read and optional bucketing.

Nearly every job joins stock to orders, the two largest tables. Bucketing both by order id avoids
the shuffle. Spark reads bucket specs only from its catalog, so the bucket count is stored alongside
the files, and the table is registered in the catalog just long enough to open it.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from unitbook.operators.skew import KeyStatistics
from unitbook.sources.footers import validate_file_schemas
from unitbook.sources.schemas import TABLES_BY_NAME, UNIT_ORDERS, UNIT_STOCK, Table
from unitbook.storage.files import Folder

_BUCKETED_TABLES = (UNIT_ORDERS, UNIT_STOCK)
_BUCKET_KEY = "order_id"
_BUCKET_LAYOUT_NAME = "_buckets"
_STATISTICS_DIR = "_statistics"


def read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Read a table, raising ``SchemaError`` if any file has a missing or mistyped column."""
    folder = Folder(spark, path)
    bucket_markers = (
        (folder / _BUCKET_LAYOUT_NAME).names() if table in _BUCKETED_TABLES else []
    )
    if bucket_markers:
        df = _read_bucketed_table(spark, str(folder), table, int(bucket_markers[0]))
    else:
        df = spark.read.schema(table.schema).parquet(path)
    _validate_schemas_cached(
        spark, path, table.name, folder.edition(), folder.modified()
    )
    return df.select(*table.columns)


def get_key_statistics(spark: SparkSession, path: str, table: Table) -> KeyStatistics:
    """Return hot-key statistics for the current files, stored in a sibling ``_statistics`` dir."""
    folder = Folder(spark, path)
    return _get_cached_statistics(
        spark, path, table.name, folder.edition(), folder.modified()
    )


def write_table(
    df: DataFrame, path: str, table: Table, buckets: int | None = None
) -> None:
    """Write a table to a new path, bucketing orders and stock if ``buckets`` is set."""
    if not buckets or table not in _BUCKETED_TABLES:
        df.write.parquet(path)
        return
    folder = Folder(df.sparkSession, path)
    writer = df.repartition(buckets, _BUCKET_KEY).write.option("path", str(folder))
    with _temporary_table_name(df.sparkSession) as name:
        writer.bucketBy(buckets, _BUCKET_KEY).sortBy(_BUCKET_KEY).saveAsTable(
            name, "parquet"
        )
    (folder / f"{_BUCKET_LAYOUT_NAME}/{buckets}").touch()


@lru_cache(maxsize=256)
def _validate_schemas_cached(
    spark: SparkSession, path: str, name: str, edition: str, modified: int
) -> None:
    """Validate file schemas. Cached until the files change, as reading footers runs Spark jobs."""
    validate_file_schemas(spark, path, TABLES_BY_NAME[name])


@lru_cache(maxsize=256)
def _get_cached_statistics(
    spark: SparkSession, path: str, name: str, edition: str, modified: int
) -> KeyStatistics:
    folder = Folder(spark, path).parent / f"{_STATISTICS_DIR}/{name}/{edition}"
    return KeyStatistics(
        spark, lambda: read_table(spark, path, TABLES_BY_NAME[name]), folder
    )


def _read_bucketed_table(
    spark: SparkSession, location: str, table: Table, buckets: int
) -> DataFrame:
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({table.schema}) USING parquet CLUSTERED BY ({_BUCKET_KEY}) "
            f"SORTED BY ({_BUCKET_KEY}) INTO {buckets} BUCKETS LOCATION '{escaped_location}'"
        )
        return spark.read.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its files intact."""
    name = f"unitbook_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
