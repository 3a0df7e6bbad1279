"""Idempotent overwrites of whole Parquet tables or individual date partitions."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitbook.storage.files import Folder, publishing

REPORT_DATE = "report_date"


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and return the stored table."""
    spark = df.sparkSession
    with publishing(spark, path) as staging_dir:
        df.write.parquet(staging_dir)
    return spark.read.schema(df.schema).parquet(path)


def replace_date_partitions(
    df: DataFrame, path: str, date_column: str, covered: Iterable[date] = ()
) -> DataFrame:
    """Overwrite the date partitions present in ``df`` and return the whole table.

    Dates in ``covered`` that have no rows in ``df`` are cleared, whereas Spark's dynamic partition
    overwrite would leave them stale. Other partitions are untouched. If the write is interrupted,
    each partition ends up in either its old or its new version, though recovery may not happen
    until the next write.
    """
    spark = df.sparkSession
    table_dir = Folder(spark, path)
    table_dir.recover_children()
    with table_dir.staging_child() as staging_dir:
        df.write.partitionBy(date_column).parquet(str(staging_dir))
        staged_partitions = set(staging_dir.names())
        for partition in sorted(
            staged_partitions | {f"{date_column}={day}" for day in covered}
        ):
            if partition in staged_partitions:
                (table_dir / partition).replace_with(staging_dir / partition)
            else:
                (table_dir / partition).supersede()
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def replace_snapshot(df: DataFrame, path: str, report_date: date) -> DataFrame:
    """Overwrite the ``report_date`` snapshot with ``df`` and return all snapshots."""
    snapshot_df = df.withColumn(REPORT_DATE, F.lit(report_date))
    return replace_date_partitions(
        snapshot_df, path, REPORT_DATE, covered=[report_date]
    )
