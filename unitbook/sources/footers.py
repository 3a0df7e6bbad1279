"""Per-file Parquet schema validation, run on the executors using only file footers.

Spark fills a column missing from a file with that column's default, so such a file would silently
produce nulls. Here each column defaults to a sentinel outside the range of real values, and the
scan filters for sentinels. The predicate is pushed down: files that have every column are skipped
using their footer statistics, and only files with a missing column return rows.
"""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from unitbook.sources.schemas import SchemaError, Table

# Values near each type's limit. The limit itself is avoided, as data may use it as a placeholder.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\\U0010FFFF absent'",
    "int": "-2147483577",
    "bigint": "-9223372036854775777",
    "decimal(12,4)": "-99999999.9977",
    "decimal(18,2)": "-9999999999999999.77",
    "decimal(18,4)": "-99999999999999.9977",
    "date": "'77777-07-07'",
    "timestamp": "'77777-07-07 07:07:07Z'",
}


def validate_file_schemas(spark: SparkSession, path: str, table: Table) -> None:
    """Raise ``SchemaError`` unless every file at ``path`` has the table's columns and types.

    Extra columns are allowed, but their types must also be consistent across files.
    """
    try:
        merged_df = spark.read.option("mergeSchema", True).parquet(path)
    except Exception as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise SchemaError(
            f"Table {table.name}: its files disagree on a column's type"
        ) from error
    table.check_schema(merged_df)
    first_file, *other_files = merged_df.inputFiles()
    if other_files:
        # Skip partition columns: they come from folder names and would prevent predicate pushdown.
        data_columns = [
            column for column in table.columns if f"/{column}=" not in first_file
        ]
        df = spark.read.schema(build_sentinel_schema(table)).parquet(path)
        if (
            error_row := find_missing_column_errors(df, table, data_columns)
            .select("complaint")
            .first()
        ):
            raise SchemaError(error_row.complaint)


def build_sentinel_schema(table: Table) -> StructType:
    """Build the table's schema with sentinel defaults for columns missing from a file."""
    schema = StructType.fromDDL(table.schema)
    for field in schema:
        field.metadata["EXISTS_DEFAULT"] = _build_sentinel_sql(table, field.name)
    return schema


def find_missing_column_errors(
    df: DataFrame, table: Table, columns: Iterable[str]
) -> DataFrame:
    """Return rows from files with missing columns, with the error message in ``complaint``.

    ``df`` must be read with the schema from :func:`build_sentinel_schema`.
    """
    is_missing = {
        name: F.expr(f"{name} = {_build_sentinel_sql(table, name)}") for name in columns
    }
    missing_names = F.concat_ws(
        " and ", *(F.when(condition, name) for name, condition in is_missing.items())
    )
    template = f"Table {table.name}: the file %s lacks the column %s"
    error_message = F.format_string(
        template, "_metadata.file_path", missing_names
    ).alias("complaint")
    return df.filter(reduce(or_, is_missing.values())).select("*", error_message)


def _build_sentinel_sql(table: Table, column: str) -> str:
    return f"CAST({_MISSING_COLUMN_SENTINELS[table.columns[column]]} AS {table.columns[column]})"
