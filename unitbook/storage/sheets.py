"""Read and write spreadsheet-compatible CSV files, preserving string values exactly."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from unitbook.storage.files import publishing

# Escape quotes by doubling them, as spreadsheets expect. An explicit line separator stops the
# reader from normalising line breaks inside values. Disable Spark's default whitespace trimming.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}

Headers = Mapping[str, Column | str]


def select_with_headers(df: DataFrame, headers: Headers) -> DataFrame:
    """Select and alias columns in order. ``headers`` maps each header to a name or expression."""
    columns = (
        F.col(value) if isinstance(value, str) else value for value in headers.values()
    )
    return df.select(
        *(column.alias(header) for header, column in zip(headers, columns))
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new directory of UTF-8 CSV files, each with a header row.

    Nulls are written as empty fields and empty strings as ``""``. File names sort in row order.
    """
    df.write.options(**_CSV_OPTIONS).csv(path)


def export_csv(df: DataFrame, path: str, headers: Headers | None = None) -> None:
    """Publish ``df`` as CSV, replacing the previous export.

    If given, ``headers`` selects and renames the columns. Otherwise all columns are exported.
    """
    with publishing(df.sparkSession, path) as staging_dir:
        write_csv(select_with_headers(df, headers) if headers else df, staging_dir)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export. Columns are matched to the schema by position, not by header."""
    # Empty fields are always read as null. A random nullValue stops "" from becoming null too.
    reader = spark.read.options(**_CSV_OPTIONS, multiLine="true", nullValue=uuid4().hex)
    return reader.schema(schema).csv(path)
