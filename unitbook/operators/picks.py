"""Row selection and numbering, covering the registry's definitions of "first" and "latest"."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitbook.operators.groups import with_measures, with_totals
from unitbook.operators.measures import running_count
from unitbook.operators.skew import KeySource
from unitbook.storage.scratch import materialise


def latest_by_id(df: DataFrame, key: str | list[str], id_column: str) -> DataFrame:
    """Return the row with the highest id per key, regardless of date.

    Rows with the same id must be exact duplicates. This is an aggregation, so heavy keys are
    reduced to one row per task before the shuffle, and streaming DataFrames are supported.
    """
    keys = [key] if isinstance(key, str) else key
    value_columns = [name for name in df.columns if name not in (*keys, id_column)]
    latest = df.groupBy(*keys).agg(
        F.max(id_column).alias(id_column),
        *(F.max_by(name, id_column).alias(name) for name in value_columns),
    )
    return latest.select(*df.columns)


def first_by_date(
    df: DataFrame, key: str, date_column: str, id_column: str
) -> DataFrame:
    """Return the earliest row per key. Null dates sort first, and the lowest id breaks ties."""
    value_columns = [
        name for name in df.columns if name not in (key, date_column, id_column)
    ]
    first = df.groupBy(key).agg(
        F.min(F.struct(date_column, id_column, *value_columns)).alias("_row")
    )
    return first.select(key, "_row.*").select(*df.columns)


def latest_with_ties(
    df: DataFrame, key: str, date_column: str, key_source: KeySource | None = None
) -> DataFrame:
    """Return all rows with the latest date per key, excluding null keys and null dates."""
    dated = df.dropna(subset=[key, date_column])
    dated = with_totals(dated, [key], key_source, _last=F.max(date_column))
    return dated.filter(F.col(date_column) == F.col("_last")).drop("_last")


def with_serial_number(
    df: DataFrame, order: Sequence[Column], output_column: str
) -> DataFrame:
    """Add a global 1-based row number by ascending ``order``, block-wise for large inputs."""
    sort_keys = {f"_sort_{index}": column for index, column in enumerate(order)}
    keyed = materialise(df.withColumns({"_all": F.lit(0), **sort_keys}))
    numbered = with_measures(
        keyed, ["_all"], list(sort_keys), **{output_column: running_count()}
    )
    return numbered.select(output_column, *df.columns)
