"""File and page pruning for key lookups in sorted Parquet files.

File pruning checks min/max bounds exactly, for any number of keys. Page pruning relies on Parquet
statistics and a pushed-down predicate, which must stay small.
"""

from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from unitbook.operators.constants import constant_as_subquery

_MAX_LISTED_KEYS = 2000
# Enough rows to classify most batches as small or large without shuffling their keys.
_MAX_PROBE_ROWS = 10_000
_MAX_RANGES = 64


class FileBounds(NamedTuple):
    """A file's min and max key. Both are null if the file contains only null keys."""

    file: str
    low: object
    high: object
    has_null: bool


def compute_file_bounds(df: DataFrame, key: str) -> DataFrame:
    """Compute the :class:`FileBounds` of each input file of ``df``, identified by file name."""
    return df.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.min(key).alias("low"),
        F.max(key).alias("high"),
        F.some(F.isnull(key)).alias("has_null"),
    )


def find_candidate_files(
    files: Sequence[FileBounds], lookup_df: DataFrame, key: str
) -> list[str]:
    """Return the files whose bounds contain any ``key`` in ``lookup_df``. Bounds may overlap.

    Keys are bucketed by the files' lower bounds, and only each bucket's minimum is collected to the
    driver. A file matches if the first such key at or above its lower bound is within its bounds.
    """
    lower_bounds = sorted({file.low for file in files} - {None})
    splits = pa.array(
        [lower_bounds], pa.list_(to_arrow_type(lookup_df.schema[key].dataType))
    )
    keys_df = lookup_df.select(
        key, constant_as_subquery(lookup_df.sparkSession, splits).alias("_cuts")
    )
    bucket = F.when(F.isnotnull(key), F.col("_passed")).alias("_stretch")
    buckets = (
        _with_range_index(keys_df, len(lower_bounds), key)
        .select(key, bucket)
        .groupBy("_stretch")
    )
    min_keys = {min_key for _, min_key in buckets.agg(F.min(key)).collect()}
    sorted_keys = sorted(min_keys - {None})

    def has_key_in_bounds(file: FileBounds) -> bool:
        index = (
            len(sorted_keys) if file.low is None else bisect_left(sorted_keys, file.low)
        )
        return index < len(sorted_keys) and sorted_keys[index] <= file.high

    return [
        f.file
        for f in files
        if has_key_in_bounds(f) or (f.has_null and None in min_keys)
    ]


def build_key_pruning_filter(lookup_df: DataFrame, key: str) -> Column:
    """Build a bounded-size predicate on ``key`` that matches all its values in ``lookup_df``.

    Small batches get several ranges that skip the widest gaps between keys. Large batches get a
    single min/max range, since they would read most pages in between anyway.
    """
    key_col = F.col(key)
    keys_df = lookup_df.select(key).dropna()
    probe_rows = keys_df.take(_MAX_PROBE_ROWS)
    if len(probe_rows) == _MAX_PROBE_ROWS and len(set(probe_rows)) <= _MAX_LISTED_KEYS:
        probe_rows = keys_df.distinct().take(_MAX_LISTED_KEYS + 1)
    distinct_keys = sorted({row[0] for row in probe_rows})
    if len(distinct_keys) > _MAX_LISTED_KEYS:
        ranges = [keys_df.agg(F.min(key), F.max(key)).first()]
    else:
        ranges = _compute_covering_ranges(distinct_keys)
    return _balanced_or(
        [key_col.isNull(), *(key_col.between(low, high) for low, high in ranges)]
    )


def _with_range_index(df: DataFrame, length: int, key: str) -> DataFrame:
    """Add ``_passed``, the number of split points in ``_cuts`` that are at most the row's ``key``.

    ``_cuts`` is a sorted array of ``length`` elements. The binary search is unrolled into
    projections, which support code generation, unlike a higher-order ``aggregate``.
    """
    index = F.col("_passed")
    df = df.withColumn("_passed", F.lit(0))
    for power in reversed(range(length.bit_length())):
        next_index = index + (1 << power)
        can_advance = F.try_element_at(F.col("_cuts"), next_index) <= F.col(key)
        df = df.withColumn("_passed", F.when(can_advance, next_index).otherwise(index))
    return df


def _compute_covering_ranges(sorted_keys: list) -> list[tuple]:
    def gap_size(index: int) -> int:
        previous = sorted_keys[index - 1]
        current = sorted_keys[index]
        # Non-integer keys have no distance, so use the index's lowest set bit to split evenly.
        return current - previous if isinstance(current, int) else index & -index

    splits = sorted(
        sorted(range(1, len(sorted_keys)), key=gap_size, reverse=True)[
            : _MAX_RANGES - 1
        ]
    )
    bounds = zip([0, *splits], [*splits, len(sorted_keys)])
    return [
        (sorted_keys[start], sorted_keys[end - 1])
        for start, end in bounds
        if start < end
    ]


def _balanced_or(conditions: list[Column]) -> Column:
    """Combine conditions into a balanced OR tree to keep the expression shallow."""
    mid = len(conditions) // 2
    return (
        _balanced_or(conditions[:mid]) | _balanced_or(conditions[mid:])
        if mid
        else conditions[0]
    )
