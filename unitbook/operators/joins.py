"""Shared join and union helpers.

None of these force a broadcast. Spark chooses between a broadcast and a shuffle based on input
size; these helpers keep the shuffle partitions balanced.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitbook.functions.dates import month_start, months_spanned
from unitbook.operators.skew import (
    NUM_SPLITS_COLUMN,
    KeySource,
    find_heavy_keys,
    is_broadcastable,
)


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    A union followed by an aggregation combines separate measures into one row without a join.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_parent(
    df: DataFrame,
    parents: DataFrame,
    key: str | list[str],
    how: str = "inner",
    *,
    row_id: str,
    keys_of: KeySource | None = None,
) -> DataFrame:
    """Join child rows to their parents, salting skewed join keys.

    Rows with a heavy key are salted by ``row_id``, and only their parents are replicated per salt
    value. Falls back to a plain join if there are no heavy keys or a broadcast is possible.
    Skew detection scans the keys of ``df`` once up front. If ``df`` is expensive to compute, pass
    its source table as ``keys_of``, or that table's key statistics to skip the scan.
    """
    keys = [key] if isinstance(key, str) else key
    key_source = df if keys_of is None else keys_of
    can_broadcast = is_broadcastable(parents) or (
        how == "inner" and is_broadcastable(df)
    )
    heavy_keys = None if can_broadcast else find_heavy_keys(key_source, keys)
    if heavy_keys is None:
        return df.join(parents, keys, how)
    num_splits = F.col(NUM_SPLITS_COLUMN)
    salted = heavy_keys.mark(df, [row_id]).withColumn(
        "_salt", F.pmod(F.hash(row_id), num_splits)
    )
    replicated = heavy_keys.mark(parents).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_splits - 1))
    )
    return (
        salted.drop(NUM_SPLITS_COLUMN)
        .join(replicated.drop(NUM_SPLITS_COLUMN), [*keys, "_salt"], how)
        .drop("_salt")
    )


def join_summary(
    df: DataFrame, summary: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a summary aggregated by the join key.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate
    already partitioned by the join key prevents this, so the summary is rebalanced first.
    """
    return df.join(summary.hint("rebalance"), on, how)


def join_as_of(
    df: DataFrame, history: DataFrame, keys: Sequence[str], as_of: Column, since: str
) -> DataFrame:
    """Left join each row to the ``history`` record effective on its ``as_of`` date.

    ``history`` has one record per key and ``since`` date, such as a price list or a calendar. Each
    record is valid until the next one for its key. Records are exploded by the months they span,
    which makes this an equi-join with at most 31 candidates per row.
    """
    valid_until = F.lead(since).over(Window.partitionBy(*keys).orderBy(since))
    # Nothing changes after the latest record, so clamp later lookups to its month.
    max_date = history.select(F.max(since)).scalar()
    history_by_month = (
        history.withColumn("_until", valid_until)
        .withColumn("_last_day", F.coalesce(F.date_sub("_until", 1), max_date))
        .withColumn("_month", F.explode(months_spanned(since, "_last_day")))
        .withColumnsRenamed({key: f"_{key}" for key in keys})
    )
    condition = [
        *(F.col(key) == F.col(f"_{key}") for key in keys),
        F.col("_lookup_month") == F.col("_month"),
        F.col(since) <= as_of,
        F.col("_until").isNull() | (as_of < F.col("_until")),
    ]
    return (
        df.withColumn("_lookup_month", month_start(F.least(as_of, max_date)))
        .join(history_by_month, condition, "left")
        .select(
            *df.columns, *(column for column in history.columns if column not in keys)
        )
    )


def mark_not_in(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Flag rows whose key is absent from ``other``, using anti join and ``NOT IN`` semantics.

    ``unmatched`` is true for rows an anti join would keep. ``not_in`` is SQL's three-valued
    ``NOT IN``, which is null when a null on either side makes the result unknown. Spark's own
    ``NOT IN`` broadcasts the entire right side; this needs only a scalar flag and a regular join.
    """
    other_keys = other.select(key).distinct()
    # Null if the right side is empty, in which case NOT IN is true for every row.
    has_null = other_keys.select(F.bool_or(F.col(key).isNull())).scalar()
    joined = join_summary(df, other_keys.withColumn("_found", F.lit(True)), key, "left")
    not_in = (
        F.when(has_null.isNull(), True)
        .when(F.col("_found"), False)
        .when(F.col(key).isNotNull() & ~has_null, True)
    )
    unmatched = F.col("_found").isNull()
    return joined.select(
        *df.columns, not_in.alias("not_in"), unmatched.alias("unmatched")
    )
