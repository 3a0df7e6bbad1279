"""Skew-aware window computations over groups of any size.

A window processes each group in a single task, which becomes a straggler when a pooled account
holds a third of all orders. :func:`apply_over_groups` detects skewed groups and applies the
caller's logic to each kind separately:

* Regular groups use standard windows, at the cost of one shuffle.
* Skewed groups are split into blocks of consecutive rows. Each block is windowed independently,
  then combined with values carried over from other blocks, using a table with one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from unitbook.operators.measures import WindowMeasure
from unitbook.operators.skew import NUM_SPLITS_COLUMN, KeySource, find_heavy_keys
from unitbook.storage.scratch import materialise

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class Groups:
    """Rows grouped by ``keys`` and ordered by ``order``, where each group fits in one task."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply ``func`` to filter rows or add columns. It must not modify existing columns."""
        return replace(self, rows=func(self.rows))

    def with_totals(self, **aggregates: Column) -> Self:
        """Add group-level aggregates to each row."""
        window = Window.partitionBy(*self.keys)
        totals = {
            name: aggregate.over(window) for name, aggregate in aggregates.items()
        }
        return replace(self, rows=self.rows.withColumns(totals))

    def with_measures(self, **measures: WindowMeasure) -> Self:
        """Add order-dependent measures, such as running sums, as new columns."""
        return replace(self, rows=self._measured_within(self.keys, measures))

    def reordered(self, order: Sequence[str]) -> Self:
        """Return the same groups with a different sort order."""
        return replace(self, order=order)

    def _measured_within(
        self, keys: Sequence[str], measures: dict[str, WindowMeasure]
    ) -> DataFrame:
        return self.rows.withColumns(
            {
                name: measure.within(_window_spec(keys, self.order, measure.backwards))
                for name, measure in measures.items()
            }
        )


@dataclass(frozen=True)
class _SkewedGroups(Groups):
    """Block-wise implementation of :class:`Groups` for groups too large for one task.

    Each row has a block id column. Blocks are initially assigned by hash, which is sufficient for
    totals. The first measure for a sort order range-partitions them into about ``blocks`` blocks.

    Each operation reads the rows twice: to aggregate them and to add the result columns. Windowed
    rows are therefore materialised first to avoid recomputing the window.
    """

    blocks: int
    is_cut: bool = False
    is_windowed: bool = False

    def with_totals(self, **aggregates: Column) -> Self:
        rows = materialise(self.rows) if self.is_windowed else self.rows
        totals = rows.groupBy(self._identity().alias("_group")).agg(
            F.sequence(F.min(_BLOCK_COLUMN), F.max(_BLOCK_COLUMN)).alias("_heir"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        joined = self._join_blocks(rows, totals.withColumn("_heir", F.explode("_heir")))
        return replace(self, rows=joined, is_windowed=False)

    def with_measures(self, **measures: WindowMeasure) -> Self:
        partitioned = self._stored_in_blocks()
        partials = partitioned.transform(self._dealt_out)._measured_within(
            [*self.keys, _BLOCK_COLUMN], measures
        )
        joined = self._join_blocks(partials, partitioned._inheritance(measures))
        measure_columns = (
            measure.combine(F.col(name), F.col(f"_inherited_{name}"))
            .cast(partials.schema[name].dataType)
            .alias(name)
            for name, measure in measures.items()
        )
        result = joined.select(*partitioned.rows.columns, *measure_columns)
        return replace(partitioned, rows=result, is_windowed=True)

    def reordered(self, order: Sequence[str]) -> Self:
        return replace(self, order=order, is_cut=False)

    def _stored_in_blocks(self) -> Self:
        """Range-partition and materialise as needed, so block ids survive rereads and retries."""
        if self.is_cut:
            return self.transform(materialise) if self.is_windowed else self
        ranges = self.rows.drop(_BLOCK_COLUMN).repartitionByRange(
            self.blocks, *self.keys, *self.order
        )
        with_block_ids = materialise(
            ranges.withColumn(_BLOCK_COLUMN, F.spark_partition_id())
        )
        return replace(self, rows=with_block_ids, is_cut=True)

    def _dealt_out(self, rows: DataFrame) -> DataFrame:
        """Assign blocks to partitions round-robin, avoiding the window's hash collisions."""
        shuffle_partitions = int(
            rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return rows.repartitionById(min(self.blocks, shuffle_partitions), _BLOCK_COLUMN)

    def _join_blocks(self, rows: DataFrame, block_values: DataFrame) -> DataFrame:
        """Join ``block_values``, materialised so Spark can check its size and broadcast it."""
        condition = [
            self._identity() == F.col("_group"),
            F.col(_BLOCK_COLUMN) == F.col("_heir"),
        ]
        return rows.join(materialise(block_values), condition).drop("_group", "_heir")

    def _identity(self) -> Column:
        """Return the group keys as a struct for null-safe comparison."""
        return F.struct(*self.keys)

    def _inheritance(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        """Compute each block's carry-over per measure from the other blocks in its group."""
        sort_key = F.struct(*self.order)
        blocks = self.rows.groupBy(
            self._identity().alias("_group"), F.col(_BLOCK_COLUMN).alias("_heir")
        )
        summaries = blocks.agg(
            *(
                measure.summarise(sort_key).alias(name)
                for name, measure in measures.items()
            )
        )
        carry_columns = {
            f"_inherited_{name}": measure.inherit(
                F.col(name), _window_spec(["_group"], ["_heir"], measure.backwards)
            )
            for name, measure in measures.items()
        }
        return summaries.withColumns(carry_columns).drop(*measures)


def apply_over_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: Callable[[Groups], DataFrame],
    keys_of: KeySource | None = None,
) -> DataFrame:
    """Apply ``func`` to regular and skewed groups separately and union the results.

    ``order`` is ascending with nulls first. It should be unique within a group, since tied rows
    stay in one block. ``rows`` is read more than once, so materialise expensive inputs.
    Pass ``keys_of`` to detect heavy keys from the source table instead of ``rows``.
    """
    heavy_keys = find_heavy_keys(rows if keys_of is None else keys_of, keys)
    if heavy_keys is None:
        return func(Groups(rows, keys, order))
    salt_columns = order or rows.columns
    num_splits = F.col(NUM_SPLITS_COLUMN)
    marked = heavy_keys.mark(rows, salt_columns)
    regular = marked.filter(num_splits == 1).drop(NUM_SPLITS_COLUMN)
    skewed = marked.filter(num_splits > 1).withColumn(
        _BLOCK_COLUMN, F.pmod(F.hash(*salt_columns), num_splits)
    )
    skewed_result = func(
        _SkewedGroups(skewed.drop(NUM_SPLITS_COLUMN), keys, order, heavy_keys.blocks)
    )
    return func(Groups(regular, keys, order)).unionByName(
        skewed_result.drop(_BLOCK_COLUMN)
    )


def with_measures(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    keys_of: KeySource | None = None,
    **measures: WindowMeasure,
) -> DataFrame:
    """Add order-dependent measures to each row, handling skewed groups."""
    return apply_over_groups(
        rows, keys, order, lambda groups: groups.with_measures(**measures).rows, keys_of
    )


def with_totals(
    rows: DataFrame,
    keys: Sequence[str],
    keys_of: KeySource | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add group-level aggregates to each row, handling skewed groups."""
    return apply_over_groups(
        rows, keys, [], lambda groups: groups.with_totals(**aggregates).rows, keys_of
    )


def _window_spec(
    keys: Sequence[str], order: Sequence[str], descending: bool
) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(
        *map(F.desc if descending else F.asc, order)
    )
