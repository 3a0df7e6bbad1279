"""Pairwise comparison within candidate groups, without materialising a table of pairs.

Some members of a group are *targets*, and every member must be compared with every target. A group
too large for one task is partitioned into a grid of tiles: targets are hashed to grid rows and all
members to grid columns. The cost is therefore linear for a few targets among many members.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from unitbook.llm.tasks import Columns, iter_chunks, map_batches
from unitbook.operators.joins import join_parent
from unitbook.storage.scratch import materialise

_TILE_KEY = ["group", "row", "column"]
_RESULT_BATCH_SIZE = 10_000


def with_grid_shape(members: DataFrame, capacity: int) -> DataFrame:
    """Add each group's grid dimensions, dropping groups with nothing to compare.

    ``members`` must have ``group``, a numeric ``member`` id, ``is_target`` and ``weight``. A tile
    holds up to roughly ``capacity`` in target weight, plus the same in other members. Members
    heavier than ``capacity`` get at most one grid row or column each.
    """

    def num_splits(weight: Column, max_splits: Column) -> Column:
        return F.least(F.ceil(F.sum(weight) / capacity), max_splits).cast("int")

    grids = members.groupBy("group").agg(
        num_splits(
            F.when(F.col("is_target"), F.col("weight")), F.count_if("is_target")
        ).alias("rows"),
        num_splits(F.col("weight"), F.count("*") - 1).alias("columns"),
        F.count("*").alias("size"),
    )
    active_grids = materialise(
        grids.filter((F.col("size") > 1) & (F.col("rows") > 0)).drop("size")
    )
    return join_parent(members.drop("weight"), active_grids, "group", row_id="member")


def map_tiles(
    members: DataFrame, compare: Callable[[list[dict]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply ``compare`` to each tile, given :func:`with_grid_shape` output with a ``text`` column.

    Within a tile, ``is_target`` marks the targets of its grid row and ``is_visitor`` marks the
    members of its grid column. A member can be both.
    """
    column_names = StructType.fromDDL(schema).names

    def compare_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for chunk in iter_chunks(batches) for row in chunk.to_pylist())
        tiles = (list(tile) for _, tile in groupby(rows, itemgetter(*_TILE_KEY)))
        results = chain.from_iterable(map(compare, tiles))
        while result_batch := list(islice(results, _RESULT_BATCH_SIZE)):
            yield dict(zip(column_names, zip(*result_batch)))

    return map_batches(_replicate_to_tiles(members), compare_partition, schema)


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each member to its tiles, then partition and sort so each tile is contiguous."""
    grid_row = F.pmod(F.hash("member"), F.col("rows"))
    grid_column = F.pmod(F.hash("member"), F.col("columns"))

    def make_tile(row: Column, column: Column) -> Column:
        return F.struct(row.alias("row"), column.alias("column"))

    column_tiles = F.transform(
        F.sequence(F.lit(0), F.col("rows") - 1), lambda i: make_tile(i, grid_column)
    )
    row_tiles = F.transform(
        F.sequence(F.lit(0), F.col("columns") - 1), lambda i: make_tile(grid_row, i)
    )
    tiles = F.when(
        F.col("is_target"), F.array_union(column_tiles, row_tiles)
    ).otherwise(column_tiles)
    role_flags = {
        "is_target": F.col("is_target") & (F.col("row") == grid_row),
        "is_visitor": F.col("column") == grid_column,
    }
    replicated = (
        members.select("*", F.inline(tiles))
        .withColumns(role_flags)
        .drop("rows", "columns")
    )
    return replicated.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)
