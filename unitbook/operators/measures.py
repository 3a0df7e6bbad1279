"""Order-dependent window measures that can be computed block by block.

Each measure defines its value within a block (``within``), a block-level aggregate (``summarise``),
the carry-over from other blocks (``inherit``), and how to merge the local value with the carry-over
(``combine``). Groups that fit in one task need only ``within``.
See :mod:`unitbook.operators.groups`.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F


@dataclass(frozen=True)
class WindowMeasure:
    """A value computed in a group's sort order, or in reverse order if ``backwards`` is set."""

    within: Callable[[WindowSpec], Column]
    summarise: Callable[[Column], Column]
    inherit: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    backwards: bool = False


def running_sum(value: Column, *, backwards: bool = False) -> WindowMeasure:
    """Return the sum up to and including the current row. ``value`` must not be null."""
    return _running_measure(F.sum, value, _add_carry, backwards)


def running_count() -> WindowMeasure:
    """Return the 1-based row number as a bigint."""
    return running_sum(F.lit(1))


def running_max(value: Column, *, backwards: bool = False) -> WindowMeasure:
    """Return the maximum non-null value up to and including the current row."""
    return _running_measure(F.max, value, F.greatest, backwards)


def running_min(value: Column, *, backwards: bool = False) -> WindowMeasure:
    """Return the minimum non-null value up to and including the current row."""
    return _running_measure(F.min, value, F.least, backwards)


def previous_value(value: Column) -> WindowMeasure:
    """Return the previous row's value, or null for the first row. ``value`` must not be null."""
    return _lag_measure(value, F.max_by, backwards=False)


def next_value(value: Column) -> WindowMeasure:
    """Return the next row's value, or null for the last row. ``value`` must not be null."""
    return _lag_measure(value, F.min_by, backwards=True)


def is_median_row(rank: Column, group_size: Column) -> Column:
    """Check whether a row is among the one or two middle rows whose mean is the median."""
    return (2 * rank - group_size).between(0, 2)


def _running_measure(
    aggregate: Callable[[Column], Column],
    value: Column,
    combine: Callable[[Column, Column], Column],
    backwards: bool,
) -> WindowMeasure:
    def accumulate(column: Column, window: WindowSpec, frame_end: int) -> Column:
        return aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )

    return WindowMeasure(
        within=lambda row_window: accumulate(value, row_window, Window.currentRow),
        summarise=lambda sort_key: aggregate(value),
        inherit=lambda summary, block_window: accumulate(summary, block_window, -1),
        combine=combine,
        backwards=backwards,
    )


def _lag_measure(
    value: Column,
    boundary_aggregate: Callable[[Column, Column], Column],
    backwards: bool,
) -> WindowMeasure:
    return WindowMeasure(
        within=lambda row_window: F.lag(value).over(row_window),
        summarise=lambda sort_key: boundary_aggregate(value, sort_key),
        inherit=lambda summary, block_window: F.lag(summary).over(block_window),
        combine=F.coalesce,
        backwards=backwards,
    )


def _add_carry(own: Column, inherited: Column) -> Column:
    return F.coalesce(own + inherited, own)
