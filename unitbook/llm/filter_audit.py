"""Audit filter overlap by counting the rows each filter removes under every possible ordering.

Rows are aggregated once, by bitmask of failed filters. The rows that pass a set of filters do not
depend on filter order, so survivor counts per subset cover every permutation. Subsets are visited
in Gray-code order, toggling one filter at a time. The rows removed at any step of a permutation
are then the difference between two precomputed counts.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unitbook.llm import arrays
from unitbook.llm.tasks import Columns, map_batches
from unitbook.storage.scratch import materialise

# Output grows factorially: seven filters already produce 35,280 steps per group.
MAX_FILTERS = 7


@dataclass(frozen=True)
class FilterAudit:
    """Survivor counts for every subset of ``filters``, grouped by ``part``.

    ``states`` has one row per ``part``. ``survivors[t][s]`` counts the rows that pass all filters
    in bitmask ``s``, where ``t`` = 0 is the total and higher indices correspond to ``tallies``.
    ``shapley[f]`` is the number of rows filter ``f`` removes, summed over all permutations.
    """

    filters: Sequence[str]
    tallies: Sequence[str]
    states: DataFrame

    def subsets(self) -> DataFrame:
        """Return total and per-tally ``kept`` counts by ``part`` and subset of ``filters``."""
        filter_names = F.filter(
            F.lit(list(self.filters)), lambda _, bit: F.getbit("subset", bit) == 1
        )
        masks = F.sequence(F.lit(0), F.lit(2 ** len(self.filters) - 1))
        count_cols = ["kept", *(f"{tally}_kept" for tally in self.tallies)]
        return self.states.withColumn("subset", F.explode(masks)).select(
            "part",
            filter_names.alias("filters"),
            *(
                _survivor_count(F.col("subset"), tally_idx).alias(name)
                for tally_idx, name in enumerate(count_cols)
            ),
        )

    def steps(self, separator: str = "") -> DataFrame:
        """Return one row per ``part``, ``filter_order`` and 1-based ``step``.

        ``kept`` and ``removed`` count the rows that pass and fail the step, and ``<tally>_lost``
        counts the removed rows in each tally. ``redundant`` rows fail this filter but were removed
        by an earlier one, and ``unique_fails`` rows fail only this filter. Divide ``shapley`` by
        the number of permutations to get the filter's Shapley value, its share of removed rows.
        """
        filter_bits = {name: bit for bit, name in enumerate(self.filters)}
        step_specs = [
            {
                "filter_order": separator.join(order),
                "step": step_idx + 1,
                "bit": filter_bits[name],
                "own": 1 << filter_bits[name],
                "earlier": sum(
                    1 << filter_bits[prior_name] for prior_name in order[:step_idx]
                ),
            }
            for order in permutations(self.filters)
            for step_idx, name in enumerate(order)
        ]
        schema = "array<struct<filter_order: string, step: int, bit: int, own: int, earlier: int>>"
        filter_mask = F.col("own")
        prior_mask = F.col("earlier")

        def count_removed_after(subset: Column, tally_idx: int = 0) -> Column:
            return _survivor_count(subset, tally_idx) - _survivor_count(
                subset + filter_mask, tally_idx
            )

        steps = self.states.select(
            "*", F.inline(F.from_json(F.lit(json.dumps(step_specs)), schema))
        )
        return steps.select(
            "part",
            "filter_order",
            "step",
            _survivor_count(prior_mask + filter_mask).alias("kept"),
            count_removed_after(prior_mask).alias("removed"),
            (count_removed_after(F.lit(0)) - count_removed_after(prior_mask)).alias(
                "redundant"
            ),
            count_removed_after(2 ** len(filter_bits) - 1 - filter_mask).alias(
                "unique_fails"
            ),
            *(
                count_removed_after(prior_mask, tally_idx).alias(f"{name}_lost")
                for tally_idx, name in enumerate(self.tallies, 1)
            ),
            F.col("shapley")[F.col("bit")].alias("shapley"),
        )


def audit_filters(
    df: DataFrame,
    fails: Mapping[str, Column],
    part: Column,
    tallies: Mapping[str, Column] | None = None,
) -> FilterAudit:
    """Audit the filters in ``fails``, which maps each filter name to its rejection condition.

    Rows are grouped by ``part``, including null, and each group is audited separately. ``tallies``
    defines named row categories whose removals are also counted. Rows are pre-aggregated by
    bitmask, so a task collects only a group's counts, never its rows.

    Null conditions are treated as false. Duplicate rows are counted individually, unreferenced
    columns are ignored, and empty input produces no groups.
    """
    if not 0 < len(fails) <= MAX_FILTERS:
        raise ValueError(f"Audit from 1 to {MAX_FILTERS} filters, not {len(fails)}")
    tallies = tallies or {}
    mask = sum(
        F.when(failed, 1 << bit).otherwise(0)
        for bit, failed in enumerate(fails.values())
    )
    tally_flags = F.array(F.lit(True), *tallies.values())
    counts = F.array(
        *(
            F.count_if(F.col("kinds")[tally_idx])
            for tally_idx in range(len(tallies) + 1)
        )
    )
    counts_by_part = (
        df.select(
            part.cast("string").alias("part"),
            mask.alias("mask"),
            tally_flags.alias("kinds"),
        )
        .groupBy("part", "mask")
        .agg(counts.alias("counts"))
        .groupBy("part")
        .agg(F.collect_list(F.struct("mask", "counts")).alias("cells"))
    )
    count_survivors = partial(
        _count_survivors_by_part, filters=len(fails), tallies=len(tallies) + 1
    )
    schema = "part string, survivors array<array<bigint>>, shapley array<bigint>"
    return FilterAudit(
        list(fails),
        list(tallies),
        materialise(map_batches(counts_by_part, count_survivors, schema)),
    )


def count_survivors_by_subset(mask_counts: np.ndarray) -> np.ndarray:
    """Convert row counts by failure bitmask (axis 0) to survivor counts by active filter subset.

    Tracks how many active filters each bitmask fails. Its rows are subtracted from the running
    total when that number rises above 0, and added back when it returns to 0.
    """
    masks = np.arange(len(mask_counts))
    failures = np.zeros(len(mask_counts), np.int8)
    subset_counts = np.empty_like(mask_counts)
    active_mask = 0
    survivors = mask_counts.sum(axis=0)
    subset_counts[active_mask] = survivors
    for step in range(1, len(mask_counts)):
        toggled_bit = step & -step
        active_mask ^= toggled_bit
        delta = 1 if active_mask & toggled_bit else -1
        was_passing = failures == 0
        failures[masks & toggled_bit > 0] += delta
        survivors = survivors - delta * mask_counts[was_passing != (failures == 0)].sum(
            axis=0
        )
        subset_counts[active_mask] = survivors
    return subset_counts


def _count_survivors_by_part(
    batches: Iterator[pa.RecordBatch], filters: int, tallies: int
) -> Iterator[Columns]:
    for batch in batches:
        masks, counts = batch["cells"].flatten().flatten()
        part_ids = arrays.counts_to_group_ids(batch["cells"].value_lengths().to_numpy())
        mask_counts = np.zeros((2**filters, len(batch), tallies), np.int64)
        mask_counts[masks.to_numpy(), part_ids] = (
            counts.flatten().to_numpy().reshape(-1, tallies)
        )
        subset_counts = count_survivors_by_subset(mask_counts).transpose(1, 2, 0)
        yield {
            "part": batch["part"],
            "survivors": _to_nested_lists(subset_counts),
            "shapley": _to_nested_lists(
                subset_counts[:, 0] @ _shapley_weights(filters)
            ),
        }


def _shapley_weights(filters: int) -> np.ndarray:
    """Return unnormalised Shapley weights, indexed by subset and filter.

    Each weight is the number of permutations in which exactly that subset has been applied just
    before the filter runs, minus the number in which it has been applied just after.
    """
    weights = np.zeros((2**filters, filters), np.int64)
    for subset, bit in np.ndindex(weights.shape):
        if not subset >> bit & 1:
            n_permutations = factorial(subset.bit_count()) * factorial(
                filters - 1 - subset.bit_count()
            )
            weights[subset, bit], weights[subset | 1 << bit, bit] = (
                n_permutations,
                -n_permutations,
            )
    return weights


def _to_nested_lists(values: np.ndarray) -> pa.Array:
    lists = pa.array(values.reshape(-1))
    for size in reversed(values.shape[1:]):
        lists = pa.ListArray.from_arrays(
            np.arange(0, len(lists) + 1, size, np.int32), lists
        )
    return lists


def _survivor_count(subset: Column, tally_idx: int = 0) -> Column:
    return F.col("survivors")[tally_idx][subset]
