"""Reduce skew in a partition-based similarity join by splitting oversized groups.

Lines that differ only in a short field share nearly all their segments, including the rarest. Such
a group gets its own split points, which spread the varying positions evenly over ``max_edits + 1``
segments. Two similar lines match exactly on one of these, and remain similar once it is removed
from both. Lines that share a segment therefore form a smaller group, whose remaining text can be
split again.

No pair is missed, regardless of the split points: the sample used to choose them affects only
performance.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitbook.llm.edit_distance import code_points
from unitbook.llm.tasks import Columns, make_text_udf
from unitbook.operators.joins import join_parent, union_by_name
from unitbook.storage.scratch import materialise

# Comparing a line with this many others costs about as much as splitting it again.
MAX_GROUP_TARGETS = 64

_SAMPLES_PER_GROUP = 16


def split_oversized_groups(
    entries: DataFrame,
    lines: DataFrame,
    max_edits: int,
    crowd_lines: int = MAX_GROUP_TARGETS,
) -> DataFrame:
    """Split groups until each has at most ``crowd_lines`` targets, or a split fails to halve it.

    ``entries`` and the result have columns ``group``, ``member``, ``is_target`` and ``length``;
    ``lines`` provides each member's ``text``. If a member shared a group with a target of equal or
    shorter length within ``max_edits`` of it, the two still share a group in the result. The
    number of passes is logarithmic.
    """
    unsplit = entries.withColumn("targets_before", F.lit(None).cast("bigint"))
    if (
        oversized_groups := materialise(_find_oversized_groups(unsplit, crowd_lines))
    ).isEmpty():
        return entries
    joined = join_parent(unsplit, oversized_groups, "group", "left", row_id="member")
    completed = [joined.filter(F.col("targets").isNull())]
    entries_to_split = joined.filter(F.col("targets").isNotNull()).join(
        lines["member", "text"], "member"
    )
    pending = materialise(_regroup_by_target_length(entries_to_split, max_edits))

    while not (
        oversized_groups := materialise(_find_oversized_groups(pending, crowd_lines))
    ).isEmpty():
        targets = join_parent(
            pending.filter("is_target"), oversized_groups, "group", row_id="member"
        )
        segment_bounds = materialise(_estimate_segment_bounds(targets, max_edits))
        joined = join_parent(pending, segment_bounds, "group", "left", row_id="member")
        completed.append(joined.filter(F.col("cuts").isNull()))
        pending = materialise(
            _explode_segments(joined.filter(F.col("cuts").isNotNull()), max_edits)
        )
    return union_by_name(*(df.select(*entries.columns) for df in (*completed, pending)))


def _regroup_by_target_length(entries: DataFrame, max_edits: int) -> DataFrame:
    """Split groups by target length. ``excess`` is the member's length minus the target length."""
    excess = F.col("excess")
    return entries.withColumn(
        "excess", F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    ).select(
        F.xxhash64("group", F.col("length") - excess).alias("group"),
        "member",
        (F.col("is_target") & (excess == 0)).alias("is_target"),
        "length",
        "text",
        "excess",
        "targets_before",
    )


def _find_oversized_groups(entries: DataFrame, crowd_lines: int) -> DataFrame:
    """Return oversized groups and their ``targets`` counts, except any a split failed to halve."""
    target_count = F.col("targets")
    prev_count = F.col("targets_before")
    sizes = (
        entries.filter("is_target")
        .groupBy("group", prev_count)
        .agg(F.count("*").alias("targets"))
    )
    was_halved = prev_count.isNull() | (2 * target_count <= prev_count)
    return sizes.filter((target_count > crowd_lines) & was_halved).select(
        "group", target_count
    )


def _estimate_segment_bounds(targets: DataFrame, max_edits: int) -> DataFrame:
    """Estimate each group's segment boundaries from a hash-based sample of its targets."""
    sample_exprs = (
        F.min_by("text", F.xxhash64(F.lit(seed), "text"))
        for seed in range(_SAMPLES_PER_GROUP)
    )
    samples = targets.groupBy("group", "targets").agg(
        F.concat(*sample_exprs).alias("text")
    )
    compute_splits = partial(_compute_split_points, segments=max_edits + 1)
    split_points = make_text_udf(
        targets.sparkSession, compute_splits, "cuts array<int>"
    )("text")
    return samples.select("group", "targets", split_points["cuts"].alias("cuts"))


def _compute_split_points(texts: pa.Array, segments: int) -> Columns:
    """Choose split points that spread character diversity evenly across segments.

    Each text is the concatenation of one group's sampled lines.
    """

    def compute_bounds(text: str) -> list[int]:
        chars_by_position = np.sort(
            code_points(text).reshape(
                _SAMPLES_PER_GROUP, len(text) // _SAMPLES_PER_GROUP
            ),
            axis=0,
        )
        diversity = np.log1p(
            np.count_nonzero(np.diff(chars_by_position, axis=0), axis=0)
        )
        thresholds = diversity.sum() * np.arange(1, segments) / segments
        return [
            0,
            *np.searchsorted(np.cumsum(diversity) - diversity / 2, thresholds),
            len(diversity),
        ]

    return {"cuts": [compute_bounds(text) for text in texts.to_pylist()]}


def _explode_segments(entries: DataFrame, max_edits: int) -> DataFrame:
    """Emit one entry per segment and candidate position, with that segment removed from ``text``.

    In a similar pair, some segment ``number`` is unchanged, with at most that many edits before it
    and the rest after it. This bounds its ``shift`` from both ends of the text.
    """
    segment_index, shift, excess, bounds = map(
        F.col, ("number", "shift", "excess", "cuts")
    )
    edits_after = max_edits - segment_index
    shifts = F.sequence(
        F.greatest(-segment_index, excess - edits_after),
        F.least(segment_index, excess + edits_after),
    )
    start = bounds[segment_index] + shift + 1
    width = bounds[segment_index + 1] - bounds[segment_index]
    return (
        entries.withColumn("number", F.explode(F.sequence(F.lit(0), F.lit(max_edits))))
        .withColumn("shift", F.explode(shifts))
        .select(
            F.xxhash64("group", segment_index, F.substring("text", start, width)).alias(
                "group"
            ),
            "member",
            (F.col("is_target") & (shift == 0)).alias("is_target"),
            "length",
            F.overlay("text", F.lit(""), start, width).alias("text"),
            "excess",
            F.col("targets").alias("targets_before"),
        )
    )
