"""Sort-based exact deduplication. No Python runs on the executors.

Normalised texts are range-partitioned using sampled boundaries. Each range is sorted, spilling to
disk if needed, so that duplicates are adjacent with the smallest id first, and each text is
compared in full with the previous one. To avoid skew, boundaries can split a very large duplicate
group across tasks. The first rows of the partial groups are then compared in the same way.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from unitbook.llm.documents import (
    DOCUMENT_KEY,
    keyed_texts,
    shuffle_partitions,
    collapse_whitespace,
    take_documents,
)
from unitbook.storage.scratch import materialise

_SAMPLES_PER_RANGE = 100
_PREFIX_BYTES = 32
_DIGEST_BYTES = 32


def find_exact_duplicates(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Map each row to the row that is kept from its duplicate group.

    Texts are compared after collapsing each run of ASCII whitespace to a single space. Returns
    ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``, the digest of the
    normalised text. ``ranges`` defaults to the session's shuffle partition count.

    Null and empty texts form one group, and long texts are not truncated. The smallest id is kept,
    with nulls ordered last. If several rows share that id, including identical rows, exactly one
    is marked ``kept``. Empty input returns no rows, and other columns are ignored.
    """
    return _find_duplicate_groups(docs, ranges).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, with all their columns."""
    kept_keys = (
        _find_duplicate_groups(docs, ranges)
        .filter("kept")
        .select(*DOCUMENT_KEY, F.lit(1).alias("copies"))
    )
    return take_documents(docs, kept_keys)


def _find_duplicate_groups(docs: DataFrame, ranges: int | None) -> DataFrame:
    bounds = _sample_range_bounds(docs, ranges or shuffle_partitions(docs.sparkSession))
    texts_with_range = _with_range(_normalise_texts(docs), bounds).withColumn(
        "rows", F.lit(1)
    )
    partial_groups = materialise(
        _group_sorted_duplicates(
            texts_with_range, "range", retain_text=F.col("may_straddle")
        ).drop("rows")
    )

    # A boundary splits at most one group, so each range contributes at most two rows here.
    boundary_rows = partial_groups.filter(F.col("text").isNotNull()).select(
        "doc_id",
        "_id",
        "text",
        "text_sha256",
        F.struct("range", "run").alias("part"),
        F.col("group_size").alias("rows"),
    )
    result_cols = ["keep_id", "group_size", "kept"]
    merged_groups = _group_sorted_duplicates(
        boundary_rows, "text_sha256", retain_text=F.lit(False)
    )
    merged_groups = merged_groups.select(
        "part.*", F.struct(*result_cols).alias("whole")
    )
    is_merged = F.col("whole").isNotNull()
    return partial_groups.join(
        F.broadcast(merged_groups), ["range", "run"], "left"
    ).withColumns(
        {
            "keep_id": F.when(is_merged, F.col("whole.keep_id")).otherwise(
                F.col("keep_id")
            ),
            "group_size": F.coalesce("whole.group_size", "group_size"),
            "kept": F.col("kept") & (~is_merged | F.col("whole.kept")),
        }
    )


def _normalise_texts(docs: DataFrame) -> DataFrame:
    """Normalise whitespace and add the digest and ``position``, a short range-partitioning key.

    The key concatenates a prefix of the text, its digest and its id. The digest spreads texts with
    a common prefix across ranges, and the id does the same for duplicates.
    """
    range_key = F.concat(
        F.rpad(F.col("text").cast("binary"), _PREFIX_BYTES, F.lit(b"\0")),
        F.unhex("text_sha256"),
        F.col("_id").cast("string").cast("binary"),
    )
    return (
        keyed_texts(docs)
        .withColumn("text", collapse_whitespace(F.col("text")))
        .withColumn("text_sha256", F.sha2("text", 256))
        .withColumn("position", range_key)
    )


def _sample_range_bounds(docs: DataFrame, ranges: int) -> list[bytes]:
    """Sample about ``ranges`` sorted boundaries that split the rows into roughly equal ranges."""
    fraction = min(1.0, _SAMPLES_PER_RANGE * ranges / max(row_count := docs.count(), 1))
    step = max(1, round(row_count * fraction / ranges))
    sample = materialise(
        _normalise_texts(docs.sample(fraction, seed=0)).select("position")
    )
    row_id = F.monotonically_increasing_id()
    bounds = sample.orderBy("position").filter(row_id % step == step - 1)
    return sorted({bytes(row.position) for row in bounds.collect()})


def _with_range(rows: DataFrame, bounds: list[bytes]) -> DataFrame:
    """Assign each ``range`` by binary search. ``may_straddle`` flags texts on a range boundary."""
    # A single string literal keeps the plan small, and Spark constant-folds it into an array.
    hex_bounds = F.split(F.lit(" ".join(bound.hex().upper() for bound in bounds)), " ")
    rows = rows.withColumns({"position": F.hex("position"), "range": F.lit(0)})
    range_key = F.col("position")
    range_id = F.col("range")
    for step in (2**power for power in reversed(range(len(bounds).bit_length()))):
        reaches_bound = F.get(hex_bounds, range_id + step - 1) <= range_key
        rows = rows.withColumn(
            "range", F.when(reaches_bound, range_id + step).otherwise(range_id)
        )

    text_key = F.substring(range_key, 1, 2 * (_PREFIX_BYTES + _DIGEST_BYTES))
    on_boundary = F.get(hex_bounds, range_id - 1).startswith(text_key) | F.get(
        hex_bounds, range_id
    ).startswith(text_key)
    return rows.withColumn("may_straddle", on_boundary).drop("position")


def _group_sorted_duplicates(
    rows: DataFrame, within: str, retain_text: Column
) -> DataFrame:
    """Sort by text and id, and add the smallest id and the size of each ``run`` of equal texts.

    ``text`` is set to null except on the first row of a run where ``retain_text`` is true.
    """
    text_window = Window.partitionBy(within).orderBy("text", "_id")
    cumulative_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    run_window = Window.partitionBy(within, "run")
    return (
        rows.withColumn(
            "kept", ~F.col("text").eqNullSafe(F.lag("text").over(text_window))
        )
        .withColumn("run", F.count_if("kept").over(cumulative_window))
        .withColumn("text", F.when(F.col("kept") & retain_text, F.col("text")))
        .withColumns(
            {
                "keep_id": F.min("doc_id").over(run_window),
                "group_size": F.sum("rows").over(run_window),
            }
        )
    )
