"""Word-level substring deduplication: remove long passages that occur in an earlier document.

1. Rounds of recompression replace runs and pairs with symbols across the corpus. A window around a
   symbol unique to one document cannot be a duplicate, which prunes most of the corpus.
2. Each remaining window has an *anchor*, a high-level symbol shared by all its occurrences.
   Consecutive windows with the same anchor form a *candidate span*.
3. The text of the candidate spans is shuffled by anchor, and their windows are compared exactly.
4. Skewed anchors are salted across several tasks. The earliest occurrences within each task are
   then compared across tasks by SHA-256 digest.
"""

import hashlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitbook.llm import arrays
from unitbook.llm.documents import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    NULL_ID,
    keyed_texts,
)
from unitbook.llm.naming import find_candidate_spans
from unitbook.llm.passages import make_span_remover
from unitbook.llm.tasks import (
    Columns,
    select_columns,
    map_batches,
    map_chunks,
    iter_chunks_by_key,
)
from unitbook.llm.words import WHITESPACE, Words
from unitbook.operators.joins import join_parent
from unitbook.storage.scratch import materialise, materialised

WINDOW_WORDS = 50
# An anchor whose candidate spans total more words than this is salted across several tasks.
GROUP_WORDS = 100_000
# Each round shortens a text by a quarter, so this many give a window a symbol of about six words.
ROUNDS = 4


def remove_repeated_passages(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    group_words: int = GROUP_WORDS,
    rounds: int = ROUNDS,
) -> DataFrame:
    """Remove every run of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly. Windows are matched against the
    original input, before any removal. Returns ``doc_id``, ``n_words``, ``n_removed`` and the
    otherwise unchanged ``text``. ``group_words`` controls how work is distributed, and more
    ``rounds`` leave fewer windows to compare; neither affects the result.

    Null texts become empty, and long texts are searched in full. Duplicates within one document or
    between rows with the same id, including duplicate rows, are kept. Null ids sort last. Other
    columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    if rounds < 1:
        raise ValueError("rounds must be at least one")
    texts = keyed_texts(docs)
    with_spans = texts.join(
        _find_repeated_spans(texts, window, group_words, rounds), DOCUMENT_KEY, "left"
    )
    remove_spans = make_span_remover(docs.sparkSession, WHITESPACE)
    return with_spans.select(
        "doc_id", remove_spans("text", "spans").alias("cut")
    ).select("doc_id", "cut.*")


@materialised
def _find_repeated_spans(
    texts: DataFrame, window: int, group_words: int, rounds: int
) -> DataFrame:
    """Return the word ``spans`` to remove for each document that has duplicates."""
    texts = texts.drop("doc_id")
    shared_spans = _find_shared_spans(texts, window, group_words, rounds)
    spans = map_chunks(
        texts.join(shared_spans, DOCUMENT_KEY),
        partial(_extract_spans, window=window),
        f"{DOCUMENT_KEY_SCHEMA}, group bigint, is_split boolean, first int, text binary",
    )
    compared = materialise(
        map_batches(
            spans.repartition("group").sortWithinPartitions("group"),
            lambda batches: (
                _compare_windows(chunk, window)
                for chunk in iter_chunks_by_key(batches, "group")
            ),
            f"{DOCUMENT_KEY_SCHEMA}, start int, end int, digest binary",
        )
    )
    local_earliest = compared.filter(F.col("digest").isNotNull())
    global_earliest = local_earliest.groupBy("digest").agg(
        F.min("_id").alias("earliest")
    )
    # A window has only one earliest document per salt of its anchor, so this join is not skewed.
    cross_task = local_earliest.join(global_earliest, "digest").filter(
        F.col("_id") > F.col("earliest")
    )
    duplicates = compared.filter(F.col("digest").isNull()).unionByName(
        cross_task.drop("earliest")
    )
    return duplicates.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )


@materialised
def _find_shared_spans(
    texts: DataFrame, window: int, group_words: int, rounds: int
) -> DataFrame:
    """Return each document's spans that share an anchor with another, with their shuffle keys."""
    spans = find_candidate_spans(texts, window, rounds)
    anchor_stats = spans.groupBy("anchor").agg(
        (F.min("_id") < F.max("_id")).alias("is_shared"),
        F.ceil(F.sum(F.col("windows") + window - 1) / group_words).alias("parts"),
    )
    shared_anchors = materialise(anchor_stats.filter("is_shared").drop("is_shared"))
    salt = F.pmod(F.xxhash64(*DOCUMENT_KEY, "first"), F.col("parts"))
    span = F.struct(
        F.xxhash64("anchor", salt).alias("group"),
        (F.col("parts") > 1).alias("is_split"),
        "first",
        "windows",
    )
    candidates = join_parent(spans, shared_anchors, "anchor", row_id="_id")
    return candidates.groupBy(*DOCUMENT_KEY).agg(F.collect_set(span).alias("stretches"))


def _extract_spans(chunk: pa.RecordBatch, window: int) -> Columns:
    words = Words.split(chunk["text"])
    spans = chunk["stretches"]
    row_ids = arrays.counts_to_group_ids(spans.value_lengths().to_numpy())
    group, is_split, first_word, window_counts = spans.flatten().flatten()
    starts = words.offsets[row_ids] + first_word.to_numpy()
    return {
        **select_columns(chunk, DOCUMENT_KEY, row_ids),
        "group": group,
        "is_split": is_split,
        "first": first_word,
        "text": words.passages(starts, starts + window_counts.to_numpy() + window - 1),
    }


def _compare_windows(spans: pa.RecordBatch, window: int) -> Columns:
    """Return runs of duplicate windows, plus a ``digest`` per window to check across tasks."""
    words = Words.split(spans["text"])
    row_ids, positions = _enumerate_windows(words, window)
    first_words = words.offsets[row_ids] + positions
    doc_ids = spans["_id"].to_numpy()[row_ids]
    labels = arrays.name_spans(
        words.data, words.bounds[first_words], words.bounds[first_words + window]
    )
    min_doc_ids = np.full(len(labels), NULL_ID)
    np.minimum.at(min_doc_ids, labels, doc_ids)
    is_repeat = doc_ids > min_doc_ids[labels]

    runs = arrays.run_starts(row_ids, is_repeat)
    repeat_runs = runs[is_repeat[runs]]
    lengths = np.diff(runs, append=len(doc_ids))[is_repeat[runs]]
    is_split = spans["is_split"].to_numpy(zero_copy_only=False)[row_ids]
    local_earliest = np.flatnonzero(is_split & ~is_repeat)
    passages = words.passages(
        first_words[local_earliest], first_words[local_earliest] + window
    )
    output_idx = np.concatenate([repeat_runs, local_earliest])
    starts = spans["first"].to_numpy()[row_ids[output_idx]] + positions[output_idx]
    return {
        **select_columns(spans, DOCUMENT_KEY, row_ids[output_idx]),
        "start": starts,
        "end": starts
        + window
        + np.concatenate([lengths - 1, np.zeros_like(local_earliest)]),
        "digest": [None] * len(repeat_runs)
        + [hashlib.sha256(passage).digest() for passage in passages],
    }


def _enumerate_windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each full window's text index and the position of its first word in that text."""
    window_counts = np.maximum(words.counts - window + 1, 0)
    return arrays.counts_to_group_ids(window_counts), arrays.concat_ranges(
        0, window_counts
    )
