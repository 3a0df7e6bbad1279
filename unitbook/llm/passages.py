"""Find and remove text spans, represented as half-open ranges of word indices."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession

from unitbook.llm import arrays
from unitbook.llm.tasks import Columns, make_text_udf
from unitbook.llm.words import Words

SPANS_TYPE = "array<struct<start: int, end: int>>"


def find_marked_spans(words: Words, is_marked: np.ndarray) -> pa.Array:
    """Return the maximal spans of consecutive marked words in each text."""
    marked_indices = np.flatnonzero(is_marked)
    run_starts = arrays.run_starts(
        marked_indices - np.arange(len(marked_indices)), words.owners[marked_indices]
    )
    doc_indices = words.owners[marked_indices[run_starts]]
    starts = marked_indices[run_starts] - words.offsets[doc_indices]
    ends = starts + np.diff(run_starts, append=len(marked_indices))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    return arrays.lists_from_group_ids(spans, doc_indices, len(words.texts))


def make_span_remover(
    spark: SparkSession, separators: bytes
) -> Callable[[Column, Column], Column]:
    """Build a UDF that removes word spans from a text. Spans may overlap or be null.

    The UDF returns ``n_words``, ``n_removed`` and the ``text`` without the removed words and their
    trailing separators. The rest of the text is unchanged.
    """

    def remove_spans(texts: pa.Array, spans: pa.Array) -> Columns:
        words = Words.split(texts, separators)
        doc_offsets = np.repeat(
            words.offsets[:-1], spans.value_lengths().fill_null(0).to_numpy()
        )
        starts, ends = (
            doc_offsets + field.to_numpy() for field in spans.flatten().flatten()
        )
        is_removed = arrays.coverage_mask(starts, ends, len(words))
        return {
            "n_words": words.counts,
            "n_removed": np.bincount(words.owners[is_removed], minlength=len(texts)),
            "text": words.texts_without(is_removed),
        }

    return make_text_udf(
        spark, remove_spans, "n_words bigint, n_removed bigint, text string"
    )
