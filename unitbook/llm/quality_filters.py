"""Five cheap document quality checks, each evaluated independently on the input."""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unitbook.llm import arrays
from unitbook.llm.documents import NULL_ID, document_id, text_digest, text_or_empty
from unitbook.llm.tasks import Columns, make_text_udf
from unitbook.llm.words import Words
from unitbook.operators.joins import join_parent
from unitbook.storage.scratch import materialise

FAILURES = ("is_short", "is_repetitive", "is_shouting", "has_symbols", "is_copy")


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the quality checks. A text exactly at a threshold passes.

    A text needs at least ``words`` words, of which at least ``distinct_percent`` are distinct. At
    most ``capital_percent`` of its code points may be A-Z, and none may be in ``symbols``.
    """

    words: int = 50
    distinct_percent: int = 65
    capital_percent: int = 5
    symbols: str = "#$%&*|"

    def __post_init__(self) -> None:
        if not self.symbols.isascii():
            raise ValueError("symbols must be ASCII characters")


def find_failures(
    docs: DataFrame, limits: QualityThresholds = QualityThresholds()
) -> DataFrame:
    """Return each row's ``doc_id``, ``source`` and a boolean flag for each of the ``FAILURES``.

    Words are split on ASCII whitespace and compared exactly. ``is_copy`` is true if any row with a
    smaller id has the same text, even if that row fails other checks.

    Null text is treated as empty, and long texts are not truncated. Rows that share an id,
    including duplicate rows, are not copies of each other, and null ids sort last.
    Other columns are ignored, and empty input gives no rows.
    """
    schema = ", ".join(f"{name} boolean" for name in FAILURES[:-1])
    quality_udf = make_text_udf(
        docs.sparkSession, partial(_evaluate_quality_rules, limits=limits), schema
    )
    evaluated = materialise(
        docs.select(
            document_id(),
            F.coalesce(document_id(), F.lit(NULL_ID)).alias("rank"),
            F.col("source").cast("string").alias("source"),
            text_digest(),
            quality_udf(text_or_empty()).alias("alone"),
        )
    )
    id_ranges = evaluated.groupBy("digest").agg(
        F.min("rank").alias("first"), F.max("rank").alias("last")
    )
    duplicate_digests = materialise(
        id_ranges.filter(F.col("first") < F.col("last")).drop("last")
    )
    is_duplicate = (F.col("first") < F.col("rank")).eqNullSafe(True).alias("is_copy")
    joined = join_parent(evaluated, duplicate_digests, "digest", "left", row_id="rank")
    return joined.select("doc_id", "source", "alone.*", is_duplicate)


def _evaluate_quality_rules(texts: pa.Array, limits: QualityThresholds) -> Columns:
    words, (data, bounds) = Words.split(texts), arrays.to_byte_buffers(texts)

    def count_characters(characters: str) -> np.ndarray:
        lookup_table = bytes(code in characters.encode() for code in range(256))
        match_offsets = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(lookup_table), bool)
        )
        return np.diff(np.searchsorted(match_offsets, bounds))

    doc_indices, _, _ = arrays.count_pairs(words.owners, words.vocabulary()[1])
    n_distinct = np.bincount(doc_indices, minlength=len(texts))
    n_code_points = pc.utf8_length(texts).to_numpy().astype(np.int64)
    return {
        "is_short": words.counts < limits.words,
        "is_repetitive": 100 * n_distinct < limits.distinct_percent * words.counts,
        "is_shouting": 100 * count_characters(string.ascii_uppercase)
        > limits.capital_percent * n_code_points,
        "has_symbols": count_characters(limits.symbols) > 0,
    }
