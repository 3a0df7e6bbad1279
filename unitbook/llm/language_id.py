"""Language identification with hyperdimensional vectors.

Each letter maps to a random bipolar vector. An n-gram is encoded by rotating each letter vector
according to its position and binding (multiplying) the results. N-gram vectors are bundled (summed)
into text vectors, and text vectors into language prototypes. A text is assigned the language whose
prototype has the highest cosine similarity (Joshi, Halseth and Kanerva, "Language geometry using
random indexing", 2016).
"""

import sys
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitbook.llm import arrays
from unitbook.llm.documents import document_id, text_or_empty
from unitbook.llm.tasks import Columns, iter_chunks, map_batches, make_text_udf
from unitbook.llm.words import pad_texts

UNDETERMINED = "und"
# Prototypes are broadcast, so their number is capped. No language code list exceeds this limit.
MAX_LANGUAGES = 8192

_BLANK = ord(" ")
_NGRAM_BATCH_SIZE = 512


@dataclass(frozen=True)
class Encoder:
    """Encodes texts as vectors, after lowercasing and collapsing non-letter runs to one space."""

    dimensions: int = 2048
    gram: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.dimensions < 64 or self.dimensions % 64 or self.gram < 2:
            raise ValueError("dimensions must be a multiple of 64, and gram at least 2")

    def bundle(self, texts: pa.Array, group_ids: np.ndarray) -> np.ndarray:
        """Sum the text vectors by group id.

        N-gram counts are log-scaled within each text (each doubling adds one to the weight), so
        that a repeated phrase does not dominate the vector.
        """
        ngrams, ngram_ids, text_ids, counts = self._count_grams(texts)
        _, weights = np.frexp(counts)
        n_groups = group_ids.max() + 1
        group_vectors = np.zeros((n_groups, self.dimensions))
        for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
            vectors = self._bind(ngrams[start : start + _NGRAM_BATCH_SIZE])
            batch = slice(*np.searchsorted(ngram_ids, [start, start + len(vectors)]))
            flat_indices = (
                group_ids[text_ids[batch]] * len(vectors) + ngram_ids[batch] - start
            )
            group_weights = np.bincount(
                flat_indices, weights[batch], n_groups * len(vectors)
            ).astype(np.float32)
            group_vectors += group_weights.reshape(n_groups, -1) @ vectors
        return group_vectors

    def _count_grams(self, texts: pa.Array) -> tuple[np.ndarray, ...]:
        """Return distinct n-grams and ``(n-gram id, text id, count)`` arrays sorted by n-gram id."""
        pad_width = self.gram - 2
        padded = pad_texts(pc.utf8_lower(texts), before=" " * pad_width, after=" ")
        decoded = arrays.to_byte_buffers(padded)[0].tobytes().decode()
        code_points = _build_letter_lookup().take(
            np.frombuffer(decoded.encode("utf-32-le"), "<u4")
        )
        offsets = arrays.counts_to_offsets(pc.utf8_length(padded).to_numpy())
        keep_mask = code_points != _BLANK
        keep_mask[1:] |= keep_mask[:-1].copy()
        keep_mask[offsets[:-1, None] + np.arange(pad_width)] = True
        code_points = code_points[keep_mask]
        offsets -= np.searchsorted(np.flatnonzero(~keep_mask), offsets)

        ngrams_per_text = np.maximum(np.diff(offsets) - self.gram + 1, 0)
        ngram_starts = arrays.concat_ranges(offsets[:-1], ngrams_per_text)
        encoded = pc.dictionary_encode(
            pa.array(arrays.hash_windows(code_points, self.gram)[ngram_starts])
        )
        ngram_ids = encoded.indices.to_numpy()
        start_by_id = np.zeros(len(encoded.dictionary), np.int64)
        start_by_id[ngram_ids] = ngram_starts
        ngrams = code_points[start_by_id[:, None] + np.arange(self.gram)]
        return ngrams, *arrays.count_pairs(
            ngram_ids, arrays.counts_to_group_ids(ngrams_per_text)
        )

    def _bind(self, ngrams: np.ndarray) -> np.ndarray:
        """Encode n-grams as vectors. Signs are bit-packed, so multiplication is an XOR."""
        alphabet, letter_ids = np.unique(ngrams, return_inverse=True)
        letter_seeds = arrays.mix64(arrays.mix64(alphabet) + np.uint64(self.seed))
        hashes = arrays.mix64(
            letter_seeds[:, None] + np.arange(self.dimensions // 64, dtype=np.uint64)
        )
        random_bits = hashes.astype("<u8").view(np.uint8)
        ngram_bits = np.zeros((len(ngrams), self.dimensions // 8), np.uint8)
        for position in range(self.gram):
            ngram_bits ^= np.roll(random_bits, position, axis=1)[
                letter_ids[:, position]
            ]
        return (1 - 2 * np.unpackbits(ngram_bits, axis=1).view(np.int8)).astype(
            np.float32
        )


@dataclass(frozen=True)
class LanguageProfiles:
    """One prototype vector per language, sorted by language name."""

    encoder: Encoder
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return each text's nearest language and its cosine similarity, clipped to [0, 1]."""
        vectors = self.encoder.bundle(texts, np.arange(len(texts)))
        similarities = _l2_normalise(vectors) @ _l2_normalise(self.prototypes).T
        # The fallback column is selected only if the text has no letters or there are no languages.
        fallback = np.where(vectors.any(axis=1), -np.inf, np.inf)
        best_indices = np.column_stack([similarities, fallback]).argmax(axis=1)
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best_indices),
            "score": similarities.max(axis=1, initial=0.0).clip(max=1.0),
        }


def fit_language_profiles(
    docs: DataFrame, encoder: Encoder = Encoder()
) -> LanguageProfiles:
    """Fit one prototype per non-null ``lang`` by summing the vectors of its texts.

    The sums are integers, so the result does not depend on how the rows are partitioned.
    """

    def sum_partition_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_sums: dict[str, np.ndarray] = {}
        for chunk in iter_chunks(batches):
            labels = pc.dictionary_encode(chunk["lang"])
            vectors = encoder.bundle(chunk["text"], labels.indices.to_numpy()).astype(
                np.int64
            )
            for language, vector in zip(labels.dictionary.to_pylist(), vectors):
                partial_sums[language] = partial_sums.get(language, 0) + vector
        for language, total in partial_sums.items():
            yield {
                "lang": [language] * len(total),
                "place": np.arange(len(total)),
                "sum": total,
            }

    labelled_docs = docs.select(F.col("lang").cast("string"), text_or_empty()).dropna(
        subset=["lang"]
    )
    if labelled_docs.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(
            f"lang has more than {MAX_LANGUAGES} values, so they are not languages"
        )
    sums = (
        map_batches(
            labelled_docs, sum_partition_vectors, "lang string, place int, sum bigint"
        )
        .groupBy("lang", "place")
        .agg(F.sum("sum").alias("sum"))
        .toArrow()
        .sort_by([("lang", "ascending"), ("place", "ascending")])
    )
    prototypes = sums["sum"].to_numpy().reshape(-1, encoder.dimensions)
    has_letters = prototypes.any(axis=1)
    languages = pc.unique(sums["lang"]).filter(has_letters).to_pylist()
    return LanguageProfiles(
        encoder, tuple(languages), prototypes[has_letters].astype(float)
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict languages from text alone, returning ``doc_id``, ``lang_pred`` and a 0-1 ``score``.

    Texts that are null, empty or contain no letters get ``und`` with score 0, as do all texts if
    no language was fitted. Long texts are not truncated, and ties go to the first language by name.
    Duplicate rows and null ids are preserved, other columns are ignored, and empty input returns
    no rows.
    """
    prediction = _predict_language(docs.sparkSession, profiles)
    return docs.select(document_id(), prediction).select("doc_id", "prediction.*")


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    languages: Collection[str] | None = None,
    min_score: float = 0.1,
) -> DataFrame:
    """Return the unmodified rows identified as one of ``languages`` (default: any fitted language).

    Unrelated text has a cosine similarity of about ``dimensions ** -0.5``, so ``min_score`` should
    be several times that value.
    """
    prediction = _predict_language(docs.sparkSession, profiles)
    allowed_languages = sorted(
        set(profiles.languages if languages is None else languages) - {UNDETERMINED}
    )
    return (
        docs.select(F.struct("*").alias("document"), prediction)
        .filter(F.col("prediction.lang_pred").isin(allowed_languages))
        .filter(F.col("prediction.score") >= min_score)
        .select("document.*")
    )


def _predict_language(spark: SparkSession, profiles: LanguageProfiles) -> Column:
    broadcast_profiles = spark.sparkContext.broadcast(profiles)
    schema = "lang_pred string, score double"
    predict_udf = make_text_udf(
        spark, lambda texts: broadcast_profiles.value.predict(texts), schema
    )
    return predict_udf(text_or_empty()).alias("prediction")


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1.0)


@cache
def _build_letter_lookup() -> np.ndarray:
    """Build a code point table that maps Unicode letters to themselves and all else to a space."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(np.char.isalpha(code_points.view("U1")), code_points, _BLANK)
