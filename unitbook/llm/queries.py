"""Ready-to-run queries that expose the corpus operators as functions of ``(spark, data_dir)``.

Each query applies one operator to all of ``<data_dir>/documents.parquet``. All except the filter
audit return one row per document and replace large outputs with a hash, so runs are easy to
compare. ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from unitbook.llm.aligner import Aligner
from unitbook.llm.byte_tokenizers import load_tokenizer
from unitbook.llm.decontamination import find_contamination
from unitbook.llm.documents import document_id, in_fold, read_table, collapse_whitespace
from unitbook.llm.exact_dedup import find_exact_duplicates
from unitbook.llm.filter_audit import audit_filters
from unitbook.llm.language_id import identify_languages, fit_language_profiles
from unitbook.llm.line_dedup import remove_repeated_lines
from unitbook.llm.lm_scoring import score_documents, train_language_model
from unitbook.llm.mixing import assign_cyclic_weights, plan_mix
from unitbook.llm.near_dedup import SimilarityConfig, find_near_duplicates
from unitbook.llm.quality_filters import FAILURES, find_failures
from unitbook.llm.secret_scan import LEARNED, RULES, find_secrets, train_secret_tagger
from unitbook.llm.substring_dedup import remove_repeated_passages
from unitbook.llm.suffix_dedup import remove_repeated_bytes
from unitbook.llm.token_alignment import align_corpus
from unitbook.llm.token_shards import read_token_shards, write_token_shards
from unitbook.llm.tokenizing import TextEncoder
from unitbook.storage.scratch import resolve_output_path

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
ALIGNED_TOKENIZER_FILES = ("byte_bpe_50k.json", "piece_bpe_32k.model")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are within edit distance 2 of an earlier line."""
    return remove_repeated_lines(_read_documents(spark, data_dir))


def token_shard_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards and return a document index read back from them."""
    return write_and_index(_read_documents(spark, data_dir), output_dir, tokenizer_dir)


def write_and_index(
    docs: DataFrame,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Write ``<output_dir>/tokens`` and read back each document's offset, length and CRC-32.

    If ``output_dir`` is omitted, the shards only last for the lifetime of the application.
    Documents are sorted by ID unless ``order`` is given.
    """
    tokenizer_path = _resolve_tokenizer_path(tokenizer_dir, TOKENIZER_FILE)
    path = resolve_output_path(docs.sparkSession, output_dir, "tokens")
    write_token_shards(
        docs, path, TextEncoder.from_file(tokenizer_path, END_ID), order=order
    )
    tokens_df = read_token_shards(docs.sparkSession, path)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 6/7 of the corpus."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(folds=7, fold=2)
    model = train_language_model(docs.filter(~is_held_out))
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate secrets in each document using the regex rules and the trained tagger."""
    docs = _read_documents(spark, data_dir)

    def count_findings(kind: str) -> Column:
        return F.size(F.filter("findings", lambda finding: finding.kind == kind)).cast(
            "bigint"
        )

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x.kind, x.start, x.end)
        )
        return F.array_join(spans, ",")

    rule_findings = F.filter("findings", lambda finding: finding.kind != LEARNED)
    return find_secrets(docs, train_secret_tagger(docs), whole_matches=True).select(
        "doc_id",
        *(count_findings(rule.kind).alias(f"n_{rule.kind}") for rule in RULES),
        F.sha2(format_spans(rule_findings), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 10-gram overlap with ``benchmark``: words covered, items matched."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates by linking documents that share 85% of their five-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with cyclic source weights 5, 2, 1."""
    docs = _read_documents(spark, data_dir)
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).report()


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word passages that appear in an earlier document and summarize the result."""
    deduped_df = remove_repeated_passages(_read_documents(spark, data_dir))
    digest = F.sha2(F.trim(collapse_whitespace(F.col("text"))), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on 2/3 of the corpus."""
    docs = _read_documents(spark, data_dir)
    is_held_out = in_fold(folds=3, fold=1)
    predictions_df = identify_languages(
        docs, fit_language_profiles(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first one with the same whitespace-normalized text."""
    return find_exact_duplicates(_read_documents(spark, data_dir))


def tokenizer_alignment(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align the byte-level and SentencePiece tokenizations of each document."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    paths = (
        _resolve_tokenizer_path(tokenizer_dir, name) for name in ALIGNED_TOKENIZER_FILES
    )
    aligner = Aligner(*map(load_tokenizer, paths))
    alignment = align_corpus(
        _read_documents(spark, data_dir), aligner, keep_groups=hash_groups
    )
    return alignment.report().withColumnRenamed("groups", "groups_sha256")


def deduplicated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte substrings that occur more than once and summarize the result."""
    return remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five quality filters remove per source, at each step of every filter ordering.

    The filters are A (too short), B (repetitive), C (excessive uppercase), D (symbols) and
    E (duplicate). The ``labels`` table marks documents as high quality or toxic.
    """
    labels = (
        read_table(spark, data_dir, "labels")
        .groupBy(document_id())
        .agg(
            *(F.bool_or(F.col(name) == 1).alias(name) for name in ("quality", "toxic"))
        )
    )
    return audit_filters(
        find_failures(_read_documents(spark, data_dir)).join(labels, "doc_id", "left"),
        fails=dict(zip("ABCDE", map(F.col, FAILURES))),
        part=F.coalesce("source", F.lit("")),
        tallies={"good": F.col("quality"), "toxic": F.col("toxic")},
    ).steps()


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
