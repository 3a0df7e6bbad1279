"""Keys, column expressions and helpers for document tables, shared by the operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A document's composite key is its id (nulls sort last) plus two 64-bit hashes that distinguish
# rows with the same id but different text.
DOCUMENT_KEY = ["_id", "_variant", "_subvariant"]
DOCUMENT_KEY_SCHEMA = "_id bigint, _variant bigint, _subvariant bigint"
NULL_ID = 2**63 - 1

# Matches runs of ASCII whitespace, except a single space, which does not need replacing.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_id() -> Column:
    """Return the ``doc_id`` column cast to bigint."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit("")).alias("text")


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of :func:`text_or_empty`."""
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("digest")


def key_columns(*extra_cols: str) -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns, hashing any ``extra_cols`` along with the text."""
    sort_id = F.coalesce(document_id(), F.lit(NULL_ID))
    hashes = (F.xxhash64(F.lit(seed), text_or_empty(), *extra_cols) for seed in (1, 2))
    return [
        column.alias(name) for column, name in zip([sort_id, *hashes], DOCUMENT_KEY)
    ]


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id``, the ``DOCUMENT_KEY`` columns and ``text`` (empty if null)."""
    return docs.select(document_id(), *key_columns(), text_or_empty())


def keyed_documents(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the :func:`key_columns` and nest all original columns in a ``document`` struct."""
    return docs.select(*key_columns(*extra_cols), F.struct("*").alias("document"))


def file_order_columns() -> list[Column]:
    """Return sort keys that restore source file order, since Spark reads larger files first."""
    file_name = F.input_file_name()
    return [
        F.length(file_name),
        file_name,
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]


def take_documents(docs: DataFrame, copy_counts: DataFrame) -> DataFrame:
    """Join to ``copy_counts`` on ``DOCUMENT_KEY`` and return each document ``copies`` times."""
    matched = (
        keyed_documents(docs)
        .join(copy_counts.filter(F.col("copies") > 0), DOCUMENT_KEY)
        .dropDuplicates(DOCUMENT_KEY)
    )
    repeated = matched.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select("document.*")


def in_fold(folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string, modulo ``folds``, equals ``fold``.

    A null id belongs to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(
        fold
    )


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return F.regexp_replace(text, _IRREGULAR_WHITESPACE_PATTERN, " ")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
