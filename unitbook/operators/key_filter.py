"""Prefilter rows by key at scan time, before any shuffle.

A weekly report needs the full history of only a few accounts. A semi join would shuffle all
history unless the account list is small enough to broadcast. Instead, the keys are stored in a
Bloom filter whose size is capped regardless of the number of keys.

The filter is an array of 64-bit words, and each key sets four bits in one word (Putze, Sanders and
Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). Building it is therefore a plain
aggregation, and probing it takes one lookup per row in the scan's generated code.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from unitbook.operators.constants import constant_as_subquery

# Config key for the maximum filter size in bytes. The default gives a false positive rate under
# 1% for 16 million keys, and about 35% for 100 million.
KEY_FILTER_BYTES = "spark.unitbook.keyFilterBytes"
_DEFAULT_BYTES = 32 << 20
# Offsets of the six-bit hash fields that give a key's bit positions. The low bits select the word.
_BIT_FIELDS = (40, 46, 52, 58)
# Bits allocated per set bit, up to the maximum filter size.
_SPARSITY_FACTOR = 4


def might_contain(keys_df: DataFrame, key: str) -> Column:
    """Build a Bloom filter predicate that matches every non-null ``key`` value in ``keys_df``.

    The filtered column must have the same name and type. Nulls never match. False positives are
    possible, so an exact join must follow. Exceeding the filter's capacity raises the false
    positive rate but never causes false negatives. The predicate includes a min/max range check
    so that Parquet can skip files and pages. ``keys_df`` is read once, eagerly.
    """
    spark = keys_df.sparkSession
    max_bytes = int(spark.conf.get(KEY_FILTER_BYTES, str(_DEFAULT_BYTES)))
    max_words = 1 << max(max_bytes // 8, 1).bit_length() - 1
    shifts = (f"int(xxhash64(`{key}`) >>> {offset} & 63)" for offset in _BIT_FIELDS)
    mask = F.expr(" | ".join(f"shiftleft(1L, {shift})" for shift in shifts))

    def word_index(num_words: int) -> Column:
        return F.xxhash64(key).bitwiseAND(num_words - 1).cast("int").alias("word")

    observation = Observation()
    nonzero_words = (
        keys_df.filter(F.col(key).isNotNull())
        .groupBy(word_index(max_words))
        .agg(
            F.bit_or(mask).alias("bits"),
            F.min(key).alias("low"),
            F.max(key).alias("high"),
        )
        .observe(observation, F.min("low"), F.max("high"), F.sum(F.bit_count("bits")))
        .select("word", "bits")
        .toArrow()
    )
    if not len(nonzero_words):
        return F.lit(False)
    min_key, max_key, num_set_bits = observation.get.values()
    size = min(max_words, 1 << (_SPARSITY_FACTOR * num_set_bits // 64).bit_length())
    bitset = np.zeros(size, np.int64)
    np.bitwise_or.at(
        bitset,
        nonzero_words["word"].to_numpy() % size,
        nonzero_words["bits"].to_numpy(),
    )
    word = constant_as_subquery(spark, pa.ListArray.from_arrays([0, size], bitset))[
        word_index(size)
    ]
    return F.col(key).between(min_key, max_key) & (
        F.bitwise_not(word).bitwiseAND(mask) == 0
    )


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Filter ``df`` to the keys in ``keys_df`` without shuffling it. May keep false positives."""
    cast_keys = keys_df.select(F.col(key).cast(df.schema[key].dataType))
    return df.filter(might_contain(cast_keys, key))
