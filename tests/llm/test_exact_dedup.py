import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
    rank,
)
from unitbook.llm import exact_dedup
from unitbook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates


def reference_exact_duplicates(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    for text, ids in ids_by_text.items():
        ids.sort(key=rank)
        digest = hashlib.sha256(text.encode()).hexdigest()
        yield from (
            (member_id, ids[0], len(ids), not i, digest)
            for i, member_id in enumerate(ids)
        )


def skewed_rows(num_rows: int):
    """Generate rows in which a third have identical text and another third share a prefix."""
    rng = random.Random(0)
    prefix = generate_text(rng, 30)
    templates = ["one\ttext  again", f"{prefix} {{}}", "{}"]
    texts = (templates[i % 3].format(generate_text(rng, 2)) for i in range(num_rows))
    return list(zip(rng.sample(range(num_rows), num_rows), texts))


@pytest.mark.parametrize("ranges", [1, 40])
def test_duplicate_groups_match_reference(spark, ranges):
    variant_rows = [
        (-1, "one text again"),
        (-2, " one text again"),
        (-3, "One text again"),
    ]
    rows = skewed_rows(600) + variant_rows + edge_case_rows()
    assert_rows_equal(
        find_exact_duplicates(documents(spark, rows), ranges),
        reference_exact_duplicates(rows),
    )


def test_range_partitions_are_balanced_and_plan_has_no_python_udfs(spark, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        exact_dedup, "materialise", lambda df: captured_dfs.append(df) or df
    )
    result_df = find_exact_duplicates(documents(spark, skewed_rows(6000)), ranges=20)
    assert (
        captured_dfs[-1].groupBy("range").count().agg(F.max("count")).first()[0]
        < 2 * 6000 / 20
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result_df))


def test_deduplication_keeps_one_complete_row_per_text(spark):
    docs = documents(
        spark, [(2, "a  b"), (1, "a\nb"), (1, "a\nb"), (None, "c"), (3, None)]
    )
    deduped_df = drop_exact_duplicates(docs)
    assert_rows_equal(
        deduped_df.select("doc_id", "text"), [(1, "a\nb"), (None, "c"), (3, None)]
    )
    assert_columns_preserved(deduped_df, docs)


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(find_exact_duplicates(documents(spark, [])), [])


def test_keeps_all_distinct_texts_with_null_ids_at_scale(spark):
    text_col = F.sha2(F.col("id").cast("string"), 256).alias("text")
    docs = spark.range(300_000).select(
        F.lit(None).cast("bigint").alias("doc_id"), text_col
    )
    assert drop_exact_duplicates(docs).count() == 300_000
