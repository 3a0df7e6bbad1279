"""Tests for the predefined corpus queries and the pipeline, using the sample corpus."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import assert_columns_preserved, documents, edge_case_rows, rank
from unitbook.definitions import sql_definition
from unitbook.llm import queries
from unitbook.llm.documents import read_table, file_order_columns
from unitbook.llm.token_shards import read_token_shards
from unitbook.storage.scratch import materialise

SQL_DEFINED_QUERIES = [
    queries.benchmark_contamination,
    queries.deduplicated_passages,
    queries.exact_duplicate_groups,
    queries.filter_interactions,
    queries.near_duplicate_groups,
]


@pytest.mark.parametrize("query", SQL_DEFINED_QUERIES)
def test_query_matches_sql_definition(spark, sample_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "labels"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql_definition(query)).to_arrow_table()
    actual = query(spark, sample_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_rows_equal(actual, collect_rows(expected))


def test_shard_index_matches_tokenizer_output(spark, sample_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    docs = sorted(read_table(spark, sample_dir, "documents").collect())
    encoded = Tokenizer.from_file(path).encode_batch([row.text for row in docs])
    ids = [np.array([*encoding.ids, 1], "<u4") for encoding in encoded]
    starts = accumulate(map(len, ids), initial=0)
    expected = zip(
        (row.doc_id for row in docs), starts, map(len, ids), map(zlib.crc32, ids)
    )
    assert_rows_equal(queries.token_shard_index(spark, sample_dir), expected)


def test_identifies_languages_of_held_out_documents(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    rows = queries.document_languages(spark, sample_dir).join(docs, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.97


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_dir):
    scores = queries.language_model_scores(spark, sample_dir)
    score, base_score = (
        scores.filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    )
    assert base_score < score < 0
    rows = scores.collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 7 == 2) for row in rows
    )
    assert rows[0].train_tokens == sum(row.n_tokens for row in rows if not row.held_out)


def test_only_documents_with_secrets_have_spans(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    rows = queries.secret_spans(spark, sample_dir).join(docs, "doc_id").collect()
    assert any(row.spans for row in rows)
    assert all(bool(row.spans) == ('token = "' in row.text) for row in rows)


def test_secret_counts_and_digests_match_regex_reference(spark, tmp_path):
    # These secrets are made up for the test.
    parts = [
        "Password = 'abc123def'",
        "api_key:12345",
        f"TOKEN={'AKIA' + '7' * 16}",
        "AKIA7777",
    ]
    parts += [
        "0f" * 12,
        "0f" * 11 + "a",
        f'"secret": "{"ab" * 15}"',
        "é🏠",
        "plain words",
        "\n",
    ]
    rng = random.Random(0)
    rows = [
        (doc_id, " ".join(rng.choices(parts, k=doc_id % 7))) for doc_id in range(60)
    ]
    assignment_prefix = "(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?"
    patterns = {
        "assign": (assignment_prefix, r"[\w+/.=-]+", 6),
        "access": ("", "AKIA[A-Z0-9]+", 20),
        "hex": ("", "[0-9a-f]+", 24),
    }
    expected = []
    for doc_id, text in rows:
        spans = [
            (kind, *match.span())
            for kind, (prefix, value_pattern, min_length) in patterns.items()
            for match in re.finditer(f"{prefix}({value_pattern})", text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        serialised = ",".join(
            "%s:%d:%d" % span for span in sorted(spans, key=lambda span: span[1])
        )
        counts = (sum(span[0] == kind for span in spans) for kind in patterns)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialised.encode()).hexdigest())
        )
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows_equal(
        queries.secret_spans(spark, str(tmp_path)).drop("spans"), expected
    )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    # These secrets are made up for the test.
    rows = [(1, f'é🏠 Token = "{"0f" * 12}"'), (2, "password=short"), (3, None)]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.secret_spans(spark, str(tmp_path))
    spans = "assign:3:36,hex:12:36"
    digest, empty_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (spans, "")
    )
    assert_rows_equal(
        actual.drop("spans"),
        [(1, 1, 0, 1, digest), (2, 0, 0, 0, empty_digest), (3, 0, 0, 0, empty_digest)],
    )
    assert set(spans.split(",")) <= set(
        actual.filter("doc_id = 1").first().spans.split(",")
    )


def test_each_pipeline_stage_takes_effect(spark, sample_dir):
    sample = read_table(spark, sample_dir, "documents").filter(
        "length(text) > 1000 AND doc_id < 60"
    )
    rows = collect_rows(sample.select("doc_id", "text", "lang", "source"))
    benchmark_text = read_table(spark, sample_dir, "benchmark").first().text
    rows += [
        (5001, "12345 $$$", "en", "src0"),
        (5002, f"{rows[0][1]} more", "en", "src0"),
        (5003, f"{rows[1][1][:300]} {benchmark_text}", "en", "src0"),
        *((doc_id, text, None, None) for doc_id, text in edge_case_rows()),
    ]
    docs, counts, doc_orders = documents(spark, rows, "lang", "source"), [], []
    for name, stage in corpus_pipeline.STAGES:
        result = materialise(stage(spark, docs, sample_dir))
        if name != "token_output":
            assert_columns_preserved(result, docs)
        docs = result
        sort_columns = ["start"] if name == "token_output" else file_order_columns()
        doc_orders.append(
            [
                row[-1]
                for row in sorted(collect_rows(docs.select(*sort_columns, "doc_id")))
            ]
        )
        counts.append(
            Counter(doc_id for (doc_id,) in collect_rows(docs.select("doc_id")))
        )
    identified, deduped, decontaminated, mixed, written = counts
    assert 5001 not in identified and 9001 not in identified
    assert 5002 in identified.keys() - deduped.keys() and rows[0][0] in deduped
    assert 5003 in deduped.keys() - decontaminated.keys()
    assert (
        mixed.keys() <= decontaminated.keys()
        and mixed != decontaminated
        and written == mixed
    )
    assert doc_orders[-1] == doc_orders[-2] != sorted(doc_orders[-1], key=rank)


def test_language_stage_leaves_unlabelled_corpus_unchanged(spark, sample_dir):
    docs = documents(spark, [(1, "some text", None), (2, None, "en")], "lang")
    assert_rows_equal(
        corpus_pipeline.keep_identified(spark, docs, sample_dir), collect_rows(docs)
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    empty_docs = documents(spark, [], "lang", "source")
    empty_docs.write.parquet(f"{tmp_path}/documents.parquet")
    empty_docs.withColumnRenamed("doc_id", "item_id").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out"), [])
    assert_rows_equal(read_token_shards(spark, f"{tmp_path}/out/tokens"), [])
