import random
import re
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    documents,
    edge_case_rows,
    generate_text,
    rank,
    split_words,
)
from unitbook.llm import queries
from unitbook.llm.filter_audit import audit_filters, count_survivors_by_subset
from unitbook.llm.quality_filters import QualityThresholds, find_failures


def reference_failures(rows: list[tuple]) -> list[tuple]:
    def get_failure_flags(doc_id: int | None, text: str) -> tuple[bool, ...]:
        words = split_words(text)
        return (
            len(words) < 50,
            100 * len(set(words)) < 65 * len(words),
            100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            bool(re.search(r"[#$%&*|]", text)),
            any(
                (other_text or "") == text and rank(other_id) < rank(doc_id)
                for other_id, other_text, _ in rows
            ),
        )

    return [
        (doc_id, source, *get_failure_flags(doc_id, text or ""))
        for doc_id, text, source in rows
    ]


def reference_filter_steps(rows: list[tuple], labels: list[tuple]) -> list[tuple]:
    """Compute expected step metrics by applying each filter permutation to each source."""
    good_ids, toxic_ids = (
        {row[0] for row in labels if row[label_index] == 1} - {None}
        for label_index in (1, 2)
    )
    flagged_rows = reference_failures(rows)
    expected = []
    for source_key in {source or "" for _, _, source in rows}:
        docs = [
            (doc_id, {name for name, fails in zip("ABCDE", flags) if fails})
            for doc_id, source, *flags in flagged_rows
            if (source or "") == source_key
        ]
        step_rows, shapley = [], Counter()
        for filter_order in permutations("ABCDE"):
            remaining = docs
            for step, name in enumerate(filter_order, 1):
                removed_ids = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [doc for doc in remaining if name not in doc[1]]
                redundant_count = sum(name in failed for _, failed in docs) - len(
                    removed_ids
                )
                unique_count = sum(failed == {name} for _, failed in docs)
                removed_per_label = (
                    sum(doc_id in label_ids for doc_id in removed_ids)
                    for label_ids in (good_ids, toxic_ids)
                )
                step_rows.append(
                    (
                        "".join(filter_order),
                        step,
                        len(remaining),
                        len(removed_ids),
                        redundant_count,
                        unique_count,
                        *removed_per_label,
                    )
                )
                shapley[name] += len(removed_ids)
        expected += [
            (source_key, *step_row, shapley[step_row[0][step_row[1] - 1]])
            for step_row in step_rows
        ]
    return expected


def low_quality_rows() -> list[tuple]:
    """Generate rows with random quality defects, texts at each threshold, and edge cases."""
    rng, texts = random.Random(3), []
    for _ in range(150):
        text = generate_text(rng, rng.choice([12, 49, 50, 90]))
        text = f"{text}\n{text}" if rng.random() < 0.3 else text
        text = text.title() if rng.random() < 0.3 else text
        text += rng.choice(["", "", "", *"#$%&*|", "é", "＃"])
        texts.append(rng.choice(texts) if texts and rng.random() < 0.3 else text)
    texts += [
        " ".join(str(min(i, max_value)) for i in range(100)) for max_value in (63, 64)
    ]
    texts += ["A" + "é" * 18, "A" + "🏠" * 19, "É" * 10, "a A " * 30]
    rows = [*enumerate(texts), *edge_case_rows()]
    return [
        (doc_id, text, rng.choice(["web", "web", "books", "", None]))
        for doc_id, text in rows
    ]


def test_failure_flags_match_reference(spark, any_group_size, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    rows = low_quality_rows() + [
        (20_000 + i, "one busy text", "web") for i in range(100)
    ]
    assert_rows_equal(
        find_failures(documents(spark, rows, "source")), reference_failures(rows)
    )


def test_step_metrics_match_reference_for_every_filter_order(spark, tmp_path):
    rng, rows = random.Random(4), low_quality_rows()
    ids = [*rng.choices(range(200), k=150), 9008, None]
    labels = [
        (doc_id, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for doc_id in ids
    ]
    documents(spark, rows, "source").write.parquet(f"{tmp_path}/documents.parquet")
    labels_df = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    labels_df.withColumn("source", F.lit("mine")).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert_rows_equal(
        queries.filter_interactions(spark, str(tmp_path)),
        reference_filter_steps(rows, labels),
    )


@pytest.mark.parametrize("filters", [1, 2, 5, 7])
def test_survivor_counts_match_brute_force_for_every_subset(filters):
    counts_by_mask = np.random.default_rng(0).integers(0, 2**50, (2**filters, 3))
    masks = range(2**filters)
    expected = [
        sum(counts_by_mask[mask] for mask in masks if not mask & subset)
        for subset in masks
    ]
    assert np.array_equal(count_survivors_by_subset(counts_by_mask), expected)


def test_audits_arbitrary_conditions_and_treats_null_as_passing(spark):
    divisors = {"even": 2, "triple": 3, "fifth": 5}
    nullable_id = F.nullif("id", F.lit(0))
    failure_conditions = {
        name: nullable_id % divisor == 0 for name, divisor in divisors.items()
    }
    audit = audit_filters(
        spark.range(60), failure_conditions, F.lit(None), {"low": nullable_id < 20}
    )

    def count_remaining(names: tuple[str, ...], stop: int) -> int:
        return sum(
            all(value % divisors[name] for name in names) for value in range(1, stop)
        )

    subsets = [names for size in range(4) for names in combinations(divisors, size)]
    expected = [
        (None, list(names), count_remaining(names, 60) + 1, count_remaining(names, 20))
        for names in subsets
    ]
    assert_rows_equal(audit.subsets(), expected)
    steps_df = audit.steps(" > ").filter("filter_order = 'fifth > even > triple'")
    assert_rows_equal(steps_df.select("step", "removed"), [(1, 11), (2, 24), (3, 8)])
    assert steps_df.agg(F.sum("shapley")).first()[0] == 6 * (11 + 24 + 8)


def test_empty_input_returns_no_audit_steps(spark):
    failures_df = find_failures(documents(spark, [], "source"))
    assert_rows_equal(
        audit_filters(failures_df, {"A": F.col("is_copy")}, F.col("source")).steps(), []
    )


def test_invalid_arguments_raise_value_error(spark):
    with pytest.raises(ValueError, match="filters"):
        audit_filters(spark.range(1), {}, F.col("id"))
    with pytest.raises(ValueError, match="ASCII"):
        QualityThresholds(symbols="§")
