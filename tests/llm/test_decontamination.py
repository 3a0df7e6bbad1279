import random
import re
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    ascii_lower,
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
)
from unitbook.llm.decontamination import (
    WindowSet,
    cut_contamination,
    drop_contaminated,
    find_contamination,
)


def split(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    for doc_id, text in rows:
        words = split(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), ",".join(
            sorted(map(str, matched_ids - {None}))
        )


def build_benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def report(docs, benchmark_df, **options):
    contamination_df = find_contamination(docs, benchmark_df, **options)
    return contamination_df.select(
        "doc_id", "n_words", "n_hit", F.array_join("item_ids", ",")
    )


@pytest.mark.parametrize("part_bytes", [1 << 20, 1200])
def test_contamination_matches_ngram_lookup_reference(spark, part_bytes):
    rng = random.Random(0)
    items = [(item_id, generate_text(rng, rng.randint(8, 25))) for item_id in range(18)]
    items += [
        (18, "Één, zwei"),
        (19, ""),
        (20, None),
        (None, generate_text(rng, 12)),
        items[0],
    ]
    items += [
        (100, f"{generate_text(rng, 3)} {items[2][1]}"),
        (3, generate_text(rng, 11)),
    ]

    def sample_excerpt():
        words = (rng.choice(items)[1] or "").split()[rng.randrange(3) :][
            : rng.randint(9, 20)
        ]
        separator = rng.choice([" ", ", ", "_\n"])
        return separator.join(rng.choice([word, word.title()]) for word in words)

    rows = [
        (n, f"{generate_text(rng, n % 5)} {sample_excerpt()} {sample_excerpt()}")
        for n in range(150)
    ]
    item_words = items[5][1].split()
    rows += [
        (200, " ".join(item_words[:5])),
        (201, " ".join(item_words[5:10])),
        *edge_case_rows(),
    ]
    result_df = report(
        documents(spark, rows), build_benchmark(spark, items), part_bytes=part_bytes
    )
    assert_rows_equal(result_df, reference_contamination(rows, items))


def test_hash_collision_is_not_a_match():
    windows = WindowSet.of(pa.array(["1"]), pa.array(["two words"]), window=10)
    colliding_windows = replace(windows, data=windows.data[::-1])
    assert windows.scan(pa.array(["two words"]))["item_ids"].to_pylist() == [["1"]]
    assert colliding_windows.scan(pa.array(["two words"]))["item_ids"].to_pylist() == [
        []
    ]


def test_removes_contaminated_documents_or_spans(spark):
    docs = documents(
        spark, [(1, "So: Über-Frage, eins? Ja."), (2, "Über alles"), (None, None)]
    )
    benchmark_df = build_benchmark(spark, [(1, "Über frage eins")])
    filtered_df = drop_contaminated(docs, benchmark_df)
    redacted_df = cut_contamination(docs, benchmark_df)
    assert_rows_equal(
        filtered_df.select("doc_id", "text"), [(2, "Über alles"), (None, None)]
    )
    assert_rows_equal(
        redacted_df.select("doc_id", "text"),
        [(1, "So: Ja."), (2, "Über alles"), (None, None)],
    )
    assert_columns_preserved(filtered_df, docs)
    assert_columns_preserved(redacted_df, docs)


def test_handles_empty_benchmark_or_documents(spark):
    assert_rows_equal(
        report(documents(spark, [(1, "a b")]), build_benchmark(spark, [])),
        [(1, 2, 0, "")],
    )
    assert_rows_equal(
        report(documents(spark, []), build_benchmark(spark, [(1, "a b")])), []
    )
