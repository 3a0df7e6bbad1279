"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing tion ly wh ou".split(),
    "de": "en er ch sch ein ung ge be ver keit lich ü ö ä ß tz pf zu".split(),
    "ru": "ст но то на ен ов ни ра во ко ый ия ще жи пр ль".split(),
}
# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "_id _variant _salt _pieces copies copy document prediction found score size row group node "
    "digest spans start end kept range run position stream target weight n_words n_tokens line "
    "_subvariant rank first mask part cells links groups repeats stretches count seat"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(rng: random.Random, num_words: int, language: str = "en") -> str:
    def generate_word() -> str:
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))

    return " ".join(generate_word() for _ in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWER)


def rank(doc_id: int | None) -> float:
    """Return a sort key that orders ids as the operators do, with nulls last."""
    return float("inf") if doc_id is None else doc_id


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with nulls, blanks, very long texts, extreme and reused ids, and duplicates."""
    rng = random.Random(7)
    shared_text = generate_text(rng, 70)
    long_text = generate_text(rng, 200_000)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (9004, "Één Wort 🏠 \0"),
        (9005, long_text),
        (9006, long_text + " and a tail"),
        (9007, "x" * 30_000),
        (-(2**63), generate_text(rng, 60)),
        (2**63 - 2, shared_text),
        (9008, shared_text),
        (9008, shared_text),
        (9008, generate_text(rng, 60)),
        (None, shared_text),
        (None, generate_text(rng, 60)),
        (None, None),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[tuple],
    *extra_columns: str,
    clashing: bool = True,
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any extra string columns.

    By default, also adds ``CLASHING_COLUMNS`` to expose collisions with internal column names.
    """
    names = ["doc_id", "text", *extra_columns]
    schema = pa.schema(
        {name: pa.int64() if name == "doc_id" else pa.string() for name in names}
    )
    table = pa.Table.from_pylist([dict(zip(names, row)) for row in rows], schema)
    sentinel_columns = {name: F.lit("mine") for name in CLASHING_COLUMNS if clashing}
    return spark.createDataFrame(table).coalesce(2).withColumns(sentinel_columns)


def assert_columns_preserved(result_df: DataFrame, docs: DataFrame) -> None:
    """Assert that the result has the input schema and that the clashing columns are unchanged."""
    assert result_df.dtypes == docs.dtypes
    assert {tuple(row) for row in result_df.select(*CLASHING_COLUMNS).collect()} <= {
        ("mine",) * len(CLASHING_COLUMNS)
    }
