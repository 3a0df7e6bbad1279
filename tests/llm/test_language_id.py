import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_rows_equal, collect_rows
from tests.llm.corpora import (
    SYLLABLES,
    assert_columns_preserved,
    documents,
    edge_case_rows,
    generate_text,
)
from unitbook.llm.arrays import mix64
from unitbook.llm.language_id import (
    Encoder,
    identify_languages,
    filter_by_language,
    fit_language_profiles,
)


def labelled_rows(seed: int, num_words: int):
    rng = random.Random(seed)
    languages = list(SYLLABLES) * 50
    return [
        (doc_id, generate_text(rng, num_words, language), language)
        for doc_id, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [(None, "qqq www", None), (1, None, "en"), (2, "123", "digits")]
    return fit_language_profiles(
        documents(spark, labelled_rows(0, 60) + invalid_rows, "lang")
    )


def test_identifies_short_held_out_texts_regardless_of_label(spark, profiles):
    rows = labelled_rows(1, 12)
    mislabelled_df = documents(
        spark, [(doc_id, text, "en") for doc_id, text, _ in rows], "lang"
    )
    assert profiles.languages == ("de", "en", "ru")
    predictions_df = identify_languages(mislabelled_df, profiles).drop("score")
    assert_rows_equal(
        predictions_df, [(doc_id, language) for doc_id, _, language in rows]
    )


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    rows = [*edge_case_rows(), (1, "12 + ٣ = Ⅴ ½"), (2, "中"), (3, "a")]
    predictions = collect_rows(identify_languages(documents(spark, rows), profiles))
    assert [doc_id for doc_id, _, _ in predictions] == [doc_id for doc_id, _ in rows]
    for (_, text), (_, language, score) in zip(rows, predictions):
        assert (language != "und") == any(map(str.isalpha, text or ""))
        assert 0 <= score <= (language != "und")


def test_language_filter_keeps_matching_rows_unchanged(spark, profiles):
    rows = [row[:2] for row in labelled_rows(2, 20)[:3]]
    docs = documents(spark, [*rows, (3, "$$$ 123"), (4, None), (5, "qxj kvq jjx wqz")])
    filtered_df = filter_by_language(docs, profiles)
    assert_rows_equal(filtered_df.select("doc_id", "text"), rows)
    assert_columns_preserved(filtered_df, docs)
    assert_rows_equal(
        filter_by_language(docs, profiles, ["de"]).select("doc_id"), [(1,)]
    )


def test_empty_profiles_classify_all_texts_as_undetermined(spark):
    empty_profiles = fit_language_profiles(documents(spark, [], "lang"))
    assert_rows_equal(
        identify_languages(documents(spark, [(1, "text")]), empty_profiles),
        [(1, "und", 0.0)],
    )
    assert_rows_equal(identify_languages(documents(spark, []), empty_profiles), [])


def test_encoding_is_order_sensitive_and_bundling_is_additive():
    texts = pa.array(["abc", "...ABC, 1", "cba", "xyz"])
    abc, abc_variant, cba, xyz = Encoder().bundle(texts, np.arange(4))
    assert np.array_equal(abc, abc_variant)
    assert abs(abc @ cba) < 0.1 * abc @ abc
    assert np.array_equal(Encoder().bundle(texts[2:], np.zeros(2, int))[0], cba + xyz)


@cache
def letter_vector(letter: str, place: int) -> np.ndarray:
    hashes = mix64(
        mix64(mix64(np.array([ord(letter)]))) + np.arange(32, dtype=np.uint64)
    )
    return np.roll(1 - 2 * np.unpackbits(hashes.view(np.uint8)).astype(int), 8 * place)


def text_vector(text: str) -> np.ndarray:
    normalised = " ".join(
        "".join(char if char.isalpha() else " " for char in text.lower()).split()
    )
    trigram_counts = Counter(
        f" {normalised} "[start : start + 3] for start in range(len(normalised))
    )
    return sum(
        count.bit_length()
        * np.prod(list(map(letter_vector, trigram, range(3))), axis=0)
        for trigram, count in trigram_counts.items()
    )


def test_cosine_scores_match_reference_and_ties_break_alphabetically(spark):
    training_rows = labelled_rows(3, 30)[:9]
    training_rows += [
        (doc_id, text, "at")
        for doc_id, text, language in training_rows
        if language == "de"
    ]
    prototypes = {
        name: sum(
            text_vector(text) for _, text, language in training_rows if language == name
        )
        for name in ("at", "de", "en", "ru")
    }
    rows = [
        (doc_id, f"{text.title()}, 12!") for doc_id, text, _ in labelled_rows(4, 8)[:12]
    ]
    expected = []
    for doc_id, text in rows:
        unit_vector = text_vector(text) / np.linalg.norm(text_vector(text))
        similarities = {
            name: unit_vector @ prototype / np.linalg.norm(prototype)
            for name, prototype in prototypes.items()
        }
        expected.append(
            (
                doc_id,
                max(similarities, key=similarities.get),
                max(similarities.values()),
            )
        )
    assert {language for _, language, _ in expected} == {"at", "en", "ru"}
    profiles = fit_language_profiles(documents(spark, training_rows, "lang"))
    assert_rows_equal(identify_languages(documents(spark, rows), profiles), expected)
