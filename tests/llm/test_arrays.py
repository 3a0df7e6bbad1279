import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import ascii_lower, split_words
from unitbook.llm import arrays
from unitbook.llm.tasks import CHUNK_BYTES, iter_chunks, iter_chunks_by_key
from unitbook.llm.words import Words

property_test_settings = settings(deadline=None, database=None)


@property_test_settings
@given(st.lists(st.text("aB é\t\n\0 🏠", max_size=30), max_size=6))
def test_word_splitting_matches_regex_reference(texts):
    words = Words.split(pa.array(["unused", *texts]).slice(1), lower=True)
    vocabulary, indices = words.vocabulary()
    expected = [split_words(ascii_lower(text)) for text in texts]
    assert words.counts.tolist() == [len(tokens) for tokens in expected]
    assert vocabulary.take(indices).to_pylist() == [
        word for tokens in expected for word in tokens
    ]


@property_test_settings
@given(st.lists(st.sampled_from(b"a\0"), max_size=40).map(bytes))
def test_span_ids_and_hashes_are_equal_iff_bytes_are_equal(data):
    starts, ends = np.triu_indices(len(data) + 1)
    contents = [data[start:end] for start, end in zip(starts, ends)]
    for label_fn in (arrays.name_spans, arrays.hash_spans):
        labels = label_fn(np.frombuffer(data, np.uint8), starts, ends).tolist()
        assert len(set(zip(labels, contents))) == len(set(labels)) == len(set(contents))


def test_removing_words_preserves_remaining_text():
    words = Words.split(pa.array(["  a\tb\n c ", "", "é ü"]))
    remaining_texts = words.texts_without(np.array([False, True, False, False, True]))
    assert remaining_texts.to_pylist() == ["  a\tc ", "", "é "]


def test_chunks_are_size_bounded_and_can_align_to_key_boundaries():
    keys = [0, 1, 1, 1, 1, 1, 2, 2, 3, 4, 4, 5]
    batch = pa.record_batch(
        {"key": keys, "text": ["x" * (CHUNK_BYTES // 2)] * len(keys)}
    )
    assert [len(chunk) for chunk in iter_chunks([batch])] == [2] * 6
    chunk_keys = [
        chunk["key"].to_pylist()
        for chunk in iter_chunks_by_key([batch[:3], batch[3:]], "key")
    ]
    assert chunk_keys == [[0], [1, 1, 1, 1, 1], [2, 2], [3], [4, 4], [5]]
