"""Test splitting and hashing on Arrow buffers against a pure Python reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from patientfold.llm.batches import iter_row_slices
from patientfold.llm.fragments import split_fragments
from patientfold.llm.words import split_normalized_words, split_words
from tests.llm.corpus import split_on_whitespace

TEXTS = st.lists(st.text("ab\x00é😀 \n\t\u00a0", max_size=40), max_size=8)


def to_word_lists(words):
    decoded = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@settings(deadline=None)
@given(TEXTS, st.sampled_from([pa.string(), pa.large_string()]))
def test_splits_sliced_arrays_and_hashes_match_only_for_equal_words(texts, string_type):
    words = split_words(pa.array(["before", *texts, "after"], string_type)[1:-1])
    assert to_word_lists(words) == [split_on_whitespace(text) for text in texts]
    flat_words = sum(to_word_lists(words), [])
    hashes = words.hashes().tolist()
    assert len(set(flat_words)) == len(set(hashes)) == len(set(zip(flat_words, hashes)))


def test_normalized_words_ignore_case_and_punctuation_in_any_script():
    assert to_word_lists(
        split_normalized_words(pa.array(["L’ÉTÉ—2024,\u00a0«ДА»!", "..."]))
    ) == [["l", "été", "2024", "да"], []]


@settings(deadline=None)
@given(TEXTS)
def test_fragments_concatenate_to_original_texts(texts):
    fragments = split_fragments(pa.array(texts, pa.string()))
    parts = fragments.distinct.take(fragments.sequence).to_pylist()
    assert [
        "".join(parts[start:end])
        for start, end in zip(fragments.offsets, fragments.offsets[1:])
    ] == texts


def test_slices_cover_all_rows_within_byte_and_row_limits():
    offsets = np.cumsum([0, *[0] * 50, 100_000, *[3_000] * 20])
    row_slices = list(iter_row_slices(offsets, 10_000))
    assert [
        row
        for row_slice in row_slices
        for row in range(row_slice.start, row_slice.stop)
    ] == list(range(71))
    assert all(
        row_slice.stop - row_slice.start <= 20
        and offsets[row_slice.stop - 1] - offsets[row_slice.start] < 10_000
        for row_slice in row_slices
    )
