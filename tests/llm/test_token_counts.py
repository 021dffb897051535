"""Test token counts against the SentencePiece library. All texts are synthetic."""

import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from patientfold.llm import fragments
from patientfold.llm.fragments import resolve_tokenizer_path
from patientfold.llm.queries import COUNTING_TOKENIZER, document_token_counts
from patientfold.llm.tables import read_corpus_table
from patientfold.llm.token_counts import MergeCounter, with_token_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import to_multiset


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(COUNTING_TOKENIZER))
    )


@pytest.fixture(scope="module")
def counter():
    return MergeCounter.from_sentencepiece(resolve_tokenizer_path(COUNTING_TOKENIZER))


def test_merges_lowest_rank_first_and_leftmost_on_tie():
    char_ranks = dict.fromkeys("abcd", 9)
    assert MergeCounter({**char_ranks, "bc": 0, "ab": 1, "cd": 2}).count("abcd") == 3
    assert MergeCounter({**char_ranks, "bc": 2, "ab": 1, "cd": 0}).count("abcd") == 2
    assert MergeCounter({**char_ranks, "aa": 0, "ab": 1}).count("aaab") == 2
    assert MergeCounter(char_ranks).count("aé😀") == 7


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.text() | st.text("the ra▁\n\u00a0ā", max_size=60), min_size=1, max_size=5
    )
)
def test_counts_match_sentencepiece_for_arbitrary_text(counter, library, texts):
    assert counter.count_texts(pa.array(texts)).to_pylist() == [
        len(library.encode(text)) for text in texts
    ]


def test_full_cache_does_not_change_counts(counter, library, monkeypatch):
    monkeypatch.setattr(fragments, "_MEMO_BYTES", 0)
    text = " ".join(generate_words(random.Random(9), 500))
    assert (
        counter.count_texts(pa.array([text, text])).to_pylist()
        == [len(library.encode(text))] * 2
    )


def test_counts_tokens_for_edge_case_and_duplicate_rows(spark, library):
    long_word = "".join(generate_words(random.Random(9), 30_000))
    rows = [*enumerate([*EDGE_CASE_TEXTS, long_word]), (None, "a b"), (4, "a")]
    counts_df = with_token_counts(
        with_conflicting_columns(documents(spark, rows), "n_tokens"),
        resolve_tokenizer_path(COUNTING_TOKENIZER),
    )
    assert to_multiset(counts_df) == to_multiset(
        (doc_id, text, len(library.encode(text or ""))) for doc_id, text in rows
    )
    assert (
        with_token_counts(
            documents(spark, []), resolve_tokenizer_path(COUNTING_TOKENIZER)
        ).collect()
        == []
    )


def test_counts_match_sentencepiece_for_sample_documents(spark, sample_dir, library):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            n_tokens := len(library.encode(text)),
            n_tokens > 4096,
        )
        for doc_id, text in rows
    ]
    assert to_multiset(document_token_counts(spark, sample_dir)) == to_multiset(
        expected
    )
