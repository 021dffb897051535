"""Round-trip tests for sequence packing against the tokenizers library. All texts are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from patientfold.llm.fragments import resolve_tokenizer_path
from patientfold.llm.packing import Piece, pack_documents, pack_online
from patientfold.llm.queries import PACKING_TOKENIZER, packed_pieces
from patientfold.llm.tables import read_corpus_table
from patientfold.llm.token_ids import TextEncoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    validate_sequence_sizes,
    with_conflicting_columns,
)
from tests.support import to_multiset

WHITESPACE_FRAGMENTS = st.sampled_from(
    [
        *" \n\t\x1c\x85\xa0\u1680\u2003\u2028\u202f\u205f\u3000",
        " ",
        "  ",
        "a",
        "é",
        "'s",
        "1",
        "<|endoftext|>",
    ]
)


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    return TextEncoder(resolve_tokenizer_path(request.param)), Tokenizer.from_file(
        str(resolve_tokenizer_path(request.param))
    )


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(PACKING_TOKENIZER)))
    return lambda text: np.array(
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def packed_lengths(lengths, capacity, open_windows):
    windows = pack_online(
        (Piece(0, 0, length, length, b"") for length in lengths), capacity, open_windows
    )
    return [
        ([piece.length for piece in pieces], is_open) for pieces, is_open in windows
    ]


def test_packs_by_best_fit_and_evicts_fullest_window():
    assert packed_lengths([5, 7, 2, 10, 6, 5], 10, 2) == [
        ([10], False),
        ([7, 2], False),
        ([5, 5], False),
        ([6], True),
    ]
    assert packed_lengths([6, 6, 1], 10, 2) == [([6, 1], True), ([6], True)]
    assert sum(is_open for _, is_open in packed_lengths([6] * 100, 10, 4)) == 4


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.text() | st.lists(WHITESPACE_FRAGMENTS, max_size=14).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    ids, offsets = encoders[0].encode(pa.array(texts))
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def test_packs_each_token_of_edge_case_rows_exactly_once(spark, ids_of):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, " ".join(generate_words(random.Random(13), 30_000))]
        ),
        (None, "a b"),
        (4, "a"),
        (40, " a" * 63),
    ]
    docs = with_conflicting_columns(
        documents(spark, rows, 20), "start", "length", "group"
    )
    pieces = pack_documents(
        docs,
        resolve_tokenizer_path(PACKING_TOKENIZER),
        1,
        sequence_length=64,
        open_windows=3,
    ).collect()
    expected = [
        (
            doc_id,
            start,
            len(ids[start : start + 64]),
            len(ids),
            ids[start : start + 64].tobytes(),
        )
        for doc_id, ids in ((doc_id, ids_of(text)) for doc_id, text in rows)
        for start in range(0, len(ids), 64)
    ]
    assert to_multiset(
        (*piece[:4], bytes(piece.token_ids)) for piece in pieces
    ) == to_multiset(expected)
    assert sum(64 - size for size in validate_sequence_sizes(pieces, 64)) < 3 * 64
    assert (
        pack_documents(
            documents(spark, []), resolve_tokenizer_path(PACKING_TOKENIZER), 1
        ).collect()
        == []
    )


def test_packs_sample_losslessly_with_little_padding(spark, sample_dir, ids_of):
    ids = {
        row.doc_id: ids_of(row.text)
        for row in read_corpus_table(spark, sample_dir, "documents").collect()
    }
    pieces = packed_pieces(spark, sample_dir).collect()
    sizes = list(validate_sequence_sizes(pieces, 2048))
    assert all(
        piece.ids_crc32 == zlib.crc32(ids[piece.doc_id][piece.start :][: piece.length])
        for piece in pieces
    )
    assert sum(sizes) == sum(map(len, ids.values())) > 0.99 * 2048 * len(sizes)
