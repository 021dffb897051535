"""Test hyperdimensional profiles against their definition and on held-out documents. All texts are synthetic."""

import random
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from patientfold.llm.language_id import (
    sum_trigram_vectors,
    fit_language_profiles,
    generate_letter_vectors,
    with_language,
)
from patientfold.llm.queries import document_languages
from patientfold.llm.tables import read_corpus_table
from patientfold.sources.literals import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import to_multiset

LABELLED_SCHEMA = "lang string, text string"
ALPHABETS = {"el": "αβγδεζηθ", "ja": "あいうえおかきく", "xx": "abcdefgh"}


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(18)
    rows = [
        (lang, " ".join(generate_words(rng, 80, letters)))
        for lang, letters in ALPHABETS.items()
        for _ in range(8)
    ]
    rows += [
        (None, "unlabelled"),
        ("el", None),
        ("digits", "123"),
        *(("yy", text) for lang, text in rows if lang == "xx"),
    ]
    return fit_language_profiles(
        with_conflicting_columns(
            create_small_dataframe(spark, rows, LABELLED_SCHEMA), "profile", "place"
        ).repartition(3)
    )


def test_profile_is_sum_of_products_of_rotated_letter_vectors():
    def bipolar_vector(letter, rotations):
        bits = np.unpackbits(
            generate_letter_vectors(np.array([ord(letter)]), 256).view(np.uint8)
        )
        return np.roll(1 - 2 * bits.astype(int), 64 * rotations)

    def reference_profile(text):
        return sum(
            bipolar_vector(a, 0) * bipolar_vector(b, 1) * bipolar_vector(c, 2)
            for a, b, c in zip(text, text[1:], text[2:])
        )

    actual = sum_trigram_vectors(
        pa.array(["Été, 12 étés!", "", "?", "a", "abc"]),
        np.array([0, 1, 1, 2, 2]),
        3,
        256,
    )
    assert actual.tolist() == [
        reference_profile(" été étés ").tolist(),
        [0] * 256,
        (reference_profile(" a ") + reference_profile(" abc ")).tolist(),
    ]

    random_texts = [
        " ".join(generate_words(random.Random(seed), 200)) for seed in range(2)
    ]
    actual = sum_trigram_vectors(pa.array(random_texts), np.arange(2), 2, 256)
    assert actual.tolist() == [
        reference_profile(f" {text} ").tolist() for text in random_texts
    ]


def test_peak_memory_is_bounded_for_skewed_batch_with_large_alphabet():
    ideographs = "".join(
        map(chr, random.Random(24).choices(range(0x4E00, 0x5E00), k=150_000))
    )
    texts = pa.array(["short"] * 400 + [ideographs])
    tracemalloc.start()
    try:
        batch_vectors = sum_trigram_vectors(
            texts, np.arange(len(texts)), len(texts), 256
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 32 << 20
    assert (
        batch_vectors[-2:].tolist()
        == sum_trigram_vectors(texts[-2:], np.arange(2), 2, 256).tolist()
    )


def test_classifies_on_full_text_and_breaks_ties_by_language_order(spark, profiles):
    rng = random.Random(19)
    rows = [
        (lang, " ".join(generate_words(rng, 15, letters)).upper())
        for lang, letters in ALPHABETS.items()
    ]
    rows.append(
        (
            "el",
            " ".join(
                generate_words(rng, 10_000, ALPHABETS["xx"])
                + generate_words(rng, 40_000, ALPHABETS["el"])
            ),
        )
    )
    assert profiles.languages == ("el", "ja", "xx", "yy")
    assert all(
        row.lang_pred == row.lang
        for row in with_language(
            create_small_dataframe(spark, rows, LABELLED_SCHEMA), profiles
        ).collect()
    )


def test_only_texts_without_letters_are_undetermined(spark, profiles):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "12 + 3 😀 ½", "\u0301"]),
        (None, "a"),
        (4, "a"),
    ]
    predictions = with_language(
        with_conflicting_columns(documents(spark, rows), "score", "lang_pred"), profiles
    ).collect()
    assert to_multiset(row[:2] for row in predictions) == to_multiset(rows)
    for row in predictions:
        assert (row.lang_pred in profiles.languages) == any(
            map(str.isalpha, row.text or "")
        )
        assert 0 <= row.score <= (row.lang_pred != "und")


def test_language_is_undetermined_without_training_data(spark, profiles):
    empty_profiles = fit_language_profiles(
        create_small_dataframe(spark, [], LABELLED_SCHEMA)
    )
    assert to_multiset(
        with_language(documents(spark, [(1, "text")]), empty_profiles)
    ) == to_multiset([(1, "text", "und", 0.0)])
    assert with_language(documents(spark, []), profiles).collect() == []


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs = read_corpus_table(spark, sample_dir, "documents")
    masked_docs = docs.selectExpr(
        "doc_id", "text", "if(crc32(string(doc_id)) % 3 = 1, 'leaked', lang) AS lang"
    )
    masked_docs.write.parquet(str(tmp_path / "documents.parquet"))
    ground_truth = dict(docs.select("doc_id", "lang").collect())
    rows = document_languages(spark, str(tmp_path)).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == ground_truth[row.doc_id] for row in rows if row.held_out]
        )
        > 0.96
    )
    assert "leaked" not in {row.lang_pred for row in rows}
