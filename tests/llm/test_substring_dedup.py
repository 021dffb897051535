"""Test chunk-based substring deduplication against a brute-force search of word windows. All texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from patientfold.llm.gear_chunks import GearChunker, compute_gear_hashes
from patientfold.llm.queries import deduplicated_texts
from patientfold.llm.substring_dedup import remove_repeated_passages
from patientfold.llm.tables import read_corpus_table
from patientfold.llm.words import split_words
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import to_multiset


def repeated_word_indices(rows, min_words=50):
    """Return, for each document, the indices of words in windows that also occur in an earlier document."""
    seen, indices_by_doc = set(), {}
    for doc_id, text in sorted(rows):
        words = split_on_whitespace(text)
        windows = [
            hash(tuple(words[i : i + min_words]))
            for i in range(len(words) - min_words + 1)
        ]
        indices_by_doc[doc_id] = {
            i + offset
            for i, window in enumerate(windows)
            if window in seen
            for offset in range(min_words)
        }
        seen.update(windows)
    return indices_by_doc


def removed_word_indices(row):
    return {i for start, end in row.removed_spans for i in range(start, end)}


def test_vectorised_gear_hash_matches_rolling_hash():
    gears = np.random.default_rng(0).integers(0, 2**64, 30, np.uint64)
    rolling_hash = 0
    expected = []
    for gear in gears.tolist():
        expected.append(rolling_hash := ((rolling_hash << 16) + gear) % 2**64)
    assert compute_gear_hashes(gears).tolist() == expected


def test_insertion_changes_only_nearby_chunks():
    original = generate_words(random.Random(10), 2000)
    words = split_words(
        pa.array(
            [
                " ".join(original),
                " ".join([*original[:700], "inserted", *original[700:]]),
            ]
        )
    )
    chunks = GearChunker(15).chunks(words, words.hashes())
    before, after = (set(chunks.digests[chunks.rows == row]) for row in (0, 1))
    assert (
        len(before) > 200
        and len(before - after) <= 5
        and (chunks.ends - chunks.starts).max() <= 15
    )


@pytest.mark.parametrize(
    ("session", "min_words"), [("spark", 50), ("cluster_like", 20)]
)
def test_removes_exactly_the_repeated_passages_of_at_least_min_words(
    request, session, min_words
):
    rng = random.Random(11)
    passages = [generate_words(rng, min_words + extra) for extra in (-1, 0, 1, 70) * 20]
    rows = []
    for doc_id in rng.sample(range(5000), 500):
        words = generate_words(rng, rng.choice([0, 1, 30]))
        for _ in range(rng.randrange(3)):
            words += rng.choice([passages[1], rng.choice(passages)]) + generate_words(
                rng, rng.choice([1, 2, 40]), "xyz0123456789"
            )
        rows.append(
            (
                doc_id,
                "".join(word + rng.choice([" ", "\n", "  "]) for word in words[:-1]),
            )
        )
    expected = repeated_word_indices(rows, min_words)
    texts = dict(rows)

    result = remove_repeated_passages(
        documents(request.getfixturevalue(session), rows), min_words
    ).collect()

    assert {row.doc_id: removed_word_indices(row) for row in result} == expected
    for row in result:
        removed = expected[row.doc_id]
        assert split_on_whitespace(row.text) == [
            word
            for i, word in enumerate(split_on_whitespace(texts[row.doc_id]))
            if i not in removed
        ]
        assert row.n_removed_words == len(removed) and (
            removed or row.text == texts[row.doc_id]
        )


def test_deduplication_handles_edge_case_rows(spark):
    rng = random.Random(12)
    passage, intra_doc_passage, long_text = (
        " ".join(generate_words(rng, size)) for size in (60, 60, 80_000)
    )
    unchanged = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, passage),
        (20, passage),
        (None, passage),
        (21, f"{intra_doc_passage} {intra_doc_passage}"),
        (22, "other"),
    ]
    changed = [
        (22, f"Début {passage}\nfin", "Début\nfin"),
        *[(23, f" {passage} ", "")] * 2,
        (24, f"{long_text} {passage}", long_text),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*unchanged, *(row[:2] for row in changed)]),
        "removed_spans",
        "digest",
        "edges",
    )
    assert to_multiset(
        remove_repeated_passages(docs).select("doc_id", "text", "edges")
    ) == to_multiset((row[0], row[-1], "mine") for row in unchanged + changed)
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_deduplicates_sample_with_full_recall_and_few_false_positives(
    spark, sample_dir
):
    expected = repeated_word_indices(
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    removed = {
        row.doc_id: removed_word_indices(row)
        for row in deduplicated_texts(spark, sample_dir).collect()
    }
    assert all(expected[doc_id] <= removed[doc_id] for doc_id in expected)
    assert (
        0 < sum(map(len, removed.values())) <= 1.01 * sum(map(len, expected.values()))
    )
