"""Test spaced-seed search against a brute-force comparison of all windows. All texts are synthetic."""

import random
import re
import tracemalloc
from itertools import combinations

import pyarrow as pa
import pytest

from patientfold.llm import tables
from patientfold.llm.decontamination import SpacedSeeds, with_contamination
from patientfold.sources.literals import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import to_multiset

ITEM_SCHEMA = "item_id long, text string"


def reference_overlaps(text, items):
    words = re.findall(r"\w+", text.lower())
    covered_indices = set()
    matched_ids = set()
    for item_id, item in items:
        item = item.split()
        width, max_substitutions = (
            (13, 2) if len(item) >= 13 else (len(item), int(len(item) >= 7))
        )
        for i in range(len(words) - width + 1):
            for j in range(len(item) - width + 1):
                if (
                    sum(
                        a != b
                        for a, b in zip(words[i : i + width], item[j : j + width])
                    )
                    <= max_substitutions
                ):
                    covered_indices.update(range(i, i + width))
                    matched_ids.add(item_id)
    return bool(matched_ids), len(covered_indices), sorted(matched_ids)


@pytest.mark.parametrize(
    ("session", "broadcast_bytes"),
    [("spark", tables.BROADCAST_BYTES), ("cluster_like", -1)],
)
def test_finds_exactly_the_overlaps_within_substitution_limit(
    request, monkeypatch, session, broadcast_bytes
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    spark = request.getfixturevalue(session)
    rng = random.Random(6)
    items = [
        (item_id, " ".join(generate_words(rng, size)))
        for item_id, size in enumerate((5, 8, 12, 13, 14, 20, 30))
    ]
    rows = []
    for doc_id in range(400):
        passage = rng.choice(items)[1].split()[rng.choice([0, 0, 2]) :]
        for _ in range(rng.randrange(6)):
            passage[rng.randrange(len(passage))] = "swapped"
        words = [
            *generate_words(rng, rng.randrange(4)),
            *passage,
            *generate_words(rng, rng.randrange(4)),
        ]
        noisy_words = (
            rng.choice([word, word.upper()]) + rng.choice([" ", ",\n", " — "])
            for word in words
        )
        rows.append((doc_id, "".join(noisy_words)))

    expected = [(doc_id, *reference_overlaps(text, items)) for doc_id, text in rows]
    assert 100 < sum(row[1] for row in expected) < 300
    assert to_multiset(
        with_contamination(
            documents(spark, rows), create_small_dataframe(spark, items, ITEM_SCHEMA)
        ).drop("text")
    ) == to_multiset(expected)


def test_short_items_require_full_length_match_within_substitution_limit(spark):
    items = [
        (size, " ".join(f"item{size}word{i}" for i in range(size)))
        for size in range(1, 13)
    ]
    rows, expected = [], []
    for size, item in items:
        for substituted in (
            indices
            for count in range(3)
            for indices in combinations(range(size), count)
        ):
            passage = " ".join(
                "swapped" if i in substituted else word
                for i, word in enumerate(item.split())
            )
            expected_overlap = (
                (True, size, [size])
                if len(substituted) <= int(size >= 7)
                else (False, 0, [])
            )
            for text in (passage, f"some words before, {passage.upper()}; and after"):
                expected.append((len(rows), *expected_overlap))
                rows.append((len(rows), text))
        expected.append((len(rows), False, 0, []))
        rows.append((len(rows), " ".join(item.split()[:-1])))

    flagged = with_contamination(
        documents(spark, rows), create_small_dataframe(spark, items, ITEM_SCHEMA)
    )

    assert to_multiset(flagged.drop("text")) == to_multiset(expected)


def test_edge_case_rows_are_flagged_independently(spark):
    rng = random.Random(7)
    item, null_id_item = (" ".join(generate_words(rng, 20)) for _ in range(2))
    halves = [" ".join(item.split()[:10]), " ".join(item.split()[10:])]
    clean = [*enumerate([*EDGE_CASE_TEXTS, *halves]), (None, "clean"), (50, "clean")]
    contaminated = [
        (None, item),
        (50, item),
        (50, item),
        (51, " ".join([*generate_words(rng, 60_000), item])),
    ]
    benchmark = create_small_dataframe(
        spark,
        [(2, item), (1, item), (1, item), (3, None), (4, ""), (None, null_id_item)],
        ITEM_SCHEMA,
    )
    docs = with_conflicting_columns(
        documents(spark, [*clean, *contaminated, (52, null_id_item)], 1),
        "contaminated",
        "seed",
        "text_check",
    )

    flagged = with_contamination(docs, with_conflicting_columns(benchmark, "doc_id"))

    assert to_multiset(
        flagged.select("doc_id", "text", "contaminated", "item_ids", "text_check")
    ) == to_multiset(
        [
            *((*row, False, [], "mine") for row in clean),
            *((*row, True, [1], "mine") for row in contaminated),
            (52, null_id_item, True, [], "mine"),
        ]
    )


def test_empty_inputs_report_no_contamination(spark):
    assert (
        with_contamination(
            documents(spark, []),
            create_small_dataframe(spark, [(1, "a " * 20)], ITEM_SCHEMA),
        ).collect()
        == []
    )
    assert (
        not with_contamination(
            documents(spark, [(1, "a " * 20)]),
            create_small_dataframe(spark, [], ITEM_SCHEMA),
        )
        .first()
        .contaminated
    )


def test_peak_memory_is_bounded_when_every_seed_matches():
    batch = pa.record_batch(
        {"text": [" ".join(generate_words(random.Random(25), 20) * 2500)]}
    )
    tracemalloc.start()
    try:
        seeds = SpacedSeeds().seeds_of(batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2.5 * pa.record_batch(seeds).nbytes


def test_rejects_masks_that_could_miss_an_overlap():
    SpacedSeeds(window=8, max_substitutions=1, masks=("####",))
    with pytest.raises(ValueError, match="No mask fits"):
        SpacedSeeds(masks=("#######",))
