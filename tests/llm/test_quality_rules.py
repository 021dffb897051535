"""Test text statistics against reference counts and learned rules against known ones. All texts are synthetic."""

import random
from collections import Counter

import pytest

from patientfold.llm.quality_rules import (
    DecisionList,
    Threshold,
    _prune_rule,
    apply_rules,
    compute_document_statistics,
    learn_rules,
)
from patientfold.llm.tables import read_corpus_table
from patientfold.sources.literals import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    uses_python_workers,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import to_multiset, spark_activity

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABEL_SCHEMA = "doc_id long, quality int"


def reference_counts(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_statistics_and_base_checks_match_reference_counts(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a ", "b ", "A\n"], k=rng.randrange(90)))
        for _ in range(200)
    ]
    text_at_repeat_limit = " ".join(
        ["a b c d e", *generate_words(rng, 40), "a b c d e"]
    )
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *texts,
                text_at_repeat_limit,
                " ".join(generate_words(rng, 40_000) * 2),
            ]
        ),
        (None, "a"),
        (4, "a"),
    ]
    statistics = compute_document_statistics(
        with_conflicting_columns(documents(spark, rows), "n_words", "kept", "window")
    )
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    expected = [
        (*row, failed := row[1] < 10 or 5 * row[5] > row[1], not failed)
        for row in expected
    ]
    assert to_multiset(
        apply_rules(statistics, DecisionList()).select(
            "doc_id", *COUNT_COLUMNS, "base_failed", "kept"
        )
    ) == to_multiset(expected)


@pytest.fixture(scope="module")
def planted(spark):
    """Generate a dataset where bad texts are symbol-heavy, or both short and uppercase. About 1 in 30 labels is flipped."""
    rng, rows, ground_truth = random.Random(2), [], {}
    for doc_id in range(1500):
        is_short = rng.random() < 0.4
        is_uppercase = rng.random() < 0.4
        has_symbols = rng.random() < 0.2
        text = (" ## " if has_symbols else " ").join(
            generate_words(
                rng, rng.randint(12, 25) if is_short else rng.randint(60, 90)
            )
        )
        rows.append((doc_id, text.upper() if is_uppercase else text))
        ground_truth[doc_id] = not (has_symbols or is_short and is_uppercase)
    labels = [
        (doc_id, int(ground_truth[doc_id] != (rng.random() < 1 / 30)))
        for doc_id in range(1000)
    ]
    return compute_document_statistics(documents(spark, rows)), labels, ground_truth


def test_recovers_known_decision_list_despite_label_noise(spark, planted):
    statistics, labels, ground_truth = planted
    rules = learn_rules(
        statistics,
        create_small_dataframe(
            spark, [*labels, *labels[:50], (None, 0), (1200, None)], LABEL_SCHEMA
        ),
    )
    predictions = apply_rules(statistics, rules).filter("doc_id >= 1000").collect()

    assert sum(row.kept == ground_truth[row.doc_id] for row in predictions) >= 490
    assert len(rules.rules) <= 4 and any(len(rule) > 1 for rule in rules.rules)
    assert all(
        row.kept or f"reject if {row.rejected_by};" in str(rules) for row in predictions
    )


def test_pruning_drops_overfitted_threshold(planted):
    examples = planted[0].selectExpr(
        "*", "n_symbols > 0 AS bad", "doc_id % 3 = 0 AS for_pruning"
    )
    valid_threshold = Threshold("symbol_share", True, 0.01)
    assert _prune_rule((valid_threshold, Threshold("n_words", True, 100)), examples)[
        0
    ] == (valid_threshold,)


def test_reports_first_matching_rule(planted):
    rules = DecisionList(
        ((Threshold("n_words", False, 30),), (Threshold("n_words", True, 0),))
    )
    rejection_reasons = (
        apply_rules(planted[0], rules)
        .selectExpr("n_words <= 30", "rejected_by")
        .distinct()
    )
    assert to_multiset(rejection_reasons) == to_multiset(
        [(True, "n_words <= 30"), (False, "n_words > 0")]
    )


@pytest.mark.parametrize(
    "labels",
    [[], [(doc_id, 1) for doc_id in range(50)], [(doc_id, 0) for doc_id in range(50)]],
)
def test_learns_no_rules_without_both_classes(spark, planted, labels):
    assert (
        learn_rules(planted[0], create_small_dataframe(spark, labels, LABEL_SCHEMA))
        == DecisionList()
    )


def test_empty_input_returns_no_predictions(spark):
    statistics = compute_document_statistics(documents(spark, []))
    assert (
        apply_rules(
            statistics,
            learn_rules(statistics, create_small_dataframe(spark, [], LABEL_SCHEMA)),
        ).collect()
        == []
    )


def test_rules_generalize_to_held_out_documents_and_use_no_python_workers(
    spark, sample_dir
):
    docs, labels = (
        read_corpus_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    with spark_activity(spark) as activity:
        statistics = compute_document_statistics(docs)
        predictions = apply_rules(
            statistics, learn_rules(statistics, labels.filter("doc_id % 2 = 0"))
        )
        held_out_rows = (
            predictions.join(labels, "doc_id")
            .filter("doc_id % 2 = 1 AND NOT base_failed")
            .collect()
        )

    assert activity.plans and not uses_python_workers(activity.plans)
    assert (
        sum(row.kept == bool(row.quality) for row in held_out_rows)
        >= 0.97 * len(held_out_rows)
        > 0
    )
