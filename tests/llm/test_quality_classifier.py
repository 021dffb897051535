"""Test the ordinal classifier's likelihood, held-out accuracy and edge cases. All texts are synthetic."""

import random

import numpy as np
import pytest

from patientfold.llm.cumulative_link import negative_log_likelihood, sigmoid
from patientfold.llm.quality_classifier import (
    GOOD,
    _sample_training_examples,
    fit_ordinal_model,
    labels_to_grades,
    with_quality,
)
from patientfold.llm.tables import read_corpus_table
from patientfold.sources.literals import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import to_multiset

RATING_SCHEMA = "doc_id long, grade int"
STARS = (1, 2, 4, 5)


def review(rng, stars):
    words = [
        *generate_words(rng, 30),
        *["splendid"] * 3 * (stars - 1),
        *["dismal"] * 3 * (5 - stars),
    ]
    return " ".join(rng.sample(words, len(words)))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(3)
    ratings = [(doc_id, rng.choice(STARS)) for doc_id in range(400)]
    docs = documents(spark, [(doc_id, review(rng, stars)) for doc_id, stars in ratings])
    ratings = create_small_dataframe(
        spark, [*ratings, *ratings[:9], (None, 3), (7, None), (999, 3)], RATING_SCHEMA
    )
    return fit_ordinal_model(
        with_conflicting_columns(docs, "grade", "draw"), ratings, feature_bits=14
    )


def test_loss_matches_cumulative_link_and_gradients_match_finite_differences():
    scores = np.array([-3.0, 0.2, 1.0, 4.0, -1.0])
    levels = np.array([0, 1, 2, 3, 3])
    thresholds = np.array([-1, 0.5, 2])
    loss, score_grad, threshold_grad = negative_log_likelihood(
        scores, levels, thresholds
    )
    cumulative_probs = sigmoid(
        np.array([-np.inf, *thresholds, np.inf]) - scores[:, None]
    )
    assert loss == pytest.approx(
        -np.log(np.diff(cumulative_probs)[range(5), levels]).sum()
    )

    perturbed_score_losses = [
        negative_log_likelihood(scores + step, levels, thresholds)[0]
        for step in 1e-6 * np.eye(5)
    ]
    perturbed_threshold_losses = [
        negative_log_likelihood(scores, levels, thresholds + step)[0]
        for step in 1e-6 * np.eye(3)
    ]
    assert [*score_grad, *threshold_grad] == pytest.approx(
        (np.array(perturbed_score_losses + perturbed_threshold_losses) - loss) / 1e-6,
        abs=1e-4,
    )


def test_grades_unseen_texts_and_tail_probability_decreases_with_grade(spark, model):
    rng = random.Random(4)
    docs = documents(spark, [(stars, review(rng, stars)) for stars in STARS * 20])
    assert list(model.grades) == list(STARS) and (np.diff(model.thresholds) > 0).all()
    rows = with_quality(docs, model, min_grade=3).collect()
    assert np.mean([abs(row.expected_grade - row.doc_id) for row in rows]) < 0.3
    assert all(row.kept == (row.doc_id >= 3) for row in rows)

    single_doc = documents(spark, [(0, review(rng, 4))], 1)
    tail_probs = [
        with_quality(single_doc, model, min_grade).first().tail_probability
        for min_grade in (1, 2, 4, 5, 6)
    ]
    assert tail_probs == sorted(tail_probs, reverse=True) and (
        tail_probs[0],
        tail_probs[-1],
    ) == (1, 0)


def test_scores_edge_case_rows_without_truncating_long_texts(spark, model):
    filler = " ".join(generate_words(random.Random(5), 30_000))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (4, "a"),
        (-1, filler + " dismal" * 9000),
        (-2, filler + " splendid" * 9000),
    ]
    scored = with_quality(
        with_conflicting_columns(documents(spark, rows), "kept", "scores"), model
    ).collect()
    grades = {row.doc_id: row.expected_grade for row in scored}
    assert to_multiset((row.doc_id, row.text) for row in scored) == to_multiset(rows)
    assert all(
        1 <= round(row.expected_grade, 9) <= 5
        and row.kept in (True, False)
        and row.scores == "mine"
        for row in scored
    )
    assert (
        grades[0] == grades[1] == grades[3] == 1
        and grades[None] == grades[4]
        and grades[-1] < grades[-2]
    )


def test_no_ratings_keeps_all_rows_and_single_grade_predicts_constant(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    assert (
        fit_ordinal_model(
            documents(spark, []), create_small_dataframe(spark, [(1, 0)], RATING_SCHEMA)
        )
        is None
    )
    assert to_multiset(with_quality(docs, None).drop("text")) == to_multiset(
        [(1, None, None, True), (2, None, None, True)]
    )
    constant_model = fit_ordinal_model(
        docs, create_small_dataframe(spark, [(2, 1)], RATING_SCHEMA)
    )
    assert to_multiset(with_quality(docs, constant_model).drop("text")) == to_multiset(
        [(1, 1.0, 0.0, False), (2, 1.0, 0.0, False)]
    )
    assert with_quality(documents(spark, []), constant_model).collect() == []


def test_training_sample_respects_both_limits_and_deduplicates_texts(spark):
    docs = documents(
        spark, [(doc_id, f"{min(doc_id, 99):010d}") for doc_id in range(300)]
    )
    ratings = create_small_dataframe(
        spark, [(doc_id, doc_id % 3) for doc_id in range(300)], RATING_SCHEMA
    )
    assert [
        _sample_training_examples(docs, ratings, *limits).count()
        for limits in ((500, 10**6), (20, 10**6), (500, 75))
    ] == [100, 20, 8]


def test_converts_label_flags_to_grades(spark):
    cases = [
        (1, 0, 2),
        (0, 0, 1),
        (1, 1, 0),
        (None, 1, 0),
        (None, 0, None),
        (1, None, None),
    ]
    labels = create_small_dataframe(
        spark,
        [(doc_id, *row[:2]) for doc_id, row in enumerate(cases)],
        "doc_id long, quality int, toxic int",
    )
    assert to_multiset(labels_to_grades(labels)) == to_multiset(
        (doc_id, row[2]) for doc_id, row in enumerate(cases)
    )


def test_keeps_good_and_rejects_toxic_or_poor_held_out_documents(spark, large_dir):
    docs = read_corpus_table(spark, large_dir, "documents")
    ratings = labels_to_grades(read_corpus_table(spark, large_dir, "labels"))
    fitted_model = fit_ordinal_model(docs.filter("crc32(text) % 4 > 0"), ratings)
    predictions = with_quality(
        docs.filter("crc32(text) % 4 = 0").join(ratings, "doc_id"), fitted_model
    )
    for grade, keep_rate in (
        predictions.selectExpr("grade", "int(kept) AS kept")
        .groupBy("grade")
        .avg("kept")
        .collect()
    ):
        assert keep_rate > 0.97 if grade == GOOD else keep_rate < 0.05
