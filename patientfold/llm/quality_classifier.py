"""Document quality classifier using ordinal regression with a cumulative logit link.

All grades share one weight per hashed text feature, and ordered thresholds map the resulting score to
grades. The model predicts each document's expected grade and its probability of meeting a minimum grade.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patientfold.llm.arrays import to_struct_array
from patientfold.llm.batches import (
    apply_text_udf,
    broadcast_model,
    slice_batches,
    sanitize_text,
)
from patientfold.llm.cumulative_link import fit_cumulative_link, sigmoid
from patientfold.llm.hashed_features import extract_hashed_features

TOXIC, POOR, GOOD = 0, 1, 2


@dataclass(frozen=True)
class OrdinalModel:
    """Fitted model: ascending training grades, thresholds between adjacent grades, and hashed feature weights."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array, min_grade: float) -> pa.Array:
        """Return (expected_grade, tail_probability) per text, where tail_probability is P(grade >= `min_grade`)."""
        features = extract_hashed_features(texts, len(self.weights).bit_length() - 1)
        has_words = np.diff(features.offsets) > 1
        scores = np.where(has_words, features.times(self.weights), np.finfo(float).min)
        tail_probs = sigmoid(
            scores[:, None] - np.concatenate([[-np.inf], self.thresholds, [np.inf]])
        )
        return to_struct_array(
            expected_grade=-np.diff(tail_probs, axis=1) @ self.grades,
            tail_probability=tail_probs[:, np.searchsorted(self.grades, min_grade)],
        )


def labels_to_grades(labels: DataFrame) -> DataFrame:
    """Convert the `quality` and `toxic` flags to (doc_id, grade). The grade is null if the flags are inconclusive."""
    is_non_toxic = F.col("toxic") == 0
    grade = F.when(~is_non_toxic, TOXIC).when(
        is_non_toxic & (F.col("quality") == 0), POOR
    )
    return labels.select(
        "doc_id", grade.when(is_non_toxic & (F.col("quality") > 0), GOOD).alias("grade")
    )


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_examples: int = 20_000,
    max_example_bytes: int = 40 << 20,
    feature_bits: int = 19,
    penalty: float = 0.01,
    iterations: int = 60,
) -> OrdinalModel | None:
    """Fit a model on the documents that have a `grade` in `ratings`, or return None if there are none.

    Training examples are sampled in text hash order, stopping at `max_examples` texts or after the text that
    crosses `max_example_bytes` in total. Training runs in a single task, and only the model is collected.
    Ratings with a null id or grade are ignored. Identical texts are deduplicated, keeping the lowest grade.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_blocks, example_grades = [], []
        for batch in slice_batches(batches):
            feature_blocks.append(extract_hashed_features(batch["text"], feature_bits))
            example_grades += batch["grade"].to_pylist()
        grades, grade_indices = np.unique(example_grades, return_inverse=True)
        weights = np.zeros(1 << feature_bits)
        thresholds = np.zeros(0)
        if len(grades) > 1:
            weights, thresholds = fit_cumulative_link(
                feature_blocks, grade_indices, len(weights), penalty, iterations
            )
        if len(grades):
            yield pa.record_batch(
                {"grades": [grades], "thresholds": [thresholds], "weights": [weights]}
            )

    sample = (
        _sample_training_examples(docs, ratings, max_examples, max_example_bytes)
        .repartition(1)
        .sortWithinPartitions("draw")
    )
    schema = "grades array<double>, thresholds array<double>, weights array<double>"
    params = (
        sample.select("grade", sanitize_text().alias("text"))
        .mapInArrow(fit_partition, schema)
        .toArrow()
    )
    return (
        OrdinalModel(*(column[0].values.to_numpy() for column in params.columns))
        if len(params)
        else None
    )


def with_quality(
    docs: DataFrame,
    model: OrdinalModel | None,
    min_grade: float = GOOD,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add or replace the columns `expected_grade`, `tail_probability` (of at least `min_grade`) and `kept`.

    Each row is scored independently on its full text, without a shuffle. Null texts and texts with no
    words get the lowest grade. If `model` is None there is no basis for rejection, so both scores are
    null and every row is kept.
    """
    if model is None:
        null_score = F.lit(None).cast("double")
        return docs.withColumns(
            {
                "expected_grade": null_score,
                "tail_probability": null_score,
                "kept": F.lit(True),
            }
        )
    model_bc = broadcast_model(docs.sparkSession, model)
    scores = apply_text_udf(
        lambda texts: model_bc.value.predict(texts, min_grade),
        "expected_grade double, tail_probability double",
    )
    scored = docs.withColumns(
        {name: scores[name] for name in ("expected_grade", "tail_probability")}
    )
    return scored.withColumn("kept", F.col("tail_probability") >= min_probability)


def _sample_training_examples(
    docs: DataFrame, ratings: DataFrame, max_examples: int, max_bytes: int
) -> DataFrame:
    """Return a (draw, grade, text) sample. Selection uses hashes and sizes, so only sampled texts are shuffled."""
    hashed_docs = docs.select("doc_id", "text", F.xxhash64("text").alias("draw"))
    min_grades = (
        ratings.groupBy("doc_id")
        .agg(F.min("grade").cast("double").alias("grade"))
        .dropna()
    )
    sampled_keys = (
        hashed_docs.select(
            "doc_id", "draw", F.zeroifnull(F.octet_length("text")).alias("n_bytes")
        )
        .join(min_grades, "doc_id")
        .groupBy("draw", "n_bytes")
        .agg(F.min("grade").alias("grade"))
        .orderBy("draw")
        .limit(max_examples)
        .withColumn(
            "bytes_before",
            F.sum("n_bytes").over(Window.orderBy("draw")) - F.col("n_bytes"),
        )
        .filter(F.col("bytes_before") < max_bytes)
    )
    return (
        hashed_docs.join(F.broadcast(sampled_keys), "draw")
        .select("draw", "grade", "text")
        .distinct()
    )
