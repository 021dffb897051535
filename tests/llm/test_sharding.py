"""Test random sharding for exact shard sizes, row preservation and uniformity."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from patientfold.llm.queries import document_shards
from patientfold.llm.sharding import sample_communication_matrix, shard_rows
from patientfold.llm.tables import read_corpus_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_balanced_contiguous_shards,
    documents,
    uses_python_workers,
    with_conflicting_columns,
)
from tests.support import to_multiset, spark_activity


def test_matrix_distribution_matches_uniform_permutation():
    rng, n_draws = np.random.default_rng(0), 6000
    observed = Counter(
        tuple(sample_communication_matrix([3, 0, 4, 1], 3, rng).ravel())
        for _ in range(n_draws)
    )
    margin_factor = math.prod(map(math.factorial, [3, 4, 1, 3, 3, 2])) / math.factorial(
        8
    )
    expected = {
        matrix: n_draws * margin_factor / math.prod(map(math.factorial, matrix))
        for matrix in observed
    }
    assert sum(expected.values()) == pytest.approx(n_draws)
    assert sum(
        (observed[matrix] - count) ** 2 / count for matrix, count in expected.items()
    ) < 2.5 * len(observed)


def test_matrix_has_exact_margins_and_expected_std_for_billions_of_rows():
    sizes = [400_000_001] * 50
    matrix = sample_communication_matrix(sizes, 4, np.random.default_rng(0))
    assert matrix.sum(axis=1).tolist() == sizes and np.ptp(matrix.sum(axis=0)) == 1
    assert matrix.std() == pytest.approx(math.sqrt(4e8 * 3 / 16), rel=0.2)


@pytest.mark.parametrize(
    ("n_rows", "n_shards"), [(0, 4), (3, 16), (500, 7), (20, 1), (203, 50)]
)
def test_shards_are_balanced_and_contain_each_row_exactly_once(spark, n_rows, n_shards):
    rows = [
        (None if i % 3 else i % 9, EDGE_CASE_TEXTS[i % len(EDGE_CASE_TEXTS)])
        for i in range(n_rows)
    ]
    docs = with_conflicting_columns(
        documents(spark, rows, 5), "shard", "place", "key", "column_0", "odd name."
    )
    sharded = shard_rows(docs, n_shards)
    assert sharded.columns == [
        "doc_id",
        "text",
        "place",
        "key",
        "column_0",
        "odd name.",
        "shard",
        "slot",
    ]
    sharded_rows = sharded.collect()
    assert to_multiset(row[:6] for row in sharded_rows) == to_multiset(
        (*row, *["mine"] * 4) for row in rows
    )
    assert_balanced_contiguous_shards(sharded_rows, n_shards)


def test_assignments_are_uncorrelated_with_input_order_and_deterministic_per_seed(
    spark,
):
    df = spark.range(0, 20_000, numPartitions=6)
    assignments = np.array(sorted(shard_rows(df, 4).collect()))
    same_shard_rate = np.mean(assignments[1:, 1] == assignments[:-1, 1])
    assert np.abs(
        np.corrcoef(assignments.T)[0, 1:]
    ).max() < 0.03 and same_shard_rate == pytest.approx(0.25, abs=0.02)
    assert (
        to_multiset(shard_rows(df, 4))
        == to_multiset(assignments.tolist())
        != to_multiset(shard_rows(df, 4, seed=1))
    )


def test_shards_sample_without_python_workers(spark, sample_dir):
    with spark_activity(spark) as activity:
        rows = document_shards(spark, sample_dir).collect()
    texts = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(row[:3] for row in rows) == to_multiset(
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts
    )
    assert_balanced_contiguous_shards(rows, 16)
    assert activity.plans and not uses_python_workers(activity.plans)
