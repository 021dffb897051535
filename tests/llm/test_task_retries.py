"""Test that operators return complete results when tasks fail midway and are retried. All texts are synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark import TaskContext

from patientfold.llm.decontamination import with_contamination
from patientfold.llm.fragments import resolve_tokenizer_path
from patientfold.llm.jaccard_join import cluster_similar_documents
from patientfold.llm.packing import Piece, pack_documents
from patientfold.llm.queries import PACKING_TOKENIZER
from patientfold.llm.sharding import shard_rows
from patientfold.llm.substring_dedup import remove_repeated_passages
from patientfold.sources.literals import create_small_dataframe
from tests.llm.corpus import (
    assert_balanced_contiguous_shards,
    documents,
    generate_words,
    validate_sequence_sizes,
)
from tests.support import to_multiset

CLEAN_TEXTS = {
    doc_id: " ".join(generate_words(random.Random(doc_id), 70)) for doc_id in range(40)
}
NEAR_DUPLICATES = {
    100 + doc_id: f"{CLEAN_TEXTS[doc_id]} postscript" for doc_id in range(10)
}
TEXTS = CLEAN_TEXTS | NEAR_DUPLICATES


@pytest.fixture
def flaky_docs(spark):
    """Return documents whose tasks fail after half of their rows, then yield all rows in reverse order on retry."""

    def fail_first_attempt(batches):
        batch = pa.concat_batches(list(batches))
        if not TaskContext.get().attemptNumber():
            yield batch[: len(batch) // 2]
            raise OSError("a failure made up for the test")
        yield batch[::-1]

    docs_df = documents(spark, TEXTS.items(), partitions=2)
    return docs_df.mapInArrow(fail_first_attempt, docs_df.schema)


def test_sharding_preserves_rows_and_shard_sizes_on_retry(flaky_docs):
    sharded_rows = shard_rows(flaky_docs, 4).collect()
    assert to_multiset(row[:2] for row in sharded_rows) == to_multiset(TEXTS.items())
    assert_balanced_contiguous_shards(sharded_rows, 4)


def test_packing_has_no_duplicates_or_gaps_on_retry(spark, flaky_docs):
    retried_df, baseline_df = (
        pack_documents(
            docs_df,
            resolve_tokenizer_path(PACKING_TOKENIZER),
            1,
            sequence_length=200,
            open_windows=3,
        )
        for docs_df in (flaky_docs, documents(spark, TEXTS.items()))
    )
    assert to_multiset(retried_df.select(*Piece._fields)) == to_multiset(
        baseline_df.select(*Piece._fields)
    )
    assert sum(validate_sequence_sizes(retried_df.collect(), 200)) == sum(
        validate_sequence_sizes(baseline_df.collect(), 200)
    )


def test_near_duplicates_cluster_with_originals_on_retry(flaky_docs):
    clusters_df = cluster_similar_documents(flaky_docs).select(
        "doc_id", "component_id", "n_rows"
    )
    assert to_multiset(clusters_df) == to_multiset(
        (doc_id, doc_id % 100, 1) for doc_id in TEXTS
    )


def test_removes_only_repeated_passages_on_retry(flaky_docs):
    deduplicated_df = remove_repeated_passages(flaky_docs).select("doc_id", "text")
    assert to_multiset(deduplicated_df) == to_multiset(
        (CLEAN_TEXTS | dict.fromkeys(NEAR_DUPLICATES, "postscript")).items()
    )


def test_flags_only_contaminated_documents_on_retry(spark, flaky_docs):
    flagged_df = with_contamination(
        flaky_docs,
        create_small_dataframe(
            spark, [(0, CLEAN_TEXTS[3])], "item_id long, text string"
        ),
    )
    assert to_multiset(flagged_df.select("doc_id", "n_overlap_words")) == to_multiset(
        (doc_id, 70 * (doc_id % 100 == 3)) for doc_id in TEXTS
    )
