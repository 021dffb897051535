"""Exact Jaccard self-join on word shingles, using prefix filtering on token combinations.

Identical sets are deduplicated first. Shingles are then sorted by the number of sets that contain them,
and each set is indexed by combinations of its prefix shingles (`prefix_signatures`). Sets that share a
signature are verified and merged into connected components (`signature_linking`).
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patientfold.llm.arrays import to_list_array, offsets_to_row_indices
from patientfold.llm.batches import map_slices, rows_to_batches
from patientfold.llm.prefix_signatures import PrefixScheme
from patientfold.llm.shingles import ShingleSets
from patientfold.llm.signature_linking import (
    find_all_links,
    compute_merge_steps,
    apply_merge_step,
)
from patientfold.llm.tables import broadcast_if_small, store
from patientfold.operators.skew import balanced_join

_ShingleFunction = Callable[[pa.Array], ShingleSets]

_ENTRY_SCHEMA = pa.schema(
    dict.fromkeys(("signature", "node", "size", "n_private", "reach"), pa.int64())
)


def cluster_similar_documents(
    docs: DataFrame, shingle_words: int = 5, scheme: PrefixScheme = PrefixScheme()
) -> DataFrame:
    """Cluster near-duplicates and return (doc_id, n_shingles, component_id, same_set_id, n_rows) per document.

    Two documents match if their shingle sets have a Jaccard similarity of at least `scheme.percent`.
    `component_id` is the lowest id in the connected component, and `same_set_id` is the lowest id with an
    identical set; either may be the document's own id. No matches are missed, and shingles are compared
    by 64-bit hash.

    Null and blank texts have empty sets and never match. Rows with a null id are dropped. The `n_rows`
    rows that share an id count as one document, represented by the largest set if their texts differ.
    Other columns are ignored.
    """
    documents, sets, entries = _build_index(docs, shingle_words, scheme)
    labelled = documents.withColumn("label", F.col("same_set_id"))
    for step in compute_merge_steps(entries, sets, scheme.percent):
        labelled = store(apply_merge_step(labelled, step), "labelled")
    return labelled.select(
        "doc_id",
        "n_shingles",
        F.col("label").alias("component_id"),
        "same_set_id",
        "n_rows",
    )


def find_similar_pairs(
    docs: DataFrame, shingle_words: int = 5, scheme: PrefixScheme = PrefixScheme()
) -> tuple[DataFrame, DataFrame]:
    """Return the matching pairs and the match count for each document.

    See `cluster_similar_documents` for the match criteria and the handling of nulls and duplicate ids.

    The first DataFrame has (doc_id_a, doc_id_b, jaccard) for each matching pair of distinct sets, each
    identified by its lowest document id. The second has (doc_id, same_set_id, n_links) for each document:
    its set id and the number of other documents it matches. Exact duplicates add no pairs, but n distinct
    near-duplicates produce up to n (n - 1) / 2, so use `cluster_similar_documents` for deduplication.
    """
    documents, sets, entries = _build_index(docs, shingle_words, scheme)
    pairs = store(
        find_all_links(entries, sets, scheme.percent).toDF(
            "doc_id_a", "doc_id_b", "jaccard"
        ),
        "pairs",
    )
    docs_per_set = (
        documents.where("n_shingles > 0")
        .groupBy("same_set_id")
        .agg(F.count("*").alias("n_links"))
    )
    symmetric_pairs = pairs.selectExpr(
        "stack(2, doc_id_a, doc_id_b, doc_id_b, doc_id_a) AS (same_set_id, partner)"
    )
    links_per_set = (
        balanced_join(
            symmetric_pairs,
            docs_per_set.withColumnRenamed("same_set_id", "partner"),
            ["partner"],
        )
        .select(*docs_per_set.columns)
        .union(docs_per_set.withColumn("n_links", F.col("n_links") - 1))
        .groupBy("same_set_id")
        .agg(F.sum("n_links").alias("n_links"))
    )
    links_per_doc = balanced_join(documents, links_per_set, ["same_set_id"], "left")
    return pairs, links_per_doc.selectExpr(
        "doc_id", "same_set_id", "coalesce(n_links, 0) AS n_links"
    )


def _build_index(
    docs: DataFrame, shingle_words: int, scheme: PrefixScheme
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Materialize and return the documents, the distinct candidate sets, and their signature entries."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(
        "doc_id IS NOT NULL"
    )
    shingle_fn = partial(ShingleSets.of, shingle_words=shingle_words)
    documents = store(_with_representatives(texts, shingle_fn), "documents")
    candidates = store(
        _filter_candidate_sets(texts, documents, shingle_fn, scheme.percent), "hopeful"
    )
    sets = store(
        _find_shared_tokens(texts, candidates, shingle_fn, scheme.percent), "sets"
    )

    def generate_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, ...]]:
        for batch in batches:
            for node, size, tokens, frequencies in zip(*batch.columns, strict=True):
                node = node.as_py()
                size = size.as_py()
                tokens = tokens.values.to_numpy().tolist()
                for signature, reach in scheme.signatures(
                    size, tokens, frequencies.values.to_numpy().tolist()
                ).items():
                    yield signature, node, size, size - len(tokens), reach

    entries = sets.select("node", "size", "tokens", "frequencies").mapInArrow(
        lambda batches: rows_to_batches(
            generate_entries(batches), _ENTRY_SCHEMA, 16384
        ),
        from_arrow_schema(_ENTRY_SCHEMA),
    )
    return documents, sets, store(entries, "entries")


def _with_representatives(texts: DataFrame, shingle_fn: _ShingleFunction) -> DataFrame:
    """Return (doc_id, n_rows, n_shingles, digest, same_set_id) for each document."""

    def summarize_sets(batch: pa.RecordBatch) -> dict:
        sets = shingle_fn(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.sizes(),
            "digest": sets.digests(),
        }

    documents = store(
        map_slices(texts, summarize_sets, "doc_id long, n_shingles long, digest binary")
        .groupBy("doc_id")
        .agg(
            F.expr("count(*) AS n_rows"),
            F.expr("max(struct(n_shingles, digest)) AS largest"),
        )
        .select("doc_id", "n_rows", "largest.*"),
        "digests",
    )
    representatives = documents.groupBy("digest").agg(
        F.min("doc_id").alias("same_set_id")
    )
    joined = balanced_join(documents, representatives, ["digest"])
    return joined.withColumn(
        "same_set_id", F.expr("if(n_shingles = 0, doc_id, same_set_id)")
    )


def _filter_candidate_sets(
    texts: DataFrame, documents: DataFrame, shingle_fn: _ShingleFunction, percent: int
) -> DataFrame:
    """Return (doc_id, digest) for one document per set, pruning sets whose prefix has no shared shingles.

    A set cannot reach the similarity threshold if too many of its shingles are unique to it, which is
    true of most sets. Sampling the shingles with low hashes gives a lower bound on that count and avoids
    shuffling the rest. Sets that the bound cannot rule out remain candidates.
    """
    sample_fraction = min((100 - percent) * 1.6 / 100, 1)

    def sample_shingles(batch: pa.RecordBatch) -> dict:
        sets = shingle_fn(batch["text"])
        is_sampled = sets.shingles.view(np.uint64) <= sample_fraction * 2.0**64
        return {
            "token": sets.shingles[is_sampled],
            "doc_id": batch["doc_id"].take(
                offsets_to_row_indices(sets.offsets)[is_sampled]
            ),
        }

    unshared_counts = (
        map_slices(texts, sample_shingles, "token long, doc_id long")
        .groupBy("token")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("n_holders"))
        .where("n_holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_private"))
    )
    return (
        documents.where("doc_id = same_set_id AND n_shingles > 0")
        .join(unshared_counts, "doc_id", "left")
        .where(
            f"n_rows > 1 OR 100 * (n_shingles - coalesce(n_private, 0)) >= {percent} * n_shingles"
        )
        .select("doc_id", "digest")
    )


def _find_shared_tokens(
    texts: DataFrame, candidates: DataFrame, shingle_fn: _ShingleFunction, percent: int
) -> DataFrame:
    """Return (node, size, tokens, frequencies) with each set's shared shingles, in ascending frequency order."""

    def extract_full_sets(batch: pa.RecordBatch) -> dict:
        sets = shingle_fn(batch["text"])
        digest_matches = pc.equal(sets.digests(), batch["digest"])
        return {
            "node": batch["doc_id"].filter(digest_matches),
            "tokens": to_list_array(sets.shingles, sets.offsets).filter(digest_matches),
        }

    candidate_texts = texts.join(broadcast_if_small(candidates, F.lit(48)), "doc_id")
    full_sets = map_slices(
        candidate_texts, extract_full_sets, "node long, tokens array<long>"
    ).dropDuplicates(["node"])
    full_sets = store(
        full_sets.withColumn("size", F.size("tokens").cast("long")), "whole-sets"
    )
    postings = full_sets.selectExpr("node", "size", "explode(tokens) AS token")
    shared_tokens = (
        postings.groupBy("token")
        .agg(F.count("*").alias("frequency"))
        .where("frequency > 1")
    )
    return (
        balanced_join(postings, store(shared_tokens, "frequencies"), ["token"])
        .repartition("node")
        .groupBy("node", "size")
        .agg(F.expr("sort_array(collect_list(struct(frequency, token))) AS ordered"))
        .where(f"100L * size(ordered) >= {percent} * size")
        .selectExpr(
            "node",
            "size",
            "ordered.token AS tokens",
            "ordered.frequency AS frequencies",
        )
    )
