"""Queries that run each corpus operator on the full tables in a data directory, using production parameters."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientfold.llm.decontamination import with_contamination
from patientfold.llm.fragments import resolve_tokenizer_path
from patientfold.llm.jaccard_join import cluster_similar_documents
from patientfold.llm.language_id import fit_language_profiles, with_language
from patientfold.llm.packing import pack_documents
from patientfold.llm.quality_classifier import (
    fit_ordinal_model,
    labels_to_grades,
    with_quality,
)
from patientfold.llm.quality_rules import (
    apply_rules,
    compute_document_statistics,
    learn_rules,
)
from patientfold.llm.sharding import shard_rows
from patientfold.llm.substring_dedup import remove_repeated_passages
from patientfold.llm.tables import read_corpus_table
from patientfold.llm.token_counts import with_token_counts

log = logging.getLogger(__name__)

COUNTING_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 4096
PACKING_TOKENIZER, END_ID = "byte_bpe_50k.json", 1
N_SHARDS = 16


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and its result under the decision list learned from `labels`."""
    statistics = compute_document_statistics(
        read_corpus_table(spark, data_dir, "documents")
    )
    rules = learn_rules(statistics, read_corpus_table(spark, data_dir, "labels"))
    log.info("Quality rules: %s", rules)
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_rules(statistics, rules).select(
        "doc_id", *count_cols, "base_failed", "kept", "rejected_by"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade (0 toxic, 1 poor, 2 good) and whether P(good) meets the threshold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = fit_ordinal_model(
        docs, labels_to_grades(read_corpus_table(spark, data_dir, "labels"))
    )
    return with_quality(docs, model).select(
        "doc_id", "expected_grade", "tail_probability", "kept"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, overlapping word count and matching `benchmark` item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "n_overlap_words", "item_ids"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the 4096-token context window."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return with_token_counts(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents evenly into 16 shards and return each one's position and post-shuffle text checksum."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    return shard_rows(docs, N_SHARDS).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing passages of at least 50 words that occur in earlier documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_removed_words", "removed_spans", "text"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return pack_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir), END_ID
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(token_ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_similar_documents(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("n_rows")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are `held_out` of training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", F.expr("crc32(string(doc_id)) % 3 <=> 1"))
    profiles = fit_language_profiles(docs.filter("NOT held_out"))
    return with_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )
