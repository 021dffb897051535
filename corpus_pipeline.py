"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate and pack.

Each stage consumes the output of the previous one. All but the last preserve the schema of `documents`.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientfold.llm.decontamination import with_contamination
from patientfold.llm.fragments import resolve_tokenizer_path
from patientfold.llm.jaccard_join import cluster_similar_documents
from patientfold.llm.packing import pack_documents
from patientfold.llm.quality_classifier import (
    fit_ordinal_model,
    labels_to_grades,
    with_quality,
)
from patientfold.llm.queries import END_ID, PACKING_TOKENIZER
from patientfold.llm.substring_dedup import remove_repeated_passages
from patientfold.llm.tables import broadcast_if_small, read_corpus_table, store
from patientfold.sources.files import exists
from patientfold.sources.scratch import temporary_scratch


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic or low-quality documents using a classifier trained on `labels`. Keep all if there are no labels."""
    model = fit_ordinal_model(
        docs, labels_to_grades(read_corpus_table(spark, sf_dir, "labels"))
    )
    return (
        with_quality(_wrap_documents(docs), model).filter("kept").select("document.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and deduplicate rows that share an id.

    Documents with no words are not clustered and are kept, as are rows with a null id.
    """
    duplicates = cluster_similar_documents(docs).filter(
        "doc_id != component_id OR n_rows > 1"
    )
    unique_docs = _wrap_documents(docs).join(
        broadcast_if_small(duplicates.select("doc_id"), F.lit(16)), "doc_id", "anti"
    )
    repeated_ids = duplicates.filter("doc_id = component_id")
    if repeated_ids.isEmpty():
        return unique_docs.select("document.*")
    longest_doc = F.expr("max_by(document, struct(length(text), text)) AS document")
    deduplicated = (
        _wrap_documents(docs)
        .join(repeated_ids, "doc_id", "semi")
        .groupBy("doc_id")
        .agg(longest_doc)
    )
    return unique_docs.select("document.*").union(deduplicated.select("document.*"))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that appear in earlier documents, update `n_chars`, and drop documents that become empty."""
    deduplicated = remove_repeated_passages(_wrap_documents(docs))
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        document = document.withField(
            "n_chars", F.expr("if(n_removed_words = 0, document.n_chars, length(text))")
        )
    # A filter would be pushed below the passage removal, making a second Python worker recompute it.
    document_if_nonempty = F.when(
        F.expr("n_removed_words = 0 OR text != ''"), F.array(document)
    )
    return deduplicated.select(
        F.explode(document_if_nonempty).alias("document")
    ).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap an item in `benchmark`."""
    flagged = with_contamination(
        _wrap_documents(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return flagged.filter("NOT contaminated").select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into 2048-token sequences, returning one row per document chunk."""
    return pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER), END_ID)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline from the command line and clean up intermediate tables on exit."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--input",
        required=True,
        help="the folder with documents, labels and benchmark as Parquet",
    )
    parser.add_argument(
        "--output", required=True, help="a new folder for the packed pieces"
    )
    arguments = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    if exists(spark, arguments.output):
        parser.error(f"{arguments.output} exists already")
    with temporary_scratch(spark):
        run(spark, arguments.input).write.parquet(arguments.output)


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, and nest the full row in `document` so operators cannot overwrite its columns."""
    return docs.select("doc_id", "text", F.struct("*").alias("document"))


if __name__ == "__main__":
    main()
