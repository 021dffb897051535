"""Helpers for reading corpus input tables and for materializing and joining intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patientfold.sources.extracts import repartition_if_few_splits, table_path
from patientfold.sources.scratch import materialize

# Broadcast result tables up to this size to avoid shuffling the document texts.
BROADCAST_BYTES = 16 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `conversations` table."""
    path = table_path(data_dir, name)
    return repartition_if_few_splits(spark.read.parquet(path), path, splittable=True)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` in the shared scratch directory and have Spark clean up the upstream shuffle files."""
    with _temporary_conf(rows.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return materialize(rows, label)


def document_key() -> tuple[Column, Column]:
    """Return the join key columns `doc_id` and `text_check`.

    `text_check` is a short hash that distinguishes different texts with the same id or a null id.
    """
    return F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias(
        "text_check"
    )


def broadcast_if_small(df: DataFrame, row_bytes: Column) -> DataFrame:
    """Broadcast a materialized table if its `row_bytes` sum to at most `BROADCAST_BYTES`; larger ones are shuffled."""
    return (
        F.broadcast(df)
        if (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES
        else df
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `results` to `docs` and add the columns returned by `build_columns`.

    `build_columns` receives the matching result row as a struct, which is null for unmatched documents.
    `results` must have at most one row per (doc_id, text_check). Its columns are nested in the struct, so
    their names cannot collide with those of `docs`.
    """
    join_key = f"key_{uuid4().hex}"
    result_col = f"found_{uuid4().hex}"
    lookup = results.select(
        F.struct("doc_id", "text_check").alias(join_key),
        F.struct("*").alias(result_col),
    )
    keyed = docs.withColumn(join_key, F.struct(*document_key()))
    return (
        keyed.join(lookup, join_key, "left")
        .withColumns(build_columns(F.col(result_col)))
        .drop(join_key, result_col)
    )


@contextmanager
def _temporary_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
