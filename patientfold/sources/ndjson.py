"""Readers and writers for NDJSON, the FHIR bulk data format with one resource per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientfold.sources.files import overwrite_lines

EXPORT_NAME = "patients_fhir"


def write_documents(
    documents_df: DataFrame, output_dir: str, single_file: bool = False
) -> DataFrame:
    """Overwrite `<output_dir>/patients_fhir` with the `patient_fhir` column and read it back.

    By default each task writes its own file. `single_file` shuffles the serialised lines to one partition,
    which suits exports small enough to deliver as one file; the documents are still built in parallel.
    """
    lines_df = documents_df.select("patient_fhir")
    path = overwrite_lines(
        lines_df.repartition(1) if single_file else lines_df, output_dir, EXPORT_NAME
    )
    return read_documents(documents_df.sparkSession, path)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read an NDJSON export as (id, patient_fhir)."""
    lines_df = spark.read.text(path)
    return lines_df.select(
        F.get_json_object("value", "$.id").alias("id"),
        F.col("value").alias("patient_fhir"),
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as (line_id, json_text), numbering lines from 1 across files in name order.

    Lines are numbered within each input split. Only the per-split counts are summed in a single partition.
    """
    lines_df = spark.read.text(path).selectExpr(
        "value",
        "struct(_metadata.file_path, _metadata.file_block_start) AS split",
        "monotonically_increasing_id() AS position",
    )
    offsets_df = (
        lines_df.groupBy("split")
        .agg(F.expr("count(*) AS n_lines"), F.expr("max(position) AS last_position"))
        .selectExpr(
            "split", "sum(n_lines) OVER (ORDER BY split) - last_position AS offset"
        )
    )
    return lines_df.join(offsets_df, "split").selectExpr(
        "position + offset AS line_id", "value AS json_text"
    )
