"""Data-quality jobs on the raw extracts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patientfold.operators import csv_records, quality, sketches
from patientfold.plans.common import PINNED_SETTINGS, resolve_output_dir
from patientfold.settings import RegistrySettings
from patientfold.sources.extracts import (
    CSV_RECORDS,
    EXTRACT_COLUMNS,
    read_extract_tables,
    read_table,
)
from patientfold.sources.files import replace_table
from patientfold.sources.scratch import run_concurrently, materialize


def csv_record_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load raw CSV records into the `loaded_<extract>` tables and write malformed ones to `rejected_records`."""
    output_dir = resolve_output_dir(spark, output_dir)
    records = csv_records.classify_records(
        read_table(spark, data_dir, CSV_RECORDS, spread=True)
    )
    records = materialize(
        records.sortWithinPartitions("status", "extract_name"), "records"
    )
    for name in EXTRACT_COLUMNS:
        replace_table(
            csv_records.get_loaded_rows(records, name), output_dir, f"loaded_{name}"
        )
    replace_table(
        csv_records.get_rejected_rows(records), output_dir, "rejected_records"
    )
    return records.select("record_id", "extract_name", "status", "fields")


def extract_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RegistrySettings = PINNED_SETTINGS,
) -> DataFrame:
    """Split the extracts into `accepted_<extract>` and `quarantine`; return one row per record and violated rule."""
    output_dir = resolve_output_dir(spark, output_dir)
    validated = quality.validate_extracts(
        read_extract_tables(spark, data_dir, spread=True), settings.run_date
    )
    validated = run_concurrently(
        {name: partial(materialize, df, "checked") for name, df in validated.items()}
    )
    tables = {
        f"accepted_{name}": df
        for name, df in quality.get_accepted_rows(validated).items()
    }
    tables["quarantine"] = quality.get_quarantined_rows(validated)
    written = run_concurrently(
        {
            name: partial(replace_table, df, output_dir, name)
            for name, df in tables.items()
        }
    )
    return quality.explode_rule_violations(written["quarantine"])


def anomaly_counters(
    spark: SparkSession, data_dir: str, settings: RegistrySettings = PINNED_SETTINGS
) -> DataFrame:
    """Count the rows and ids that violate each quarantine rule."""
    return quality.anomaly_counters(
        read_extract_tables(spark, data_dir), settings.run_date
    )


def date_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the date formats in each column and count unparseable dates."""
    return quality.profile_date_formats(read_extract_tables(spark, data_dir))


def code_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each raw sex, status and answer code with its mapped value, to help extend the code mappings."""
    return quality.audit_code_values(read_extract_tables(spark, data_dir))


def extract_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column for completeness and formatting issues."""
    return quality.profile_columns(read_extract_tables(spark, data_dir))


def approx_extract_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the id overlap between each pair of extracts to detect a misaligned or truncated delivery."""
    return sketches.estimate_extract_overlap(read_extract_tables(spark, data_dir))


def approx_hot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys: catch-all ids that account for at least 1% of an extract's rows."""
    return sketches.find_hot_ids(read_extract_tables(spark, data_dir))
