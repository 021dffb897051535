"""Entry points that run the streaming jobs on a data directory until all available messages are processed.

Each job stores its tables and checkpoint in its own subdirectory of `output_dir`, so a later call
with the same directory processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from patientfold.plans.common import (
    PINNED_SETTINGS,
    build_consolidation,
    open_registry,
    resolve_output_dir,
)
from patientfold.plans.registry import id_redirects
from patientfold.settings import RegistrySettings
from patientfold.sources.extracts import UPDATES, table_path
from patientfold.sources.files import join_path
from patientfold.streaming import jobs
from patientfold.streaming.feed import read_feed


def stream_update_landing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each message once to its extract's table or to quarantine, and return its destination."""
    return jobs.land_updates(
        _read_update_feed(spark, data_dir),
        _resolve_output_path(spark, output_dir, "landing"),
    ).result()


def stream_registry_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RegistrySettings = PINNED_SETTINGS,
) -> DataFrame:
    """Incrementally update the stored Patient resources from the feed."""
    return jobs.refresh_registry(
        _read_update_feed(spark, data_dir),
        open_registry(spark, data_dir, output_dir, settings),
    ).result()


def stream_patient_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest cleaned identity record for each id in the feed."""
    return jobs.upsert_patients(
        _read_update_feed(spark, data_dir),
        _resolve_output_path(spark, output_dir, "live_identities"),
    ).result()


def stream_latest_opt_out(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply research consent answers as they arrive, so opt-outs take effect without a full run."""
    consolidation = build_consolidation(spark, data_dir, spread=False)
    return jobs.track_answers(
        _read_update_feed(spark, data_dir),
        consolidation,
        _resolve_output_path(spark, output_dir, "live_answers"),
    ).result()


def stream_home_address(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update home addresses and flag patients who have moved."""
    consolidation = build_consolidation(spark, data_dir)
    return jobs.track_homes(
        _read_update_feed(spark, data_dir),
        consolidation,
        _resolve_output_path(spark, output_dir, "live_homes"),
    ).result()


def stream_hourly_anomalies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count feed anomalies per source and hour."""
    return jobs.count_anomalies(
        _read_update_feed(spark, data_dir),
        _resolve_output_path(spark, output_dir, "live_anomalies"),
    ).result()


def stream_missing_answers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track admissions with no research consent answer in the following 24 hours."""
    return jobs.flag_missing_answers(
        _read_update_feed(spark, data_dir),
        _resolve_output_path(spark, output_dir, "missing_answers"),
    ).result()


def stream_deprecated_id_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit an alert whenever a source system sends data under a deprecated id."""
    redirects_df = id_redirects(spark, data_dir)
    alerts_dir = _resolve_output_path(spark, output_dir, "deprecated_id_alerts")
    return jobs.alert_on_deprecated_ids(
        _read_update_feed(spark, data_dir), redirects_df, alerts_dir
    ).result()


def _read_update_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, UPDATES))


def _resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return join_path(resolve_output_dir(spark, output_dir), name)
