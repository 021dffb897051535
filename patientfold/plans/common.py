"""Shared helpers for the predefined jobs."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from patientfold.operators.consolidation import Consolidation
from patientfold.plans.registry_store import RegistryStore
from patientfold.settings import RegistrySettings
from patientfold.sources.extracts import read_extract_tables
from patientfold.sources.files import join_path, replace_table
from patientfold.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# A job called without settings uses a fixed run date, so that its result does not depend on the current date.
PINNED_SETTINGS = RegistrySettings(run_date=date(2024, 1, 1))


def build_consolidation(
    spark: SparkSession, data_dir: str, spread: bool = True
) -> Consolidation:
    """Build the consolidation stages for the extracts in `data_dir`. Jobs that only read ids can turn off `spread`."""
    return Consolidation.of(read_extract_tables(spark, data_dir, spread))


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return `output_dir` if given, otherwise a new scratch directory."""
    return str(output_dir) if output_dir else new_scratch_path(spark, "output")


def write_report(summary: DataFrame, output_dir: str, name: str) -> None:
    """Write a small summary as the table `name`, and log its rows."""
    written = replace_table(summary, output_dir, name)
    log.info("%s: %s", name, [row.asDict() for row in written.collect()])


def open_registry(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    settings: RegistrySettings,
    keep_versions: bool = False,
) -> RegistryStore:
    """Open the registry in `<output_dir>/registry_store`, initializing it from the extracts if it does not exist."""
    registry = RegistryStore(
        spark,
        join_path(resolve_output_dir(spark, output_dir), "registry_store"),
        settings,
    )
    registry.initialize(
        read_extract_tables(spark, data_dir, spread=True), keep_versions
    )
    return registry
