"""Jobs that incrementally update a stored registry and report its changes."""

from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from patientfold.operators import api_feed
from patientfold.operators.facts import remove_superseded_redirects
from patientfold.plans.common import (
    PINNED_SETTINGS,
    build_consolidation,
    open_registry,
    resolve_output_dir,
)
from patientfold.plans.registry_store import RegistryStore
from patientfold.settings import RegistrySettings
from patientfold.sources.extracts import UPDATES, read_table
from patientfold.sources.files import replace_table
from patientfold.sources.scratch import run_concurrently, materialize

NEXT_YEAR_SETTINGS = RegistrySettings(run_date=date(2025, 1, 1))


def registry_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RegistrySettings = PINNED_SETTINGS,
) -> DataFrame:
    """Merge the daily deliveries into `registry_store`, updating only the patients that change."""
    registry = open_registry(spark, data_dir, output_dir, settings)
    registry.merge_deliveries(read_table(spark, data_dir, UPDATES))
    return registry.documents()


def registry_change_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RegistrySettings = PINNED_SETTINGS,
) -> DataFrame:
    """Write `change_set`: the inserts, updates and deletes from the initial registry to its state after all messages.

    Messages that are not merged yet are included in the result but not applied to the stored registry.
    """
    output_dir = resolve_output_dir(spark, output_dir)
    registry = open_registry(spark, data_dir, output_dir, settings)
    return replace_table(
        registry.changes_with(read_table(spark, data_dir, UPDATES), since=0),
        output_dir,
        "change_set",
    )


def fhir_change_bundles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RegistrySettings = PINNED_SETTINGS,
) -> DataFrame:
    """Write `change_bundles`: the change set as FHIR batch Bundles of 100 requests, ready to POST.

    A merged id is replaced by its stub, as in `replaced_patient_stubs`, instead of being deleted. Changes
    with an invalid FHIR id are written to `rejected_changes`.
    """
    consolidation = build_consolidation(spark, data_dir, spread=False)
    output_dir = resolve_output_dir(spark, output_dir)
    changes = registry_change_set(spark, data_dir, output_dir, settings)
    updated_redirects = remove_superseded_redirects(
        consolidation.redirects, read_table(spark, data_dir, UPDATES)
    )
    updated_master_ids = (
        consolidation.master_ids.toDF("id")
        .join(changes, "id", "full")
        .filter("change IS DISTINCT FROM 'delete'")
    )
    snapshots = {
        "old_stubs": (consolidation.redirects, consolidation.master_ids),
        "new_stubs": (updated_redirects, updated_master_ids.select("id")),
    }
    merged_ids = run_concurrently(
        {
            name: partial(api_feed.merged_ids, *snapshot)
            for name, snapshot in snapshots.items()
        }
    )
    change_requests = materialize(
        api_feed.build_change_requests(
            changes, *map(api_feed.stubs, merged_ids.values())
        ),
        "requests",
    )
    replace_table(
        change_requests.filter("NOT sendable").drop("sendable"),
        output_dir,
        "rejected_changes",
    )
    return replace_table(
        api_feed.build_change_bundles(change_requests), output_dir, "change_bundles"
    )


def registry_version_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RegistrySettings = PINNED_SETTINGS,
) -> DataFrame:
    """Merge the daily deliveries and keep every version of each resource with its validity period."""
    registry = open_registry(spark, data_dir, output_dir, settings, keep_versions=True)
    registry.merge_deliveries(read_table(spark, data_dir, UPDATES))
    return registry.versions()


def active_flag_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RegistrySettings = NEXT_YEAR_SETTINGS,
) -> DataFrame:
    """Advance the stored registry to the run date of `settings`, and return the resources that have expired.

    If no registry is stored yet, it is first built for the pinned run date.
    """
    registry = open_registry(
        spark,
        data_dir,
        output_dir,
        replace(settings, run_date=PINNED_SETTINGS.run_date),
    )
    return RegistryStore(spark, registry.tables.path, settings).refresh_active_flags()
