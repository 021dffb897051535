"""Jobs that build and publish the registry and expose its intermediate stages."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from patientfold.operators import (
    addresses,
    cleaning,
    graph,
    identity,
    identity_audit,
    quality,
    registry_reports,
)
from patientfold.plans.common import (
    PINNED_SETTINGS,
    build_consolidation,
    resolve_output_dir,
)
from patientfold.settings import RegistrySettings
from patientfold.sources.extracts import (
    ADDRESSES,
    ANSWERS,
    LIFE_CYCLE,
    PATIENTS,
    read_extract_tables,
    read_table,
)
from patientfold.sources.files import replace_table
from patientfold.sources.ndjson import write_documents
from patientfold.sources.scratch import materialize


def clean_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the identity records."""
    return cleaning.clean_identities(
        read_table(spark, data_dir, PATIENTS, spread=True)
    ).distinct()


def clean_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all address rows."""
    return cleaning.clean_addresses(read_table(spark, data_dir, ADDRESSES, spread=True))


def clean_opt_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each research opt-out answer as a nullable boolean flag with its date."""
    return cleaning.clean_answers(read_table(spark, data_dir, ANSWERS))


def id_redirects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the redirects from deprecated ids to their principal ids."""
    return identity.redirects(
        cleaning.clean_life_cycle(read_table(spark, data_dir, LIFE_CYCLE))
    )


def resolve_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved master ids and row count for each extract and source id."""
    counts = identity_audit.count_rows_per_id(read_extract_tables(spark, data_dir))
    resolved = identity.resolve_master_ids(
        counts, id_redirects(spark, data_dir), reduced=True
    )
    return resolved.select("extract_name", "source_id", "master_id", "n_rows")


def master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one master record per patient, with the active record's identity and all of the patient's ids."""
    return build_consolidation(spark, data_dir).masters


def address_open_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses by master id, deduplicating open addresses by keeping the latest row."""
    return build_consolidation(spark, data_dir).kept_addresses


def address_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each patient's addresses from newest to oldest. The first is the home address."""
    return addresses.build_address_timeline(address_open_dedup(spark, data_dir))


def latest_opt_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest research opt-out answer for each master id across all its source ids."""
    return build_consolidation(spark, data_dir, spread=False).latest_answers


def patient_documents(
    spark: SparkSession, data_dir: str, settings: RegistrySettings = PINNED_SETTINGS
) -> DataFrame:
    """Build one FHIR Patient JSON document per person directly from the source tables."""
    return build_consolidation(spark, data_dir).documents(settings)


def patient_registry_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RegistrySettings = PINNED_SETTINGS,
) -> DataFrame:
    """Write the typed, nested `registry` table, which an API can query directly."""
    registry = build_consolidation(spark, data_dir).registry(settings)
    return replace_table(registry, resolve_output_dir(spark, output_dir), "registry")


def registry_multi_hop(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RegistrySettings = PINNED_SETTINGS,
) -> DataFrame:
    """Export `patients_fhir` with redirects resolved transitively, so repeated merges do not drop patients."""
    consolidation = build_consolidation(spark, data_dir)
    patient_ids = read_table(spark, data_dir, PATIENTS).select(cleaning.source_id())
    final_redirects = materialize(
        graph.resolve_final_redirects(
            graph.follow_chains(consolidation.redirects), patient_ids
        ),
        "redirects",
    )
    return write_documents(
        replace(consolidation, redirects=final_redirects).documents(settings),
        resolve_output_dir(spark, output_dir),
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows at each pipeline stage."""
    consolidation = build_consolidation(spark, data_dir)
    downstream_stages = quality.build_downstream_stages(
        consolidation, consolidation.documents(PINNED_SETTINGS)
    )
    return quality.count_stage_rows(
        {**read_extract_tables(spark, data_dir), **downstream_stages}
    )


def patient_audit_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one flat audit row per patient, summarizing the merged and attached records."""
    consolidation = build_consolidation(spark, data_dir)
    return registry_reports.build_audit_view(
        consolidation.masters,
        consolidation.resolved_addresses,
        consolidation.latest_answers,
    )


def patient_audit_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the audit view, ordered by master id, to spot-check a run."""
    return registry_reports.preview_stage(patient_audit_view(spark, data_dir))
