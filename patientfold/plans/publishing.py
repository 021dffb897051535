"""Jobs that validate, index and query Patient resources, both internal and external."""

from pyspark.sql import DataFrame, SparkSession

from patientfold.operators import (
    external,
    profile_validation,
    registry_reports,
    sketches,
)
from patientfold.plans.common import (
    PINNED_SETTINGS,
    build_consolidation,
    resolve_output_dir,
    write_report,
)
from patientfold.plans.exchange import import_patients
from patientfold.settings import RegistrySettings
from patientfold.sources.extracts import EXTERNAL_RESOURCES, read_table
from patientfold.sources.files import replace_table


def registry_structure_check(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: RegistrySettings = PINNED_SETTINGS,
) -> DataFrame:
    """Write `structure_findings` (resources a FHIR API would reject or find ambiguous) and `structure_summary`."""
    output_dir = resolve_output_dir(spark, output_dir)
    inspected = registry_reports.inspect_resources(
        build_consolidation(spark, data_dir).registry(settings)
    )
    violations = replace_table(
        registry_reports.find_structure_violations(inspected),
        output_dir,
        "structure_findings",
    )
    write_report(
        registry_reports.structure_summary(inspected, violations),
        output_dir,
        "structure_summary",
    )
    return violations


def fhir_profile_validation(
    spark: SparkSession, data_dir: str, settings: RegistrySettings = PINNED_SETTINGS
) -> DataFrame:
    """Validate each exported resource against the FHIR R4 Patient profile and report the path of each issue."""
    return profile_validation.validate_resources(
        build_consolidation(spark, data_dir).documents(settings)
    )


def patient_search_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `search_index` for case- and accent-insensitive patient lookups by name or city."""
    consolidation = build_consolidation(spark, data_dir)
    index = registry_reports.build_search_index(
        consolidation.masters,
        consolidation.master_ids,
        consolidation.resolved_addresses,
    )
    return replace_table(index, resolve_output_dir(spark, output_dir), "search_index")


def patients_by_area(
    spark: SparkSession, data_dir: str, settings: RegistrySettings = PINNED_SETTINGS
) -> DataFrame:
    """Summarize the hospital's catchment: living, active patients by home postal area."""
    return registry_reports.summarize_catchment(
        build_consolidation(spark, data_dir).registry_of_homes(settings)
    )


def approx_age_quantiles(
    spark: SparkSession, data_dir: str, settings: RegistrySettings = PINNED_SETTINGS
) -> DataFrame:
    """Estimate age quantiles of living patients by gender. The tails reveal implausible birth dates."""
    return sketches.estimate_age_quantiles(
        build_consolidation(spark, data_dir).masters, settings.run_date
    )


def fhir_document_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the FHIR structural rule violations for each line of an external clinic's export."""
    return external.validate_lines(
        read_table(spark, data_dir, EXTERNAL_RESOURCES, spread=True)
    )


def external_profile_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each line of an external export against the Patient profile. Unchecked lines get a null result."""
    lines = read_table(spark, data_dir, EXTERNAL_RESOURCES, spread=True)
    return profile_validation.validate_resources(
        lines.toDF("id", "patient_fhir")
    ).withColumnRenamed("id", "line_id")


def fhir_ndjson_import(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import an external export into `imported_resources` and `unusable_lines`; return one flattened row per id."""
    lines = read_table(spark, data_dir, EXTERNAL_RESOURCES, spread=True)
    return external.flatten(
        import_patients(lines, resolve_output_dir(spark, output_dir))
    )
