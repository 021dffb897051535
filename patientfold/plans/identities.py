"""Jobs for the id life cycle and merged patient records."""

from pyspark.sql import DataFrame, SparkSession

from patientfold.operators import api_feed, cleaning, graph, identity_audit
from patientfold.operators.provenance import build_provenance
from patientfold.plans.common import build_consolidation, resolve_output_dir
from patientfold.plans.registry import id_redirects
from patientfold.sources.extracts import (
    LIFE_CYCLE,
    PATIENTS,
    read_extract_tables,
    read_table,
)
from patientfold.sources.files import replace_table


def redirect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find life cycle anomalies that cause patients to be dropped, split or left unmerged."""
    return identity_audit.redirect_anomalies(
        _read_life_cycle(spark, data_dir), _read_patient_ids(spark, data_dir)
    )


def latest_id_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each id's latest status, with the number of redirects that it supersedes."""
    return identity_audit.get_latest_status(_read_life_cycle(spark, data_dir))


def dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the extract rows that are not included in any Patient resource, by id and reason."""
    counts = identity_audit.count_rows_per_id(read_extract_tables(spark, data_dir))
    return identity_audit.dropped_rows(
        counts, id_redirects(spark, data_dir), _read_patient_ids(spark, data_dir)
    )


def identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find field conflicts between a patient's merged records, which suggest typos or an incorrect merge."""
    return identity_audit.find_field_conflicts(
        build_consolidation(spark, data_dir).resolved_identities
    )


def identity_gap_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest values for a master record's missing fields where the patient's other records agree."""
    return identity_audit.suggest_missing_values(
        build_consolidation(spark, data_dir).resolved_identities
    )


def patient_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source ids of each published identity, address and answer, to trace a resource or review a merge."""
    return build_provenance(build_consolidation(spark, data_dir))


def identifier_crosswalk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `crosswalk`, the lookup table from any current or deprecated id to its resource id."""
    crosswalk = identity_audit.build_crosswalk(
        id_redirects(spark, data_dir), _read_patient_ids(spark, data_dir)
    )
    return replace_table(crosswalk, resolve_output_dir(spark, output_dir), "crosswalk")


def replaced_patient_stubs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write `replaced_patients`, an inactive Patient stub for each merged id that links to its replacement.

    Redirected ids for which no stub can be built are written to `rejected_stubs`, with the reason.
    """
    consolidation = build_consolidation(spark, data_dir, spread=False)
    output_dir = resolve_output_dir(spark, output_dir)
    merged_ids = api_feed.merged_ids(consolidation.redirects, consolidation.master_ids)
    replace_table(merged_ids.filter("reason IS NOT NULL"), output_dir, "rejected_stubs")
    return replace_table(api_feed.stubs(merged_ids), output_dir, "replaced_patients")


def redirect_chain_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each deprecated id to its final target over any number of hops, flagging cycles and forks."""
    return graph.follow_chains(id_redirects(spark, data_dir))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the redirect graph's connected components, and whether each resolves to one patient, several or none."""
    consolidation = build_consolidation(spark, data_dir, spread=False)
    return graph.find_identity_clusters(
        consolidation.redirects, consolidation.master_ids
    )


def _read_life_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_life_cycle(read_table(spark, data_dir, LIFE_CYCLE))


def _read_patient_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PATIENTS).select(cleaning.source_id())
