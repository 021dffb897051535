"""Merge stubs and change requests that keep a FHIR server in sync with the registry.

The server stores a resource for each patient and a stub for each id that was merged into one. An id is
deleted from the server only if it has neither. Invalid FHIR ids are never used in URLs or references.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientfold.functions import fhir
from patientfold.functions.rules import first_matching_rule
from patientfold.operators.graph import follow_chains
from patientfold.operators.skew import (
    balanced_join,
    count_preceding,
    with_running_aggregates,
)
from patientfold.sources.scratch import materialize


def merged_ids(links: DataFrame, master_ids: DataFrame) -> DataFrame:
    """Return (id, master_id, reason) for each redirected id that has no resource.

    `master_id` is the first patient in its redirect chain, after any number of hops. A non-null `reason` explains
    why no stub can be built: `cycle`, `ambiguous`, `no_patient`, `invalid_id` or `invalid_target`.
    """
    master_ids = materialize(master_ids.toDF("master_id"), "master-ids")
    chains = follow_chains(
        links.join(master_ids.toDF("source_id"), "source_id", "anti")
    )
    rejection_rules = {
        "cycle": F.col("status") == "cycle",
        "ambiguous": F.col("status") == "ambiguous",
        "no_patient": F.isnull("published"),
        "invalid_id": ~_is_valid_fhir_id("source_id"),
        "invalid_target": ~_is_valid_fhir_id("master_id"),
    }
    chain_targets = balanced_join(
        chains, master_ids.withColumn("published", F.lit(True)), ["master_id"], "left"
    )
    classified = chain_targets.select(
        F.col("source_id").alias("id"),
        "master_id",
        first_matching_rule(rejection_rules).alias("reason"),
    )
    return materialize(classified, "merged-ids")


def stubs(merged: DataFrame) -> DataFrame:
    """Build an inactive Patient that links to its replacement for each eligible row of `merged_ids`."""
    stub_sql = """struct(
        'Patient' AS resourceType, id, false AS active,
        array(struct(struct('Patient/' || master_id AS reference) AS other, 'replaced-by' AS type)) AS link)"""
    return merged.filter("reason IS NULL").select(
        "id", fhir.serialize_resource(F.expr(stub_sql)).alias("patient_fhir")
    )


def build_change_requests(
    changes: DataFrame, old_stubs: DataFrame, new_stubs: DataFrame
) -> DataFrame:
    """Return (id, patient_fhir, sendable) for each changed resource or stub. A null `patient_fhir` means delete."""
    stub_changes = old_stubs.toDF("id", "old").join(
        new_stubs.toDF("id", "stub"), "id", "full"
    )
    return changes.join(
        stub_changes.filter("old IS DISTINCT FROM stub"), "id", "full"
    ).select(
        "id",
        F.coalesce("patient_fhir", "stub").alias("patient_fhir"),
        _is_valid_fhir_id("id").alias("sendable"),
    )


def build_change_bundles(
    change_requests: DataFrame, entries_per_bundle: int = 100
) -> DataFrame:
    """Group sendable `change_requests`, ordered by id, into FHIR batch Bundles: (bundle_number, n_entries, bundle_fhir).

    PUT and DELETE requests are idempotent, so a Bundle can safely be resent.
    """
    request_sql = "to_json(struct(if(patient_fhir IS NULL, 'DELETE', 'PUT') AS method, 'Patient/' || id AS url))"
    entry_sql = f"""'{{' || coalesce('"resource":' || patient_fhir || ',', '') || '"request":' || {request_sql} || '}}'"""
    entries = change_requests.filter("sendable").selectExpr(
        "'Patient' AS resource_type", "id", f"{entry_sql} AS entry"
    )
    return (
        with_running_aggregates(entries, "resource_type", "id", place=count_preceding())
        .groupBy(F.expr(f"place DIV {entries_per_bundle} + 1 AS bundle_number"))
        .agg(
            F.expr("count(*) AS n_entries"),
            F.expr("sort_array(collect_list(struct(place, entry))).entry AS entries"),
        )
        .selectExpr(
            "bundle_number",
            "n_entries",
            """concat('{"resourceType":"Bundle","type":"batch","entry":[', array_join(entries, ','), ']}')
               AS bundle_fhir""",
        )
    )


def _is_valid_fhir_id(column: str) -> Column:
    return F.col(column).rlike(fhir.ID_PATTERN)
