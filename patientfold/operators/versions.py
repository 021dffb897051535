"""Build resource version history (SCD Type 2) from changes (id, day, patient_fhir), where a null resource is a delete.

A version never starts before the previous one, even if its change is dated earlier. That happens when a
late delivery arrives after the run date has advanced.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION_SCHEMA = (
    "id string, version int, valid_from date, valid_to date, patient_fhir string"
)


def from_first_state(changes: DataFrame) -> DataFrame:
    """Return each resource as an open first version. Equals `from_changes` for an initial load, which has no deletes."""
    return changes.selectExpr(
        "*", "1 AS version", "day AS valid_from", "date(NULL) AS valid_to"
    )


def from_changes(changes: DataFrame) -> DataFrame:
    """Build all versions from the full change log, ordered by `step`."""
    window = Window.partitionBy("id").orderBy("step")
    return (
        changes.withColumn("version", F.count("patient_fhir").over(window).cast("int"))
        .withColumn("valid_from", F.max("day").over(window))
        .withColumn("valid_to", F.lead("valid_from").over(window))
        .filter("patient_fhir IS NOT NULL")
    )


def build_version_transitions(
    stored_versions: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return, per day, the version each change closes (if one was open) and the one it opens (unless it is a delete)."""
    window = Window.partitionBy("id").orderBy("day", "version")
    version_number = F.zeroifnull(F.max("version").over(window)) + F.count_if(
        "opens"
    ).over(window)
    effective_date = F.max(F.greatest("day", "valid_from", "valid_to")).over(window)
    versioned_changes = (
        changes.selectExpr("*", "patient_fhir IS NOT NULL AS opens")
        .unionByName(stored_versions, allowMissingColumns=True)
        .withColumns({"number": version_number.cast("int"), "since": effective_date})
        .withColumn(
            "before", F.lag(F.struct("since", "valid_to", "patient_fhir")).over(window)
        )
        .filter("day IS NOT NULL")
    )
    closed_version = "number - int(opens), before.since, since, if(before.valid_to IS NULL, before.patient_fhir, NULL)"
    opened_version = "number, since, NULL, patient_fhir"
    stack_expr = f"stack(2, {closed_version}, {opened_version}) AS (version, valid_from, valid_to, patient_fhir)"
    return versioned_changes.selectExpr("day", "id", stack_expr).filter(
        "patient_fhir IS NOT NULL"
    )
