"""Views, checks and indexes over the consolidated registry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientfold.functions import fhir
from patientfold.functions.codes import is_domestic, is_domestic_postcode
from patientfold.functions.rules import all_matching_rules, with_pushdown_barrier
from patientfold.functions.text import match_key
from patientfold.operators.addresses import aggregate_by_location
from patientfold.operators.skew import with_group_aggregates
from patientfold.sources.scratch import materialize

STRUCTURE_RULES = (
    "bad_id",
    "empty_name",
    "period_reversed",
    "death_before_birth",
    "shared_identifier",
)


def build_audit_view(
    masters: DataFrame, resolved_addresses: DataFrame, latest_answers: DataFrame
) -> DataFrame:
    """Return one flat row per patient summarizing their merged ids, addresses and opt-out answer.

    The output of `build_address_timeline` can be passed as `resolved_addresses` to avoid ranking the addresses again.
    """
    if "address_rank" in resolved_addresses.columns:
        addresses = resolved_addresses
        n_addresses = "count(*)"
        home_city = "max(if(address_rank = 1, city, NULL))"
    else:
        addresses = aggregate_by_location(resolved_addresses)
        n_addresses = "sum(n_kept)"
        home_city = "min(newest).city"
    address_summaries = addresses.groupBy("master_id").agg(
        F.expr(f"{n_addresses} AS n_addresses"), F.expr(f"{home_city} AS home_city")
    )
    answers = latest_answers.selectExpr("master_id", "opted_out", "true AS answered")
    return (
        masters.join(address_summaries, "master_id", "left")
        .join(answers, "master_id", "left")
        .selectExpr(
            "master_id",
            "birth_name",
            "given_names",
            "gender",
            "size(source_ids) AS n_ids",
            "coalesce(n_addresses, 0) AS n_addresses",
            "home_city",
            "opted_out",
            "answered IS TRUE AS answered",
        )
    )


def preview_stage(stage: DataFrame, n_rows: int = 20) -> DataFrame:
    """Return the first rows of a stage, such as the audit view or timeline, sorted by master id, then other columns."""
    return stage.orderBy("master_id", *stage.columns).limit(n_rows)


def inspect_resources(registry: DataFrame) -> DataFrame:
    """Return each resource's identifier values and its failing element count for each single-resource rule."""
    violations = {
        "bad_id": (~F.col("id").rlike(fhir.ID_PATTERN)).cast("int"),
        "empty_name": F.expr(
            "array_size(filter(name, n -> n.family IS NULL AND n.given IS NULL))"
        ),
        "period_reversed": F.expr(
            "array_size(filter(address, a -> a.period.end < a.period.start))"
        ),
        "death_before_birth": F.expr("int(deceasedDateTime < birthDate)"),
    }
    counts = F.map_from_arrays(F.lit(list(violations)), F.array(*violations.values()))
    return materialize(
        registry.select("id", "identifier.value", counts.alias("faults")), "inspected"
    )


def find_structure_violations(inspected: DataFrame) -> DataFrame:
    """Return (id, rule, n_elements) for each violation that would make a FHIR API reject or misidentify a resource."""
    identifiers = inspected.selectExpr("id", "explode(value) AS value")
    shared_id_violations = (
        with_group_aggregates(
            identifiers, ["value"], "min(id) != max(id) AS in_several"
        )
        .filter("in_several")
        .groupBy("id", F.lit("shared_identifier").alias("rule"))
        .agg(F.expr("count(*) AS n_elements"))
    )
    resource_violations = inspected.selectExpr(
        "id", "explode(faults) AS (rule, n_elements)"
    ).filter("n_elements > 0")
    return shared_id_violations.unionByName(resource_violations)


def structure_summary(inspected: DataFrame, violations: DataFrame) -> DataFrame:
    """Return one (rule, n_checked, n_failed) row per rule, including rules with no violations."""
    failure_counts = ", ".join(
        f"'{rule}', count_if(rule = '{rule}')" for rule in STRUCTURE_RULES
    )
    return (
        violations.select("rule")
        .union(inspected.selectExpr("string(NULL)"))
        .selectExpr(
            "count_if(rule IS NULL) AS n_checked", f"map({failure_counts}) AS failures"
        )
        .selectExpr("explode(failures) AS (rule, n_failed)", "n_checked")
        .select("rule", "n_checked", "n_failed")
    )


def postal_area(has_home: Column, country: Column, postal_code: Column) -> Column:
    """Return the first two digits of a domestic postcode, otherwise `none` (no home address), `abroad` or `unknown`."""
    return (
        F.when(~has_home, "none")
        .when(~is_domestic(country), "abroad")
        .when(is_domestic_postcode(postal_code), F.substring(postal_code, 1, 2))
        .otherwise("unknown")
    )


def summarize_catchment(registry: DataFrame) -> DataFrame:
    """Count living, active patients by home postal area, with each area's opt-out count and most common city."""
    area = postal_area(
        F.isnotnull("home"), F.col("home.country"), F.col("home.postalCode")
    )
    return (
        registry.filter("active AND deceasedDateTime IS NULL")
        .withColumn("home", fhir.find_first_by_use("address", "home"))
        .groupBy(area.alias("area"), F.col("home.city").alias("city"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(get(extension, 0).valueBoolean) AS n_opted_out"),
        )
        .groupBy("area")
        .agg(
            F.expr("sum(n) AS n_patients"),
            F.expr("sum(n_opted_out) AS n_opted_out"),
            F.expr("min(if(city IS NULL, NULL, struct(-n, city))).city AS top_city"),
        )
    )


def build_search_index(
    masters: DataFrame, master_ids: DataFrame, resolved_addresses: DataFrame
) -> DataFrame:
    """Index each patient by the match keys of their family names, given names and cities."""
    names = masters.selectExpr(
        "master_id",
        "posexplode(concat(array(birth_name, usual_name), coalesce(given_names, array()))) AS (slot, text)",
    ).selectExpr(
        "master_id", "if(slot < 2, 'family', 'given') AS kind", "text", "1L AS n_values"
    )
    cities = (
        aggregate_by_location(resolved_addresses)
        .groupBy("master_id", "city")
        .agg(F.expr("sum(n_kept) AS n_values"))
        .join(master_ids, "master_id", "semi")
        .selectExpr("master_id", "'city' AS kind", "city AS text", "n_values")
    )
    return (
        names.unionByName(cities)
        .select("*", with_pushdown_barrier(match_key("text").alias("match_key")))
        .filter("match_key IS NOT NULL")
        .groupBy("master_id", "kind", "match_key")
        .agg(F.expr("sum(n_values) AS n_values"))
    )


def diff_snapshots(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Return the inserts, updates and deletes between two (id, patient_fhir) snapshots."""
    before, after = (
        F.from_json(column, fhir.PATIENT_SCHEMA)
        for column in ("old_fhir", "patient_fhir")
    )
    field_changes = {
        field: F.expr(
            f"change = 'update' AND before.{field} IS DISTINCT FROM after.{field}"
        )
        for field in fhir.PATIENT_FIELDS
    }
    change_type = "CASE WHEN old_fhir IS NULL THEN 'insert' WHEN patient_fhir IS NULL THEN 'delete' ELSE 'update' END"
    return (
        old_snapshot.selectExpr("id", "patient_fhir AS old_fhir")
        .join(new_snapshot.select("id", "patient_fhir"), "id", "full")
        .filter("old_fhir IS DISTINCT FROM patient_fhir")
        .withColumns({"before": before, "after": after, "change": F.expr(change_type)})
        .select(
            "id",
            "change",
            all_matching_rules(field_changes).alias("changed_fields"),
            "patient_fhir",
        )
    )
