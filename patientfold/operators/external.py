"""Validation and import of external Patient resources received as NDJSON lines (line_id, json_text)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientfold.functions import fhir
from patientfold.functions.dates import ISO_FORMAT, parse_date
from patientfold.functions.json_text import (
    has_empty_value,
    is_json_object,
    is_present,
    get_string_value,
)
from patientfold.functions.rules import all_matching_rules, first_matching_rule
from patientfold.operators.skew import with_group_aggregates
from patientfold.sources.scratch import materialize

# Each sender uses its own extension URL for the research opt-out, but all share this suffix.
OPT_OUT_URL_SUFFIX = "/opposition"


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return one (line_id, rule) row for each FHIR structural rule that a line violates."""
    reversed_period_flags = F.transform(
        F.try_variant_get("doc.address", "$", "array<variant>"),
        lambda address: F.try_variant_get(address, "$.period.start", "string")
        > F.try_variant_get(address, "$.period.end", "string"),
    )
    rules = {
        "wrong_type": _is_false_or_null(_get_string_field("resourceType") == "Patient"),
        "bad_id": _is_false_or_null(_get_string_field("id").rlike(fhir.ID_PATTERN)),
        "bad_gender": is_present(F.col("doc.gender"))
        & _is_false_or_null(_get_string_field("gender").isin(*fhir.GENDERS)),
        "bad_birth_date": is_present(F.col("doc.birthDate"))
        & _is_false_or_null(fhir.is_date(_get_string_field("birthDate"))),
        "empty_element": has_empty_value("json_text"),
        "period_reversed": F.array_contains(reversed_period_flags, True),
    }
    violated_rules = F.when(F.isnull("doc"), F.array(F.lit("malformed"))).otherwise(
        all_matching_rules(rules)
    )
    parsed = lines.withColumn(
        "doc",
        _parse_top_level_fields("resourceType", "id", "gender", "birthDate", "address"),
    )
    validated = materialize(
        parsed.select(
            "line_id",
            _get_string_field("id").alias("id"),
            violated_rules.alias("rules"),
        ),
        "checked",
    )

    lines_with_id = validated.filter("id IS NOT NULL").drop("rules")
    duplicates = with_group_aggregates(
        lines_with_id, ["id"], "count(*) AS n_lines"
    ).filter("n_lines > 1")
    line_violations = validated.selectExpr("line_id", "explode(rules) AS rule")
    return line_violations.union(duplicates.selectExpr("line_id", "'duplicate_id'"))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed `resource`. Rejected lines keep their raw text, with the reason in `fault`."""
    rejection_rules = {
        "malformed": F.isnull("doc"),
        "wrong_type": _is_false_or_null(_get_string_field("resourceType") == "Patient"),
        "missing_id": _is_false_or_null(_get_string_field("id") != ""),
    }
    classified = lines.withColumn(
        "doc", _parse_top_level_fields("resourceType", "id")
    ).withColumn("fault", first_matching_rule(rejection_rules))
    return classified.select(
        "line_id",
        "fault",
        F.when(F.isnull("fault"), F.from_json("json_text", fhir.PATIENT_SCHEMA)).alias(
            "resource"
        ),
        F.expr("if(fault IS NULL, NULL, json_text) AS json_text"),
    )


def get_latest_resources(parsed: DataFrame) -> DataFrame:
    """Return the nested resource from the last valid line for each id, followed by its `line_id`."""
    latest_resource = F.expr("max_by(struct(resource, line_id), line_id) AS last")
    return (
        parsed.filter("fault IS NULL")
        .groupBy("resource.id")
        .agg(latest_resource)
        .select("last.resource.*", "last.line_id")
    )


def unusable_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that do not contain a Patient with an id, with their rejection reason and raw text."""
    return parsed.filter("fault IS NOT NULL").drop("resource")


def flatten(resources: DataFrame) -> DataFrame:
    """Flatten each imported resource to one row with its official name, home address and consent answer, uncleaned."""
    official_name = fhir.find_first_by_use("name", "official")
    home_address = fhir.find_first_by_use("address", "home")
    opt_out_extensions = F.filter(
        "extension", lambda extension: extension["url"].endswith(OPT_OUT_URL_SUFFIX)
    )
    return resources.select(
        "id",
        "line_id",
        official_name["family"].alias("family"),
        official_name["given"].alias("given_names"),
        "gender",
        parse_date("birthDate", [ISO_FORMAT]).alias("birth_date"),
        home_address["city"].alias("city"),
        home_address["postalCode"].alias("postal_code"),
        F.expr("coalesce(array_size(identifier), 0) AS n_identifiers"),
        F.get(opt_out_extensions, 0)["valueBoolean"].alias("opted_out"),
    )


def _parse_top_level_fields(*keys: str) -> Column:
    """Parse the given top-level keys as variants to preserve their JSON types. Return null for a malformed line."""
    return F.when(
        is_json_object("json_text"),
        F.from_json("json_text", ", ".join(f"{key} variant" for key in keys)),
    )


def _get_string_field(key: str) -> Column:
    return get_string_value(F.col(f"doc.{key}"))


def _is_false_or_null(condition: Column) -> Column:
    """Return true where the condition is false or null."""
    return ~condition.eqNullSafe(True)
