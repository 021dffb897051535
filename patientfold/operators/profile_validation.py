"""Validate JSON documents against the FHIR R4 Patient profile.

A fast path checks each document against the whole profile in a single pass over its text. Documents it cannot
prove valid are traversed level by level to find each issue and its path. The keys at each level are joined to
the element definitions table, so any nesting depth is supported and only ids and violations are shuffled.
"""

from collections.abc import Iterator
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientfold.functions.json_text import is_json_object
from patientfold.functions.rules import (
    all_matching_rules,
    with_pushdown_barrier,
    first_matching_rule,
)
from patientfold.operators.patient_profile import (
    BINDINGS,
    CHOICES,
    DEPENDENT_FIELD_RULES,
    CONTACT_DETAILS,
    ELEMENTS,
    OPAQUE_EXTENSION_TYPES,
    PRIMITIVES,
    get_type_elements,
    build_inverted_period_sql,
)
from patientfold.operators.profile_grammar import is_provably_valid
from patientfold.sources.literals import create_small_dataframe
from patientfold.sources.scratch import materialize, materialize_and_count

_DEFINITION_SCHEMA = "parent string, key string, type string, json_type string, repeats boolean, codes array<string>"

# Deep enough for a typical Patient, so only violations and unusually nested objects are materialized.
_LEVELS_PER_PASS = 3

UNCHECKED = "unchecked"

_SEEN = "seen"


def validate_resources(documents: DataFrame) -> DataFrame:
    """Validate each (id, patient_fhir) row, returning a `valid` flag and its `issues` as sorted (path, rule).

    Checks cover unknown and missing elements, cardinality, JSON types, empty values, primitive type
    formats, required value sets, choice elements, and the profile's invariants for these types.

    Content that is not validated is reported as an `unchecked` issue: contained resources, narrative
    markup, and extensions of rare types. If a document has only such issues, `valid` is null.
    """
    prechecked = documents.select(
        "id",
        "patient_fhir",
        with_pushdown_barrier(is_provably_valid("patient_fhir").alias("proven")),
    )
    checked = materialize(
        prechecked.selectExpr(
            "id", "proven", "if(proven, NULL, patient_fhir) patient_fhir"
        ),
        "checked",
    )
    valid_markers = checked.filter("proven").selectExpr("id", f"'{_SEEN}' AS fault")
    violations = _walk(checked.filter("NOT proven")).unionByName(
        valid_markers, allowMissingColumns=True
    )
    issue_expr = f"if(fault = '{_SEEN}', NULL, struct(path, fault AS rule))"
    issues_by_id = violations.groupBy("id").agg(
        F.expr(f"sort_array(collect_list({issue_expr})) AS issues")
    )
    valid_expr = (
        f"forall(issues, issue -> if(issue.rule = '{UNCHECKED}', NULL, false)) AS valid"
    )
    return issues_by_id.selectExpr("id", valid_expr, "issues")


def _walk(documents: DataFrame) -> DataFrame:
    """Return one (id, path, fault) row per violation, plus a `_SEEN` marker row per document."""
    definitions = F.broadcast(
        create_small_dataframe(
            documents.sparkSession, _iter_element_definitions(), _DEFINITION_SCHEMA
        )
    )
    parsed = F.when(is_json_object("patient_fhir"), F.try_parse_json("patient_fhir"))
    roots = documents.select(
        "id", with_pushdown_barrier(parsed.alias("value"))
    ).selectExpr(
        "*",
        "'Patient' AS path",
        "'Patient' AS type",
        "'object' AS json_type",
        "CAST(NULL AS array<string>) AS codes",
        f"explode(array('{_SEEN}', if(value IS NULL, 'malformed', NULL))) AS fault",
    )
    rows = _validate_items(roots)
    while True:
        for _ in range(_LEVELS_PER_PASS):
            rows = _validate_items(_explode_children(rows, definitions))
        rows, (n_pending,) = materialize_and_count(
            rows, "elements", "fields IS NOT NULL"
        )
        if not n_pending:
            return rows


def _iter_element_definitions() -> Iterator[tuple]:
    """Yield element definition rows, including the `_`-prefixed sibling that holds each primitive's extensions."""
    for parent in ELEMENTS:
        for name, (fhir_type, cardinality) in get_type_elements(parent).items():
            json_type = (
                PRIMITIVES[fhir_type][0] if fhir_type in PRIMITIVES else "object"
            )
            yield parent, name, fhir_type, json_type, cardinality == "*", BINDINGS.get(
                f"{parent}.{name}"
            )
            if fhir_type in PRIMITIVES:
                yield parent, f"_{name}", "Element", "object", cardinality == "*", None
    for fhir_type in OPAQUE_EXTENSION_TYPES:
        yield "Extension", f"value{fhir_type}", fhir_type, "object", False, None


def _explode_children(rows: DataFrame, definitions: DataFrame) -> DataFrame:
    """Explode objects into one row per child value, passing existing violations through.

    Null placeholders are allowed in `_`-prefixed arrays and in arrays that have such a sibling.
    """
    members = rows.selectExpr(
        "id",
        "path",
        "fault AS found",
        "type AS parent",
        "map_keys(fields) AS keys",
        "explode_outer(fields)",
    ).withColumnRenamed("value", "member")
    fault_expr = """CASE WHEN found IS NOT NULL THEN found
                    WHEN type IS NULL THEN 'unknown_element'
                    WHEN size(list) = 0 OR is_variant_null(member) THEN 'empty_element'
                    WHEN repeats != (list IS NOT NULL) THEN 'wrong_cardinality' END AS fault"""
    allows_null = "left(key, 1) = '_' OR array_contains(keys, '_' || key)"
    index_suffix = "if(fault IS NULL AND repeats, '[' || position || ']', '')"
    return (
        members.join(definitions, ["parent", "key"], "left")
        .selectExpr("*", "try_cast(member AS array<variant>) AS list", fault_expr)
        .selectExpr(
            "*",
            "posexplode(if(fault IS NULL AND repeats, list, array(member))) AS (position, value)",
        )
        .filter(f"NOT (fault IS NULL AND is_variant_null(value) AND ({allows_null}))")
        .withColumn("path", F.expr(f"concat_ws('.', path, key) || {index_suffix}"))
    )


def _validate_items(items: DataFrame) -> DataFrame:
    """Return one row per rule violation, plus a row with the `fields` of each object still to be traversed."""
    parsed = items.selectExpr(
        "*",
        "if(fault IS NULL AND json_type = 'object', try_cast(value AS map<string, variant>), NULL) AS fields",
        "if(json_type = 'object', NULL, try_cast(value AS string)) AS text",
    )
    pending_marker = F.expr(
        f"if(size(fields) > 0 AND type IN {tuple(ELEMENTS)}, array(string(NULL)), array())"
    )
    validated = parsed.select(
        "id",
        "path",
        "type",
        "fields",
        F.explode(F.concat(_get_rule_violations(), pending_marker)),
    )
    return validated.selectExpr(
        "id", "path", "type", "col AS fault", "if(col IS NULL, fields, NULL) AS fields"
    )


@cache
def _get_rule_violations() -> Column:
    actual_type = """CASE left(schema_of_variant(value), 3) WHEN 'STR' THEN 'string' WHEN 'BOO' THEN 'boolean'
                    WHEN 'OBJ' THEN 'object' WHEN 'ARR' THEN 'array' ELSE 'number' END"""
    text, fhir_type = F.col("text"), F.col("type")
    well_formed = F.coalesce(
        *(
            F.when(fhir_type == name, text.rlike(rf"\A(?:{pattern})\z"))
            for name, (_, pattern) in PRIMITIVES.items()
        )
    )
    out_of_range = """(type IN ('date', 'dateTime', 'instant') AND length(text) >= 10
                           AND try_cast(left(text, 10) AS date) IS NULL)
                      OR (type IN ('integer', 'positiveInt', 'unsignedInt') AND try_cast(text AS int) IS NULL)"""
    value_checks = {
        "empty_element": F.expr("is_variant_null(value) OR text = ''"),
        "wrong_type": F.expr(f"json_type = 'object' OR json_type != {actual_type}"),
        "bad_format": ~well_formed | F.expr(out_of_range),
        "unknown_code": F.expr("NOT array_contains(codes, text)"),
        UNCHECKED: (fhir_type == "xhtml")
        & ~text.rlike(r"\A\s*<div xmlns=\S{30}>\s*+[^<&]+</div>\s*\z"),
    }
    value_violations = F.array_remove(
        F.array(F.coalesce("fault", first_matching_rule(value_checks, otherwise=""))),
        "",
    )
    object_violations = all_matching_rules(
        {rule: F.expr(condition) for rule, condition in _build_object_checks().items()}
    )
    return F.when(F.isnull("fields"), value_violations).otherwise(object_violations)


def _build_object_checks() -> dict[str, str]:
    """Build SQL violation conditions on an object's `fields`. Invariants use their FHIR specification keys."""

    def has_any(*keys: str) -> str:
        return (
            "("
            + " OR ".join(f"map_contains_key(fields, '{key}')" for key in keys)
            + ")"
        )

    def lacks_dependency(deps: dict[str, str]) -> str:
        return " OR ".join(
            f"({has_any(name)} AND NOT {has_any(dependency)})"
            for name, dependency in deps.items()
        )

    required = [
        (parent, name)
        for parent in ELEMENTS
        for name, (_, cardinality) in get_type_elements(parent).items()
        if cardinality == "!"
    ]
    required.append(("Resource", "resourceType"))
    n_values = "regexp_count(array_join(map_keys(fields), ' '), '(^| )value')"
    start, end = (f"try_cast(fields['{key}'] AS string)" for key in ("start", "end"))
    has_both_choices = " OR ".join(
        f"({has_any(first)} AND {has_any(second)})" for first, second in CHOICES
    )
    return {
        "empty_element": f"size(fields) = int({has_any('id')})",
        "missing_element": " OR ".join(
            f"(type = '{parent}' AND NOT {has_any(name)})" for parent, name in required
        ),
        "several_choices": f"(type = 'Extension' AND {n_values} > 1) OR (type = 'Patient' AND ({has_both_choices}))",
        "per-1": f"type = 'Period' AND {build_inverted_period_sql(start, end)}",
        "ext-1": f"type = 'Extension' AND ({n_values} > 0) = {has_any('extension')}",
        "pat-1": f"type = 'Contact' AND NOT {has_any(*CONTACT_DETAILS)}",
        **{
            rule: f"type = '{parent}' AND ({lacks_dependency(deps)})"
            for rule, (parent, deps) in DEPENDENT_FIELD_RULES.items()
        },
        "dom-2": f"type = 'Resource' AND {has_any('contained')}",
        UNCHECKED: f"type NOT IN {tuple(ELEMENTS)}",
    }
