"""Audit reports on the id life cycle and the effects of merging patient records."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientfold.functions.codes import ACTIVE, DEPRECATED, UNKNOWN_GENDER
from patientfold.functions.dates import OPEN_END_EPOCH_DAY
from patientfold.functions.rules import all_matching_rules, first_matching_rule
from patientfold.operators.cleaning import source_id
from patientfold.operators.identity import redirects, survivor_order
from patientfold.operators.skew import balanced_join
from patientfold.sources.extracts import ADDRESSES, ANSWERS, PATIENTS, Extracts
from patientfold.sources.scratch import materialize

# SQL expressions for the identity fields as strings, null when the value is missing or unknown.
_FIELD_VALUES = {
    "birth_name": "birth_name",
    "usual_name": "usual_name",
    "first_given": "get(given_names, 0)",
    "birth_date": "string(birth_date)",
    "gender": f"nullif(gender, '{UNKNOWN_GENDER}')",
    "death_date": "string(death_date)",
}

# The usual name can change over a patient's lifetime, so differing values are not a conflict.
_STABLE_FIELDS = {
    field: expr for field, expr in _FIELD_VALUES.items() if field != "usual_name"
}


def count_rows_per_id(extracts: Extracts) -> DataFrame:
    """Count raw rows per id in each of the identity, address and answer extracts. Blank ids become null."""
    tagged = (
        extracts[name].select(F.lit(name).alias("extract_name"), source_id())
        for name in (PATIENTS, ADDRESSES, ANSWERS)
    )
    return (
        reduce(DataFrame.union, tagged)
        .groupBy("extract_name", "source_id")
        .agg(F.expr("count(*) AS n_rows"))
    )


def redirect_anomalies(life_cycle: DataFrame, identities: DataFrame) -> DataFrame:
    """Return a (source_id, issue) row for each anomaly that leaves a patient dropped, split or unmerged."""
    links = redirects(life_cycle)
    status_flags = (
        life_cycle.filter("source_id IS NOT NULL")
        .groupBy("source_id")
        .agg(
            F.expr(f"bool_or(status = '{DEPRECATED}') AS deprecated"),
            F.expr(f"bool_or(status = '{ACTIVE}') AS active"),
            F.expr("bool_or(status IS NULL) AS unknown_status"),
        )
    )
    target_stats = (
        _with_target_roles(links, _classify_id_roles(links, identities))
        .groupBy("source_id")
        .agg(
            F.expr("count(*) AS n_targets"),
            F.expr("bool_or(target_id = source_id) AS self_redirect"),
            F.expr(
                "bool_or(target_id != source_id AND target.points_elsewhere) AS chained"
            ),
            F.expr("bool_or(target.has_record IS NOT TRUE) AS target_without_patient"),
        )
    )
    issue_rules = {
        "no_target": F.expr("deprecated AND n_targets IS NULL"),
        "self_redirect": F.col("self_redirect"),
        "several_targets": F.expr("n_targets > 1"),
        "chained": F.col("chained"),
        "target_without_patient": F.col("target_without_patient"),
        "also_active": F.expr("deprecated AND active"),
        "unknown_status": F.col("unknown_status"),
    }
    id_summary = status_flags.join(target_stats, "source_id", "left")
    return id_summary.select(
        "source_id", F.explode(all_matching_rules(issue_rules)).alias("issue")
    )


def dropped_rows(
    id_counts: DataFrame, links: DataFrame, identities: DataFrame
) -> DataFrame:
    """Return the rows from `count_rows_per_id` that do not resolve to a patient, with the reason."""
    roles = _classify_id_roles(links, identities)
    redirected = (
        _with_target_roles(links, roles)
        .groupBy("source_id")
        .agg(
            F.expr("bool_or(target.is_master IS TRUE) AS reaches_patient"),
            F.expr("bool_or(target.has_redirect) AS target_redirected"),
        )
    )
    direct = roles.filter("NOT has_redirect").selectExpr(
        "id AS source_id", "is_master AS reaches_patient"
    )
    resolutions = redirected.unionByName(direct, allowMissingColumns=True)
    reason_rules = {
        "missing_id": F.isnull("source_id"),
        "unknown_id": F.isnull("reaches_patient"),
        "target_redirected": F.col("target_redirected"),
    }
    reason = first_matching_rule(reason_rules, otherwise="target_without_patient")
    return (
        id_counts.join(resolutions, "source_id", "left")
        .filter("reaches_patient IS NOT TRUE")
        .select("extract_name", "source_id", reason.alias("reason"), "n_rows")
    )


def build_crosswalk(links: DataFrame, identities: DataFrame) -> DataFrame:
    """Build a lookup table mapping each current or deprecated id to its resource id.

    `in_resource` is false for a deprecated id with no record of its own, which the resource does not list.
    `n_masters` is greater than 1 when an id maps to multiple resources.
    """
    roles = materialize(_classify_id_roles(links, identities), "roles")
    usual_ids = roles.filter("is_master").selectExpr(
        "id AS source_id", "id AS master_id"
    )
    old_ids = _with_target_roles(links.filter("source_id != target_id"), roles).filter(
        "target.is_master"
    )
    mappings = materialize(
        usual_ids.union(old_ids.select("source_id", "target_id")), "pairs"
    )
    source_stats = (
        mappings.groupBy("source_id")
        .count()
        .join(roles.withColumnRenamed("id", "source_id"), "source_id")
    )
    return balanced_join(mappings, source_stats, ["source_id"]).selectExpr(
        "source_id",
        "master_id",
        "if(source_id = master_id, 'usual', 'old') AS id_use",
        "has_record AS in_resource",
        "count AS n_masters",
    )


def get_latest_status(life_cycle: DataFrame) -> DataFrame:
    """Return the latest status of each id and the number of redirects it supersedes.

    Rows with a null date rank last. Ties on date are broken by status: deprecated, then active, then unknown.
    """
    sort_key = f"""struct(
        coalesce(-unix_date(modified_on), {OPEN_END_EPOCH_DAY}),
        CASE status WHEN '{DEPRECATED}' THEN 0 WHEN '{ACTIVE}' THEN 1 ELSE 2 END,
        target_id IS NULL, target_id, status, modified_on)"""
    return (
        life_cycle.filter("source_id IS NOT NULL")
        .groupBy("source_id")
        .agg(
            F.expr(f"min({sort_key}) AS latest"),
            F.expr("count(DISTINCT target_id) AS n_redirects"),
        )
        .selectExpr(
            "source_id",
            "latest.status",
            "latest.target_id",
            "latest.modified_on",
            "n_redirects - int(latest.target_id IS NOT NULL) AS n_stale_redirects",
        )
    )


def find_field_conflicts(resolved_identities: DataFrame) -> DataFrame:
    """Return the fields that conflict across a patient's records, with all variants and the surviving value."""
    variant_aggs = {
        f"all_{field}": F.expr(f"collect_set({expr})")
        for field, expr in _STABLE_FIELDS.items()
    }
    stack_args = ", ".join(
        f"'{field}', all_{field}, {expr}" for field, expr in _STABLE_FIELDS.items()
    )
    return (
        _aggregate_with_survivor(resolved_identities, variant_aggs)
        .selectExpr(
            "master_id",
            f"stack({len(_STABLE_FIELDS)}, {stack_args}) AS (field, variants, kept_value)",
        )
        .filter("size(variants) > 1")
        .withColumn("variants", F.sort_array("variants"))
    )


def suggest_missing_values(resolved_identities: DataFrame) -> DataFrame:
    """Suggest values for a master record's null fields where its other records agree, with the donor ids.

    Fillable fields are identified first using min and max, so donor ids are collected only for output rows.
    """
    consensus_aggs = {
        f"agreed_{field}": F.expr(f"if(min({expr}) = max({expr}), min({expr}), NULL)")
        for field, expr in _FIELD_VALUES.items()
    }
    stack_args = ", ".join(
        f"'{field}', agreed_{field}, {expr}" for field, expr in _FIELD_VALUES.items()
    )
    records = materialize(resolved_identities, "records")
    fillable_fields = (
        _aggregate_with_survivor(records, consensus_aggs)
        .selectExpr(
            "master_id",
            f"stack({len(_FIELD_VALUES)}, {stack_args}) AS (field, suggested_value, kept_value)",
        )
        .filter("kept_value IS NULL AND suggested_value IS NOT NULL")
    )
    when_clauses = " ".join(
        f"WHEN '{field}' THEN {expr}" for field, expr in _FIELD_VALUES.items()
    )
    return (
        balanced_join(records, materialize(fillable_fields, "gaps"), ["master_id"])
        .filter(f"CASE field {when_clauses} END IS NOT NULL")
        .groupBy("master_id", "field", "suggested_value")
        .agg(F.expr("sort_array(collect_set(source_id)) AS donor_ids"))
    )


def _aggregate_with_survivor(
    resolved_identities: DataFrame, aggregates: dict[str, Column]
) -> DataFrame:
    """Return each patient's surviving identity, with `aggregates` computed over all of their records."""
    survivor = F.min(F.when(F.expr("source_id = master_id"), survivor_order())).alias(
        "survivor"
    )
    aliased_aggs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    aggregated = resolved_identities.groupBy("master_id").agg(survivor, *aliased_aggs)
    return aggregated.filter("survivor IS NOT NULL").select(
        "master_id", "survivor.*", *aggregates
    )


def _classify_id_roles(links: DataFrame, identities: DataFrame) -> DataFrame:
    """Return role flags for each id with a record or a redirect. A master id has a record and resolves to itself."""
    records = identities.filter("source_id IS NOT NULL").selectExpr(
        "source_id", "string(NULL) AS target_id"
    )
    return (
        records.unionByName(links)
        .groupBy(F.col("source_id").alias("id"))
        .agg(
            F.expr("bool_or(target_id IS NULL) AS has_record"),
            F.expr("bool_or(target_id IS NOT NULL) AS has_redirect"),
            F.expr("bool_or(target_id != source_id) IS TRUE AS points_elsewhere"),
            F.expr(
                "bool_or(target_id IS NULL) AND bool_or(target_id = source_id) IS NOT FALSE AS is_master"
            ),
        )
    )


def _with_target_roles(links: DataFrame, roles: DataFrame) -> DataFrame:
    """Add a `target` struct with the role flags of each link's target, or null if the target is unknown."""
    return balanced_join(
        links,
        roles.selectExpr("id AS target_id", "struct(*) AS target"),
        ["target_id"],
        "left",
    )
