"""Data quality rules and profiling for the raw extracts."""

from collections.abc import Iterable, Mapping
from datetime import date
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientfold.functions import codes
from patientfold.functions.dates import parse_date, detect_date_format
from patientfold.functions.rules import all_matching_rules, with_pushdown_barrier
from patientfold.functions.text import trim_to_null
from patientfold.operators import cleaning
from patientfold.operators.consolidation import Consolidation
from patientfold.sources.extracts import (
    ADDRESSES,
    ANSWERS,
    DATE_COLUMNS,
    EXTRACT_COLUMNS,
    LIFE_CYCLE,
    PATIENTS,
    Extracts,
)

MIN_BIRTH_DATE = date(1900, 1, 1)

_CLEANERS = {
    PATIENTS: cleaning.clean_identities,
    ADDRESSES: cleaning.clean_addresses,
    ANSWERS: cleaning.clean_answers,
}
VALIDATED_EXTRACTS = tuple(_CLEANERS)


@cache
def row_rules(run_date: date) -> Mapping[str, Mapping[str, Column]]:
    """Return each extract's row-level violation conditions, which can reference both raw and cleaned columns."""
    missing_id = F.isnull("source_id")
    return {
        PATIENTS: {
            "missing_id": missing_id,
            "unreadable_date": _nulled_by_cleaning(
                date_naissance="birth_date",
                date_deces="death_date",
                date_fin_validite="valid_until",
            ),
            "birth_out_of_range": ~F.col("birth_date").between(
                MIN_BIRTH_DATE, run_date
            ),
            "death_before_birth": F.expr("death_date < birth_date"),
        },
        ADDRESSES: {
            "missing_id": missing_id,
            "unreadable_date": _nulled_by_cleaning(
                date_debut="start_date", date_fin="end_date"
            ),
            "period_reversed": F.expr("end_date < start_date"),
            "invalid_postcode": ~codes.is_domestic_postcode(F.col("postal_code"))
            & codes.is_domestic(F.col("country")),
        },
        ANSWERS: {
            "missing_id": missing_id,
            "unreadable_date": _nulled_by_cleaning(date_recueil="recorded_on"),
            "unreadable_answer": _nulled_by_cleaning(opposition="opted_out"),
            "future_answer": F.col("recorded_on") > run_date,
        },
    }


def with_rule_violations(
    raw_df: DataFrame, extract_name: str, run_date: date
) -> DataFrame:
    """Return an extract's raw rows with their `source_id` and a `rules` array of the rules they violate."""
    columns = EXTRACT_COLUMNS[extract_name]
    violations = all_matching_rules(row_rules(run_date)[extract_name])
    return _CLEANERS[extract_name](raw_df, *columns).select(
        *columns, "source_id", with_pushdown_barrier(violations.alias("rules"))
    )


def validate_extracts(extracts: Extracts, run_date: date) -> Extracts:
    """Apply `with_rule_violations` to each extract in `VALIDATED_EXTRACTS`."""
    return {
        name: with_rule_violations(extracts[name], name, run_date)
        for name in VALIDATED_EXTRACTS
    }


def get_accepted_rows(validated: Extracts) -> Extracts:
    """Return the raw rows that pass every rule, for each extract from `validate_extracts`."""
    return {
        name: df.filter("size(rules) = 0").select(*EXTRACT_COLUMNS[name])
        for name, df in validated.items()
    }


def get_quarantined_rows(validated: Extracts) -> DataFrame:
    """Return each failing row from `validate_extracts` once, as (extract_name, source_id, rules, raw_values)."""
    return _union_by_name(
        df.filter("size(rules) > 0").select(
            F.lit(name).alias("extract_name"),
            "source_id",
            "rules",
            F.array(*EXTRACT_COLUMNS[name]).alias("raw_values"),
        )
        for name, df in validated.items()
    )


def explode_rule_violations(quarantined: DataFrame) -> DataFrame:
    """Explode the output of `get_quarantined_rows` into one row per violated `rule`."""
    return quarantined.selectExpr(
        "extract_name", "source_id", "explode(rules) AS rule", "raw_values"
    )


def anomaly_counters(extracts: Extracts, run_date: date) -> DataFrame:
    """Return failing row and id counts and the row failure rate per extract and rule, including zero counts."""

    def count_for_extract(name: str) -> DataFrame:
        rules = list(row_rules(run_date)[name])
        counts_by_id = (
            with_rule_violations(extracts[name], name, run_date)
            .groupBy(F.expr("if(size(rules) > 0, source_id, NULL) AS source_id"))
            .agg(
                F.expr("count(*) AS n"),
                *(
                    F.expr(f"count_if(array_contains(rules, '{r}')) AS {r}")
                    for r in rules
                ),
            )
        )
        totals = ", ".join(
            f"named_struct('rule', '{rule}', 'n_rows', coalesce(sum({rule}), 0),"
            f" 'n_ids', count_if({rule} > 0 AND source_id IS NOT NULL), 'share', sum({rule}) / sum(n))"
            for rule in rules
        )
        return counts_by_id.selectExpr(f"array({totals}) AS totals").selectExpr(
            f"'{name}' AS extract_name", "inline(totals)"
        )

    return _union_by_name(map(count_for_extract, VALIDATED_EXTRACTS))


def count_stage_rows(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each stage as (stage, n_rows)."""
    return _union_by_name(
        df.selectExpr(f"'{stage}' AS stage", "count(*) AS n_rows")
        for stage, df in stages.items()
    )


def build_downstream_stages(
    run: Consolidation, resources: DataFrame
) -> dict[str, DataFrame]:
    """Return the stages downstream of the four extracts: cleaned patients, master records and output resources."""
    return {
        "clean_patients": run.identities.distinct(),
        "master_records": run.masters,
        "resources": resources,
    }


def profile_date_formats(extracts: Extracts) -> DataFrame:
    """Count each date column's values by format, including missing and unreadable. Distinct values are parsed once."""
    date_counts = _value_counts(extracts, DATE_COLUMNS).withColumn(
        "day", parse_date("raw_value")
    )
    pattern = (
        F.when(F.isnotnull("day"), detect_date_format("raw_value"))
        .when(trim_to_null("raw_value").isNull(), "missing")
        .otherwise("unreadable")
    )
    return date_counts.groupBy("column_name", pattern.alias("pattern")).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("min(day) AS min_date"),
        F.expr("max(day) AS max_date"),
    )


def audit_code_values(extracts: Extracts) -> DataFrame:
    """Return every raw sex, status and answer code with its frequency and mapped value (null if unmapped)."""
    mapped = (
        F.when(F.expr("column_name = 'sexe'"), codes.parse_gender("raw_value"))
        .when(F.expr("column_name = 'statut'"), codes.parse_id_status("raw_value"))
        .otherwise(codes.parse_opt_out_flag("raw_value").cast("string"))
    )
    counts = _value_counts(
        extracts, {PATIENTS: ["sexe"], LIFE_CYCLE: ["statut"], ANSWERS: ["opposition"]}
    )
    return counts.select(
        "column_name", "raw_value", mapped.alias("mapped_value"), "n_rows"
    )


def profile_columns(extracts: Extracts) -> DataFrame:
    """Return each raw column's null, blank and padded value counts, exact distinct count and maximum length."""
    counts = _value_counts(extracts, EXTRACT_COLUMNS)
    placeholders = ", ".join(
        f"('{name}', '{column}', string(NULL), 0L)"
        for name, columns in EXTRACT_COLUMNS.items()
        for column in columns
    )
    counts_with_placeholders = counts.union(
        counts.sparkSession.sql(f"VALUES {placeholders}")
    )
    return counts_with_placeholders.groupBy("extract_name", "column_name").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr("sum(if(raw_value IS NULL, n_rows, 0)) AS n_null"),
        F.expr("sum(if(trim(raw_value) = '', n_rows, 0)) AS n_blank"),
        F.expr(
            "sum(if(trim(raw_value) NOT IN ('', raw_value), n_rows, 0)) AS n_padded"
        ),
        F.expr("count(raw_value) AS n_distinct"),
        F.expr("max(length(raw_value)) AS max_length"),
    )


def _value_counts(
    extracts: Extracts, columns_by_extract: Mapping[str, Iterable[str]]
) -> DataFrame:
    """Return (extract_name, column_name, raw_value, n_rows) for the given columns, scanning each extract once."""
    values = _union_by_name(
        extracts[name].unpivot(
            F.lit(name).alias("extract_name"), list(columns), "column_name", "raw_value"
        )
        for name, columns in columns_by_extract.items()
    )
    return values.groupBy("extract_name", "column_name", "raw_value").agg(
        F.expr("count(*) AS n_rows")
    )


def _nulled_by_cleaning(**raw_to_cleaned: str) -> Column:
    """Return whether any raw column is non-blank while its cleaned column is null."""
    return F.expr(
        " OR ".join(
            f"(trim({raw}) != '' AND {cleaned} IS NULL)"
            for raw, cleaned in raw_to_cleaned.items()
        )
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
