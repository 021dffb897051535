"""Test that sketch estimates stay within their error bounds on inputs too large for exact results."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest

from patientfold import plain_sql
from patientfold.operators import sketches
from patientfold.plans.addresses import approx_patients_per_city
from patientfold.plans.publishing import approx_age_quantiles
from tests.support import run_duckdb_query, run_reference_sql


def ids(spark, start, stop, ipp_expr="string(id)"):
    return spark.range(start, stop, numPartitions=6).selectExpr(f"{ipp_expr} AS ipp")


def test_extract_overlap_estimates_are_within_tolerance(spark):
    extracts = {
        "b": ids(spark, 0, 200_000, "string(id % 100000) || if(id < 9, ' ', '')"),
        "a": ids(spark, 60_000, 200_000),
        "c": ids(spark, 0, 10, "if(id < 5, '  ', NULL)"),
    }
    actual = {
        (left, right): estimates
        for left, right, *estimates in sketches.estimate_extract_overlap(
            extracts
        ).collect()
    }
    assert actual == {
        ("a", "b"): pytest.approx([140_000, 100_000, 40_000], rel=0.05),
        ("a", "c"): pytest.approx([140_000, 0, 0], rel=0.05),
        ("b", "c"): pytest.approx([100_000, 0, 0], rel=0.05),
    }


def test_hot_id_threshold_is_one_percent_of_rows_with_non_blank_ids(spark):
    ipp_expr = """CASE WHEN id >= 200000 THEN ' ' WHEN id % 100 = 0 THEN 'everywhere' WHEN id < 3030 THEN 'in one file'
                  WHEN id % 205 = 1 THEN 'lukewarm' ELSE string(id) END"""
    rows = sketches.find_hot_ids(
        {"skewed": ids(spark, 0, 300_000, ipp_expr), "even": ids(spark, 0, 1000)}
    ).collect()
    actual = {(row.extract_name, row.source_id): row.n_rows for row in rows}
    assert actual == pytest.approx(
        {("skewed", "everywhere"): 2000, ("skewed", "in one file"): 3000}, abs=600
    )


def test_patient_count_estimate_for_large_city_is_within_tolerance(spark):
    addresses_df = spark.range(300_000).selectExpr(
        "string(id % 100000) AS master_id", "if(id < 9, NULL, 'Orvé') AS city"
    )
    assert dict(sketches.estimate_patients_per_city(addresses_df).collect()) == {
        "Orvé": pytest.approx(100_000, rel=0.03)
    }


def test_patients_per_city_estimates_on_sample_data_are_within_tolerance(
    spark, sample_dir
):
    addresses_sql = plain_sql.build_statement("resolved_addresses")
    sql = f"SELECT city, count(DISTINCT master_id) FROM ({addresses_sql}) WHERE city IS NOT NULL GROUP BY city"
    _, exact_counts = run_duckdb_query(sample_dir, sql)
    assert dict(approx_patients_per_city(spark, sample_dir).collect()) == pytest.approx(
        dict(exact_counts), rel=0.05, abs=2
    )


def test_age_quantiles_are_within_rank_error_bounds(spark, sample_dir):
    ages_by_gender = {}
    for *_, birth_date, gender, death_date, _ in run_reference_sql(
        sample_dir, "master_records"
    ):
        if birth_date and not death_date:
            ages_by_gender.setdefault(gender, []).append(
                (date(2024, 1, 1) - birth_date).days
            )

    rows = approx_age_quantiles(spark, sample_dir).collect()

    assert len(rows) == len(ages_by_gender) * len(sketches.PERCENTILES)
    for gender, percentile, age, n_patients in rows:
        sorted_ages = sorted(ages_by_gender[gender])
        min_rank = bisect_left(sorted_ages, age) + 1
        max_rank = bisect_right(sorted_ages, age)
        tolerance = 0.005 * n_patients + 1
        assert n_patients == len(sorted_ages)
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= n_patients * percentile / 100
            <= max_rank + tolerance
        )
