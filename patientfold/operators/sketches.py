"""Approximate statistics from mergeable sketches. Each takes one scan and shuffles only fixed-size sketches."""

from datetime import date
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientfold.operators.cleaning import source_id
from patientfold.operators.skew import SKETCH_GROUPS, frequent_values
from patientfold.sources.extracts import Extracts

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Distinct counts use sketches of 2**14 entries, which keeps the standard error below 1%.
_LOG_SKETCH_SIZE = 14


def estimate_patients_per_city(resolved_addresses: DataFrame) -> DataFrame:
    """Estimate the number of distinct master ids that have ever had an address in each city."""
    sketch = F.hll_sketch_agg(
        F.when(F.isnotnull("city"), F.col("master_id")), _LOG_SKETCH_SIZE
    )
    city_counts = resolved_addresses.groupBy("city").agg(
        F.hll_sketch_estimate(sketch).alias("n_patients")
    )
    return city_counts.filter("n_patients > 0")


def estimate_extract_overlap(extracts: Extracts) -> DataFrame:
    """Estimate the distinct and shared id counts for each pair of extracts."""
    partial_sketches = (
        _union_source_ids(extracts)
        .withColumn("part", F.spark_partition_id() % SKETCH_GROUPS)
        .groupBy("extract_name", "part")
        .agg(F.theta_sketch_agg("source_id", _LOG_SKETCH_SIZE).alias("sketch"))
    )
    union_expr = f"theta_union_agg(sketch, {_LOG_SKETCH_SIZE})"
    sketches = partial_sketches.selectExpr(
        *(
            f"{union_expr} FILTER (WHERE extract_name = '{name}') AS {name}"
            for name in extracts
        )
    )
    pairs = [
        f"'{left}', '{right}', {left}, {right}"
        for left, right in combinations(sorted(extracts), 2)
    ]
    return (
        sketches.selectExpr(
            f"stack({len(pairs)}, {', '.join(pairs)}) AS (extract_a, extract_b, a, b)"
        )
        .selectExpr(
            "*", "theta_sketch_estimate(a) AS n_a", "theta_sketch_estimate(b) AS n_b"
        )
        .selectExpr(
            "* EXCEPT (a, b)",
            "least(theta_sketch_estimate(theta_intersection(a, b)), n_a, n_b) AS n_both",
        )
    )


def find_hot_ids(extracts: Extracts, min_fraction: float = 0.01) -> DataFrame:
    """Return the ids that account for at least `min_fraction` of an extract's rows with a non-null id.

    The result is approximate: it may include less frequent ids, but none below half of `min_fraction`.
    """
    hot_ids = frequent_values(
        _union_source_ids(extracts), "source_id", min_fraction, per=["extract_name"]
    )
    return hot_ids.selectExpr("extract_name", "value AS source_id", "n_rows")


def estimate_age_quantiles(masters: DataFrame, run_date: date) -> DataFrame:
    """Estimate the `PERCENTILES` of living patients' age in days by gender, with a rank error of at most 0.05%."""
    quantiles = F.percentile_approx(
        F.datediff(F.lit(run_date), "birth_date"), [p / 100 for p in PERCENTILES], 2000
    )
    return (
        masters.filter("birth_date IS NOT NULL AND death_date IS NULL")
        .groupBy("gender")
        .agg(
            F.map_from_arrays(F.lit(list(PERCENTILES)), quantiles).alias("ages"),
            F.expr("count(*) AS n_patients"),
        )
        .selectExpr("gender", "explode(ages) AS (percentile, age_days)", "n_patients")
    )


def _union_source_ids(extracts: Extracts) -> DataFrame:
    tagged_ids = (
        df.select(F.lit(name).alias("extract_name"), source_id())
        for name, df in extracts.items()
    )
    return reduce(DataFrame.union, tagged_ids).filter("source_id IS NOT NULL")
