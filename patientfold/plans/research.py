"""Jobs that apply and report on patients' objections to research use of their data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patientfold.operators import consent, duplicates, release
from patientfold.operators.consolidation import Consolidation
from patientfold.operators.graph import connected_components
from patientfold.operators.registry_reports import postal_area
from patientfold.plans.common import (
    build_consolidation,
    resolve_output_dir,
    write_report,
)
from patientfold.sources.extracts import REVIEWS, read_table
from patientfold.sources.files import replace_table
from patientfold.sources.scratch import materialize

# For demo runs only. The CLI requires callers to supply their own key.
EXAMPLE_STUDY_KEY = "study-2024"


def research_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the patients eligible for research to `research_cohort`. A blank answer never overrides an objection."""
    consolidation = build_consolidation(spark, data_dir, spread=False)
    cohort = consent.research_cohort(
        consolidation.masters, consolidation.answers, consolidation.redirects
    )
    return replace_table(
        cohort, resolve_output_dir(spark, output_dir), "research_cohort"
    )


def lost_opt_outs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objections that are silently dropped from the published registry."""
    consolidation = build_consolidation(spark, data_dir, spread=False)
    return consent.find_lost_objections(
        consolidation.master_ids, consolidation.answers, consolidation.redirects
    )


def cohort_objection_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cohort patients who object under another id, linked by a redirect chain or as a likely duplicate."""
    return _build_cohort_and_consent_leaks(
        build_consolidation(spark, data_dir), read_table(spark, data_dir, REVIEWS)
    )[1]


def research_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study_key: str = EXAMPLE_STUDY_KEY,
    min_group_size: int = 5,
) -> DataFrame:
    """Write the pseudonymized, k-anonymous dataset `research_release` and its `release_summary`.

    The release contains the research cohort, excluding patients who object under another id. Birth year and home
    area are generalized until at least `min_group_size` patients share them; remaining outliers are suppressed.
    Pseudonyms offer no protection unless `study_key` is secret and unique to the study.
    """
    consolidation = build_consolidation(spark, data_dir)
    output_dir = resolve_output_dir(spark, output_dir)
    pseudonym = release.pseudonymize("master_id", study_key).alias("pseudonym")
    cohort, leaks = _build_cohort_and_consent_leaks(
        consolidation, read_table(spark, data_dir, REVIEWS)
    )
    area = postal_area(
        F.isnotnull("home"), F.col("home.country"), F.col("home.postal_code")
    )
    eligible = (
        consolidation.masters.join(
            cohort.join(leaks, "master_id", "anti"), "master_id", "semi"
        )
        .join(
            consolidation.homes.selectExpr(
                "master_id", "struct(country, postal_code) AS home"
            ),
            "master_id",
            "left",
        )
        .withColumns({"birth_year": F.year("birth_date"), "area": area})
    )
    generalized = release.generalize_quasi_identifiers(eligible, min_group_size)
    released = generalized.filter("level IS NOT NULL").select(
        pseudonym, "level", *release.QUASI_IDENTIFIERS
    )
    # Reorder by pseudonym so the row order does not leak the order of the original ids.
    released = released.repartition("pseudonym").sortWithinPartitions("pseudonym")
    written = replace_table(released, output_dir, "research_release")
    count_exprs = (
        f"count_if(level = {level}) AS n_level_{level}"
        for level in release.GENERALIZATION_LEVELS
    )
    write_report(
        generalized.selectExpr(*count_exprs, "count_if(level IS NULL) AS n_withheld"),
        output_dir,
        "release_summary",
    )
    return written


def opt_out_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each patient's answers into periods of objection and non-objection."""
    return consent.build_answer_periods(
        build_consolidation(spark, data_dir, spread=False).resolved_answers
    )


def opt_out_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, withdrawn and active objections by month."""
    consolidation = build_consolidation(spark, data_dir, spread=False)
    return consent.compute_monthly_trend(
        consent.build_answer_periods(consolidation.resolved_answers),
        consolidation.master_ids,
    )


def opt_out_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute answer coverage and objection rates by gender and birth decade to assess bias in research data."""
    consolidation = build_consolidation(spark, data_dir)
    return consent.compute_objection_rates(
        consolidation.masters, consolidation.latest_answers
    )


def _build_cohort_and_consent_leaks(
    consolidation: Consolidation, reviews: DataFrame
) -> tuple[DataFrame, DataFrame]:
    rejected_pairs = duplicates.rejected_pairs(reviews)
    edges = consolidation.redirects.union(
        duplicates.spanning_links(
            duplicates.trait_groups(consolidation.masters), rejected_pairs
        )
    )
    cohort = materialize(
        consent.research_cohort(
            consolidation.masters, consolidation.answers, consolidation.redirects
        ).select("master_id"),
        "cohort",
    )
    clusters = materialize(connected_components(edges), "persons")
    return cohort, consent.find_cluster_objections(
        cohort, clusters, consolidation.answers
    )
