"""Jobs for address histories, street lines, postcodes and cities."""

from pyspark.sql import DataFrame, SparkSession

from patientfold.operators import (
    cleaning,
    identity,
    postal,
    residence,
    sketches,
    street_lines,
)
from patientfold.plans.common import PINNED_SETTINGS, build_consolidation
from patientfold.settings import RegistrySettings
from patientfold.sources.extracts import (
    ADDRESSES,
    POSTAL_DIRECTORY,
    STREET_DICTIONARY,
    read_table,
)


def address_period_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's periods at the same address into continuous periods."""
    return residence.merge_periods(
        build_consolidation(spark, data_dir).resolved_addresses
    )


def address_gaps_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps and overlaps in each patient's address history."""
    return residence.find_gaps_and_overlaps(
        build_consolidation(spark, data_dir).kept_addresses
    )


def address_at_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's address as of each date on which a research answer was recorded."""
    consolidation = build_consolidation(spark, data_dir)
    answer_dates = (
        consolidation.resolved_answers.select("master_id", "recorded_on")
        .distinct()
        .dropna()
    )
    return residence.get_address_as_of(
        answer_dates.join(consolidation.master_ids, "master_id"),
        "recorded_on",
        consolidation.kept_addresses,
    )


def home_address_audit(
    spark: SparkSession, data_dir: str, settings: RegistrySettings = PINNED_SETTINGS
) -> DataFrame:
    """Find the patients whose published home address is missing or suspect."""
    consolidation = build_consolidation(spark, data_dir, spread=False)
    addresses = cleaning.clean_addresses(
        read_table(spark, data_dir, ADDRESSES, spread=True), "type_adresse"
    )
    return residence.find_home_address_issues(
        consolidation.master_ids,
        identity.resolve_master_ids(addresses, consolidation.redirects),
        settings.run_date,
    )


def shared_home_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the home addresses shared by multiple patients."""
    consolidation = build_consolidation(spark, data_dir)
    return residence.find_shared_home_addresses(
        consolidation.masters, consolidation.homes
    )


def approx_patients_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct patients who have ever lived in each city."""
    return sketches.estimate_patients_per_city(
        build_consolidation(spark, data_dir).resolved_addresses
    )


def street_label_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand the dictionary's abbreviations in each street line."""
    return street_lines.expand_abbreviations(
        _read_street_lines(spark, data_dir),
        read_table(spark, data_dir, STREET_DICTIONARY),
    )


def street_abbreviation_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent short street type words that are missing from the dictionary."""
    return street_lines.find_abbreviation_candidates(
        _read_street_lines(spark, data_dir),
        read_table(spark, data_dir, STREET_DICTIONARY),
    )


def street_address_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each street line into house number, street type, street name and complement."""
    return street_lines.parse_lines(
        _read_street_lines(spark, data_dir),
        read_table(spark, data_dir, STREET_DICTIONARY),
    )


def postcode_city_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each domestic postcode and city against the postal directory."""
    return postal.check_postcodes(
        _read_localities(spark, data_dir), read_table(spark, data_dir, POSTAL_DIRECTORY)
    )


def city_spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the postal directory's spelling for each misspelled city."""
    return postal.suggest_cities(
        _read_localities(spark, data_dir), read_table(spark, data_dir, POSTAL_DIRECTORY)
    )


def _read_street_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return street_lines.get_distinct_lines(read_table(spark, data_dir, ADDRESSES))


def _read_localities(spark: SparkSession, data_dir: str) -> DataFrame:
    return postal.aggregate_domestic_localities(read_table(spark, data_dir, ADDRESSES))
