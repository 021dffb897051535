"""Validate domestic postcodes and cities against the postal directory (code_postal, ville)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientfold.functions.codes import is_domestic, is_domestic_postcode
from patientfold.functions.rules import first_matching_rule
from patientfold.functions.similarity import MAX_EDITS, edit_signatures
from patientfold.functions.text import match_key
from patientfold.operators.cleaning import address_columns
from patientfold.operators.skew import get_shuffle_partitions
from patientfold.sources.scratch import materialize

# One side of the join is bounded by the directory size, so coarse signatures cannot make it quadratic.
_MAX_EXPANDED_LENGTH = 8


def aggregate_domestic_localities(raw_addresses: DataFrame) -> DataFrame:
    """Return the distinct cleaned (postal_code, city) pairs of domestic addresses, with the city's `key` and `n_rows`.

    Raw values are aggregated first, so cleaning runs once per distinct spelling rather than once per address.
    """
    cleaned = address_columns()
    raw_counts = raw_addresses.groupBy("code_postal", "ville", "pays").count()
    return (
        raw_counts.select(
            cleaned["postal_code"], cleaned["city"], cleaned["country"], "count"
        )
        .groupBy("postal_code", "city")
        .agg(
            F.sum(F.when(is_domestic(F.col("country")), F.col("count"))).alias("n_rows")
        )
        .filter("n_rows > 0")
        .withColumn("key", match_key("city"))
    )


def check_postcodes(localities: DataFrame, directory: DataFrame) -> DataFrame:
    """Assign a validation status to each locality and suggest a correction if the city has exactly one postcode."""
    towns = _prepare_town_lookup(directory)
    valid_pairs = towns.selectExpr(
        "postal_code", "key", "true AS pair_listed"
    ).distinct()
    valid_postcodes = towns.selectExpr(
        "postal_code", "true AS postcode_listed"
    ).distinct()
    unique_postcode_sql = "if(min(postal_code) = max(postal_code), min(postal_code), NULL) AS only_postcode"
    status_rules = {
        "ok": F.col("pair_listed"),
        "missing_postcode": F.isnull("postal_code"),
        "bad_format": ~is_domestic_postcode(F.col("postal_code")),
        "unknown_postcode": F.isnull("postcode_listed"),
    }
    return (
        localities.join(valid_pairs, ["postal_code", "key"], "left")
        .join(valid_postcodes, "postal_code", "left")
        .join(towns.groupBy("key").agg(F.expr(unique_postcode_sql)), "key", "left")
        .withColumn(
            "status", first_matching_rule(status_rules, otherwise="city_mismatch")
        )
        .selectExpr(
            "postal_code",
            "city",
            "status",
            "if(status = 'ok', NULL, only_postcode) AS suggested_postcode",
            "n_rows",
        )
    )


def suggest_cities(localities: DataFrame, directory: DataFrame) -> DataFrame:
    """For each city missing from the directory, suggest the closest town within an edit distance of two, if any.

    Most candidate pairs that share a signature exceed that distance, so they are filtered out during the join.
    """
    towns = (
        _prepare_town_lookup(directory)
        .groupBy("key")
        .agg(F.min("town").alias("town"))
        .filter("key IS NOT NULL")
    )
    cities = localities.groupBy("city", "key").agg(F.expr("sum(n_rows) AS n_rows"))
    unmatched_cities = (
        materialize(cities, "cities")
        .filter("key IS NOT NULL")
        .join(towns, "key", "anti")
    )

    signature = F.explode(edit_signatures("key", _MAX_EXPANDED_LENGTH)).alias(
        "signature"
    )
    town_signatures = towns.select("town", F.col("key").alias("town_key"), signature)
    best_matches = (
        unmatched_cities.select("key")
        .repartition(get_shuffle_partitions(unmatched_cities), "key")
        .distinct()
        .select("key", signature)
        .join(town_signatures, "signature")
        .withColumn("distance", F.levenshtein("key", "town_key", MAX_EDITS))
        .filter("distance >= 0")
        .groupBy("key")
        .agg(F.expr("min(struct(distance, town)) AS nearest"))
    )
    suggestions = unmatched_cities.join(best_matches, "key", "left")
    return suggestions.selectExpr(
        "city", "nearest.town AS suggested_city", "nearest.distance", "n_rows"
    )


def _prepare_town_lookup(directory: DataFrame) -> DataFrame:
    return directory.select(
        F.col("code_postal").alias("postal_code"),
        F.col("ville").alias("town"),
        match_key("ville").alias("key"),
    )
