"""Predict gender from given names to flag missing and miscoded values for manual review."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientfold.functions.codes import UNKNOWN_GENDER
from patientfold.functions.text import fold_accents
from patientfold.operators.skew import balanced_join, with_group_aggregates
from patientfold.sources.scratch import materialize

# Patients whose id ends in one of these suffixes are held out of training for model evaluation.
HOLDOUT_ID_SUFFIXES = ("0", "5")

# Smoothing weight of the fallback estimate, as a pseudo-count added to the first name's patient count.
_FALLBACK_WEIGHT = 2


def suggest_genders(master_records: DataFrame) -> DataFrame:
    """Return (master_id, gender, p_female, suggested) for patients of unknown gender and the holdout set."""
    patients = materialize(
        master_records.select("master_id", "gender", "given_names").dropna(), "names"
    )
    training_filter = f"gender != '{UNKNOWN_GENDER}' AND right(master_id, 1) NOT IN {HOLDOUT_ID_SUFFIXES}"
    name_counts = patients.groupBy("given_names").agg(
        F.expr(f"count_if({training_filter} AND gender = 'female') AS n_female"),
        F.expr(f"count_if({training_filter} AND gender = 'male') AS n_male"),
    )
    probabilities = materialize(_estimate_female_probability(name_counts), "chances")
    return balanced_join(
        patients.filter(f"NOT ({training_filter})"), probabilities, ["given_names"]
    ).selectExpr(
        "master_id",
        "gender",
        "p_female",
        "if(p_female >= 0.5, 'female', 'male') AS suggested",
    )


def _estimate_female_probability(name_counts: DataFrame) -> DataFrame:
    """Estimate `p_female` as the first name's proportion of female patients, smoothed towards a fallback.

    The fallback uses each given-name token and its suffix as features. It dominates for rare, misspelt and unseen names.
    """
    tokens = F.regexp_extract_all(
        F.upper(fold_accents(F.array_join("given_names", " "))), F.lit(r"\p{L}+"), 0
    )
    features = name_counts.withColumn("parts", tokens).selectExpr(
        "* EXCEPT (parts)",
        """posexplode(array_distinct(concat(
            array('first ' || given_names[0]),
            transform(parts, part -> 'part ' || part),
            transform(parts, part -> 'ending ' || right(part, 3))))) AS (position, clue)""",
    )
    return (
        with_group_aggregates(
            materialize(features, "clues"),
            ["clue"],
            "sum(n_female) AS women",
            "sum(n_male) AS men",
        )
        .groupBy("given_names")
        .agg(
            F.expr("sum(if(position = 0, women, 0)) AS women"),
            F.expr("sum(if(position = 0, men, 0)) AS men"),
            F.expr(
                "1 / (1 + exp(sum(if(position = 0, 0, ln((men + 0.5D) / (women + 0.5D)))))) AS fallback"
            ),
        )
        .selectExpr(
            "given_names",
            f"(women + {_FALLBACK_WEIGHT} * fallback) / (women + men + {_FALLBACK_WEIGHT}) AS p_female",
        )
    )
