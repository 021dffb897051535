"""Pseudonymization and k-anonymization for the research dataset."""

import hashlib

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patientfold.sources.scratch import materialize

QUASI_IDENTIFIERS = ("gender", "birth_year", "area")

# SQL expressions for the `QUASI_IDENTIFIERS` at each level, from finest to coarsest.
GENERALIZATION_LEVELS = {
    1: ("gender", "birth_year", "area"),
    2: ("gender", "birth_year - birth_year % 10", "area"),
    3: ("gender", "birth_year - birth_year % 10", "'all'"),
}

_SHA256_BLOCK_BYTES = 64


def pseudonymize(column: str, study_key: str) -> Column:
    """Return the HMAC-SHA-256 of a string column as lowercase hex.

    The padded key is visible in query plans, so restrict access to any logs that contain them.
    """
    if not study_key:
        raise ValueError("A study key must not be empty")
    key = study_key.encode()
    key = (
        hashlib.sha256(key).digest() if len(key) > _SHA256_BLOCK_BYTES else key
    ).ljust(_SHA256_BLOCK_BYTES, b"\0")
    inner_pad, outer_pad = (
        F.lit(bytes(byte ^ mask for byte in key)) for mask in (0x36, 0x5C)
    )
    inner_digest = F.unhex(
        F.sha2(F.concat(inner_pad, F.col(column).cast("binary")), 256)
    )
    return F.sha2(F.concat(outer_pad, inner_digest), 256)


def generalize_quasi_identifiers(patients: DataFrame, min_group_size: int) -> DataFrame:
    """Return (master_id, level, `QUASI_IDENTIFIERS`) at the finest level where the patient's group is large enough.

    Each level counts only patients not released at a finer one. The level and quasi-identifiers are null for
    suppressed patients. Levels are computed from counts per quasi-identifier combination: at most
    3 genders by 10,000 years by 103 areas, which is small enough to broadcast.
    """
    patients = materialize(
        patients.select("master_id", F.struct(*QUASI_IDENTIFIERS).alias("traits")),
        "traits",
    )
    groups = (
        patients.groupBy("traits")
        .count()
        .selectExpr("*", "traits.*", "NULL AS released")
    )
    for level, exprs in GENERALIZATION_LEVELS.items():
        n_remaining = F.sum(F.expr("if(released IS NULL, count, 0)")).over(
            Window.partitionBy(*map(F.expr, exprs))
        )
        columns = (
            F.expr(expr).alias(name)
            for expr, name in zip(exprs, QUASI_IDENTIFIERS, strict=True)
        )
        generalized = F.struct(F.lit(level).alias("level"), *columns)
        groups = groups.withColumn(
            "released",
            F.coalesce("released", F.when(n_remaining >= min_group_size, generalized)),
        )
    return patients.join(
        F.broadcast(groups.select("traits", "released")), "traits"
    ).select("master_id", "released.*")
