"""Trace published resource elements back to their source ids and rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientfold.operators.addresses import build_address_timeline
from patientfold.operators.cleaning import (
    ADDRESS_COLUMNS,
    ANSWER_COLUMNS,
    IDENTITY_COLUMNS,
)
from patientfold.operators.consolidation import Consolidation
from patientfold.operators.identity import survivor_order
from patientfold.operators.skew import balanced_join
from patientfold.sources.scratch import materialize


def build_provenance(run: Consolidation) -> DataFrame:
    """Return one row per patient and published element: the identity, each address, and the research opt-out answer.

    An element's sources are the raw rows that resolve to the patient and match it after cleaning. It is
    `inherited` if none of them has the master id as its source id, meaning that undoing a merge would remove it.
    """
    master_ids = materialize(run.master_ids, "master-ids")
    identities = (
        run.identities.groupBy(F.col("source_id").alias("master_id"), *IDENTITY_COLUMNS)
        .count()
        .groupBy("master_id")
        .agg(F.min_by("count", survivor_order()).alias("n_rows"))
        .join(master_ids, "master_id", "semi")
        .selectExpr(
            "master_id",
            "'identity' AS element",
            "1 AS position",
            "array(master_id) AS source_ids",
            "n_rows",
        )
    )
    addresses = build_address_timeline(run.kept_addresses)
    addresses = materialize(
        addresses.selectExpr("*", "'address' AS element", "address_rank AS position"),
        "addresses",
    )
    answers = run.latest_answers.filter("opted_out IS NOT NULL").join(
        master_ids, "master_id", "semi"
    )
    answers = answers.selectExpr("*", "'opt_out' AS element", "1 AS position")

    address_sources = _join_sources(addresses, run.resolved_addresses, ADDRESS_COLUMNS)
    provenance = identities.union(
        balanced_join(
            address_sources, master_ids, ["master_id"], "semi", keys_like=addresses
        )
    )
    provenance = provenance.union(
        _join_sources(
            materialize(answers, "answers"), run.resolved_answers, ANSWER_COLUMNS
        )
    )
    return provenance.withColumn(
        "inherited", F.expr("NOT array_contains(source_ids, master_id)")
    )


def _join_sources(
    elements: DataFrame, resolved: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join elements to their sources. Ids are collected as a set per value, deduplicating them before the shuffle."""
    value = F.struct(*columns).alias("value")
    join_keys = ["master_id", "value"]
    agg_exprs = (
        "sort_array(collect_set(source_id)) AS source_ids",
        "count(*) AS n_rows",
    )
    sources = resolved.groupBy("master_id", value).agg(*map(F.expr, agg_exprs))
    joined = balanced_join(elements.select("*", value), sources, join_keys)
    return joined.select("master_id", "element", "position", "source_ids", "n_rows")
