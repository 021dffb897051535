"""Resolve source ids to master ids and select the surviving record for each patient."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patientfold.functions.rules import nulls_last_sort_fields
from patientfold.operators.cleaning import IDENTITY_COLUMNS
from patientfold.operators.skew import sparse_join


def redirects(life_cycle: DataFrame) -> DataFrame:
    """Return the distinct (source_id, target_id) links from deprecated ids to their principal ids."""
    links = life_cycle.select("source_id", "target_id")
    return links.filter("source_id IS NOT NULL AND target_id IS NOT NULL").distinct()


def resolve_master_ids(
    df: DataFrame, links: DataFrame, reduced: bool = False
) -> DataFrame:
    """Add `master_id`: the target of the row's `source_id` in `links`, defaulting to `source_id`.

    Only one hop is followed. Rows with multiple targets are repeated per target, and rows with a null id
    are dropped. Set `reduced` to skip hot-key detection when the input has only a few rows per id.
    """
    join_fn = DataFrame.join if reduced else sparse_join
    joined = join_fn(df.filter("source_id IS NOT NULL"), links, ["source_id"], "left")
    return joined.selectExpr(
        "coalesce(target_id, source_id) AS master_id", "* EXCEPT (target_id)"
    )


def best_records(identities: DataFrame) -> DataFrame:
    """Deduplicate identities by `source_id`, keeping the first record in `survivor_order`."""
    best = identities.groupBy("source_id").agg(F.min(survivor_order()).alias("best"))
    return best.selectExpr("source_id", *(f"best.{name}" for name in IDENTITY_COLUMNS))


def master_records(identities: DataFrame, links: DataFrame) -> DataFrame:
    """Return one row per patient with `master_id`, `source_ids` (master id first) and the surviving identity.

    The surviving record must belong to the master id itself, and its nulls are never backfilled from
    deprecated records. Groups without a survivor are dropped. Full records are shuffled once, after
    partial aggregation to the best row per id. Only id columns are shuffled from deprecated ids to their master.
    """
    patient_ids = _get_distinct_ids(identities)
    old_ids = (
        links.filter("source_id != target_id")
        .join(patient_ids, "source_id")
        .join(patient_ids.toDF("target_id"), "target_id")
        .groupBy(F.col("target_id").alias("master_id"))
        .agg(F.expr("sort_array(collect_list(source_id)) AS old_ids"))
    )
    source_ids_sql = (
        "concat(array(master_id), coalesce(old_ids, array())) AS source_ids"
    )
    survivors = _filter_self_resolving_ids(best_records(identities), links)
    return survivors.join(old_ids, "master_id", "left").selectExpr(
        "master_id", source_ids_sql, *IDENTITY_COLUMNS
    )


def master_ids(identities: DataFrame, links: DataFrame) -> DataFrame:
    """Return the same master ids as `master_records`, reading only the id columns."""
    return _filter_self_resolving_ids(_get_distinct_ids(identities), links)


@cache
def survivor_order() -> Column:
    """Return a struct sort key that ranks the most complete identity first, breaking ties by value for determinism."""
    n_nulls = F.expr(" + ".join(f"int({name} IS NULL)" for name in IDENTITY_COLUMNS))
    return F.struct(
        n_nulls.alias("n_nulls"), *nulls_last_sort_fields(*IDENTITY_COLUMNS)
    )


def _get_distinct_ids(identities: DataFrame) -> DataFrame:
    return identities.select("source_id").filter("source_id IS NOT NULL").distinct()


def _filter_self_resolving_ids(
    one_row_per_id: DataFrame, links: DataFrame
) -> DataFrame:
    """Keep rows whose id resolves to itself and rename it to `master_id`, preserving partitioning by that id."""
    self_resolving = resolve_master_ids(one_row_per_id, links, reduced=True).filter(
        "source_id = master_id"
    )
    return self_resolving.drop("master_id").withColumnRenamed("source_id", "master_id")
