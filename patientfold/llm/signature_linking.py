"""Find the connected components of a similarity graph from shared signatures, without enumerating all pairs.

Sets that share a signature form a bucket. Comparing each member with a single pivot connects a group of
near duplicates in linear time, and a bucket can be skipped once all its members are in one component. The
first pass uses the members with the fewest unique tokens as pivots. Later passes pick pivots independently
per bucket, so each set is compared with many pivots, and repeat while they merge enough components. A final
pass compares the members outside each bucket's largest component with the rest of the bucket, so that no
edge between components is missed.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientfold.llm.tables import store
from patientfold.operators.graph import connected_components
from patientfold.operators.skew import balanced_join, two_way_salted_join

# Run another pivot pass if more than this many pairs per member remain and the last merged this fraction of labels.
_PAIRS_PER_MEMBER, _MERGED_SHARE = 4, 0.05

_MEMBER_STRUCT = "struct(rank, node, size, reach, label)"
_CANDIDATE_PAIR_CONDITION = (
    "one.label != other.label AND one.size <= other.reach AND other.size <= one.reach"
)


def compute_merge_steps(
    entries: DataFrame, sets: DataFrame, percent: int
) -> list[DataFrame]:
    """Return (label, merged) tables that, applied in order, map each node to the lowest node in its component.

    `entries` has columns (signature, node, size, n_private, reach), and `sets` has columns (node, size, tokens).
    """
    steps, pivots_effective = [], True
    entries = entries.withColumnRenamed("n_private", "rank").withColumn(
        "label", F.col("node")
    )
    for iteration in count():
        members = store(_filter_unresolved_buckets(entries), "buckets")
        n_members, n_pairs = _estimate_remaining_work(members)
        if not n_pairs:
            return steps
        use_pivots = pivots_effective and n_pairs > _PAIRS_PER_MEMBER * n_members
        pairs = (
            _generate_pivot_pairs(members)
            if use_pivots
            else _generate_non_pivot_pairs(members)
        ).filter(_CANDIDATE_PAIR_CONDITION)
        edges = store(
            _verified(pairs, sets, percent).select("label_0", "label_1").distinct(),
            "verified",
        )
        if n_edges := edges.count():
            steps.append(
                store(
                    connected_components(edges).selectExpr(
                        "id AS label", "cluster_id AS merged"
                    ),
                    "merged",
                )
            )
        if not use_pivots:
            return steps
        pivots_effective = (
            not iteration
            or n_edges >= _MERGED_SHARE * members.select("label").distinct().count()
        )
        entries = members.filter("node != pivot.node").withColumn(
            "rank", F.xxhash64("signature", "node")
        )
        entries = entries.drop("pivot", "is_outsider")
        entries = store(
            apply_merge_step(entries, steps[-1]) if n_edges else entries, "entries"
        )


def find_all_links(entries: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return (node_0, node_1, jaccard) for every pair of similar sets, with node_0 < node_1.

    See `compute_merge_steps` for the input schemas.
    """
    member = F.expr("struct(node, size, reach, node AS label)")
    join_sides = (
        entries.select("signature", member.alias(side)) for side in ("one", "other")
    )
    pairs = (
        two_way_salted_join(*join_sides, ["signature"])
        .filter("one.node < other.node")
        .filter(_CANDIDATE_PAIR_CONDITION)
    )
    return _verified(pairs, sets, percent).select("node_0", "node_1", "jaccard")


def apply_merge_step(rows: DataFrame, step: DataFrame) -> DataFrame:
    """Remap the `label` column using one step from `compute_merge_steps`."""
    joined = balanced_join(rows, step, ["label"], "left")
    return joined.withColumn("label", F.coalesce("merged", "label")).drop("merged")


def _filter_unresolved_buckets(entries: DataFrame) -> DataFrame:
    """Return the entries of buckets that span multiple components, excluding those whose size rules out any match."""
    buckets = (
        entries.groupBy("signature", "label")
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS n",
                    "min(size) AS size",
                    "max(reach) AS reach",
                    f"min({_MEMBER_STRUCT}) AS best",
                ),
            )
        )
        .groupBy("signature")
        .agg(
            F.expr("count(*) AS n_labels"),
            F.expr("min(size) AS least_size"),
            F.expr("max(reach) AS most_reach"),
            F.expr("max(struct(n, label)).label AS main_label"),
            F.expr("min(best) AS pivot"),
        )
        .filter("n_labels > 1")
    )
    return (
        balanced_join(entries, buckets, ["signature"])
        .filter("reach >= least_size AND size <= most_reach")
        .select(*entries.columns, "pivot", F.expr("label != main_label AS is_outsider"))
    )


def _estimate_remaining_work(members: DataFrame) -> tuple[int, int]:
    """Return the member count and the estimated number of pairs that `_generate_non_pivot_pairs` would produce."""
    count_exprs = (
        F.expr("count(*) AS n"),
        F.expr("count_if(is_outsider) AS n_outsiders"),
    )
    bucket_counts = members.groupBy("signature").agg(*count_exprs)
    return bucket_counts.agg(
        F.sum("n"), F.expr("sum(double(n - 1) * n_outsiders)")
    ).first()


def _generate_pivot_pairs(members: DataFrame) -> DataFrame:
    return members.selectExpr("pivot AS one", f"{_MEMBER_STRUCT} AS other")


def _generate_non_pivot_pairs(members: DataFrame) -> DataFrame:
    left = members.filter("is_outsider").selectExpr(
        "signature", f"{_MEMBER_STRUCT} AS one"
    )
    right = members.selectExpr("signature", "is_outsider", f"{_MEMBER_STRUCT} AS other")
    return two_way_salted_join(left, right, ["signature"]).filter(
        "NOT is_outsider OR one.node < other.node"
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return the nodes, labels and `jaccard` of the pairs that meet the similarity threshold.

    Candidates are deduplicated first, so a pair that occurs in several buckets is compared only once.
    """
    endpoints = pairs.selectExpr(
        "sort_array(array(struct(one.node, one.label), struct(other.node, other.label))) AS ends"
    )
    columns = (
        f"ends[{side}].{field} AS {field}_{side}"
        for side in (0, 1)
        for field in ("node", "label")
    )
    candidates = joined = store(endpoints.selectExpr(*columns).distinct(), "candidates")
    for side in (1, 0):
        side_sets = sets.selectExpr(
            *(f"{field} AS {field}_{side}" for field in ("node", "size", "tokens"))
        )
        joined = balanced_join(
            joined, side_sets, [f"node_{side}"], keys_like=candidates
        )
    return (
        joined.withColumn("n_shared", F.size(F.array_intersect("tokens_0", "tokens_1")))
        .filter(f"{100 + percent}L * n_shared >= {percent} * (size_0 + size_1)")
        .selectExpr(
            *candidates.columns, "n_shared / (size_0 + size_1 - n_shared) AS jaccard"
        )
    )
