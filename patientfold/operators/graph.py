"""Iterative graph algorithms for multi-hop redirect resolution and connected components.

Both algorithms take a number of iterations logarithmic in the longest path. Each iteration is written
to a scratch table, which keeps query plans short and limits recomputation after executor loss to one
iteration. Rows of high-degree ids are distributed across many tasks to mitigate skew.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patientfold.operators.skew import balanced_join, with_group_aggregates
from patientfold.sources.scratch import materialize, materialize_and_count


def follow_chains(links: DataFrame) -> DataFrame:
    """Resolve (source_id, target_id) links transitively and return (source_id, status, master_id, hops).

    The status is `resolved` if the path ends at an id with no target, `ambiguous` if it reaches an id with
    multiple targets, and `cycle` if it never ends. Self-loops are ignored. Pointer jumping doubles each
    pending path's length per iteration; if an iteration completes no paths, only cycles remain.
    """
    initial_paths = (
        links.filter("source_id != target_id")
        .groupBy("source_id")
        .agg(
            F.expr("if(count(*) > 1, 'ambiguous', NULL) AS status"),
            F.expr("min(target_id) AS reached"),
        )
        .withColumn("hops", F.lit(1).cast("long"))
    )
    paths, (n_pending,) = materialize_and_count(
        initial_paths, "walks", "status IS NULL"
    )
    completed_paths = []
    while n_pending:
        next_segments = reduce(DataFrame.union, completed_paths, paths).selectExpr(
            "source_id AS reached", "struct(status, reached, hops) AS onward"
        )
        extended = balanced_join(
            paths.filter("status IS NULL"), next_segments, ["reached"], "left"
        ).selectExpr(
            "source_id",
            "if(onward IS NULL, 'resolved', onward.status) AS status",
            "coalesce(onward.reached, reached) AS reached",
            "hops + coalesce(onward.hops, 0) AS hops",
        )
        completed_paths.append(paths.filter("status IS NOT NULL"))
        paths, (n_pending, n_completed) = materialize_and_count(
            extended, "walks", "status IS NULL", "status IS NOT NULL"
        )
        if not n_completed:
            break
    return reduce(DataFrame.union, completed_paths, paths).selectExpr(
        "source_id",
        "coalesce(status, 'cycle') AS status",
        "if(status = 'resolved', reached, NULL) AS master_id",
        "if(status = 'resolved', int(hops), NULL) AS hops",
    )


def resolve_final_redirects(chains: DataFrame, identities: DataFrame) -> DataFrame:
    """Link each id directly to its final target if that target has a patient record; other ids get no redirect."""
    final_links = chains.filter("status = 'resolved'").selectExpr(
        "source_id", "master_id AS target_id"
    )
    patient_ids = identities.selectExpr("source_id AS target_id").distinct()
    return balanced_join(final_links, patient_ids, ["target_id"], "semi").select(
        "source_id", "target_id"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected components of a two-column undirected edge list as (id, cluster_id, cluster_size).

    `cluster_id` is the minimum id in the component. Each iteration contracts the graph: every id is assigned
    a representative within two hops, chosen by a hash reseeded per iteration, and only edges between different
    representatives are kept. A star contracts in one iteration and a path to about a third of its length, so
    the work shrinks geometrically. Neighbours are always aggregated with `min`, never collected into a list.
    """
    active_edges = materialize(
        _symmetrize_edges(edges.toDF("id", "neighbour")), "links"
    )
    assignments = []
    for seed in count():
        representatives = materialize(
            _find_local_representatives(active_edges, seed), "leaders"
        )
        assignments.append(representatives)
        labelled_edges = balanced_join(
            active_edges.filter("id < neighbour"), representatives, ["id"]
        )
        contracted_edges = (
            balanced_join(
                labelled_edges,
                representatives.toDF("neighbour", "other_leader"),
                ["neighbour"],
                keys_like=active_edges,
            )
            .filter("leader != other_leader")
            .selectExpr("leader AS id", "other_leader AS neighbour")
        )
        active_edges, (n_edges,) = materialize_and_count(
            _symmetrize_edges(contracted_edges), "links", "true"
        )
        if not n_edges:
            break

    def compose_assignments(later: DataFrame, earlier: DataFrame) -> DataFrame:
        joined = balanced_join(
            earlier, later.toDF("leader", "later_leader"), ["leader"], "left"
        )
        return materialize(
            joined.selectExpr("id", "coalesce(later_leader, leader) AS leader"),
            "members",
        )

    members = reduce(compose_assignments, reversed(assignments))
    return with_group_aggregates(
        members, ["leader"], "min(id) AS cluster_id", "count(*) AS cluster_size"
    ).drop("leader")


def find_identity_clusters(links: DataFrame, master_ids: DataFrame) -> DataFrame:
    """Cluster the ids connected by redirects and count the master records in each cluster."""
    members = connected_components(links).join(
        master_ids, F.expr("id = master_id"), "left"
    )
    clusters = with_group_aggregates(
        materialize(members, "clusters"),
        ["cluster_id"],
        "count(master_id) AS n_masters",
    )
    return clusters.selectExpr(
        "id AS source_id", "cluster_id", "cluster_size", "n_masters"
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct edges in both directions, plus a self-loop for every id."""
    endpoints = edges.selectExpr("array(id, neighbour) AS ends").selectExpr(
        "explode(ends) AS id", "ends"
    )
    return endpoints.selectExpr("id", "explode(ends) AS neighbour").distinct()


def _find_local_representatives(links: DataFrame, seed: int) -> DataFrame:
    """Map each id to the id with the lowest hash within two hops."""
    one_hop_minima = links.groupBy("id").agg(
        F.expr(f"min(struct(xxhash64({seed}, neighbour), neighbour)) AS best")
    )
    candidates = balanced_join(
        links, one_hop_minima.withColumnRenamed("id", "neighbour"), ["neighbour"]
    )
    return candidates.groupBy("id").agg(F.expr("min(best).neighbour AS leader"))
