"""Test chain resolution and connected components against pure Python reference implementations."""

import random

import pytest

from patientfold.operators.graph import connected_components, follow_chains
from patientfold.sources.literals import create_small_dataframe
from tests.support import to_multiset, find_connected_components

LINK_SCHEMA = "source_id string, target_id string"


@pytest.fixture(scope="module")
def links():
    rng = random.Random(3)
    long_chain = [(f"chain-{step:03d}", f"chain-{step + 1:03d}") for step in range(130)]
    cycle_with_tail = [
        (f"ring-{step}", f"ring-{(step + 1) % 16}") for step in range(16)
    ] + [("tail", "ring-3")]
    star = [(f"ray-{leaf}", "zenith") for leaf in range(200)]
    fork = [
        ("above", "fork"),
        ("fork", "left"),
        ("fork", "right"),
        ("left", "left"),
        ("alone", "alone"),
    ]
    random_edges = [
        (f"n{rng.randrange(200)}", f"n{rng.randrange(200)}") for _ in range(150)
    ]
    return sorted({*long_chain, *cycle_with_tail, *star, *fork, *random_edges})


def follow_redirects(node, adjacency):
    visited = []
    while node in adjacency:
        if len(adjacency[node]) > 1:
            return "ambiguous", None, None
        if node in visited:
            return "cycle", None, None
        visited.append(node)
        (node,) = adjacency[node]
    return "resolved", node, len(visited)


def test_follow_chains_matches_python_reference(spark, links):
    adjacency = {}
    for source, target in links:
        if source != target:
            adjacency.setdefault(source, []).append(target)
    expected = [(source, *follow_redirects(source, adjacency)) for source in adjacency]
    assert to_multiset(
        follow_chains(create_small_dataframe(spark, links, LINK_SCHEMA))
    ) == to_multiset(expected)


def test_connected_components_matches_python_reference(spark, links):
    expected = [
        (node, min(component), len(component))
        for component in find_connected_components(links)
        for node in component
    ]
    assert to_multiset(
        connected_components(create_small_dataframe(spark, links, LINK_SCHEMA))
    ) == to_multiset(expected)


@pytest.mark.parametrize("operator", [follow_chains, connected_components])
def test_empty_graph_returns_no_rows(spark, operator):
    assert operator(create_small_dataframe(spark, [], LINK_SCHEMA)).collect() == []
