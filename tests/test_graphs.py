"""Tests for graph algorithms against dense-matrix reference implementations and graphs with known solutions."""

import itertools
import random

import numpy as np
import pytest

from meterlake.operators.graphs import communities, page_rank, shortest_paths
from tests.builders import collect_multiset

EDGES_DDL = "src int, dst int, weight bigint"


def generate_random_edges(nodes, count, seed):
    rng = random.Random(seed)
    return {
        (rng.choice(nodes), rng.choice(nodes)): rng.randint(1, 6) for _ in range(count)
    }


def create_edges_df(spark, edges):
    return spark.createDataFrame(
        [(*pair, weight) for pair, weight in edges.items()], EDGES_DDL
    )


@pytest.mark.parametrize(
    "edges",
    [
        generate_random_edges(range(-3, 20), 60, seed=0) | {(5, 99): 400, (7, 7): 50},
        {(1, 2): 1, (2, 1): 1, (3, 1): 1, (4, 4): 1},
        {(1, 2): 3},
    ],
    ids=["dead end and self-loop", "cycle and island", "one edge"],
)
def test_page_rank_matches_stationary_distribution(spark, edges):
    nodes = sorted({node for pair in edges for node in pair})
    weights = np.array(
        [[edges.get((src, dst), 0) for dst in nodes] for src in nodes], float
    )
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    expected = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T,
        np.full(len(nodes), 0.15 / len(nodes)),
    )
    assert dict(page_rank(create_edges_df(spark, edges)).collect()) == pytest.approx(
        dict(zip(nodes, expected)), abs=1e-9
    )


@pytest.mark.parametrize(
    "edges",
    [
        generate_random_edges(range(14), 40, seed=1),
        {(i, i + 1): 2 for i in range(9)} | {(0, 3): 6, (0, 9): 19, (20, 20): 1},
    ],
    ids=["random", "chain with a tied shortcut"],
)
def test_shortest_paths_match_floyd_warshall(spark, edges):
    min_costs = {
        pair: (weight, 1) for pair, weight in edges.items() if pair[0] != pair[1]
    }
    for via, src, dst in itertools.product(
        {node for pair in edges for node in pair}, repeat=3
    ):
        if src != dst and (src, via) in min_costs and (via, dst) in min_costs:
            candidate_cost = tuple(
                map(sum, zip(min_costs[src, via], min_costs[via, dst]))
            )
            min_costs[src, dst] = min(
                candidate_cost, min_costs.get((src, dst), candidate_cost)
            )
    assert collect_multiset(shortest_paths(create_edges_df(spark, edges))) == {
        (*pair, *cost): 1 for pair, cost in min_costs.items()
    }


def test_detects_planted_communities(spark):
    expected = [range(0, 8), range(10, 15), range(20, 32), [99]]
    edges = generate_random_edges(
        [node for group in expected[:3] for node in group], 25, seed=2
    )
    edges |= {
        pair: 20
        for group in expected
        for pair in itertools.combinations_with_replacement(group, 2)
    }
    nodes_by_community = {}
    for node, community in communities(create_edges_df(spark, edges)).collect():
        nodes_by_community.setdefault(community, set()).add(node)
    assert sorted(map(sorted, nodes_by_community.values())) == [
        list(group) for group in expected
    ]


@pytest.mark.parametrize(
    "broadcast_rows", [1000, 0], ids=["nodes broadcast", "nodes shuffled"]
)
def test_communities_reach_local_modularity_maximum(
    spark, monkeypatch, no_automatic_broadcast, broadcast_rows
):
    monkeypatch.setattr("meterlake.operators.joins.MAX_BROADCAST_ROWS", broadcast_rows)
    edges = generate_random_edges(range(16), 40, seed=3)
    labels = dict(communities(create_edges_df(spark, edges)).collect())
    weights = np.array(
        [[edges.get((a, b), 0) + edges.get((b, a), 0) for b in labels] for a in labels]
    )
    modularity_matrix = (
        weights - np.outer(weights.sum(axis=0), weights.sum(axis=0)) / weights.sum()
    )

    def compute_modularity(assignments):
        return modularity_matrix[
            np.equal.outer(*[list(assignments.values())] * 2)
        ].sum()

    move_scores = (
        compute_modularity(labels | {node: community})
        for node in labels
        for community in set(labels.values())
    )
    assert 0 < max(move_scores) <= compute_modularity(labels) + 1e-9


@pytest.mark.parametrize("algorithm", [page_rank, shortest_paths, communities])
def test_empty_graph_returns_no_rows(spark, algorithm):
    assert algorithm(create_edges_df(spark, {})).isEmpty()
