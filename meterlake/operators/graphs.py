"""Graph algorithms on an edge list of `src`, `dst` and `weight`, with one row per pair of int node ids.

Each algorithm iterates joins and aggregations until it converges. Intermediate results are written to shared
storage, which truncates the lineage and lets the job survive executor loss. Node state is broadcast in joins
with the edges when the node count is small enough.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    max_by,
    pmod,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from meterlake.operators.joins import broadcast_if_few_rows
from meterlake.storage.scratch import materialize

_ITERATIONS_PER_CHECK = 8
_MOVE_FRACTION = 2 / 3
# Gains below this fraction of the total weight may be rounding error.
_MIN_GAIN = 1e-12
_HUB = 1 << 40
_LEG_BITS = 20


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute weighted PageRank, returning each `node` and its `rank`, normalized to sum to 1.

    The random walk teleports to a random node with probability 1 - `damping`, and always from a dangling node.
    Teleports are routed through a virtual hub node, so each iteration is a single join with no global sum.
    """
    edge_df = materialize(edges.select("src", "dst", "weight"))
    endpoints = edge_df.select("src", "weight").union(edge_df.select("dst", lit(0)))
    nodes, node_count = _materialize_with_metrics(
        endpoints.groupBy("src").agg(F.sum("weight").alias("out")), count("*")
    )
    uniform_prob = lit(1 / max(node_count, 1))
    transitions = materialize(
        edge_df.join(nodes, "src")
        .select(
            "src", "dst", try_divide(damping * col("weight"), "out").alias("chance")
        )
        .union(
            nodes.select(
                "src", lit(_HUB), when(col("out") > 0, 1 - damping).otherwise(1.0)
            )
        )
        .union(nodes.select(lit(_HUB), "src", uniform_prob))
    )
    incoming_rank = F.sum(col("chance") * col("rank")).alias("rank")

    ranks = nodes.select("src", uniform_prob.alias("rank"))
    delta = math.inf
    while delta and delta > tolerance:
        new_ranks = ranks = ranks.select("src", "rank")
        for _ in range(_ITERATIONS_PER_CHECK):
            contributions = transitions.join(
                broadcast_if_few_rows(new_ranks, node_count + 1), "src"
            )
            new_ranks = contributions.groupBy(col("dst").alias("src")).agg(
                incoming_rank
            )
        comparison = new_ranks.join(ranks.toDF("src", "earlier"), "src", "left")
        ranks, delta = _materialize_with_metrics(
            comparison, F.sum(F.abs(col("rank") - col("earlier")))
        )

    ranks = ranks.filter(col("src") != _HUB)
    normalized_rank = col("rank") / ranks.select(F.sum("rank")).scalar()
    return ranks.select(
        col("src").cast("int").alias("node"), normalized_rank.alias("rank")
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum total `weight` and its fewest hops (`legs`) for each connected pair of distinct nodes.

    Weights must be non-negative integers. Each iteration extends only the paths improved by the previous one.
    """
    # Pack weight and hop count into one integer, so a single min picks the lowest weight, then the fewest hops.
    cost = col("weight").cast("bigint") * (1 << _LEG_BITS) + 1
    edge_costs = materialize(
        edges.filter("src != dst").select("src", "dst", cost.alias("cost"))
    )
    next_hops = edge_costs.toDF("dst", "next", "leg_cost")

    best_paths = edge_costs.withColumn("improved", lit(True))
    improved_count = 1
    while improved_count:
        extended = (
            best_paths.filter("improved")
            .join(next_hops, "dst")
            .filter("src != next")
            .selectExpr(
                "src", "next AS dst", "cost + leg_cost AS cost", "NULL AS known"
            )
        )
        merged = (
            extended.union(best_paths.selectExpr("src", "dst", "cost", "cost AS known"))
            .groupBy("src", "dst")
            .agg(
                F.min("cost").alias("cost"),
                (~F.min("cost").eqNullSafe(F.min("known"))).alias("improved"),
            )
        )
        best_paths, improved_count = _materialize_with_metrics(
            merged, count_if("improved")
        )
    return best_paths.select(
        "src",
        "dst",
        shiftright("cost", _LEG_BITS).alias("weight"),
        (col("cost") % (1 << _LEG_BITS)).cast("int").alias("legs"),
    )


def communities(edges: DataFrame, resolution: float = 1.0, seed: int = 0) -> DataFrame:
    """Detect communities with the Louvain method, returning each `node` and an arbitrary `community` id.

    Edges are treated as undirected. The algorithm alternates between moving single nodes and whole communities
    to the neighbouring community with the highest modularity gain, until no move improves modularity.
    A `resolution` above 1 gives smaller communities.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, src, dst, dst, src) AS (src, dst)", "weight"
    )
    edge_df, total_weight = _materialize_with_metrics(
        _sum_edge_weights(symmetric_edges), F.sum("weight")
    )
    assignments, node_count = _materialize_with_metrics(
        _init_singleton_communities(edge_df), count("*")
    )
    optimizer = _CommunityOptimizer(
        resolution / (total_weight or 1),
        _MIN_GAIN * (total_weight or 0),
        node_count,
        seed,
    )
    while True:
        assignments, _ = optimizer.settle(edge_df, assignments)
        labels = broadcast_if_few_rows(assignments, node_count)
        community_edges = materialize(
            _sum_edge_weights(_relabel(_relabel(edge_df, labels, "src"), labels, "dst"))
        )
        merged, any_moved = optimizer.settle(
            community_edges, _init_singleton_communities(community_edges)
        )
        if not any_moved:
            return assignments.toDF("node", "community")
        assignments = _relabel(
            assignments, broadcast_if_few_rows(merged, node_count), "community"
        )


@dataclass(frozen=True)
class _CommunityOptimizer:
    penalty: float
    least_gain: float
    nodes: int
    seed: int

    def settle(
        self, edge_df: DataFrame, assignments: DataFrame
    ) -> tuple[DataFrame, bool]:
        """Optimize `assignments` (src, community) until convergence; return them and whether any node moved.

        Simultaneous moves can cancel out each other's gains. Each iteration therefore moves the highest-gain node and
        a random fraction of the others. If modularity does not improve, the moves are rolled back and the fraction
        is halved. Moving only the highest-gain node always improves modularity, so the loop terminates.
        """
        degrees = edge_df.groupBy("src").agg(F.sum("weight").alias("degree"))
        state, modularity, best_node = self._judge(
            edge_df, materialize(degrees.join(assignments, "src"))
        )
        fraction = _MOVE_FRACTION
        for iteration in itertools.count():
            if best_node is None:
                return state.select("src", "community"), iteration > 0
            is_sampled = pmod(
                xxhash64("src", lit(self.seed), lit(iteration)), 1 << 40
            ) < int(fraction * (1 << 40))
            should_move = col("gain").isNotNull() & (
                is_sampled | (col("src") == best_node)
            )
            trial = state.withColumn(
                "community",
                when(should_move, col("favourite")).otherwise(col("community")),
            )
            trial, trial_modularity, trial_best_node = self._judge(edge_df, trial)
            if trial_modularity > modularity:
                state = trial
                modularity = trial_modularity
                best_node = trial_best_node
                fraction = min(2 * fraction, _MOVE_FRACTION)
            else:
                fraction /= 2

    def _judge(
        self, edge_df: DataFrame, state: DataFrame
    ) -> tuple[DataFrame, float, int | None]:
        """Compute each node's best community (`favourite`) and the `gain` from moving there, or null if none.

        Also returns the current modularity, up to an offset and a scale factor, and the highest-gain node.
        """
        assignments = state.select("src", "degree", "community")
        volumes = assignments.groupBy(col("community").alias("target")).agg(
            F.sum("degree").alias("volume")
        )
        candidate_moves = (
            edge_df.filter("src != dst")
            .join(
                broadcast_if_few_rows(
                    assignments.selectExpr("src AS dst", "community AS target"),
                    self.nodes,
                ),
                "dst",
            )
            .select("src", "target", "weight")
            .union(assignments.select("src", "community", lit(0)))
            .groupBy("src", "target")
            .agg(F.sum("weight").alias("weight"))
            .join(broadcast_if_few_rows(volumes, self.nodes), "target")
            .join(broadcast_if_few_rows(assignments, self.nodes), "src")
        )
        is_current_community = col("target") == col("community")
        volume_without_node = col("volume") - when(
            is_current_community, col("degree")
        ).otherwise(0)
        score = col("weight") - self.penalty * col("degree") * volume_without_node
        current_score = F.max(when(is_current_community, score))
        gain = F.max(score) - current_score
        best_moves = candidate_moves.groupBy("src", "degree", "community").agg(
            max_by("target", struct(score, -col("target"))).alias("favourite"),
            when(gain > self.least_gain, gain).alias("gain"),
            current_score.alias("home_appeal"),
        )
        best_node = F.max(when(col("gain").isNotNull(), struct("gain", "src")))["src"]
        return _materialize_with_metrics(best_moves, F.sum("home_appeal"), best_node)


def _init_singleton_communities(edge_df: DataFrame) -> DataFrame:
    return edge_df.selectExpr("src", "src AS community").distinct()


def _sum_edge_weights(edge_df: DataFrame) -> DataFrame:
    return edge_df.groupBy("src", "dst").agg(F.sum("weight").alias("weight"))


def _relabel(df: DataFrame, labels: DataFrame, column: str) -> DataFrame:
    return (
        df.join(labels.toDF(column, "_label"), column)
        .withColumn(column, col("_label"))
        .select(df.columns)
    )


def _materialize_with_metrics(df: DataFrame, *metrics: Column) -> tuple:
    """Materialize `df` and return it followed by the value of each aggregate metric, all in a single job."""
    observation = Observation()
    names = [f"measure_{i}" for i in range(len(metrics))]
    materialized = materialize(
        df.observe(
            observation, *[metric.alias(name) for metric, name in zip(metrics, names)]
        )
    )
    return materialized, *map(observation.get.get, names)
