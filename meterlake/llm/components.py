"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, posexplode

from meterlake.storage.scratch import materialize


def component_roots(links: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `links` is an edge list with columns `low` and `high`, where `low < high`.

    Each iteration is materialized, so losing an executor costs at most one iteration. The iteration count is
    logarithmic in the longest path, and the edge count never grows. High-degree nodes are handled by partial
    aggregation and adaptive query execution (AQE) skew joins, so they never fall to a single task.
    """
    links = materialize(links.select("low", "high").distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    return links.selectExpr("high AS node", "low AS root")


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _get_min_neighbours(links).withColumnRenamed("high", "low")
    return links.join(min_neighbours, "low", "left").selectExpr(
        "coalesce(smallest, low) AS low", "high"
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = links.join(_get_min_neighbours(links), "high")
    new_links = joined.select(
        col("smallest").alias("low"), explode(array("low", "high")).alias("high")
    )
    return new_links.filter("low < high").distinct()


def _get_min_neighbours(links: DataFrame) -> DataFrame:
    # Materialize because AQE does not split a skewed join that reads directly from an aggregate.
    return materialize(links.groupBy("high").agg(F.min("low").alias("smallest")))


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = links.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return degrees.filter("is_high = 1 AND links > 1").isEmpty()
