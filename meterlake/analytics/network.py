"""Graph analytics on zones. Valid trips are aggregated to one edge per route before any iterative algorithm runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from meterlake.operators.graphs import communities, page_rank, shortest_paths
from meterlake.operators.ranks import lower_middle, values_at_ranks
from meterlake.storage.scratch import materialize
from meterlake.trips import ROUTE_COLUMNS, duration_seconds
from meterlake.zones import Zones


def flow_rank(trips_df: DataFrame) -> DataFrame:
    """Compute each location's outbound and inbound trip counts and its PageRank, weighted by trip count."""
    edges_df = _build_route_edges(trips_df)
    ranks_df = page_rank(edges_df).toDF("locationid", "flow_rank")
    return _compute_weighted_degrees(edges_df).join(ranks_df, "locationid")


def compute_shortest_paths(trips_df: DataFrame, min_trips: int = 3) -> DataFrame:
    """Compute the shortest travel time between all connected locations, using median route durations as weights."""
    interzone_df = trips_df.filter("pulocationid != dolocationid")
    medians_df = values_at_ranks(
        interzone_df,
        ROUTE_COLUMNS,
        duration_seconds(),
        {"seconds": lower_middle},
        "trips",
    )
    edges_df = materialize(
        medians_df.filter(col("trips") >= min_trips)
        .drop("trips")
        .toDF("src", "dst", "weight")
    )
    paths_df = shortest_paths(edges_df).toDF("from_id", "to_id", "best_seconds", "legs")
    return paths_df.join(
        edges_df.toDF("from_id", "to_id", "direct_seconds"),
        ["from_id", "to_id"],
        "left",
    )


def detect_service_areas(
    trips_df: DataFrame, zones: Zones, resolution: float = 1.0, seed: int = 0
) -> DataFrame:
    """Group locations into service areas by running community detection on the trip graph.

    Returns one row per location with at least one trip; `area_id` is the smallest location id in the area.
    `internal_share` is the fraction of the area's pickups and dropoffs that belong to trips within the area.
    `expected_share` is the expected fraction if destinations were independent of origins.
    """
    edges_df = _build_route_edges(trips_df)
    membership_df = communities(edges_df, resolution, seed).toDF(
        "locationid", "community"
    )
    internal_trips_df = (
        edges_df.join(membership_df.toDF("src", "community"), "src")
        .join(membership_df.toDF("dst", "community"), ["dst", "community"])
        .groupBy("community")
        .agg(F.sum("weight").alias("internal_trips"))
    )
    vertices_df = _compute_weighted_degrees(edges_df).join(membership_df, "locationid")
    areas_df = (
        vertices_df.groupBy("community")
        .agg(
            F.min("locationid").alias("area_id"),
            count("*").alias("area_zones"),
            F.sum((col("trips_out") + col("trips_in")) / 2).alias("trips"),
        )
        .join(internal_trips_df, "community", "left")
        .withColumn("internal_share", coalesce("internal_trips", lit(0)) / col("trips"))
        .withColumn(
            "expected_share", col("trips") / edges_df.select(F.sum("weight")).scalar()
        )
    )
    enriched_df = zones.attach(
        vertices_df, "locationid", {"borough": "borough", "zone_name": "zone_name"}
    )
    return enriched_df.join(areas_df, "community").drop(
        "community", "trips", "internal_trips"
    )


def _build_route_edges(trips_df: DataFrame) -> DataFrame:
    return materialize(
        trips_df.groupBy(*ROUTE_COLUMNS).count().toDF("src", "dst", "weight")
    )


def _compute_weighted_degrees(edges_df: DataFrame) -> DataFrame:
    endpoints_df = edges_df.selectExpr(
        "stack(2, src, weight, 0L, dst, 0L, weight) AS (locationid, trips_out, trips_in)"
    )
    return endpoints_df.groupBy("locationid").agg(
        *[F.sum(name).alias(name) for name in ("trips_out", "trips_in")]
    )
