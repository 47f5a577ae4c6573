"""Route metrics computed from valid trips. A route is an ordered pair of pickup and dropoff location ids."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    hll_union_agg,
    lit,
    shiftleft,
    trunc,
)

from meterlake.functions.money import exact_sum, to_scaled_units
from meterlake.functions.times import day_of
from meterlake.operators.joins import broadcast_if_small
from meterlake.operators.profiles import distinct_estimate, distinct_sketch
from meterlake.operators.ranks import percentile_rank, top_k_per_group, values_at_ranks
from meterlake.storage.scratch import materialize
from meterlake.trips import (
    PICKUP,
    REPORTING_PERIOD,
    ROUTE_COLUMNS,
    Period,
    duration_seconds,
)
from meterlake.zones import Zones


def compute_borough_flows(silver_df: DataFrame) -> DataFrame:
    """Compute the monthly borough origin-destination matrix, with each flow's share of its origin's trips."""
    origin_window = Window.partitionBy("pickup_month", "pickup_borough")
    return (
        silver_df.groupBy("pickup_month", "pickup_borough", "dropoff_borough")
        .agg(
            count("*").alias("total_trips"),
            exact_sum("total_amount").alias("total_revenue"),
            (F.sum(duration_seconds()) / (count("*") * 60)).alias("avg_duration_min"),
        )
        .withColumn(
            "origin_share",
            col("total_trips") / F.sum("total_trips").over(origin_window),
        )
    )


def get_top_routes(trips_df: DataFrame, zones: Zones, k: int = 10) -> DataFrame:
    """Return the top `k` routes by revenue per pickup borough and month. Zone names are joined after aggregation."""
    totals_df = trips_df.groupBy("pickup_month", *ROUTE_COLUMNS).agg(
        count("*").alias("total_trips"),
        exact_sum("total_amount").alias("total_revenue"),
    )
    group_keys = ["pickup_borough", "pickup_month"]
    order_by = [desc("total_revenue"), *map(asc, ROUTE_COLUMNS)]
    return top_k_per_group(
        zones.name(totals_df), group_keys, order_by, k, "revenue_rank"
    ).select(
        *group_keys,
        "revenue_rank",
        *ROUTE_COLUMNS,
        "pickup_zone",
        "dropoff_zone",
        "total_trips",
        "total_revenue",
    )


def compute_duration_percentiles(
    trips_df: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute exact percentiles of trip duration in seconds per route, without interpolation."""
    rank_fns = {
        f"p{percentile}_seconds": percentile_rank(percentile)
        for percentile in percentiles
    }
    return values_at_ranks(
        trips_df, ROUTE_COLUMNS, duration_seconds(), rank_fns, "total_trips"
    )


def find_fare_outliers(
    trips_df: DataFrame, min_trips: int = 10, iqr_multiplier: int = 3
) -> DataFrame:
    """Return trips whose fare is more than `iqr_multiplier` interquartile ranges outside their route's quartiles."""
    fare_cents = to_scaled_units("fare_amount")
    q1 = col("q1")
    q3 = col("q3")
    rank_fns = {"q1": percentile_rank(25), "q3": percentile_rank(75)}
    quartiles_df = values_at_ranks(
        trips_df, ROUTE_COLUMNS, fare_cents, rank_fns, "route_trips"
    )
    eligible_routes_df = broadcast_if_small(
        quartiles_df.filter(col("route_trips") >= min_trips)
    )
    return (
        trips_df.join(eligible_routes_df, list(ROUTE_COLUMNS))
        .filter(
            ~fare_cents.between(
                q1 - iqr_multiplier * (q3 - q1), q3 + iqr_multiplier * (q3 - q1)
            )
        )
        .select(
            "source_file",
            PICKUP,
            *ROUTE_COLUMNS,
            "trip_distance",
            "fare_amount",
            "route_trips",
            q1,
            q3,
        )
        .withColumns({"q1_fare": q1 / 100, "q3_fare": q3 / 100})
        .drop("q1", "q3")
    )


def find_frequent_routes(
    trips_df: DataFrame, share_denominator: int = 1000
) -> DataFrame:
    """Return the routes that account for at least 1 / `share_denominator` of all trips.

    Each task holds one counter per route, which uses no more memory than a frequency sketch would, so
    `trips_estimate` is an exact count.
    """
    counts_df = materialize(
        trips_df.groupBy(*ROUTE_COLUMNS).agg(count("*").alias("trips_estimate"))
    )
    with_total_df = counts_df.withColumn(
        "all_trips", counts_df.select(F.sum("trips_estimate")).scalar()
    )
    return with_total_df.filter(
        col("trips_estimate") * share_denominator >= col("all_trips")
    )


def build_daily_route_sketches(silver_df: DataFrame) -> DataFrame:
    """Return the trip count and a bounded-size HyperLogLog sketch of routes per day and pickup borough."""
    route_key = shiftleft(col("pulocationid").cast("bigint"), 32).bitwiseXOR(
        col("dolocationid") + (1 << 31)
    )
    return silver_df.groupBy(day_of(PICKUP).alias("pickup_date"), "pickup_borough").agg(
        count("*").alias("total_trips"), distinct_sketch(route_key).alias("routes")
    )


def estimate_distinct_routes(
    sketches_df: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Estimate distinct routes per borough at the 'day', 'month' and 'all' grains by merging the daily sketches."""
    period_starts = {
        "day": col("pickup_date"),
        "month": trunc("pickup_date", "month"),
        "all": lit(period.start),
    }
    return (
        sketches_df.withColumns(period_starts)
        .unpivot(
            ["pickup_borough", "total_trips", "routes"],
            list(period_starts),
            "grain",
            "period_start",
        )
        .groupBy("grain", "period_start", "pickup_borough")
        .agg(
            F.sum("total_trips").alias("total_trips"),
            distinct_estimate(hll_union_agg("routes")).alias("routes_estimate"),
        )
    )
