"""Cab demand by time and location. All functions take silver rows; window functions only run on aggregates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    struct,
    when,
)

from meterlake.functions.times import (
    SECONDS_PER_HOUR,
    day_of,
    hour_of_day,
    is_weekend,
    time_bucket,
    time_bucket_start,
)
from meterlake.operators.ranks import top_k_per_group
from meterlake.operators.sampling import stratified_sample
from meterlake.trips import DROPOFF, PICKUP, ROUTE_COLUMNS


def get_peak_hours(silver_df: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` busiest hours per borough and day type (weekday or weekend), with their share of its trips."""
    group_keys = ["pickup_borough", "is_weekend"]
    hourly_df = (
        silver_df.withColumns(
            {"is_weekend": is_weekend(PICKUP), "pickup_hour": hour_of_day(PICKUP)}
        )
        .groupBy(*group_keys, "pickup_hour")
        .agg(count("*").alias("total_trips"))
        .withColumn(
            "trip_share",
            col("total_trips")
            / F.sum("total_trips").over(Window.partitionBy(*group_keys)),
        )
    )
    peak_df = top_k_per_group(
        hourly_df,
        group_keys,
        [desc("total_trips"), asc("pickup_hour")],
        k,
        "trips_rank",
    )
    return peak_df.select(
        *group_keys, "trips_rank", "pickup_hour", "total_trips", "trip_share"
    )


def compute_hourly_net_flow(trips_df: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per location and hour, with a running total that resets at midnight."""
    events = [
        struct(
            col(location_col).alias("locationid"),
            _hour_bucket(ts_col).alias("hour"),
            lit(flow).alias("flow"),
        )
        for location_col, ts_col, flow in (
            ("pulocationid", PICKUP, -1),
            ("dolocationid", DROPOFF, 1),
        )
    ]
    day_window = Window.partitionBy("locationid", day_of("hour_start")).orderBy(
        "hour_start"
    )
    return (
        trips_df.select(inline(array(*events)))
        .groupBy("locationid", "hour")
        .agg(
            time_bucket_start("hour", SECONDS_PER_HOUR).alias("hour_start"),
            count_if(col("flow") < 0).alias("departures"),
            count_if(col("flow") > 0).alias("arrivals"),
            F.sum("flow").alias("net_flow"),
        )
        .drop("hour")
        .withColumn("day_balance", F.sum("net_flow").over(day_window))
    )


def compute_peak_concurrency(silver_df: DataFrame) -> DataFrame:
    """Compute peak concurrent trips, measured at pickups, and the earliest peak time per pickup borough and day.

    Pickups and dropoffs are netted per second before the daily running sum, so a task sorts at most 86,400 rows.
    Trips still in progress from earlier days are a constant offset for the whole day, so they are added afterwards.
    """
    events = [
        struct(col(ts_col).alias("instant"), lit(delta).alias("change"))
        for ts_col, delta in ((PICKUP, 1), (DROPOFF, -1))
    ]
    day_window = Window.partitionBy("pickup_borough", "pickup_date").orderBy("instant")
    deltas_df = (
        silver_df.select("pickup_borough", inline(array(*events)))
        .groupBy("pickup_borough", "instant")
        .agg(
            F.sum("change").alias("change"), count_if(col("change") > 0).alias("starts")
        )
        .withColumn("pickup_date", day_of("instant"))
        .withColumn("drop", -F.sum("change").over(day_window))
    )
    daily_df = deltas_df.groupBy("pickup_borough", "pickup_date").agg(
        F.sum("starts").alias("total_trips"),
        F.sum("change").alias("change"),
        F.min(when(col("starts") > 0, struct("drop", "instant"))).alias("peak"),
    )
    carryover = F.sum("change").over(
        Window.partitionBy("pickup_borough").orderBy("pickup_date")
    ) - col("change")
    return daily_df.select(
        "pickup_borough",
        "pickup_date",
        "total_trips",
        (carryover - col("peak.drop")).alias("peak_trips"),
        col("peak.instant").alias("peak_at"),
    ).filter("total_trips > 0")


def sample_trips_by_zone(
    trips_df: DataFrame, trips_per_zone: int = 100, seed: int = 0
) -> DataFrame:
    """Return a weighted, stratified sample of `trips_per_zone` trips per pickup zone, spread evenly over time."""
    projected_df = trips_df.select(
        *ROUTE_COLUMNS, PICKUP, DROPOFF, "trip_distance", "total_amount"
    )
    sample_df = stratified_sample(
        projected_df, "pulocationid", _hour_bucket(PICKUP), trips_per_zone, seed
    )
    return sample_df.withColumnRenamed("stratum_rows", "zone_trips")


def _hour_bucket(ts_col: str) -> Column:
    return time_bucket(ts_col, SECONDS_PER_HOUR)
