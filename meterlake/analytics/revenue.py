"""Revenue by location and time. All functions take silver rows; window functions only run on aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    grouping,
    lag,
    lit,
    map_from_entries,
    sequence,
    struct,
    trunc,
    try_divide,
    try_element_at,
    when,
)

from meterlake.functions.money import exact_sum, sum_cents
from meterlake.functions.times import SECONDS_PER_HOUR, day_of, hour_of_day
from meterlake.operators.ranks import lower_middle, running_totals, upper_middle
from meterlake.storage.scratch import materialize
from meterlake.trips import (
    PICKUP,
    REPORTING_PERIOD,
    Period,
    duration_seconds,
    has_recorded_tip,
)
from meterlake.zones import Zones


def compute_zone_rollup(silver_df: DataFrame) -> DataFrame:
    """Roll up trips and revenue to the 'zone', 'borough' and 'all' grains, with each row's share of its parent.

    The `grain` column distinguishes subtotals from rows with a null zone name.
    """
    zone_totals_df = silver_df.groupBy("pickup_borough", "pickup_zone").agg(
        count("*").alias("trips"), sum_cents("total_amount").alias("cents")
    )
    grain = when(grouping("pickup_borough") == 1, "all").when(
        grouping("pickup_zone") == 1, "borough"
    )
    rollup_df = zone_totals_df.rollup("pickup_borough", "pickup_zone").agg(
        grain.otherwise("zone").alias("grain"),
        F.sum("trips").alias("trips"),
        F.sum("cents").alias("cents"),
    )
    parent_window = Window.partitionBy(
        "grain", when(col("grain") == "zone", col("pickup_borough"))
    )
    return rollup_df.select(
        "grain",
        "pickup_borough",
        "pickup_zone",
        col("trips").alias("total_trips"),
        (col("cents") / 100).alias("total_revenue"),
        (col("trips") / F.sum("trips").over(parent_window)).alias("trip_share"),
        try_divide("cents", F.sum("cents").over(parent_window)).alias("revenue_share"),
    )


def compute_daily_trend(
    silver_df: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute borough revenue for each day in `period`, with 7-day mean, week-over-week ratio and month-to-date sum."""
    daily_df = silver_df.groupBy("pickup_borough", day_of(PICKUP).alias("day")).agg(
        sum_cents("total_amount").alias("cents")
    )
    # Each borough's map has at most one entry per calendar day, so it stays small regardless of trip volume.
    gap_filled_df = (
        daily_df.groupBy("pickup_borough")
        .agg(map_from_entries(collect_list(struct("day", "cents"))).alias("by_day"))
        .withColumn(
            "pickup_date", explode(sequence(lit(period.start), lit(period.last_day)))
        )
        .withColumn("cents", coalesce(try_element_at("by_day", "pickup_date"), lit(0)))
    )
    borough_window = Window.partitionBy("pickup_borough").orderBy("pickup_date")
    month_window = Window.partitionBy(
        "pickup_borough", trunc("pickup_date", "month")
    ).orderBy("pickup_date")
    return gap_filled_df.select(
        "pickup_borough",
        "pickup_date",
        (col("cents") / 100).alias("total_revenue"),
        (avg("cents").over(borough_window.rowsBetween(-6, 0)) / 100).alias("mean_7d"),
        try_divide("cents", lag("cents", 7).over(borough_window)).alias("week_ratio"),
        (F.sum("cents").over(month_window) / 100).alias("month_to_date"),
    )


def compute_service_zone_metrics(trips_df: DataFrame, zones: Zones) -> DataFrame:
    """Compute revenue per trip, mile and hour for each pair of service zones, such as airfield to core."""
    revenue = exact_sum("total_amount")
    return (
        zones.name(trips_df, parts=["service_zone"])
        .groupBy("pickup_service_zone", "dropoff_service_zone")
        .agg(
            count("*").alias("total_trips"),
            revenue.alias("total_revenue"),
            coalesce(exact_sum("airport_fee"), lit(0.0)).alias("total_airport_fee"),
            (revenue / count("*")).alias("revenue_per_trip"),
            try_divide(revenue, exact_sum("trip_distance")).alias("revenue_per_mile"),
            try_divide(revenue, F.sum(duration_seconds()) / SECONDS_PER_HOUR).alias(
                "revenue_per_hour"
            ),
        )
    )


def compute_tip_rates(silver_df: DataFrame) -> DataFrame:
    """Compute the overall tip-to-fare ratio and the exact median per-trip ratio for each borough and hour."""
    group_keys = ["pickup_borough", "pickup_hour"]
    rates_df = materialize(
        silver_df.filter(has_recorded_tip())
        .withColumns(
            {
                "pickup_hour": hour_of_day(PICKUP),
                "rate": col("tip_amount") / col("fare_amount"),
            }
        )
        .groupBy(*group_keys, "rate")
        .agg(
            count("*").alias("trips"),
            sum_cents("tip_amount").alias("tip_cents"),
            sum_cents("fare_amount").alias("fare_cents"),
        )
    )
    lower_median, upper_median = (
        F.min(when(col("trips_through") >= rank_fn(col("trips_total")), col("rate")))
        for rank_fn in (lower_middle, upper_middle)
    )
    return (
        running_totals(rates_df, group_keys, "rate", ["trips"])
        .groupBy(*group_keys)
        .agg(
            F.sum("trips").alias("card_trips"),
            F.sum(when(col("rate") > 0, col("trips")).otherwise(0)).alias(
                "tipped_trips"
            ),
            try_divide(F.sum("tip_cents"), F.sum("fare_cents")).alias("tip_rate"),
            ((lower_median + upper_median) / 2).alias("median_tip_rate"),
        )
    )
