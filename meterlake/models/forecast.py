"""Forecast hourly pickups per zone as the zone's weekly volume times its hour-of-week profile."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    hour,
    lit,
    map_from_entries,
    nth_value,
    pmod,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from meterlake.functions.times import (
    SECONDS_PER_HOUR,
    add_minutes,
    time_bucket,
    time_bucket_start,
    wall_clock,
)
from meterlake.trips import PICKUP, Period
from meterlake.zones import Zones

HOURS_PER_WEEK = 168

# Estimate citywide volume from recent weeks only, since feeds are added and removed over time.
_LOOKBACK = timedelta(weeks=8)
# Smoothing prior: at this many trips, a zone's weekly profile has the same weight as its borough's.
_PRIOR_TRIPS = 20 * HOURS_PER_WEEK
# A count reached at the same hour of the week in this many weeks is recurring demand, not an outlier.
_RECURRING_WEEKS = 3


@dataclass(frozen=True)
class ForecastErrors:
    """Error metrics for the forecast and for a baseline that predicts each zone's historical hourly mean."""

    squared: float | None
    baseline_squared: float | None
    by_hour_of_day: float | None
    baseline_by_hour_of_day: float | None


def forecast_demand(
    trips: DataFrame,
    zones: Zones,
    history: Period,
    horizon: Period,
    outlier_factor: float = 10,
) -> DataFrame:
    """Return `forecast_trips` and `baseline_trips` per hour of `horizon` for each zone with a pickup in `history`.

    Trips outside `history` are ignored. Recurring peaks are never capped. An hourly count above `outlier_factor`
    times the zone's recurring level for that hour of the week (e.g. from a festival or re-sent duplicate rows)
    is replaced with that recurring level.
    """
    hourly = _aggregate_hourly_pickups(
        trips.filter(history.holds()), history, horizon, outlier_factor
    )
    weekly = _build_weekly_forecast(hourly, zones, history, horizon)
    last_hour = 24 * horizon.day_count - 1
    hours = sequence("slot", lit(last_hour), lit(HOURS_PER_WEEK))
    return (
        weekly.filter(col("slot") <= last_hour)
        .withColumn("hour", explode(hours))
        .withColumn(
            "hour_start", add_minutes(wall_clock(horizon.start), col("hour") * 60)
        )
        .select("pulocationid", "hour_start", "forecast_trips", "baseline_trips")
    )


def with_actuals(forecast: DataFrame, trips: DataFrame, horizon: Period) -> DataFrame:
    """Add `actual_trips`, the observed pickup count for each forecast zone and hour."""
    actuals = (
        trips.filter(horizon.holds())
        .groupBy("pulocationid", time_bucket(PICKUP, SECONDS_PER_HOUR).alias("hour"))
        .agg(count("*").alias("actual_trips"))
        .select(
            "pulocationid",
            time_bucket_start("hour", SECONDS_PER_HOUR).alias("hour_start"),
            "actual_trips",
        )
    )
    return forecast.join(actuals, ["pulocationid", "hour_start"], "left").fillna(
        {"actual_trips": 0}
    )


def evaluate_forecast(forecast_with_actuals: DataFrame) -> ForecastErrors:
    """Return the sum of squared errors over all rows and the sum of absolute errors of the 24 hour-of-day totals."""
    errors = {
        name: col(f"{name}_trips") - col("actual_trips")
        for name in ("forecast", "baseline")
    }
    by_hour = forecast_with_actuals.groupBy(hour("hour_start")).agg(
        *[
            F.sum(error * error).alias(f"{name}_squared")
            for name, error in errors.items()
        ],
        *[F.abs(F.sum(error)).alias(f"{name}_net") for name, error in errors.items()],
    )
    return ForecastErrors(
        *by_hour.select([F.sum(name) for name in by_hour.columns[1:]]).first()
    )


def _hours_since_start(period: Period) -> Column:
    return time_bucket(PICKUP, SECONDS_PER_HOUR) - time_bucket(
        wall_clock(period.start), SECONDS_PER_HOUR
    )


def _get_lookback_period(history: Period) -> Period:
    return Period(max(history.start, history.end - _LOOKBACK), history.end)


def _aggregate_hourly_pickups(
    trips: DataFrame, history: Period, horizon: Period, outlier_factor: float
) -> DataFrame:
    """Return the hour-of-week `slot`, raw `count` and outlier-adjusted `trips` per zone and hour with a pickup."""
    slot_window = Window.partitionBy("pulocationid", "slot").orderBy(desc("count"))
    full_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weeks = min(_RECURRING_WEEKS, max(1, history.day_count // 7))
    recurring_level = zeroifnull(nth_value("count", weeks).over(full_window))
    is_outlier = col("count") > outlier_factor * greatest(recurring_level, lit(1))
    is_recent = expr(_get_lookback_period(history).holds()).alias("is_recent")
    return (
        trips.groupBy(
            "pulocationid", _hours_since_start(horizon).alias("hour"), is_recent
        )
        .count()
        .withColumn("slot", pmod("hour", lit(HOURS_PER_WEEK)))
        .withColumn(
            "trips",
            when(is_outlier, greatest(recurring_level, lit(1))).otherwise(col("count")),
        )
    )


def _build_weekly_forecast(
    hourly: DataFrame, zones: Zones, history: Period, horizon: Period
) -> DataFrame:
    """Return one forecast row per zone and `slot`, the hour of the week relative to the start of the horizon."""
    per_zone = (
        hourly.groupBy("pulocationid", "slot")
        .agg(
            F.sum("count").alias("rows"),
            F.sum("trips").alias("trips"),
            F.sum(col("trips") * col("is_recent").cast("int")).alias("recent"),
        )
        .groupBy("pulocationid")
        .agg(
            map_from_entries(collect_list(struct("slot", "trips"))).alias("by_slot"),
            F.sum("rows").alias("zone_rows"),
            F.sum("trips").alias("zone_trips"),
            F.sum("recent").alias("zone_recent"),
        )
    )
    # Unless the history spans whole weeks, some weekdays occur once more than others.
    weeks, extra_days = divmod(history.day_count, 7)
    weekday = pmod(
        floor(col("slot") / 24) + (horizon.start - history.start).days, lit(7)
    )
    occurrences = weeks + (weekday < extra_days).cast("int")
    normalized_trips = try_divide(
        try_element_at("by_slot", "slot") * (history.day_count / 7), occurrences
    )
    grid = (
        zones.name(per_zone, ends=["pickup"], parts=["borough"])
        .withColumn("slot", explode(sequence(lit(0), lit(HOURS_PER_WEEK - 1))))
        .withColumn("trips", coalesce(normalized_trips, lit(0.0)))
    )

    def smooth_share(trips: Column, total_trips: Column, prior_share: Column) -> Column:
        return (trips + _PRIOR_TRIPS * prior_share) / (total_trips + _PRIOR_TRIPS)

    by_city = Window.partitionBy("slot")
    by_borough = Window.partitionBy("slot", "pickup_borough")
    city_share = F.sum("trips").over(by_city) / F.sum("zone_trips").over(by_city)
    borough_share = smooth_share(
        F.sum("trips").over(by_borough),
        F.sum("zone_trips").over(by_borough),
        city_share,
    )
    city_weekly_trips = F.sum("zone_recent").over(by_city) * (
        7 / _get_lookback_period(history).day_count
    )
    zone_weekly_trips = (
        city_weekly_trips * col("zone_trips") / F.sum("zone_trips").over(by_city)
    )
    return grid.select(
        "pulocationid",
        "slot",
        (
            zone_weekly_trips
            * smooth_share(col("trips"), col("zone_trips"), borough_share)
        ).alias("forecast_trips"),
        (col("zone_rows") / (24 * history.day_count)).alias("baseline_trips"),
    )
