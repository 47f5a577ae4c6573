"""Estimate each month's tariff from metered fares."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, var_pop

from meterlake.models.features import PlausibilityLimits
from meterlake.trips import STANDARD_RATE

# Treat miles and minutes as collinear when 1 - r^2 is within this tolerance, which allows for rounding error.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_monthly_tariffs(
    trips: DataFrame, limits: PlausibilityLimits = PlausibilityLimits()
) -> DataFrame:
    """Fit a least-squares regression of fare on miles and minutes per month, using plausible standard-rate trips.

    The coefficients and `rmse` are derived from means and covariances computed in a single scan. Months where
    miles and minutes are collinear, or either is constant, are omitted because the fit has no unique solution.
    """
    miles = "trip_distance"
    minutes = "trip_duration_min"
    fare = "fare_amount"
    moments = (
        trips.filter((col("ratecodeid") == STANDARD_RATE) & limits.holds())
        .groupBy("pickup_month")
        .agg(
            count("*").alias("total_trips"),
            ((F.min(miles) < F.max(miles)) & (F.min(minutes) < F.max(minutes))).alias(
                "both_vary"
            ),
            avg(miles).alias("mean_miles"),
            avg(minutes).alias("mean_minutes"),
            avg(fare).alias("mean_fare"),
            var_pop(miles).alias("var_miles"),
            var_pop(minutes).alias("var_minutes"),
            var_pop(fare).alias("var_fare"),
            covar_pop(miles, minutes).alias("miles_minutes"),
            covar_pop(miles, fare).alias("miles_fare"),
            covar_pop(minutes, fare).alias("minutes_fare"),
        )
    )
    return (
        moments.selectExpr(
            "*",
            "var_miles * var_minutes - miles_minutes * miles_minutes AS determinant",
        )
        .filter(
            f"both_vary AND determinant > {_COLLINEARITY_TOLERANCE} * var_miles * var_minutes"
        )
        .selectExpr(
            "*",
            "(miles_fare * var_minutes - minutes_fare * miles_minutes) / determinant AS per_mile",
            "(minutes_fare * var_miles - miles_fare * miles_minutes) / determinant AS per_minute",
        )
        .selectExpr(
            "pickup_month",
            "total_trips",
            "mean_fare - per_mile * mean_miles - per_minute * mean_minutes AS base_fare",
            "per_mile",
            "per_minute",
            "sqrt(greatest(var_fare - per_mile * miles_fare - per_minute * minutes_fare, 0)) AS rmse",
        )
    )
