"""Anomaly scoring of valid trips, based on their deviation from other trips on the same route."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    sqrt,
    try_divide,
    when,
)

from meterlake.models.features import PlausibilityLimits
from meterlake.operators.joins import broadcast_if_small
from meterlake.storage.scratch import materialize
from meterlake.trips import CHARGE_COLUMNS, ROUTE_COLUMNS
from meterlake.zones import Zones

# Signals use log-like scales, so double and half the typical value are equally anomalous.
SIGNALS = {
    "distance": "ln(trip_distance)",
    "duration": "ln(trip_duration_min)",
    "speed": "ln(trip_distance / trip_duration_min)",
    "fare": "ln(fare_amount / sqrt(trip_distance * trip_duration_min))",
    "extras": "ln(total_amount / fare_amount)",
    "billing": f"asinh((total_amount - {' - '.join(f'coalesce({name}, 0)' for name in CHARGE_COLUMNS)}) / 10)",
}
ANOMALY_THRESHOLD = 6.0

# Pseudo-count that shrinks each route's statistics towards its borough pair, and each pair's towards the
# citywide average. This keeps low-volume routes from producing false negatives or false positives.
_PRIOR_TRIP_COUNT = 2
# Standard deviation floor: differences below about 10% are never significant, even on low-variance routes.
_MIN_SPREAD = 0.1


def score_anomalies(
    trips: DataFrame, zones: Zones, limits: PlausibilityLimits = PlausibilityLimits()
) -> DataFrame:
    """Add a `<signal>_z` z-score per signal, the combined `anomaly_score` and the `main_reason` to each valid trip.

    Each trip is compared with a leave-one-out baseline of the plausible trips on its route, so an outlier cannot
    mask itself or skew the baseline. `is_suspect` is true when the score exceeds `ANOMALY_THRESHOLD`.
    """
    signals = trips.withColumns(
        {
            "_counts": limits.holds().cast("int"),
            **{f"_{name}": expr(sql) for name, sql in SIGNALS.items()},
        }
    )
    with_baselines = signals.join(
        broadcast_if_small(_compute_route_baselines(signals, zones)),
        list(ROUTE_COLUMNS),
    )
    z_scores = with_baselines.select(
        *trips.columns, *[_z_score(name).alias(f"{name}_z") for name in SIGNALS]
    )

    abs_z_scores = {name: F.abs(col(f"{name}_z")) for name in SIGNALS}
    max_abs_z = greatest(*abs_z_scores.values())
    return z_scores.withColumns(
        {
            "anomaly_score": sqrt(sum(z * z for z in abs_z_scores.values())),
            "main_reason": coalesce(
                *[when(z == max_abs_z, name) for name, z in abs_z_scores.items()]
            ),
        }
    ).withColumn("is_suspect", col("anomaly_score") > ANOMALY_THRESHOLD)


def _moment_columns() -> dict[str, Column]:
    """Return a trip's contribution to each signal's sum and sum of squares, used for the mean and variance."""
    weighted = {name: col("_counts") * col(f"_{name}") for name in SIGNALS}
    return {f"_sum_{name}": value for name, value in weighted.items()} | {
        f"_squares_{name}": value * col(f"_{name}") for name, value in weighted.items()
    }


def _compute_route_baselines(signals: DataFrame, zones: Zones) -> DataFrame:
    """Compute `_trips` and the sums of `_moment_columns` per route, including the prior's pseudo-observations."""
    moments = {"_trips": col("_counts"), **_moment_columns()}
    routes = materialize(
        signals.groupBy(*ROUTE_COLUMNS).agg(
            *[F.sum(term).alias(name) for name, term in moments.items()]
        )
    )
    city_means = routes.select(
        [try_divide(F.sum(name), F.sum("_trips")).alias(name) for name in moments]
    ).first()
    pair_window = Window.partitionBy("pickup_borough", "dropoff_borough")

    def add_prior(name: str) -> Column:
        pair_sum = F.sum(name).over(pair_window) + _PRIOR_TRIP_COUNT * (
            city_means[name] or 0.0
        )
        return col(name) + _PRIOR_TRIP_COUNT * pair_sum / (
            F.sum("_trips").over(pair_window) + _PRIOR_TRIP_COUNT
        )

    return zones.name(routes, parts=["borough"]).select(
        *ROUTE_COLUMNS,
        (col("_trips") + _PRIOR_TRIP_COUNT).alias("_trips"),
        *[add_prior(name).alias(name) for name in moments if name != "_trips"],
    )


def _z_score(name: str) -> Column:
    value = col(f"_{name}")
    weight = col("_counts")
    other_trip_count = col("_trips") - weight
    mean = (col(f"_sum_{name}") - weight * value) / other_trip_count
    variance = (
        col(f"_squares_{name}") - weight * value * value
    ) / other_trip_count - mean * mean
    return (value - mean) / sqrt(greatest(variance, lit(_MIN_SPREAD**2)))
