"""Trip duration prediction from distance, pickup and dropoff boroughs, and pickup time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    exp,
    floor,
    greatest,
    lit,
    log,
    percentile_approx,
    when,
)

from meterlake.functions.times import hour_of_day, is_weekend
from meterlake.models.features import LinearCoefficients, PlausibilityLimits
from meterlake.trips import PICKUP

_TIME_SLOT = ("is_weekend", "hour")
_CORRIDOR = ("pickup_borough", "dropoff_borough")
_NUMERIC_FEATURES = ("log_miles", "log_miles_squared", "log_miles_cubed")
_MIN_MILES = 0.05


@dataclass(frozen=True)
class DurationErrors:
    """Median absolute errors in minutes. The baseline always predicts the median duration of the training data."""

    model: float | None
    baseline: float | None


@dataclass(frozen=True)
class DurationModel:
    """Linear regression on log duration in minutes, so traffic and borough effects are multiplicative."""

    log_minutes: LinearCoefficients
    median_minutes: float
    median_miles: float
    max_miles: float

    @classmethod
    def fit(
        cls, silver: DataFrame, limits: PlausibilityLimits = PlausibilityLimits()
    ) -> DurationModel:
        medians = silver.select(
            [
                percentile_approx(name, 0.5)
                for name in ("trip_duration_min", "trip_distance")
            ]
        )
        median_minutes, median_miles = medians.first()
        if median_minutes is None:
            raise ValueError("there are no trips to learn from")
        training_df = (
            _with_features(
                silver.filter(limits.holds()), median_miles, limits.max_miles
            )
            .groupBy(
                *_TIME_SLOT,
                *_CORRIDOR,
                floor(col("log_miles") * 4).alias("distance_band"),
            )
            .agg(
                count("*").alias("trips"),
                avg(log("trip_duration_min")).alias("log_minutes"),
                *[avg(name).alias(name) for name in _NUMERIC_FEATURES],
            )
        )
        estimator = LinearRegression(
            labelCol="log_minutes", weightCol="trips", regParam=1e-3, solver="normal"
        )
        coefficients = LinearCoefficients.fit(
            training_df, [_TIME_SLOT, _CORRIDOR], _NUMERIC_FEATURES, estimator
        )
        return cls(coefficients, median_minutes, median_miles, limits.max_miles)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `predicted_minutes`. Only the pickup time, the two boroughs and the distance are read."""
        prediction = exp(self.log_minutes.total()).alias("predicted_minutes")
        return _with_features(trips, self.median_miles, self.max_miles).select(
            *trips.columns, prediction
        )

    def errors(
        self, predictions_df: DataFrame, label_column: str = "trip_duration_min"
    ) -> DurationErrors:
        estimates = col("predicted_minutes"), lit(self.median_minutes)
        median_errors = [
            percentile_approx(F.abs(col(label_column) - estimate), 0.5)
            for estimate in estimates
        ]
        return DurationErrors(*predictions_df.select(median_errors).first())


def _with_features(
    trips: DataFrame, median_miles: float, max_miles: float
) -> DataFrame:
    """Add time and distance features. Implausible distances are uninformative, so they are imputed with the median."""
    miles = when(col("trip_distance") <= max_miles, col("trip_distance")).otherwise(
        min(median_miles, max_miles)
    )
    log_miles = log(greatest(miles, lit(_MIN_MILES)))
    return trips.withColumns(
        {
            "is_weekend": is_weekend(PICKUP),
            "hour": hour_of_day(PICKUP),
            "log_miles": log_miles,
            "log_miles_squared": log_miles * log_miles,
            "log_miles_cubed": log_miles * log_miles * log_miles,
        }
    )
