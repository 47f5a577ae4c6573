"""Predict which card trips receive a generous tip, defined as at least 20% of the fare."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    least,
    lit,
    log2,
    rint,
    try_divide,
)

from meterlake.functions.money import to_scaled_units
from meterlake.functions.times import hour_of_day
from meterlake.models.features import LinearCoefficients, PlausibilityLimits
from meterlake.operators.ranks import running_totals
from meterlake.trips import PICKUP, has_recorded_tip

_CATEGORICAL_FEATURES = (
    "vendorid",
    "hour",
    "pickup_borough",
    "passenger_count",
    "ratecodeid",
)
_NUMERIC_FEATURES = ("log_fare", "log_fare_squared")
_FARE_BUCKETS_PER_DOUBLING = 4


def with_tip_label(silver: DataFrame) -> DataFrame:
    """Filter to trips with a recorded tip and add the `generous` label."""
    is_generous = 5 * to_scaled_units("tip_amount") >= to_scaled_units("fare_amount")
    return silver.filter(has_recorded_tip()).withColumn("generous", is_generous)


@dataclass(frozen=True)
class TipModel:
    """Logistic regression on features known before payment. Fares are capped at `max_fare`."""

    log_odds: LinearCoefficients
    max_fare: float

    @classmethod
    def fit(
        cls, labelled: DataFrame, max_fare: float = PlausibilityLimits.max_fare
    ) -> TipModel:
        label = col("generous").cast("double").alias("label")
        grouped = _with_bucketed_features(labelled, max_fare).groupBy(
            *_CATEGORICAL_FEATURES, "fare_step", label
        )
        train_df = _with_numeric_features(grouped.agg(count("*").alias("trips")))
        estimator = LogisticRegression(
            weightCol="trips", family="binomial", regParam=0.01
        )
        return cls(
            LinearCoefficients.fit(
                train_df,
                [(name,) for name in _CATEGORICAL_FEATURES],
                _NUMERIC_FEATURES,
                estimator,
            ),
            max_fare,
        )

    def score(self, trips: DataFrame) -> DataFrame:
        """Add `score`, the predicted probability of a generous tip. The tip and total amounts are not used."""
        score = (1 / (1 + exp(-self.log_odds.total()))).alias("score")
        return _with_numeric_features(
            _with_bucketed_features(trips, self.max_fare)
        ).select(*trips.columns, score)


def area_under_roc(scored: DataFrame) -> float | None:
    """Compute the exact ROC AUC of `score` against the `generous` label, counting ties as half."""
    counts_by_score = scored.groupBy("score").agg(
        count_if("generous").alias("hits"), count_if(~col("generous")).alias("misses")
    )
    negative_share_below = try_divide(
        col("misses_through") - col("misses") / 2, "misses_total"
    )
    auc = F.sum(negative_share_below * try_divide("hits", "hits_total"))
    return (
        running_totals(counts_by_score, [], "score", ["hits", "misses"])
        .select(auc)
        .first()[0]
    )


def _with_bucketed_features(trips: DataFrame, max_fare: float) -> DataFrame:
    """Add the integer buckets used to group similar trips: `hour` and `fare_step`."""
    clamped_fare = least(greatest("fare_amount", lit(1)), lit(max_fare))
    fare_bucket = rint(log2(clamped_fare) * _FARE_BUCKETS_PER_DOUBLING).cast("int")
    return trips.withColumns({"hour": hour_of_day(PICKUP), "fare_step": fare_bucket})


def _with_numeric_features(bucketed_df: DataFrame) -> DataFrame:
    log_fare = col("fare_step") / _FARE_BUCKETS_PER_DOUBLING
    return bucketed_df.withColumns(
        {"log_fare": log_fare, "log_fare_squared": log_fare * log_fare}
    )
