"""Entry points that run the models on the valid rows of a dataset directory's `trips`.

Each predictive model trains on all but the last month of the reporting period, materializes its predictions
for that holdout month, and logs evaluation metrics.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlake.dataset import Dataset
from meterlake.models.anomalies import score_anomalies
from meterlake.models.demand_shapes import cluster_zones
from meterlake.models.duration import DurationModel
from meterlake.models.forecast import forecast_demand, evaluate_forecast, with_actuals
from meterlake.models.tariff import fit_monthly_tariffs
from meterlake.models.tips import TipModel, area_under_roc, with_tip_label
from meterlake.storage.scratch import materialize
from meterlake.trips import PICKUP, REPORTING_PERIOD, ROUTE_COLUMNS

log = logging.getLogger(__name__)

_HISTORY, _LAST_MONTH = REPORTING_PERIOD.split_last_month()


def fare_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each month's tariff: base fare, price per mile and price per minute."""
    return fit_monthly_tariffs(Dataset(spark, data_dir).valid_trips())


def trip_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual and predicted duration of every trip in the last month."""
    silver = Dataset(spark, data_dir).named_trips()
    model = DurationModel.fit(silver.filter(_HISTORY.holds()))
    actual = col("trip_duration_min").alias("actual_minutes")
    predictions = model.predict(silver.filter(_LAST_MONTH.holds()))
    result_df = materialize(
        predictions.select(
            PICKUP, *ROUTE_COLUMNS, "trip_distance", actual, "predicted_minutes"
        )
    )
    log.info(
        "trip durations from %s: %s",
        _LAST_MONTH.start,
        model.errors(result_df, "actual_minutes"),
    )
    return result_df


def tip_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the generous-tip label and its predicted probability for every card trip in the last month."""
    labelled = with_tip_label(Dataset(spark, data_dir).named_trips(ends=["pickup"]))
    scored = TipModel.fit(labelled.filter(_HISTORY.holds())).score(
        labelled.filter(_LAST_MONTH.holds())
    )
    result_df = materialize(
        scored.select(
            PICKUP, "vendorid", *ROUTE_COLUMNS, "fare_amount", "generous", "score"
        )
    )
    log.info(
        "generous tips from %s: area under the ROC curve %s",
        _LAST_MONTH.start,
        area_under_roc(result_df),
    )
    return result_df


def zone_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual pickups for every zone and hour of the last month."""
    dataset = Dataset(spark, data_dir)
    trips = dataset.valid_trips()
    forecast = forecast_demand(trips, dataset.zones(), _HISTORY, _LAST_MONTH)
    result_df = materialize(with_actuals(forecast, trips, _LAST_MONTH))
    log.info("demand from %s: %s", _LAST_MONTH.start, evaluate_forecast(result_df))
    return result_df.select(
        "pulocationid", "hour_start", "actual_trips", "forecast_trips"
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their daily demand profile."""
    return cluster_zones(Dataset(spark, data_dir).valid_trips())


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid trip's route-relative anomaly score and main reason, to find errors that validation misses."""
    dataset = Dataset(spark, data_dir)
    measure_cols = (
        "trip_distance",
        "trip_duration_min",
        "fare_amount",
        "tip_amount",
        "total_amount",
    )
    return score_anomalies(dataset.valid_trips(), dataset.zones()).select(
        "source_file",
        PICKUP,
        *ROUTE_COLUMNS,
        *measure_cols,
        "anomaly_score",
        "main_reason",
        "is_suspect",
    )
