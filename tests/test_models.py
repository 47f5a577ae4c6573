"""Tests that validate the models against exact solutions or on a held-out month."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from meterlake.dataset import Dataset
from meterlake.models import queries
from meterlake.models.anomalies import score_anomalies
from meterlake.models.demand_shapes import cluster_zones
from meterlake.models.duration import DurationErrors, DurationModel
from meterlake.models.features import LinearCoefficients, PlausibilityLimits
from meterlake.models.forecast import ForecastErrors, forecast_demand, evaluate_forecast
from meterlake.models.tariff import fit_monthly_tariffs
from meterlake.models.tips import area_under_roc
from meterlake.plans.silver import cast_and_derive_columns
from meterlake.sql_views import VALID_TRIPS_SQL
from meterlake.trips import DROPOFF, PICKUP, REPORTING_PERIOD
from tests.builders import (
    ZONES,
    collect_multiset,
    make_trips_df,
    make_silver_df,
    trip,
    write_dataset,
)
from tests.comparison import run_sql, run_sql_to_pandas


@pytest.fixture(scope="module")
def valid(sample_dir):
    return run_sql_to_pandas(f"FROM {VALID_TRIPS_SQL}", sample_dir)


@pytest.fixture(scope="module")
def other_june_dir(odd_dir, tmp_path_factory):
    """Copy the edge-case dataset, duplicating June trips and increasing their durations, tips and totals."""
    in_june = f"coalesce(month({PICKUP}) = 6, false)"
    modified_sql = f"""SELECT * REPLACE ({DROPOFF} + ({DROPOFF} - {PICKUP}) AS {DROPOFF}, tip_amount + 5 AS tip_amount,
                  total_amount * 2 AS total_amount) FROM trips WHERE {in_june}"""
    trips = run_sql(
        f"FROM trips WHERE NOT {in_june} UNION ALL {modified_sql} UNION ALL {modified_sql}",
        odd_dir,
    )
    return write_dataset(
        tmp_path_factory.mktemp("other_june"), {"trips": trips, "zones": ZONES}
    )


class TestTariff:
    def test_monthly_fits_match_numpy_least_squares(self, spark, sample_dir, valid):
        training_pdf = valid.query(
            "ratecodeid == 1 & trip_distance <= 100 & trip_duration_min <= 180 & fare_amount <= 500"
        )
        fits_by_month = {
            row.pickup_month: row[1:]
            for row in queries.fare_regression(spark, sample_dir).collect()
        }
        for month, month_pdf in training_pdf.groupby("pickup_month"):
            design_matrix = np.column_stack(
                [
                    np.ones(len(month_pdf)),
                    month_pdf.trip_distance,
                    month_pdf.trip_duration_min,
                ]
            )
            coefficients, (rss,), *_ = np.linalg.lstsq(
                design_matrix, month_pdf.fare_amount, rcond=None
            )
            assert fits_by_month.pop(month) == pytest.approx(
                (len(month_pdf), *coefficients, (rss / len(month_pdf)) ** 0.5), rel=1e-8
            )
        assert not fits_by_month

    def test_plausibility_limits_are_configurable(self, spark, zones):
        trip_specs = [(1, 5), (2, 20), (4, 9), (150, 170)]
        silver_df = make_silver_df(
            spark,
            zones,
            [
                trip(trip_distance=miles, minutes=minutes)
                for miles, minutes in trip_specs
            ],
        )
        assert fit_monthly_tariffs(silver_df).first().total_trips == 3
        assert (
            fit_monthly_tariffs(silver_df, PlausibilityLimits(max_miles=200))
            .first()
            .total_trips
            == 4
        )

    def test_skips_months_with_collinear_distance_and_duration(self, spark, zones):
        trips = [
            trip(minutes=3 * miles, trip_distance=miles / 10) for miles in (1, 2, 7)
        ] + [trip("2023-04-01")]
        assert fit_monthly_tariffs(make_silver_df(spark, zones, trips)).collect() == []


class TestHeldOutMonth:
    def test_duration_error_is_at_most_half_of_median_baseline(
        self, spark, sample_dir, valid
    ):
        june_pdf = queries.trip_duration_model(spark, sample_dir).toPandas()
        median = valid.query("pickup_month < 6").trip_duration_min.median()
        assert len(june_pdf) == (valid.pickup_month == 6).sum()
        model_error, baseline_error = (
            (june_pdf.actual_minutes - pred).abs().median()
            for pred in (june_pdf.predicted_minutes, median)
        )
        assert model_error <= baseline_error / 2

    def test_tip_model_meets_auc_threshold(self, spark, sample_dir, valid):
        scored_df = queries.tip_propensity_model(spark, sample_dir)
        june_pdf = scored_df.toPandas()
        assert (
            len(june_pdf)
            == valid.query("pickup_month == 6 and payment_type == 1").tip_amount.count()
        )
        margins = np.subtract.outer(
            june_pdf.score[june_pdf.generous].to_numpy(),
            june_pdf.score[~june_pdf.generous].to_numpy(),
        )
        auc = (np.sign(margins).mean() + 1) / 2
        assert auc >= 0.65
        assert area_under_roc(scored_df) == pytest.approx(auc)

    def test_demand_forecast_outperforms_uniform_baseline(
        self, spark, sample_dir, valid
    ):
        june_pdf = queries.zone_demand_forecast(spark, sample_dir).toPandas()
        training_counts = valid.query("pickup_month < 6").groupby("pulocationid").size()
        assert (
            len(june_pdf)
            == len(june_pdf.drop_duplicates(["pulocationid", "hour_start"]))
            == 720 * len(training_counts)
        )
        assert (
            june_pdf.actual_trips.sum()
            == valid.query("pickup_month == 6")
            .pulocationid.isin(training_counts.index)
            .sum()
        )
        uniform_baseline = june_pdf.pulocationid.map(training_counts) / (151 * 24)
        model_errors = june_pdf.forecast_trips - june_pdf.actual_trips
        baseline_errors = uniform_baseline - june_pdf.actual_trips
        assert (model_errors**2).sum() < (baseline_errors**2).sum()
        hour = june_pdf.hour_start.dt.hour
        assert (
            model_errors.groupby(hour).sum().abs().sum()
            <= 0.6 * baseline_errors.groupby(hour).sum().abs().sum()
        )

    @pytest.mark.parametrize(
        ("query", "prediction"),
        [
            (queries.trip_duration_model, "predicted_minutes"),
            (queries.tip_propensity_model, "score"),
            (queries.zone_demand_forecast, "forecast_trips"),
        ],
    )
    def test_edge_case_predictions_are_valid_without_target_leakage(
        self, spark, odd_dir, other_june_dir, query, prediction
    ):
        original, modified = (
            np.sort(query(spark, data_dir).toPandas()[prediction])
            for data_dir in (odd_dir, other_june_dir)
        )
        assert len(original) and np.isfinite(original).all() and original.min() >= 0
        np.testing.assert_allclose(
            original.repeat(len(modified) // len(original)), modified, rtol=1e-6
        )


def test_forecast_does_not_treat_duplicate_spike_as_weekly_seasonality(spark, zones):
    daily_trips = [
        trip(datetime(2023, 1, 1, 10) + timedelta(day)) for day in range(151)
    ]
    forecast_df = forecast_demand(
        make_trips_df(spark, daily_trips + [trip()] * 5000),
        zones,
        *REPORTING_PERIOD.split_last_month(),
    )
    june_pdf = forecast_df.toPandas()
    assert (
        june_pdf.forecast_trips.sum() == pytest.approx(30, rel=0.05)
        and june_pdf.forecast_trips.max() < 1.5
    )
    assert june_pdf.baseline_trips.sum() == pytest.approx(5151 * 30 / 151)


def test_forecast_preserves_large_recurring_daily_peak(spark, zones):
    hours = (datetime(2023, 1, 1) + timedelta(hours=hour) for hour in range(151 * 24))
    trips = [
        row for hour in hours for row in [trip(hour)] * (50 if hour.hour == 8 else 1)
    ]
    june_pdf = forecast_demand(
        make_trips_df(spark, trips), zones, *REPORTING_PERIOD.split_last_month()
    ).toPandas()
    np.testing.assert_allclose(
        june_pdf.forecast_trips,
        np.where(june_pdf.hour_start.dt.hour == 8, 50, 1),
        rtol=0.01,
    )


class TestErrorReports:
    def test_duration_errors_match_hand_computed_values(self, spark):
        model = DurationModel(
            LinearCoefficients(0, {}, {}),
            median_minutes=10,
            median_miles=2,
            max_miles=100,
        )
        predictions_df = spark.createDataFrame(
            [(4, 5), (13, 11), (40, 31)], "trip_duration_min int, predicted_minutes int"
        )
        assert model.errors(predictions_df) == DurationErrors(model=2, baseline=6)
        assert model.errors(predictions_df.limit(0)) == DurationErrors(None, None)

    def test_forecast_errors_match_hand_computed_values(self, spark):
        hours = [
            datetime(2023, 6, 1, 8),
            datetime(2023, 6, 2, 8),
            datetime(2023, 6, 2, 9),
        ]
        forecast_df = spark.createDataFrame(
            zip(hours, [5, 1, 0], [3, 3, 1], [1, 1, 1]),
            "hour_start timestamp_ntz, actual_trips int, forecast_trips int, baseline_trips int",
        )
        assert evaluate_forecast(forecast_df) == ForecastErrors(
            4 + 4 + 1, 16 + 0 + 1, 0 + 1, 4 + 1
        )


class TestDemandShapes:
    def test_assigns_each_zone_to_nearest_centroid(self, spark, sample_dir, valid):
        clusters_pdf = (
            queries.zone_demand_clusters(spark, sample_dir)
            .toPandas()
            .set_index("pulocationid")
            .sort_index()
        )
        counts = pd.crosstab(valid.pulocationid, valid[PICKUP].dt.hour)
        profiles = counts.div(counts.sum(axis=1), axis=0)[counts.sum(axis=1) >= 30]
        assert list(clusters_pdf.index) == list(profiles.index)
        assert list(clusters_pdf.cluster_id.unique()) == [1, 2, 3, 4]
        centroids = profiles.groupby(clusters_pdf.cluster_id).mean().to_numpy()
        distances = ((profiles.to_numpy()[:, None] - centroids) ** 2).sum(axis=2)
        np.testing.assert_allclose(clusters_pdf.centre_distance, distances.min(axis=1))
        assert (
            clusters_pdf.centre_distance.sum()
            <= 0.8 * ((profiles - profiles.mean()) ** 2).to_numpy().sum()
        )

    @pytest.mark.parametrize("hours", [(8, 8, 8), (8, 20, 8)])
    def test_cluster_count_does_not_exceed_distinct_profiles(self, spark, hours):
        trips = [
            trip(f"2023-03-15 {hour:02}:00", pulocationid=zone)
            for zone, hour in enumerate(hours)
        ]
        expected = {
            (zone, 1, 1 if hour == 8 else 2, 0.0): 1 for zone, hour in enumerate(hours)
        }
        assert (
            collect_multiset(cluster_zones(make_trips_df(spark, trips), min_trips=1))
            == expected
        )


class TestAnomalies:
    def test_flags_only_injected_anomalies(self, spark, zones):
        normal_trips = [
            trip(minutes=10 + i % 5, trip_distance=2.3 + i % 3 / 5) for i in range(200)
        ]
        # Synthetic anomalies that pass every validation rule.
        anomalies = [
            trip(source_file="odometer", trip_distance=9000.0),
            trip(source_file="bill", extra=30.0),
        ]
        scored_df = score_anomalies(
            cast_and_derive_columns(make_trips_df(spark, normal_trips + anomalies)),
            zones,
        )
        reasons_by_file = dict(
            scored_df.where("is_suspect").select("source_file", "main_reason").collect()
        )
        assert (
            reasons_by_file.keys() == {"odometer", "bill"}
            and reasons_by_file["bill"] == "billing"
        )

    def test_every_valid_trip_gets_a_finite_score(self, spark, odd_dir):
        scores = queries.trip_anomaly_scores(spark, odd_dir).toPandas().anomaly_score
        assert (
            np.isfinite(scores).sum()
            == len(scores)
            == Dataset(spark, odd_dir).valid_trips().count()
        )
