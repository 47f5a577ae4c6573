"""Tests that quality gates and audits write the expected output and detect bad data."""

from datetime import date, datetime, timedelta

import pytest

from meterlake.plans.gold import build_gold
from meterlake.plans.silver import build_silver
from meterlake.quality.billing import match_reversals
from meterlake.quality.drift import detect_volume_anomalies, compute_monthly_drift
from meterlake.quality.layers import reconcile_layers
from meterlake.quality.queries import approx_distinct_profile, approx_quantile_profile
from meterlake.quality.validation import apply_quality_gate, quarantine
from meterlake.trips import KEY_MEASURES, Period
from tests.builders import (
    collect_multiset,
    make_trips_df,
    make_dirty_trips,
    make_silver_df,
    trip,
)
from tests.comparison import run_sql_to_pandas


def test_each_row_is_either_accepted_or_quarantined(spark, lake):
    trips_df = make_trips_df(spark, make_dirty_trips(200, ["a"], seed=8))
    accepted_table = lake.table("good")
    rejected_table = lake.table("bad")
    quarantine(trips_df, accepted_table, rejected_table)
    assert collect_multiset(accepted_table.read()) + collect_multiset(
        rejected_table.read().drop("failed_rules")
    ) == collect_multiset(trips_df)


def test_quality_gate_releases_only_valid_rows_from_passing_files(spark, lake):
    def make_file_rows(name, valid_count, invalid_count=0, **overrides):
        return [trip(source_file=name, **overrides)] * valid_count + [
            trip(None, source_file=name, **overrides)
        ] * invalid_count

    trips = (
        make_file_rows("just", 9, 1)
        + make_file_rows("low", 8, 1)
        + make_file_rows("no fee", 2, airport_fee=None)
        + make_file_rows("hollow", 3, extra=None)
    )
    results_table = lake.table("verdicts")
    released_table = lake.table("released")
    apply_quality_gate(make_trips_df(spark, trips), results_table, released_table)
    assert collect_multiset(released_table.read(), "source_file") == {
        ("just",): 9,
        ("no fee",): 2,
    }
    failed_files_df = results_table.read().where("NOT passed")
    assert collect_multiset(failed_files_df, "source_file", "empty_columns") == {
        ("low", None): 1,
        ("hollow", "extra"): 1,
    }


def test_reconciliation_flags_trip_present_only_in_silver(spark, lake, zones, caplog):
    lake.bronze.overwrite(
        make_trips_df(spark, [trip(), trip("2023-04-01"), trip(None)])
    )
    build_silver(lake.bronze, lake.silver, zones)
    build_gold(lake)
    lake.silver.append(make_silver_df(spark, zones, [trip()]))
    assert collect_multiset(reconcile_layers(lake), "pickup_month", "balanced") == {
        (3, False): 1,
        (4, True): 1,
        (None, True): 1,
    }
    assert caplog.text.count("the layers disagree") == 1


def test_volume_alerts_fire_only_for_outage_and_spike(spark):
    daily_counts = [50] * 28 + [0, 100, 55]
    trips = [
        trip(datetime(2023, 1, 1) + timedelta(day))
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    daily_df = detect_volume_anomalies(
        make_trips_df(spark, trips),
        "vendorid",
        Period(date(2023, 1, 1), date(2023, 2, 1)),
    )
    alerts = collect_multiset(
        daily_df.where("alert IS NOT NULL"), "pickup_date", "alert"
    )
    assert alerts == {(date(2023, 1, 29), "drop"): 1, (date(2023, 1, 30), "spike"): 1}


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir"])
class TestEstimates:
    def test_distinct_counts_are_within_five_percent(self, spark, request, dataset):
        data_dir = request.getfixturevalue(dataset)
        trips_pdf = run_sql_to_pandas("FROM trips", data_dir)
        profile = approx_distinct_profile(spark, data_dir).collect()
        assert [row.column_name for row in profile] == list(trips_pdf.columns)
        for column, non_null_count, estimate in profile:
            assert non_null_count == trips_pdf[column].count()
            assert estimate == pytest.approx(trips_pdf[column].nunique(), rel=0.05)

    def test_quantiles_are_observed_values_within_rank_tolerance(
        self, spark, request, dataset
    ):
        data_dir = request.getfixturevalue(dataset)
        trips_by_file = run_sql_to_pandas("FROM trips", data_dir).groupby("source_file")
        profile = approx_quantile_profile(spark, data_dir).collect()
        assert (
            len(profile)
            == 5 * (trips_by_file[list(KEY_MEASURES)].count() > 0).to_numpy().sum()
        )
        for file, column, percent, count, quantile in profile:
            values = trips_by_file.get_group(file)[column].dropna()
            rank = count * percent / 100
            tolerance = count / 1000 + 1
            assert count == len(values) and (values == quantile).any()
            assert (
                (values < quantile).sum() - tolerance
                <= rank
                <= (values <= quantile).sum() + tolerance
            )


def test_reversal_counts_match_hand_computed_values(spark):
    amounts = {
        1: [12.0, 12.0, -12.0],
        2: [12.0, -12.0, -12.0],
        3: [12.0, -6.0],
        4: [12.0, 0.0],
        None: [0.1, -0.1],
    }
    trips = [
        trip(vendorid=vendor, total_amount=amount)
        for vendor in amounts
        for amount in amounts[vendor]
    ]
    matched_df = match_reversals(make_trips_df(spark, trips))
    assert set(
        collect_multiset(
            matched_df,
            "vendorid",
            "amount_cents",
            "charges",
            "matched",
            "unmatched_reversals",
        )
    ) == {
        (1, 1200, 2, 1, 0),
        (2, 1200, 1, 1, 1),
        (3, 600, 0, 0, 1),
        (None, 10, 1, 1, 0),
    }


def test_monthly_drift_matches_hand_computed_values(spark):
    fares = {1: [1, 2, 3, 4], 2: [3, 3, 9, None], 3: [3, 9, 3], 5: [7]}
    trips = [
        trip(f"2023-0{month}-10", fare_amount=fare)
        for month in fares
        for fare in fares[month]
    ]
    # Half of January's fares are <= 2, versus none of February's. May is omitted because April has no data.
    assert set(
        collect_multiset(
            compute_monthly_drift(make_trips_df(spark, trips), ["fare_amount"])
        )
    ) == {
        ("fare_amount", 2, 3, 4, 0.5),
        ("fare_amount", 3, 3, 3, 0.0),
    }
