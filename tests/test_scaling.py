"""Physical plan checks that catch scalability problems not visible on small test data."""

import re
from datetime import datetime

import pytest

from meterlake.analytics import queries as analytics
from meterlake.dataset import Dataset
from meterlake.plans.gold import GOLD_TABLES
from meterlake.plans.silver import month_partition_filter, trips_in_window
from meterlake.quality import queries as quality
from meterlake.trips import MONTH_COLUMNS
from tests.builders import list_data_files, make_silver_df, trip
from tests.plans import operators, physical_plan

pytestmark = pytest.mark.usefixtures("no_automatic_broadcast")


def test_silver_avoids_shuffle_and_pushes_down_filters(spark, odd_dir):
    silver_df = Dataset(spark, odd_dir).named_trips()
    assert (
        operators(silver_df)["Exchange"],
        operators(silver_df)["BroadcastHashJoin"],
    ) == (0, 2)
    pushed_filters = re.search("PushedFilters: .*", physical_plan(silver_df)).group()
    assert (
        "GreaterThan(fare_amount,0.0)" in pushed_filters
        and "LessThan(tpep_pickup_datetime,2023-07-01" in pushed_filters
    )


@pytest.mark.parametrize("name", GOLD_TABLES)
def test_gold_table_shuffles_partial_aggregates_once_and_prunes_columns(
    spark, odd_dir, name
):
    gold_df = GOLD_TABLES[name].of(Dataset(spark, odd_dir).named_trips())
    assert (operators(gold_df)["Exchange"], operators(gold_df)["HashAggregate"]) == (
        1,
        2,
    )
    assert "tolls_amount" not in physical_plan(gold_df)


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (quality.bronze_audit, 3),
        (quality.validation_funnel, 3),
        (quality.silver_closing_audit, 3),
        (quality.dedup_across_files, 2),
        (quality.code_value_audit, 1),
        (quality.approx_distinct_profile, 1),
        (analytics.zone_hourly_net_flow, 1),
    ],
)
def test_each_table_is_scanned_once(spark, odd_dir, query, tables):
    assert operators(query(spark, odd_dir))["Scan"] == tables


def test_charges_without_matching_reversal_are_filtered_before_shuffle(spark, odd_dir):
    plan_nodes = re.findall(
        r"^\(\d+\) (\w+)",
        physical_plan(quality.reversal_matching(spark, odd_dir)),
        re.MULTILINE,
    )
    assert plan_nodes.count("Exchange") == 1 and plan_nodes.index(
        "BroadcastHashJoin"
    ) < plan_nodes.index("Exchange")


def test_heavy_routes_total_does_not_rescan_trips(spark, odd_dir):
    assert "trips.parquet" not in physical_plan(
        analytics.approx_heavy_routes(spark, odd_dir)
    )


@pytest.mark.parametrize(
    "query",
    [
        analytics.route_duration_percentiles,
        analytics.card_tip_rates,
        analytics.peak_concurrent_trips,
        analytics.stratified_trip_sample,
        quality.monthly_distribution_drift,
    ],
)
def test_order_statistics_avoid_single_task_bottlenecks(spark, odd_dir, query):
    plan = physical_plan(query(spark, odd_dir))
    assert not re.findall(
        r"SinglePartition|NestedLoop|Cartesian|collect_list|percentile\(|Python", plan
    )


def test_partition_pruning_skips_unrequested_months(spark, lake, zones):
    trips = [
        trip(pickup)
        for pickup in (
            "2023-02-28",
            "2023-03-30",
            "2023-03-31",
            "2023-04-30",
            "2023-05-01",
        )
    ]
    edition = lake.silver.overwrite(make_silver_df(spark, zones, trips), MONTH_COLUMNS)
    for month in (2, 5):
        for file in list_data_files(
            f"{edition.location}/pickup_year=2023/pickup_month={month}"
        ):
            # Corrupt the file so that any attempt to read it fails the test.
            file.write_bytes(b"not Parquet")
    assert (
        trips_in_window(
            lake.silver.read(), datetime(2023, 3, 31), datetime(2023, 5, 1), "Corvane"
        ).count()
        == 2
    )
    assert (
        lake.silver.read_files()
        .filter(month_partition_filter(["pickup_year=2023/pickup_month=3"]))
        .count()
        == 2
    )
