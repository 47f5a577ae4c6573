"""Tests that corrections are idempotent and touch only the affected data."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from meterlake.corrections.bronze import apply_reissues, merge_supplements
from meterlake.corrections.gold import IncrementalDailyRevenue
from meterlake.corrections.silver import (
    backfill_months,
    rename_zones,
    replace_reissued_files,
)
from meterlake.corrections.zone_history import (
    add_zone_names_as_of_pickup,
    record_lookup_snapshots,
)
from meterlake.corrections.zones import upsert_zones
from meterlake.plans.bronze import DELIVERY
from meterlake.plans.gold import DAILY_REVENUE
from meterlake.storage.table import Table
from meterlake.trips import MONTH_COLUMNS
from meterlake.zones import Zones
from tests.builders import (
    DELIVERIES_SCHEMA,
    ZONE_CSV_LINES,
    collect_multiset,
    delivery,
    make_trips_df,
    make_silver_df,
    trip,
)
from tests.faults import killed_after, unreadable

STORED_TRIPS = [
    trip(),
    trip(),
    trip("2023-02-05", source_file="february.parquet", pulocationid=5),
]
MARCH = "pickup_year=2023/pickup_month=3"
APRIL = "pickup_year=2023/pickup_month=4"


@pytest.fixture
def bronze(spark, lake):
    lake.bronze.overwrite(
        make_trips_df(spark, STORED_TRIPS).withColumn(DELIVERY, col("source_file")),
        [DELIVERY],
    )
    return lake.bronze


@pytest.fixture
def silver(spark, lake, zones):
    lake.silver.overwrite(make_silver_df(spark, zones, STORED_TRIPS), MONTH_COLUMNS)
    return lake.silver


@pytest.fixture
def two_editions(spark):
    reissues = [
        delivery("z", "2023-08-01", "march.parquet"),
        delivery("y", "2023-09-01", "march.parquet"),
    ]
    return make_trips_df(spark, reissues, DELIVERIES_SCHEMA)


def test_merge_inserts_new_trips_once_and_preserves_existing_files(spark, bronze):
    late_df = make_trips_df(
        spark,
        [trip(source_file="b"), *[trip(None, source_file=name) for name in "cbc"]],
    )
    existing_files = set(bronze.read().inputFiles())
    first = merge_supplements(bronze, late_df)
    second = merge_supplements(bronze, late_df)
    assert (first.inserted, first.skipped, second.inserted, second.skipped) == (
        1,
        3,
        0,
        4,
    )
    assert collect_multiset(bronze.read(), "source_file") == {
        ("march.parquet",): 2,
        ("february.parquet",): 1,
        ("b",): 1,
    }
    assert existing_files < set(bronze.read().inputFiles())


def test_merge_prunes_deliveries_without_matching_pickup_dates(spark, bronze):
    merge_supplements(
        bronze, make_trips_df(spark, [trip(vendorid=2, source_file="first")])
    )
    with unreadable(bronze.partitions()["delivery=february.parquet"]):
        report = merge_supplements(
            bronze,
            make_trips_df(
                spark, [trip(vendorid=n, source_file="second") for n in (1, 2, 3)]
            ),
        )
    assert (report.inserted, report.skipped) == (1, 2)


def test_reissue_replaces_previous_version_in_bronze(spark, bronze, two_editions):
    for file_names in ("z", "zy", "zy"):
        apply_reissues(
            bronze,
            make_trips_df(spark, [trip(source_file=name) for name in file_names]),
            two_editions,
        )
        assert collect_multiset(bronze.read(), "source_file") == {
            ("february.parquet",): 1,
            (file_names[-1],): 1,
        }
    assert list(bronze.edition().relocated) == ["delivery=march.parquet"]


def test_successive_reissues_can_empty_and_repopulate_silver_partition(
    spark, silver, zones, two_editions
):
    replace_reissued_files(
        silver,
        make_trips_df(spark, [trip("2023-04-01", source_file="z")]),
        two_editions,
        zones,
    )
    assert collect_multiset(silver.read(), "source_file", "pickup_month") == {
        ("february.parquet", 2): 1,
        ("z", 4): 1,
    }
    replace_reissued_files(
        silver, make_trips_df(spark, [trip(source_file="y")]), two_editions, zones
    )
    assert collect_multiset(silver.read(), "source_file", "pickup_month") == {
        ("february.parquet", 2): 1,
        ("y", 3): 1,
    }


def test_backfill_is_idempotent_and_matches_full_rebuild(spark, silver, zones):
    late_trips = [
        trip(pickup, source_file="late")
        for pickup in ("2023-03-15 10:00:00", "2023-04-01", "2009-02-01")
    ]
    for _ in range(2):
        backfill_months(silver, make_trips_df(spark, late_trips), zones)
    assert collect_multiset(silver.read()) == collect_multiset(
        make_silver_df(spark, zones, STORED_TRIPS + late_trips)
    )
    assert sorted(silver.edition().relocated) == [MARCH, APRIL]


def test_zone_rename_rewrites_only_affected_partitions(silver, zones):
    changes_df = rename_zones(silver, Zones(zones.rows.replace("Corvane", "Old Town")))
    assert collect_multiset(changes_df) == {
        ("Corvane", "Old Town", 2, 24.0, 2): 1,
        ("Esk", "Esk", 1, 12.0, 0): 1,
    }
    assert collect_multiset(silver.read(), "pickup_borough") == {
        ("Old Town",): 2,
        ("Esk",): 1,
    }
    assert list(silver.edition().relocated) == [MARCH]


def test_interrupted_or_repeated_upsert_matches_full_rebuild(spark, lake, zones):
    late_trips = [
        trip(source_file="late", trip_distance=0.01),
        trip("2023-04-01", source_file="late", pulocationid=77),
    ]
    daily_revenue = IncrementalDailyRevenue(lake)
    late_silver_df = make_silver_df(spark, zones, late_trips)
    daily_revenue.rebuild(make_silver_df(spark, zones, STORED_TRIPS))
    with killed_after(Table, "overwrite"):
        daily_revenue.upsert(late_silver_df)
    assert collect_multiset(daily_revenue.upsert(late_silver_df), "change_kind") == {
        ("kept",): 1,
        ("updated",): 1,
        ("inserted",): 1,
    }
    daily_revenue.upsert(late_silver_df)
    assert collect_multiset(daily_revenue.table.read()) == collect_multiset(
        DAILY_REVENUE.of(make_silver_df(spark, zones, STORED_TRIPS + late_trips))
    )


def test_zone_upsert_is_idempotent(lake, zones, tmp_path):
    table = lake.table("zones")
    revision_path = tmp_path / "revision.csv"
    revision_path.write_text("\r\n".join(ZONE_CSV_LINES), encoding="utf-8")
    table.overwrite(zones.rows)
    upsert_zones(table, str(revision_path))
    merged_rows = collect_multiset(table.read().drop("change_kind"))
    upsert_zones(table, str(revision_path))
    assert collect_multiset(table.read().drop("change_kind")) == merged_rows
    assert set(collect_multiset(table.read(), "change_kind")) == {
        ("unchanged",),
        ("not_in_revision",),
    }


def test_resolves_zone_names_as_of_pickup_with_out_of_order_snapshots(
    spark, lake, tmp_path
):
    csv_by_month = {
        1: "LocationID,Borough,Zone\n1,Old,a\n4,Kept,b",
        3: "zone,borough,locationid\na,New,1",
        5: "Zone\nx",
    }
    snapshot_paths = {
        datetime(2023, month, 15): tmp_path / f"{month}.csv" for month in csv_by_month
    }
    history = lake.table("zone_history")
    rejected_files = {}
    for snapshot_time in [*reversed(snapshot_paths), datetime(2023, 3, 15)]:
        snapshot_paths[snapshot_time].write_text(csv_by_month[snapshot_time.month])
        rejected_files |= record_lookup_snapshots(
            history, {snapshot_time: str(snapshot_paths[snapshot_time])}
        )
    assert rejected_files == {str(tmp_path / "5.csv"): ["LocationID", "Borough"]}

    trips_df = make_trips_df(
        spark,
        map(trip, ["2023-01-14", "2023-03-14 23:59:59", "2023-03-15", "2023-06-01"]),
    )
    enriched_df = add_zone_names_as_of_pickup(trips_df, history.read())
    assert collect_multiset(enriched_df, "pickup_borough", "dropoff_borough") == {
        (None, None): 1,
        ("Old", "Kept"): 1,
        ("New", "Kept"): 2,
    }
