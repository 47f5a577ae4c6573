"""Tests that an incremental refresh matches a full rebuild and processes only changed data."""

import pytest

from meterlake.corrections.refresh import (
    RefreshReport,
    refresh,
    refresh_gold,
    refresh_silver,
)
from meterlake.plans.bronze import rebuild_bronze
from meterlake.plans.gold import GOLD_TABLES
from meterlake.plans.silver import build_silver
from meterlake.storage.table import Table
from meterlake.streaming.ingest import ingest_new_files
from meterlake.trips import MONTH_COLUMNS
from tests.builders import (
    DELIVERIES_SCHEMA,
    LATE_SCHEMA,
    collect_multiset,
    delivery,
    make_trips_df,
    make_dirty_trips,
    make_silver_df,
    trip,
    write_trip_file,
)
from tests.faults import killed_after

MARCH = "pickup_year=2023/pickup_month=3"
APRIL = "pickup_year=2023/pickup_month=4"


@pytest.fixture
def built(lake, landing, zones):
    """Return a lakehouse with bronze and silver fully rebuilt from one February trip and one March trip."""
    write_trip_file(landing / "february.parquet", [trip("2023-02-05")])
    write_trip_file(landing / "march 1.parquet", [trip()])
    rebuild_bronze(lake.bronze, str(landing))
    build_silver(lake.bronze, lake.silver, zones)
    return lake


def assert_gold_matches_full_rebuild(lake):
    for name, rollup in GOLD_TABLES.items():
        assert collect_multiset(lake.table(name).read()) == collect_multiset(
            rollup.of(lake.silver.read())
        )


def test_new_files_propagate_to_gold_without_rewriting_silver_files(
    lake, landing, zones
):
    write_trip_file(
        landing / "first.parquet", make_dirty_trips(200, ["first.parquet"], seed=6)
    )
    assert len(refresh(lake, str(landing), zones).summed_months) == 6
    files_before = set(lake.silver.read().inputFiles())
    count_before = lake.silver.read().count()

    write_trip_file(
        landing / "late.parquet",
        [trip(booking_channel="app"), trip("2023-05-01", fare_amount=0.0)],
        LATE_SCHEMA,
    )
    assert refresh(lake, str(landing), zones) == RefreshReport(
        ["late.parquet"], ["late.parquet"], [MARCH]
    )
    assert files_before < set(lake.silver.read().inputFiles())
    assert collect_multiset(lake.silver.read(), "booking_channel") == {
        (None,): count_before,
        ("app",): 1,
    }
    assert_gold_matches_full_rebuild(lake)

    editions = [table.edition() for table in lake.tables()]
    assert refresh(lake, str(landing), zones) == RefreshReport([], [], [])
    assert [table.edition() for table in lake.tables()] == editions


def test_reissued_file_replaces_original_once_ingested(spark, built, landing, zones):
    deliveries_df = make_trips_df(
        spark,
        [delivery("mended.parquet", "2023-08-01", replaces="march 1.parquet")],
        DELIVERIES_SCHEMA,
    )
    assert refresh(built, str(landing), zones, deliveries_df).refined_files == []

    write_trip_file(landing / "mended.parquet", [trip("2023-04-01")])
    assert refresh(built, str(landing), zones, deliveries_df).summed_months == [
        MARCH,
        APRIL,
    ]
    assert collect_multiset(built.silver.read(), "source_file") == {
        ("february.parquet",): 1,
        ("mended.parquet",): 1,
    }
    assert sorted(built.silver.edition().relocated) == [MARCH, APRIL]
    assert_gold_matches_full_rebuild(built)


@pytest.mark.parametrize("step", ["record_absorbed", "append"])
def test_file_is_appended_exactly_once_after_interruption(built, landing, zones, step):
    write_trip_file(landing / "march 2.parquet", [trip(), trip()])
    ingest_new_files(built.bronze, str(landing))
    with killed_after(Table, step):
        refresh_silver(built, zones)
    assert refresh_silver(built, zones) == ["march 2.parquet"]
    assert collect_multiset(built.silver.read(), "pickup_month") == {(2,): 1, (3,): 3}


def test_gold_refresh_recovers_from_crash_between_aggregation_and_table_writes(
    spark, lake, zones
):
    lake.silver.overwrite(
        make_silver_df(spark, zones, [trip(), trip("2023-04-01")]), MONTH_COLUMNS
    )
    with killed_after(Table, "overwrite"):
        refresh_gold(lake)
    assert not lake.table("daily_revenue").exists()
    assert refresh_gold(lake) == []
    assert_gold_matches_full_rebuild(lake)


def test_refresh_rejects_silver_without_source_file_lineage(spark, built, zones):
    built.silver.overwrite(
        make_silver_df(spark, zones, [trip()]), MONTH_COLUMNS, replace_schema=True
    )
    with pytest.raises(ValueError, match="does not say which files"):
        refresh_silver(built, zones)
