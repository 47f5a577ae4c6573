"""Tests for the bronze, silver and gold batch jobs, individually and end to end."""

from datetime import datetime
from pathlib import Path

import pytest

from meterlake.operators.joins import DuplicateKeyError
from meterlake.plans import reports
from meterlake.plans.bronze import AUDIT_COLUMNS, rebuild_bronze, reingest
from meterlake.plans.gold import DAILY_REVENUE, GOLD_TABLES, publish_gold_table
from meterlake.plans.raw_to_gold import run_raw_to_gold, summarize_run
from meterlake.plans.silver import build_silver
from meterlake.plans.uploads import load_readable_files
from meterlake.storage.schemas import SchemaMismatchError
from meterlake.storage.table import Table
from meterlake.streaming.ingest import ingest_new_files
from tests.builders import (
    LATE_SCHEMA,
    LEGACY_SCHEMA,
    NO_FEE_SCHEMA,
    collect_multiset,
    list_data_files,
    make_dirty_trips,
    make_silver_df,
    trip,
    write_trip_file,
)
from tests.faults import killed_after


@pytest.fixture
def drifting(landing):
    """Return a landing directory with five trips (three valid) across three schemas, plus an unrelated CSV file."""
    legacy_trips = [
        trip("2023-01-05", passenger_count=passenger_count)
        for passenger_count in (2.7, 6.5)
    ]
    write_trip_file(
        landing / "january.parquet",
        [*legacy_trips, trip("2023-01-06", pulocationid=1 << 32)],
        LEGACY_SCHEMA,
    )
    write_trip_file(landing / "february.parquet", [trip("2023-02-05")], NO_FEE_SCHEMA)
    write_trip_file(
        landing / "march.parquet",
        [trip(airport_fee=1.75)],
        airport_fee="Airport_fee",
        vendorid="VendorID",
    )
    (landing / "notes.csv").write_text("not,trips\n")
    return str(landing)


class TestBronze:
    def test_ingests_all_schemas_losslessly_with_audit_columns(self, lake, drifting):
        assert reingest(lake.bronze, drifting) == {1: 3, 2: 1, 3: 1}
        audited_df = lake.bronze.read().dropna(subset=list(AUDIT_COLUMNS))
        assert set(
            collect_multiset(
                audited_df,
                "source_file",
                "passenger_count",
                "airport_fee",
                "_rescued_data",
            )
        ) == {
            ("january.parquet", 2.7, 0.0, None),
            ("january.parquet", 6.5, 0.0, None),
            ("january.parquet", 1.0, 0.0, '{"pulocationid":4294967296}'),
            ("february.parquet", 1.0, None, None),
            ("march.parquet", 1.0, 1.75, None),
        }

    def test_rebuild_replaces_rows_schema_and_checkpoint(
        self, lake, drifting, tmp_path
    ):
        (tmp_path / "earlier").mkdir()
        write_trip_file(
            tmp_path / "earlier" / "old.parquet",
            [trip(booking_channel="app")],
            LATE_SCHEMA,
        )
        ingest_new_files(lake.bronze, str(tmp_path / "earlier"))
        version = rebuild_bronze(lake.bronze, drifting)
        assert "booking_channel" not in version.schema.names
        assert lake.files.names(version.progress_folder) == ["schema"]
        assert ingest_new_files(lake.bronze, drifting) == []
        assert lake.bronze.read().count() == 5

    def test_reingest_deletes_old_data_and_checkpoints_but_keeps_unrelated_files(
        self, lake, drifting
    ):
        ingest_new_files(lake.bronze, drifting)
        root = Path(lake.bronze.root.removeprefix("file:"))
        old_files = list_data_files(lake.bronze.root)
        (root / "notes.txt").write_text("not bronze's")
        reingest(lake.bronze, drifting)
        assert lake.bronze.edition_numbers() == [2] and not old_files & list_data_files(
            lake.bronze.root
        )
        assert not {"offsets", "commits", "sources"} & {
            path.name for path in root.rglob("*")
        }
        assert (root / "notes.txt").exists()

    def test_failed_uploads_are_skipped_until_readable(self, lake, landing):
        write_trip_file(landing / "good.parquet", [trip()])
        # Simulate failed uploads with an empty file and a truncated file.
        (landing / "none.parquet").touch()
        (landing / "torn.parquet").write_bytes(
            (landing / "good.parquet").read_bytes()[:900]
        )
        first_load_df = load_readable_files(lake.bronze, str(landing))
        write_trip_file(landing / "none.parquet", [trip(), trip()])
        (landing / "good.parquet").write_bytes(b"a loaded file is not opened again")
        second_load_df = load_readable_files(lake.bronze, str(landing))
        assert [row.status for row in first_load_df.orderBy("file_name").collect()] == [
            "loaded",
            "empty",
            "unreadable",
        ]
        assert [
            row.status for row in second_load_df.orderBy("file_name").collect()
        ] == ["loaded", "loaded", "unreadable"]
        assert collect_multiset(lake.bronze.read(), "source_file") == {
            ("good.parquet",): 1,
            ("none.parquet",): 2,
        }

    def test_rebuild_raises_when_directory_has_no_trip_files(self, lake, landing):
        (landing / "notes.csv").write_text("not,trips\n")
        with pytest.raises(FileNotFoundError, match="no trip files"):
            rebuild_bronze(lake.bronze, str(landing))


def test_build_silver_reports_row_counts_and_registers_partitions(
    spark, lake, drifting, zones
):
    rebuild_bronze(lake.bronze, drifting)
    report = build_silver(lake.bronze, lake.silver, zones)
    assert (report.bronze_rows, report.rows_after["locations"], report.silver_rows) == (
        5,
        4,
        3,
    )
    assert report.partitions == [
        f"pickup_year=2023/pickup_month={month}" for month in (1, 2, 3)
    ]
    assert [
        name for (name,) in spark.sql(f"SHOW PARTITIONS {lake.silver.name}").collect()
    ] == report.partitions
    assert collect_multiset(
        lake.silver.read(),
        "passenger_count",
        "trip_duration_min",
        "pickup_zone",
        "dropoff_borough",
    ) == {
        (2, 12.0, "Quay", "Esk"): 1,
        (1, 12.0, "Quay", "Esk"): 2,
    }


class TestGold:
    @pytest.mark.parametrize("name", GOLD_TABLES)
    def test_merged_partial_aggregates_match_full_aggregation(self, spark, zones, name):
        silver_df = make_silver_df(
            spark, zones, make_dirty_trips(300, ["a", "b", "c"], seed=5)
        )
        rollup = GOLD_TABLES[name]
        assert collect_multiset(
            rollup.merged(rollup.sums(silver_df, per=["source_file", "pickup_month"]))
        ) == collect_multiset(rollup.of(silver_df))

    def test_durations_are_averaged_before_rounding(self, spark, zones):
        silver_df = make_silver_df(
            spark, zones, [trip(minutes=1 / 60), trip(minutes=2 / 60)]
        )
        assert collect_multiset(
            DAILY_REVENUE.of(silver_df), "trip_date", "avg_duration_min"
        ) == {(datetime(2023, 3, 15), 0.03): 1}

    @pytest.mark.parametrize("reading", [1e17, 1e300])
    def test_aggregations_handle_extreme_values(self, spark, zones, reading):
        extreme_values = dict.fromkeys(
            ("trip_distance", "fare_amount", "tip_amount", "total_amount"), reading
        )
        silver_df = make_silver_df(spark, zones, [trip(), trip(**extreme_values)])
        gold_dfs = {name: rollup.of(silver_df) for name, rollup in GOLD_TABLES.items()}
        assert all(df.first().total_trips == 2 for df in gold_dfs.values())
        assert gold_dfs["daily_revenue"].first().avg_distance_miles == pytest.approx(
            reading / 2
        )
        assert reports.payment_split(
            gold_dfs["payment_analysis"]
        ).first().total_revenue == pytest.approx(reading)

    def test_payment_split_matches_hand_computed_values(self, spark):
        gold_df = spark.createDataFrame(
            [
                ("Cash", 1, 10.1, 4.0),
                ("Cash", 3, 20.2, 1.01),
                ("Cash", 6, 0.7, None),
                (None, 2, 5.0, None),
            ],
            "payment_label string, total_trips bigint, total_revenue double, avg_tip double",
        )
        # The unweighted mean tip is 5.01 / 2; the trip-weighted mean is 7.03 / 4.
        assert collect_multiset(reports.payment_split(gold_df)) == {
            ("Cash", 10, 31.0, 2.51, 1.76): 1,
            (None, 2, 5.0, None, None): 1,
        }

    def test_zones_are_written_to_one_file_in_descending_revenue_order(
        self, spark, lake, zones
    ):
        trips = [
            trip(pulocationid=zone, total_amount=amount)
            for zone, amount in [(1, 5.0), (4, 9.0), (77, 9.0)]
        ]
        gold_df = publish_gold_table(
            lake, "zone_performance", make_silver_df(spark, zones, trips)
        ).read()
        assert len(gold_df.inputFiles()) == 1
        assert [row.total_revenue for row in gold_df.collect()] == [9.0, 9.0, 5.0]
        assert collect_multiset(
            reports.top_zones(gold_df, k=2), "pickup_zone", "revenue_rank"
        ) == {("Airfield", 1): 1, (None, 2): 1}

    def test_publish_raises_on_schema_mismatch(self, spark, lake, zones):
        lake.table("hourly_demand").overwrite(spark.range(1))
        with pytest.raises(SchemaMismatchError):
            publish_gold_table(
                lake, "hourly_demand", make_silver_df(spark, zones, [trip()])
            )


class TestRun:
    def test_interrupted_run_resumes_and_new_run_rebuilds_tables(
        self, spark, lake, drifting, zones_csv
    ):
        with killed_after(Table, "stamps"):
            run_raw_to_gold(lake, drifting, zones_csv, "first")
        assert not spark.catalog.tableExists(lake.silver.name)
        with pytest.raises(ValueError, match="other inputs"):
            run_raw_to_gold(lake, f"{drifting}/other", zones_csv, "first")

        summary_df = summarize_run(
            lake, run_raw_to_gold(lake, drifting, zones_csv, "first")
        )
        assert set(collect_multiset(summary_df)) == {
            ("bronze", 1, 5),
            *[(name, 2, 3) for name in ("silver", *GOLD_TABLES)],
        }
        assert lake.bronze.edition().number == 1

        resumed_rows = collect_multiset(lake.table("daily_revenue").read())
        run_raw_to_gold(lake, drifting, zones_csv)
        assert lake.bronze.edition().number == 2
        assert collect_multiset(lake.table("daily_revenue").read()) == resumed_rows

    def test_duplicate_lookup_key_fails_run_before_any_write(
        self, lake, drifting, tmp_path
    ):
        (tmp_path / "twice.csv").write_text(
            "LocationID,Borough,Zone,service_zone\n1,a,b,c\n1,d,e,f\n"
        )
        with pytest.raises(DuplicateKeyError):
            run_raw_to_gold(lake, drifting, str(tmp_path / "twice.csv"))
        assert lake.tables() == []
