"""Streaming jobs neither lose nor duplicate rows across failures, restarts and late-arriving data."""

import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterlake.plans.bronze import get_schema_tracker
from meterlake.storage.table import Table
from meterlake.streaming.dedup import append_deduplicated
from meterlake.streaming.demand import maintain_rolling_demand
from meterlake.streaming.ingest import ingest_new_files
from meterlake.streaming.layers import (
    append_to_silver,
    stream_appended_rows,
    maintain_daily_revenue,
)
from meterlake.streaming.monitors import (
    summarize_lateness_by_file,
    monitor_quality,
    record_lateness,
)
from meterlake.streaming.replay import replay_table
from meterlake.trips import MONTH_COLUMNS, PICKUP
from tests.builders import (
    CURRENT_SCHEMA,
    DELIVERIES_SCHEMA,
    LATE_SCHEMA,
    LEGACY_SCHEMA,
    collect_multiset,
    list_data_files,
    delivery,
    make_trips_df,
    make_silver_df,
    trip,
    write_trip_file,
)
from tests.faults import killed_after, unreadable


@pytest.fixture
def send(spark, landing):
    """Return a function that adds trips to a shared stream as a new micro-batch and returns the stream."""
    stream_df = (
        spark.readStream.schema(make_trips_df(spark, []).schema)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(landing))
    )

    def add_batch(*trips):
        pq.write_table(
            pa.Table.from_pylist(trips, CURRENT_SCHEMA),
            landing / f"{len(os.listdir(landing))}.parquet",
        )
        return stream_df

    return add_batch


class TestIngest:
    @pytest.mark.parametrize("step", ["stage", "add_partitions"])
    def test_ingests_each_file_exactly_once_after_crash(
        self, spark, lake, landing, step
    ):
        write_trip_file(landing / "a.parquet", [trip(), trip()])
        write_trip_file(landing / "b.parquet", [trip()], LEGACY_SCHEMA)
        with killed_after(Table, step):
            ingest_new_files(lake.bronze, str(landing), files_per_batch=1)
        ingest_new_files(lake.bronze, str(landing), files_per_batch=1)
        assert collect_multiset(spark.table(lake.bronze.name), "source_file") == {
            ("a.parquet",): 2,
            ("b.parquet",): 1,
        }

    def test_glob_characters_in_file_names_do_not_duplicate_rows(self, lake, landing):
        file_names = ["a.parquet", "b [1].parquet", "c {2}.parquet"]
        for name in file_names:
            write_trip_file(landing / name, [trip()])
        ingest_new_files(lake.bronze, str(landing))
        assert collect_multiset(lake.bronze.read(), "source_file") == {
            (name,): 1 for name in file_names
        }
        with pytest.raises(ValueError, match="glob pattern"):
            stream_appended_rows(lake.bronze)

    def test_ingests_late_file_with_old_mtime_and_new_column(
        self, spark, lake, landing
    ):
        write_trip_file(landing / "b.parquet", [trip()])
        assert ingest_new_files(lake.bronze, str(landing)) == ["b.parquet"]
        write_trip_file(
            landing / "a.parquet", [trip(booking_channel="app")], LATE_SCHEMA
        )
        write_trip_file(landing / "empty.parquet", [])
        os.utime(landing / "a.parquet", (1e9, 1e9))
        assert ingest_new_files(lake.bronze, str(landing)) == ["a.parquet"]
        assert ingest_new_files(lake.bronze, str(landing)) == []
        assert collect_multiset(spark.table(lake.bronze.name), "booking_channel") == {
            (None,): 1,
            ("app",): 1,
        }
        assert (
            "booking_channel"
            in get_schema_tracker(spark, lake.bronze.edition()).schema().names
        )


class TestSilver:
    def test_written_but_uncommitted_batch_is_appended_once(self, lake, zones, send):
        with killed_after(Table, "append"):
            append_to_silver(
                send(trip(), trip(), trip(fare_amount=0.0)), zones, lake.silver
            )
        append_to_silver(send(trip("2023-01-01")), zones, lake.silver)
        assert collect_multiset(lake.silver.read(), "pickup_month") == {
            (3,): 2,
            (1,): 1,
        }

    def test_processes_bronze_loads_incrementally(self, lake, landing, zones):
        for name in ("a.parquet", "b.parquet"):
            write_trip_file(landing / name, [trip(), trip(None)])
            ingest_new_files(lake.bronze, str(landing))
            append_to_silver(stream_appended_rows(lake.bronze), zones, lake.silver)
        assert collect_multiset(lake.silver.read(), "delivery") == {
            ("a.parquet",): 1,
            ("b.parquet",): 1,
        }

    def test_new_stream_rejects_table_built_by_batch_job(
        self, spark, lake, zones, send
    ):
        lake.silver.overwrite(make_silver_df(spark, zones, [trip()]), MONTH_COLUMNS)
        with pytest.raises(ValueError, match="batch job"):
            append_to_silver(send(trip()), zones, lake.silver)


@pytest.mark.parametrize("name", ["plain", "like [a] pattern"])
def test_replays_multi_file_table_exactly_once(spark, lake, landing, name):
    for stem in ("a", "b", "c", name):
        pq.write_table(
            pa.Table.from_pylist([trip()], CURRENT_SCHEMA), landing / f"{stem}.parquet"
        )
    monitor_quality(
        replay_table(spark, str(landing), batches=2), lake.table("rule_failures")
    )
    assert set(collect_multiset(lake.table("rule_failures").read(), "total_rows")) == {
        (4,)
    }


def test_daily_revenue_is_idempotent_and_updates_past_days(lake, zones, send):
    table = lake.table("daily_revenue")
    with killed_after(Table, "overwrite"):
        maintain_daily_revenue(
            send(trip("2023-01-01"), trip("2023-06-30")), zones, table
        )
    maintain_daily_revenue(send(trip("2023-01-01", total_amount=0.01)), zones, table)
    assert set(collect_multiset(table.read(), "trip_date", "total_revenue")) == {
        (datetime(2023, 1, 1), 12.01),
        (datetime(2023, 6, 30), 12.0),
    }


def test_rolling_demand_is_idempotent_and_spans_month_boundary(lake, send):
    table = lake.table("demand")
    with killed_after(Table, "replace_partitions"):
        maintain_rolling_demand(send(trip("2023-02-28 23:59:59")), table)
    maintain_rolling_demand(send(trip("2023-03-01 00:44:59")), table)
    counts = [
        (f"{row.window_start:%H:%M}", row.total_trips)
        for row in table.read().orderBy("window_start").collect()
    ]
    assert counts == [
        ("23:00", 1),
        ("23:15", 1),
        ("23:30", 1),
        ("23:45", 2),
        ("00:00", 1),
        ("00:15", 1),
        ("00:30", 1),
    ]


def test_late_row_rewrites_only_its_day_partition_and_old_files_expire(lake, send):
    table = lake.table("demand")
    maintain_rolling_demand(send(trip("2023-03-14 10:00"), trip()), table)
    with unreadable(table.partitions()["window_day=2023-03-14"]):
        send(trip())
        maintain_rolling_demand(send(trip()), table, editions_kept=1)
    assert collect_multiset(table.read(), "total_trips") == {(1,): 4, (3,): 4}
    assert len(list_data_files(table.root)) == 2


def test_deduplication_reads_only_day_partitions_in_batch(lake, send):
    table = lake.table("distinct_trips")
    append_deduplicated(send(trip("2023-03-14"), trip(None), trip()), table, "feed")
    with unreadable(
        *(table.partitions()[f"pickup_day={day}"] for day in (0, 20230314))
    ):
        append_deduplicated(send(trip(), trip(vendorid=2)), table, "feed")
    assert collect_multiset(table.read(), "pickup_day") == {
        (0,): 1,
        (20230314,): 1,
        (20230315,): 2,
    }


def test_deduplicates_across_restarts_regardless_of_event_time(lake, send):
    table = lake.table("distinct_trips")
    trips = [trip(), trip(None), trip("2009-01-01")]
    with killed_after(Table, "append"):
        append_deduplicated(send(*trips, *trips), table, "feed")
    redelivered_trips = [row | {"source_file": "again.parquet"} for row in trips]
    append_deduplicated(
        send(*redelivered_trips, trip(None, store_and_fwd_flag="n")), table, "feed"
    )
    assert collect_multiset(table.read(), PICKUP) == {
        (datetime(2023, 3, 15, 10),): 1,
        (None,): 2,
        (datetime(2009, 1, 1),): 1,
    }


def test_quality_monitor_aggregates_file_across_batches_and_alerts_above_five_percent(
    lake, send
):
    metrics_table = lake.table("rule_failures")
    send(trip(fare_amount=None), trip(trip_distance=0.0), trip(trip_distance=-1.0))
    monitor_quality(send(*[trip()] * 17), metrics_table)
    failures_df = metrics_table.read().filter("failing_rows > 0")
    assert collect_multiset(failures_df, "rule_name", "total_rows", "alert") == {
        ("fare", 20, False): 1,
        ("distance", 20, True): 1,
    }


def test_lateness_persists_across_restarts_and_treats_simultaneous_arrivals_independently(
    spark, lake, send
):
    deliveries = [
        delivery("a", "2023-04-01"),
        delivery("b", "2023-04-01"),
        delivery("c", "2023-05-01"),
    ]
    deliveries_df = make_trips_df(spark, deliveries, DELIVERIES_SCHEMA)
    lateness_table = lake.table("lateness")
    with killed_after(Table, "append"):
        record_lateness(
            send(trip("2023-03-04", source_file="a")), deliveries_df, lateness_table
        )
    late_trips = [
        trip(pickup, source_file="c")
        for pickup in ("2023-03-04", "2023-02-01", "2023-01-31 23:59:59")
    ]
    record_lateness(
        send(trip("2023-01-01", source_file="b"), *late_trips),
        deliveries_df,
        lateness_table,
    )
    assert set(collect_multiset(summarize_lateness_by_file(lateness_table.read()))) == {
        ("a", 1, None, 0, 0, 0),
        ("b", 1, None, 0, 0, 0),
        ("c", 3, datetime(2023, 3, 4), 2, 1, 31 * 86400 + 1),
    }
