"""Tests for layout optimizations, which rewrite a table's files without changing its rows."""

from datetime import datetime
from unittest import mock

import pytest
from pyspark.sql.functions import xxhash64

from meterlake.dataset import Dataset
from meterlake.layout.clustering import cluster
from meterlake.layout.compaction import RowCountMismatchError, compact
from meterlake.layout.optimize import (
    benchmark_layouts,
    measure_median_millis,
    optimize_silver,
)
from meterlake.layout.queries import table_layout_stats
from meterlake.layout.skipping import record_file_ranges, scan_window
from meterlake.layout.stats import (
    describe_partitions,
    get_partition_sizes,
    get_table_size,
)
from meterlake.sql_views import VALID_TRIPS_SQL
from meterlake.storage.table import Table, changed_partitions
from meterlake.trips import MONTH_COLUMNS, PICKUP
from tests.builders import (
    collect_multiset,
    list_data_files,
    make_dirty_trips,
    make_silver_df,
    trip,
)
from tests.comparison import assert_matches_sql
from tests.faults import unreadable


@pytest.fixture
def table(lake):
    return lake.table("readings")


def count_rows_per_file(table):
    return [
        row["count"]
        for row in table.read_files().groupBy("_metadata.file_path").count().collect()
    ]


def test_partition_stats_match_data_files(spark, lake, zones):
    trips = [trip("2023-01-01"), trip("2023-01-31 23:59:59"), trip("2023-01-09")]
    files = list_data_files(
        lake.silver.overwrite(
            make_silver_df(spark, zones, trips), MONTH_COLUMNS
        ).location
    )
    pickup_range = datetime(2023, 1, 1), datetime(2023, 1, 31, 23, 59, 59)
    size = len(files), sum(file.stat().st_size for file in files)
    assert collect_multiset(describe_partitions(lake.silver)) == {
        (2023, 1, 3, *pickup_range, *size): 1
    }


def test_layout_stats_include_every_month(spark, odd_dir):
    stats_df = table_layout_stats(spark, odd_dir).filter(
        "num_files > 0 AND size_bytes > 100 * num_files"
    )
    expected_sql = f"""SELECT pickup_year, pickup_month, count(*) AS row_count, min({PICKUP}) AS min_pickup,
                   max({PICKUP}) AS max_pickup FROM {VALID_TRIPS_SQL} GROUP BY ALL"""
    assert_matches_sql(stats_df.drop("num_files", "size_bytes"), expected_sql, odd_dir)


def test_median_timing_excludes_warmup_run(spark):
    with mock.patch("meterlake.layout.optimize.time") as mock_time:
        mock_time.perf_counter.side_effect = [0, 90, 0, 1, 0, 7, 0, 2]
        assert measure_median_millis(lambda: spark.range(1), repeats=3) == 2000


class TestCompaction:
    def test_is_noop_for_empty_table(self, spark, table):
        table.overwrite(spark.range(0).selectExpr("id", "'a' AS part"), ["part"])
        assert (compact(table), get_table_size(table)) == ([], (0, 0))

    def test_compacts_only_fragmented_partitions_and_is_idempotent(self, spark, table):
        df = spark.range(100, numPartitions=5).selectExpr(
            "id % 7 AS x", "if(id = 0, 'whole', 'split') AS part"
        )
        original_version = table.overwrite(df, ["part"])
        assert compact(table) == ["part=split"]
        assert [size.files for size in get_partition_sizes(table).values()] == [1, 1]
        assert (
            collect_multiset(spark.table(table.name))
            == collect_multiset(table.read_files(original_version))
            == collect_multiset(df)
        )
        assert compact(table) == []

    def test_compacts_large_partition_to_target_file_size(self, spark, table):
        table.overwrite(
            spark.range(48_000, numPartitions=24).select(xxhash64("id").alias("x"))
        )
        compact(table, target_bytes=get_table_size(table).bytes // 2)
        assert count_rows_per_file(table) == [24_000, 24_000]


class TestClustering:
    def test_colocates_rows_by_both_columns(self, spark, table):
        table.overwrite(
            spark.range(4096).selectExpr(
                "id % 64 AS x", "format_string('%02d', id * 37 % 4096 div 64) y"
            )
        )
        cluster(table, ["x", "y"], min_files_per_partition=16)
        clustered_df = table.read_files().select("x", "y", "_metadata.file_path")
        for condition in ("x = 20", "y = '20'"):
            assert (
                clustered_df.filter(condition).select("file_path").distinct().count()
                <= 8
            )

    def test_colocates_rare_value_in_skewed_column(self, spark, table):
        table.overwrite(
            spark.range(8000).selectExpr(
                "id AS x", "if(id % 100 = 0, 'rare', 'common') AS y"
            )
        )
        cluster(table, ["x", "y"], min_files_per_partition=16)
        assert (
            table.read_files()
            .filter("y = 'rare'")
            .select("_metadata.file_path")
            .distinct()
            .count()
            <= 4
        )

    def test_distributes_skewed_key_across_files(self, spark, table):
        table.overwrite(
            spark.range(9000).selectExpr("if(id % 3 = 0, id, NULL) AS x", "'same' AS y")
        )
        cluster(table, ["x", "y"], min_files_per_partition=9)
        counts = count_rows_per_file(table)
        assert sum(counts) == 9000 and max(counts) < 1500

    def test_splits_highly_compressible_data_across_sort_tasks(self, spark, table):
        original_version = table.overwrite(
            spark.range(9000).selectExpr("id % 3 AS x", "'same' AS y")
        )
        cluster(table, ["x", "y"], target_rows=1000)
        assert max(count_rows_per_file(table)) < 1500
        assert collect_multiset(table.read()) == collect_multiset(
            table.read_files(original_version)
        )

    def test_row_count_mismatch_aborts_commit(self, spark, table, monkeypatch):
        original_version = table.overwrite(spark.range(10))
        original_stage = Table.stage
        monkeypatch.setattr(
            Table,
            "stage",
            lambda self, df, partition_by: original_stage(
                self, df.filter("id > 0"), partition_by
            ),
        )
        with pytest.raises(RowCountMismatchError):
            cluster(table, ["id"])
        assert table.edition().number == original_version.number


def test_scan_window_skips_non_matching_files(spark, lake, zones):
    matching_trips = [trip("2023-03-10"), trip("2023-03-11 23:59:59")]
    other_trips = [
        trip("2023-03-09 23:59:59"),
        trip("2023-03-12"),
        trip("2023-03-10", pulocationid=77),
        trip("2023-04-10"),
    ]
    one_per_file_df = make_silver_df(
        spark, zones, matching_trips + other_trips
    ).repartitionByRange(6, PICKUP, "pulocationid")
    lake.silver.overwrite(one_per_file_df, MONTH_COLUMNS)
    record_file_ranges(lake.silver)
    lake.silver.append(make_silver_df(spark, zones, [trip("2023-03-11")]))

    for borough, expected in [("Corvane", 3), (None, 4)]:
        window_df = scan_window(
            lake.silver, datetime(2023, 3, 10), datetime(2023, 3, 12), borough
        )
        assert window_df.count() == len(window_df.inputFiles()) == expected
    assert (
        scan_window(lake.silver, datetime(2023, 4, 1), datetime(2023, 4, 2)).collect()
        == []
    )


def test_file_ranges_are_refreshed_only_for_changed_partitions(spark, lake, zones):
    lake.silver.overwrite(
        make_silver_df(spark, zones, [trip("2023-02-05"), trip()]), MONTH_COLUMNS
    )
    record_file_ranges(lake.silver)
    lake.silver.append(make_silver_df(spark, zones, [trip("2023-03-20")]))
    with unreadable(lake.silver.partitions()["pickup_year=2023/pickup_month=2"]):
        assert record_file_ranges(lake.silver) == ["pickup_year=2023/pickup_month=3"]
        assert (
            len(
                scan_window(
                    lake.silver, datetime(2023, 2, 10), datetime(2023, 3, 16)
                ).inputFiles()
            )
            == 1
        )


def test_optimize_silver_reduces_file_count_and_preserves_data(spark, lake, zones):
    silver_df = make_silver_df(spark, zones, make_dirty_trips(600, ["a"], seed=7))
    lake.silver.overwrite(silver_df.repartition(8), MONTH_COLUMNS)
    report = optimize_silver(lake.silver)
    assert report.size_after.files < report.size_before.files
    assert collect_multiset(lake.silver.read()) == collect_multiset(silver_df)


def test_optimize_silver_rewrites_only_changed_partitions(spark, lake, zones):
    lake.silver.overwrite(
        make_silver_df(spark, zones, [trip("2023-02-05"), trip()]), MONTH_COLUMNS
    )
    optimize_silver(lake.silver)
    lake.silver.append(make_silver_df(spark, zones, [trip()]))
    fingerprints_before = lake.silver.stamps()
    optimize_silver(lake.silver)
    assert changed_partitions(lake.silver.stamps(), since=fingerprints_before) == [
        "pickup_year=2023/pickup_month=3"
    ]


def test_benchmark_shows_clustering_reduces_bytes_read_for_selective_query(
    spark, lake, sample_dir
):
    lake.silver.overwrite(
        Dataset(spark, sample_dir).named_trips().repartition(4), MONTH_COLUMNS
    )
    results_df = benchmark_layouts(
        lake.silver, datetime(2023, 3, 31), datetime(2023, 4, 2), "Corvane", repeats=1
    )
    metrics = {(row.query, row.layout): row for row in results_df.collect()}
    assert [
        metrics["full_aggregate", layout].files_read
        for layout in ("as_found", "compacted")
    ] == [24, 6]
    assert [
        metrics["selective_window", layout].files_read
        for layout in ("as_found", "compacted")
    ] == [8, 2]
    assert (
        metrics["selective_window", "clustered"].bytes_read
        < metrics["selective_window", "compacted"].bytes_read
    )
    aggregate_metrics = metrics["full_aggregate", "compacted"]
    assert 0 < aggregate_metrics.bytes_read < aggregate_metrics.file_bytes / 4
