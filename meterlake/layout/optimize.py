"""Optimize the silver table's layout for its query patterns and benchmark the improvement."""

from __future__ import annotations

import logging
import statistics
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, when, zeroifnull

from meterlake.layout.clustering import cluster
from meterlake.layout.compaction import TARGET_FILE_BYTES, compact
from meterlake.layout.skipping import (
    list_files_in_window,
    record_file_ranges,
    scan_window,
)
from meterlake.layout.stats import StorageSize, list_files, get_table_size
from meterlake.session import create_small_df
from meterlake.sources.footers import with_scan_bytes
from meterlake.storage.files import Journal
from meterlake.storage.table import Table, changed_partitions
from meterlake.trips import PICKUP

log = logging.getLogger(__name__)

CLUSTER_COLUMNS = (PICKUP, "pickup_borough")
_CHECK_COLUMNS = ("pickup_borough", "fare_amount", "trip_distance")

# A single file spans the whole month and every borough; splitting on both columns takes at least four files.
MIN_FILES_PER_MONTH = 4


@dataclass(frozen=True)
class OptimizeReport:
    millis_before: float
    millis_after: float
    size_before: StorageSize
    size_after: StorageSize

    @property
    def percent_gained(self) -> float | None:
        return percent_gained(self.millis_before, self.millis_after)


class _QueryCost(NamedTuple):
    millis: float
    files: int
    bytes_read: int | None
    file_bytes: int


def percent_gained(before: float | None, after: float | None) -> float | None:
    return (
        round(100 * (before - after) / before, 1)
        if before and after is not None
        else None
    )


def check_query(silver: DataFrame) -> DataFrame:
    """Build a full-scan aggregation typical of the gold tables. Rewrites must not change its result."""
    return silver.groupBy("pickup_borough", "pickup_month").agg(
        count("*").alias("total_trips"),
        F.sum("fare_amount").alias("sum_fare"),
        avg("trip_distance").alias("avg_distance"),
    )


def measure_median_millis(build_query: Callable[[], DataFrame], repeats: int) -> float:
    """Return the median time in milliseconds to plan and execute a query over `repeats` runs.

    The query's output is discarded. An initial run warms up caches and compiled code and is not counted.
    """

    def time_query() -> float:
        start = time.perf_counter()
        build_query().write.format("noop").mode("append").save()
        return 1000 * (time.perf_counter() - start)

    time_query()
    return round(statistics.median(time_query() for _ in range(repeats)), 1)


def optimize_silver(
    silver: Table, target_bytes: int = TARGET_FILE_BYTES, repeats: int = 3
) -> OptimizeReport:
    """Compact the silver table and cluster it by pickup time and borough in a single rewrite.

    Monthly partitions whose files have not changed since the last call are skipped.
    """
    millis_before, size_before = _measure_check_query(silver, repeats)
    journal = Journal(silver.files, f"{silver.root}/_clustered")
    last_version = journal.last_number()
    if stale_partitions := changed_partitions(
        silver.stamps(), since=journal.read(last_version) if last_version else {}
    ):
        cluster(
            silver,
            CLUSTER_COLUMNS,
            target_bytes,
            MIN_FILES_PER_MONTH,
            only=stale_partitions,
        )
        record_file_ranges(silver)
        journal.write(last_version + 1, silver.stamps())
    millis_after, size_after = _measure_check_query(silver, repeats)
    report = OptimizeReport(millis_before, millis_after, size_before, size_after)
    log.info("%s: %s, %s%% gained", silver.name, report, report.percent_gained)
    return report


def benchmark_layouts(
    silver: Table,
    start: datetime,
    end: datetime,
    borough: str,
    target_bytes: int = TARGET_FILE_BYTES,
    repeats: int = 3,
) -> DataFrame:
    """Compact and then cluster the silver table, benchmarking two queries on each of the three layouts.

    One query aggregates the full table; the other selects one borough's trips from `start` to `end`. `bytes_read`
    counts the footers plus the required column chunks of the row groups that cannot be skipped; it is null on
    storage that PyArrow cannot access. `file_bytes` is the total size of the opened files. Timings are medians
    of warm runs, and improvements are relative to the original layout.
    """

    def measure_aggregate() -> _QueryCost:
        millis = measure_median_millis(partial(check_query, silver.read()), repeats)
        return _compute_query_cost(millis, list_files(silver), _CHECK_COLUMNS, {})

    def measure_window() -> _QueryCost:
        record_file_ranges(silver)
        millis = measure_median_millis(
            partial(scan_window, silver, start, end, borough), repeats
        )
        files_df = list_files_in_window(silver, start, end, borough)
        return _compute_query_cost(
            millis, files_df, silver.edition().schema.names, {"pickup_borough": borough}
        )

    benchmarks = {
        "full_aggregate": measure_aggregate,
        "selective_window": measure_window,
    }
    rewrites = {
        "as_found": lambda: None,
        "compacted": lambda: compact(silver, target_bytes),
        "clustered": lambda: cluster(
            silver, CLUSTER_COLUMNS, target_bytes, MIN_FILES_PER_MONTH
        ),
    }
    results, baselines = [], {}
    for layout, rewrite in rewrites.items():
        rewrite()
        for query_name, measure in benchmarks.items():
            cost = measure()
            baseline = baselines.setdefault(query_name, cost)
            gains = percent_gained(baseline.millis, cost.millis), percent_gained(
                baseline.bytes_read, cost.bytes_read
            )
            results.append((layout, query_name, *cost, *gains))
    return create_small_df(
        silver.spark,
        results,
        "layout string, query string, median_millis double, files_read bigint, bytes_read bigint, file_bytes bigint, "
        "time_gained_pct double, bytes_gained_pct double",
    )


def _measure_check_query(silver: Table, repeats: int) -> tuple[float, StorageSize]:
    return measure_median_millis(
        partial(check_query, silver.read()), repeats
    ), get_table_size(silver)


def _compute_query_cost(
    millis: float,
    files_df: DataFrame,
    columns: Sequence[str],
    equality_filters: Mapping[str, str],
) -> _QueryCost:
    all_bytes_known = count("bytes") == count("*")
    totals = (
        count("*"),
        when(all_bytes_known, zeroifnull(F.sum("bytes"))),
        zeroifnull(F.sum("length")),
    )
    return _QueryCost(
        millis,
        *with_scan_bytes(files_df.select("path", "length"), columns, equality_filters)
        .agg(*totals)
        .first(),
    )
