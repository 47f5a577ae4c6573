"""File-level data skipping for time-window queries on the silver table.

Spark uses Parquet min/max statistics for strings, numbers and dates, but not for TIMESTAMP_NTZ columns, even
though the query plan lists those filters as pushed down. Clustering by pickup time would not help on its own, so
each file's pickup range is stored in a small sidecar table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col

from meterlake.functions.times import wall_clock
from meterlake.layout.stats import list_files
from meterlake.plans.silver import month_range_filter, trips_in_window
from meterlake.storage.summaries import refresh_summary
from meterlake.storage.table import Table
from meterlake.trips import MONTH_COLUMNS, PICKUP


def get_file_ranges_table(silver: Table) -> Table:
    return silver.beside("file_ranges")


def record_file_ranges(silver: Table) -> list[str]:
    """Store the min and max pickup time per file and borough. Read only changed partitions and return their names."""

    def compute_ranges(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*MONTH_COLUMNS, "_metadata.file_path", "pickup_borough")
        return grouped.agg(
            F.min(PICKUP).alias("first_pickup"), F.max(PICKUP).alias("last_pickup")
        )

    return refresh_summary(silver, get_file_ranges_table(silver), compute_ranges)


def scan_window(
    silver: Table, start: datetime, end: datetime, borough: str | None = None
) -> DataFrame:
    """Return trips with a pickup time in [`start`, `end`), optionally filtered by borough."""
    if not get_file_ranges_table(silver).exists():
        return trips_in_window(silver.read(), start, end, borough)
    paths = [
        row.path for row in list_files_in_window(silver, start, end, borough).collect()
    ]
    return trips_in_window(
        silver.read_folders(silver.edition(), paths), start, end, borough
    )


def list_files_in_window(
    silver: Table, start: datetime, end: datetime, borough: str | None = None
) -> DataFrame:
    """Return the `path` and `length` of each file that `scan_window` reads once ranges have been recorded.

    Files are immutable, so recorded ranges never go stale. Files added later have no range and are not skipped.
    """
    overlaps = (col("first_pickup") < wall_clock(end)) & (
        col("last_pickup") >= wall_clock(start)
    )
    if borough is not None:
        overlaps &= col("pickup_borough").eqNullSafe(borough)
    file_overlap_df = (
        get_file_ranges_table(silver)
        .read_files()
        .groupBy("file_path")
        .agg(bool_or(overlaps).alias("needed"))
    )
    files_df = (
        list_files(silver)
        .filter(month_range_filter(start, end))
        .select("path", "length", "_metadata.file_path")
    )
    return files_df.join(
        file_overlap_df.filter("NOT needed"), "file_path", "left_anti"
    ).drop("file_path")
