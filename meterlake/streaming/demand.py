"""Demand per zone over one-hour sliding windows of pickup time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from meterlake.functions.money import exact_sum
from meterlake.functions.times import (
    day_of,
    add_minutes,
    time_bucket,
    time_bucket_start,
)
from meterlake.operators.rules import RuleSet
from meterlake.storage.table import Table
from meterlake.streaming.running import RETAINED_EDITIONS, run_available_now
from meterlake.trips import PICKUP, VALIDITY_RULES

WINDOW_MINUTES = 60
SLIDE_MINUTES = 15

_KEY = ("pulocationid", "window_start", "window_end", "window_day")


def maintain_rolling_demand(
    trips: DataFrame,
    table: Table,
    rules: RuleSet = VALIDITY_RULES,
    editions_kept: int = RETAINED_EDITIONS,
) -> None:
    """Maintain trip counts and revenue per pickup zone over one-hour windows that slide every 15 minutes.

    Windows never close, so Spark's state store would only duplicate the table. Instead, each batch is merged
    into the affected daily partitions. These are committed together with the batch ID, so that a retried
    batch can be detected and skipped. Older editions are then expired.
    """
    valid_trips = rules.keep(trips).select("pulocationid", PICKUP, "total_amount")
    edition = table.create_if_missing(
        _compute_window_increments(valid_trips).schema, ["window_day"]
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= table.absorbed().get("batch", -1):
            return
        existing_df = table.read_partitions(
            f"window_day={day}" for day in _get_affected_days(batch_df)
        )
        merged_df = (
            existing_df.unionByName(_compute_window_increments(batch_df))
            .groupBy(*_KEY)
            .agg(
                F.sum("total_trips").alias("total_trips"),
                exact_sum("total_revenue").alias("total_revenue"),
            )
        )
        table.replace_partitions(
            merged_df.hint("rebalance", "window_day"), absorbed={"batch": batch_id}
        )
        table.expire(editions_kept)

    run_available_now(
        valid_trips.writeStream.foreachBatch(merge_batch), edition.progress_folder
    )


def _get_affected_days(trips: DataFrame) -> list[str]:
    """Return the distinct start dates of the trips' windows, formatted as partition values."""
    windows = _with_windows(trips.select(_quarter_hour_index()).distinct())
    return [
        day
        for (day,) in windows.select(col("window_day").cast("string"))
        .distinct()
        .collect()
    ]


def _compute_window_increments(trips: DataFrame) -> DataFrame:
    """Compute each 15-minute bucket's contribution to its four windows, aggregating before the explode."""
    bucket_totals = trips.groupBy("pulocationid", _quarter_hour_index()).agg(
        count("*").alias("total_trips"),
        exact_sum("total_amount").alias("total_revenue"),
    )
    return _with_windows(bucket_totals).select(*_KEY, "total_trips", "total_revenue")


def _quarter_hour_index() -> Column:
    return time_bucket(PICKUP, 60 * SLIDE_MINUTES).alias("quarter")


def _with_windows(buckets: DataFrame) -> DataFrame:
    """Explode each row into one row per sliding window that contains its `quarter` bucket."""
    start = time_bucket_start(col("quarter") - col("back"), 60 * SLIDE_MINUTES)
    return (
        buckets.withColumn(
            "back", explode(lit(list(range(WINDOW_MINUTES // SLIDE_MINUTES))))
        )
        .withColumn("window_start", start)
        .withColumn("window_end", add_minutes("window_start", WINDOW_MINUTES))
        .withColumn("window_day", day_of("window_start"))
    )
