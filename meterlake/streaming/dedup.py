"""Streaming deduplication of redelivered trips."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, month, when, xxhash64, year

from meterlake.functions.times import day_of
from meterlake.operators.duplicates import ROW_HASH, find_new_rows
from meterlake.storage.table import Table
from meterlake.streaming.running import run_available_now
from meterlake.trips import (
    PICKUP,
    REPORTING_PERIOD,
    TRIP_COLUMNS,
    TRIP_DEDUP_KEY,
    Period,
)

PARTITION_COLUMN = "pickup_day"


def append_deduplicated(
    trips: DataFrame, table: Table, feed: str, period: Period = REPORTING_PERIOD
) -> None:
    """Append the stream's distinct trips that are not already in `table`, without validating them.

    Duplicates may arrive months late, so a watermark could never safely evict state. Instead, each batch is
    deduplicated against the table's partitions for its pickup days, first by stored hash and then by value on
    a hash match. This also makes batch retries idempotent and lets several feeds write to one table in turn,
    each with its own checkpoint. `period` must stay the same for the lifetime of the table.
    """
    df = trips.select(*TRIP_COLUMNS)
    derived_columns = {
        ROW_HASH: xxhash64(*TRIP_DEDUP_KEY),
        PARTITION_COLUMN: _pickup_day_partition(period),
    }
    edition = table.create_if_missing(
        df.withColumns(derived_columns).schema, [PARTITION_COLUMN]
    )

    def append_batch(batch_df: DataFrame, _: int) -> None:
        partitions = [
            f"{PARTITION_COLUMN}={day}"
            for (day,) in batch_df.select(_pickup_day_partition(period))
            .distinct()
            .collect()
        ]
        new_trips = find_new_rows(
            batch_df, table.read_partitions(partitions), TRIP_DEDUP_KEY
        )
        table.append(
            new_trips.withColumns(derived_columns).hint("rebalance", PARTITION_COLUMN)
        )

    run_available_now(
        df.writeStream.foreachBatch(append_batch), f"{edition.progress_folder}/{feed}"
    )


def _pickup_day_partition(period: Period) -> Column:
    """Return the pickup day as yyyymmdd. Null and out-of-period pickups map to 0 to avoid tiny partitions."""
    day = day_of(PICKUP)
    return when(
        expr(period.holds()), year(day) * 10_000 + month(day) * 100 + F.day(day)
    ).otherwise(0)
