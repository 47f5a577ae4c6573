"""Data quality and lateness monitoring for streaming trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit
from pyspark.sql.types import StructType

from meterlake.functions.times import SECONDS_PER_DAY, seconds_between
from meterlake.operators.joins import broadcast_if_small
from meterlake.operators.rules import RuleSet
from meterlake.storage.table import Table
from meterlake.streaming.running import run_available_now, publish_streaming_aggregate
from meterlake.trips import PICKUP, REPORTING_PERIOD, VALIDITY_RULES, Period

_LATENESS_LOG_DDL = (
    "source_file string, arrived_at timestamp_ntz, newest_before timestamp_ntz, newest_pickup timestamp_ntz, "
    "total_rows bigint, behind_rows bigint, behind_31_days bigint, max_lag_seconds bigint"
)


def rule_failures(
    trips: DataFrame, rules: RuleSet = VALIDITY_RULES, alert_percent: int = 5
) -> DataFrame:
    """Count failing rows per file and rule, setting `alert` when the failure rate exceeds `alert_percent`."""
    failure_counts = [count_if(~rules.passes(name)).alias(name) for name in rules.names]
    return (
        trips.groupBy("source_file")
        .agg(count("*").alias("total_rows"), *failure_counts)
        .unpivot(
            ["source_file", "total_rows"], rules.names, "rule_name", "failing_rows"
        )
        .select("source_file", "rule_name", "total_rows", "failing_rows")
        .withColumn(
            "alert", col("failing_rows") * 100 > col("total_rows") * alert_percent
        )
    )


def monitor_quality(
    trips: DataFrame, metrics: Table, rules: RuleSet = VALIDITY_RULES
) -> None:
    """Publish the output of `rule_failures` after every batch. The state is one row per source file."""
    publish_streaming_aggregate(rule_failures(trips, rules), metrics)


def record_lateness(
    trips: DataFrame,
    deliveries: DataFrame,
    lateness_log: Table,
    period: Period = REPORTING_PERIOD,
) -> None:
    """Record how far pickups lag behind the high-water mark: the latest pickup in files that arrived strictly earlier.

    Files must be streamed in order of their `arrived_at` in `deliveries`, but batch boundaries are arbitrary.
    Files missing from `deliveries` and pickups outside `period` are ignored. One row per batch and file is
    appended to `lateness_log`, which persists the high-water mark across batches and restarts.
    """
    edition = lateness_log.create_if_missing(StructType.fromDDL(_LATENESS_LOG_DDL))
    lag_seconds = greatest(seconds_between(PICKUP, "newest_before"), lit(0))

    def record_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_metrics = (
            batch_df.join(
                broadcast_if_small(
                    _get_prior_max_pickup(
                        batch_df, deliveries, lateness_log.read_files()
                    )
                ),
                "source_file",
            )
            .groupBy("source_file", "arrived_at", "newest_before")
            .agg(
                F.max(PICKUP).alias("newest_pickup"),
                count("*").alias("total_rows"),
                count_if(lag_seconds > 0).alias("behind_rows"),
                count_if(lag_seconds > 31 * SECONDS_PER_DAY).alias("behind_31_days"),
                F.max(lag_seconds).alias("max_lag_seconds"),
            )
        )
        lateness_log.append(batch_metrics, once_as=f"batch-{batch_id}")

    in_period_trips = trips.filter(period.holds()).select("source_file", PICKUP)
    run_available_now(
        in_period_trips.writeStream.foreachBatch(record_batch), edition.progress_folder
    )


def summarize_lateness_by_file(lateness_log: DataFrame) -> DataFrame:
    """Aggregate the log written by `record_lateness` to one row per file."""
    return lateness_log.groupBy("source_file").agg(
        F.sum("total_rows").alias("total_rows"),
        F.max("newest_before").alias("newest_before"),
        F.sum("behind_rows").alias("behind_rows"),
        F.sum("behind_31_days").alias("behind_31_days"),
        F.max("max_lag_seconds").alias("max_lag_seconds"),
    )


def _get_prior_max_pickup(
    batch_df: DataFrame, deliveries: DataFrame, lateness_log: DataFrame
) -> DataFrame:
    """Return the latest pickup among earlier arrivals for each file in `deliveries` seen so far.

    The unpartitioned window only processes one row per arrival time.
    """
    arrivals = deliveries.select("source_file", "arrived_at")
    batch_max_pickups = (
        batch_df.groupBy("source_file")
        .agg(F.max(PICKUP).alias("newest_pickup"))
        .join(arrivals, "source_file")
    )
    preceding_window = Window.orderBy("arrived_at").rowsBetween(
        Window.unboundedPreceding, -1
    )
    high_water_marks = (
        batch_max_pickups.unionByName(lateness_log.select(batch_max_pickups.columns))
        .groupBy("arrived_at")
        .agg(F.max("newest_pickup").alias("newest_pickup"))
        .select(
            "arrived_at",
            F.max("newest_pickup").over(preceding_window).alias("newest_before"),
        )
    )
    return arrivals.join(high_water_marks, "arrived_at")
