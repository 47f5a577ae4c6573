"""Entry points that run the streaming jobs on a dataset directory by replaying its tables in micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from meterlake.dataset import Dataset
from meterlake.functions.times import wall_clock
from meterlake.sql_views import (
    PASSES_SQL,
    RULES_SQL,
    TRIP_COLUMNS_SQL,
    VALID_TRIPS_SQL,
    daily_revenue_sql,
    sum_sql,
)
from meterlake.storage.lakehouse import Lakehouse
from meterlake.streaming.dedup import append_deduplicated
from meterlake.streaming.demand import maintain_rolling_demand
from meterlake.streaming.layers import append_to_silver, maintain_daily_revenue
from meterlake.streaming.monitors import (
    summarize_lateness_by_file,
    monitor_quality,
    record_lateness,
)
from meterlake.streaming.replay import replay_in_waves, replay_table
from meterlake.trips import VALIDATED_COLUMNS, PICKUP, TRIP_COLUMNS


def stream_silver_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver from a stream of trips: validate, enrich and append to monthly partitions."""
    dataset = Dataset(spark, data_dir)
    silver = Lakehouse.scratch(spark).silver
    append_to_silver(
        replay_table(spark, dataset.path("trips")), dataset.zones(), silver
    )
    return silver.read()


STREAM_SILVER_APPEND_SQL = f"FROM {VALID_TRIPS_SQL}"


def stream_gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue from a stream of trips, updating past days when late data arrives."""
    dataset = Dataset(spark, data_dir)
    table = Lakehouse.scratch(spark).table("daily_revenue")
    maintain_daily_revenue(
        replay_table(spark, dataset.path("trips"), VALIDATED_COLUMNS),
        dataset.zones(),
        table,
    )
    return table.read()


STREAM_GOLD_DAILY_REVENUE_SQL = daily_revenue_sql(VALID_TRIPS_SQL)


def stream_hourly_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip counts and revenue per zone over one-hour windows that slide every 15 minutes."""
    table = Lakehouse.scratch(spark).table("rolling_demand")
    maintain_rolling_demand(
        replay_table(spark, Dataset(spark, data_dir).path("trips"), VALIDATED_COLUMNS),
        table,
    )
    return table.read().drop("window_day")


STREAM_HOURLY_ZONE_DEMAND_SQL = f"""
SELECT pulocationid, window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS total_trips,
       {sum_sql("total_amount")} AS total_revenue
FROM (SELECT *, time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) - to_minutes(unnest([0, 15, 30, 45]))
                    AS window_start
      FROM {VALID_TRIPS_SQL})
GROUP BY 1, 2"""


def stream_dedup_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips across two streaming runs: the current files, then the late-arriving ones."""
    dataset = Dataset(spark, data_dir)
    table = Lakehouse.scratch(spark).table("distinct_trips")
    append_deduplicated(replay_table(spark, dataset.path("trips")), table, feed="trips")
    append_deduplicated(
        replay_table(spark, dataset.path("trips_late"), batches=1),
        table,
        feed="trips_late",
    )
    return table.read().select(*TRIP_COLUMNS)


STREAM_DEDUP_TRIPS_SQL = f"SELECT {TRIP_COLUMNS_SQL} FROM trips UNION SELECT {TRIP_COLUMNS_SQL} FROM trips_late"


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule failures per source file in a stream of trips, flagging files with high failure rates."""
    dataset = Dataset(spark, data_dir)
    metrics = Lakehouse.scratch(spark).table("rule_failures")
    monitor_quality(
        replay_table(spark, dataset.path("trips"), ["source_file", *VALIDATED_COLUMNS]),
        metrics,
    )
    return metrics.read()


STREAM_QUALITY_MONITOR_SQL = f"""
SELECT source_file, rule_name, count(*) AS total_rows, count(*) FILTER (NOT passes) AS failing_rows,
       20 * failing_rows > total_rows AS alert
FROM (SELECT source_file, unnest({list(RULES_SQL)}) AS rule_name, unnest({PASSES_SQL}) AS passes FROM trips)
GROUP BY 1, 2"""


def stream_late_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay files in arrival order and report how far each file's rows lag behind the high-water mark."""
    dataset = Dataset(spark, data_dir)
    lateness_log = Lakehouse.scratch(spark).table("lateness")
    deliveries = dataset.table("deliveries")
    tertiles = (
        deliveries.select(percentile_approx("arrived_at", [1 / 3, 2 / 3])).first()[0]
        or []
    )
    wave_index = sum(
        ((col("arrived_at") > wall_clock(cutoff)).cast("int") for cutoff in tertiles),
        lit(0),
    )
    trip_arrivals = (
        dataset.table("trips")
        .join(deliveries, "source_file")
        .select("source_file", PICKUP, "arrived_at")
    )
    for stream in replay_in_waves(trip_arrivals, wave_index):
        record_lateness(stream, deliveries, lateness_log)
    return summarize_lateness_by_file(lateness_log.read())


STREAM_LATE_ROW_AUDIT_SQL = f"""
WITH counted AS (
    SELECT source_file, arrived_at, tpep_pickup_datetime AS pickup
    FROM trips JOIN deliveries USING (source_file) WHERE {RULES_SQL["window"]}),
marks AS (
    SELECT source_file, (SELECT max(pickup) FROM counted WHERE arrived_at < d.arrived_at) AS newest_before
    FROM deliveries d)
SELECT source_file, count(*) AS total_rows, newest_before, count(*) FILTER (pickup < newest_before) AS behind_rows,
       count(*) FILTER (pickup < newest_before - INTERVAL 31 DAY) AS behind_31_days,
       coalesce(max(date_diff('second', pickup, newest_before)) FILTER (pickup < newest_before), 0)
           AS max_lag_seconds
FROM counted JOIN marks USING (source_file) GROUP BY ALL"""
