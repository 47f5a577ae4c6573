"""Jobs that build and query a table partitioned by month from a dataset directory."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterlake.dataset import Dataset
from meterlake.layout.skipping import scan_window
from meterlake.layout.stats import describe_partitions
from meterlake.sql_views import VALID_TRIPS_SQL
from meterlake.storage.lakehouse import Lakehouse
from meterlake.trips import DROPOFF, MONTH_COLUMNS, PICKUP, ROUTE_COLUMNS


def table_layout_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid trips partitioned by month and return each partition's row count, time range, file count and size."""
    table = Lakehouse.scratch(spark).silver
    table.overwrite(Dataset(spark, data_dir).valid_trips(), MONTH_COLUMNS)
    return describe_partitions(table)


def silver_window_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2023, 3, 31),
    end: datetime = datetime(2023, 4, 2),
    borough: str = "Corvane",
) -> DataFrame:
    """Write the silver table and return one borough's trips in a short time window, using partition pruning."""
    silver = Lakehouse.scratch(spark).silver
    silver.overwrite(Dataset(spark, data_dir).named_trips(), MONTH_COLUMNS)
    return scan_window(silver, start, end, borough).select(
        PICKUP,
        DROPOFF,
        *ROUTE_COLUMNS,
        "pickup_zone",
        "dropoff_zone",
        "trip_distance",
        "total_amount",
    )


SILVER_WINDOW_SCAN_SQL = f"""
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid, pickup_zone, dropoff_zone,
       trip_distance, total_amount
FROM {VALID_TRIPS_SQL}
WHERE pickup_borough = 'Corvane' AND tpep_pickup_datetime::DATE IN ('2023-03-31', '2023-04-01')"""
