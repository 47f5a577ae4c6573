"""Gold layer: four small aggregate tables for dashboards. Each counts every silver row exactly once.

The grouping keys have low cardinality, so partial aggregation leaves a few hundred rows per task before the
shuffle, and skew toward one borough adds no cost. Sums and means are computed exactly, then rounded half up.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import dayofweek

from meterlake.functions.columns import map_codes_to_labels
from meterlake.functions.times import day_of, hour_of_day
from meterlake.operators.rollup import Mean, Rollup, RowCount, Total
from meterlake.session import run_concurrently
from meterlake.storage.lakehouse import Lakehouse
from meterlake.storage.table import Table
from meterlake.trips import PAYMENT_LABELS, PICKUP

log = logging.getLogger(__name__)

DAILY_REVENUE = Rollup(
    keys=("trip_date", "pickup_borough"),
    derived={"trip_date": lambda: day_of(PICKUP)},
    shown_as={"trip_date": "timestamp_ntz"},
    measures={
        "total_trips": RowCount(),
        "total_fare": Total("fare_amount"),
        "total_revenue": Total("total_amount"),
        "avg_distance_miles": Mean("trip_distance"),
        "avg_duration_min": Mean("trip_duration_min", steps=60),
    },
)

# day_of_week starts at 1 for Sunday.
HOURLY_DEMAND = Rollup(
    keys=("pickup_hour", "day_of_week", "pickup_borough"),
    derived={
        "pickup_hour": lambda: hour_of_day(PICKUP),
        "day_of_week": lambda: dayofweek(day_of(PICKUP)),
    },
    measures={
        "total_trips": RowCount(),
        "avg_fare": Mean("fare_amount"),
        "avg_passengers": Mean("passenger_count"),
    },
    order=("day_of_week", "pickup_hour", "pickup_borough"),
)

# Location IDs with the same zone name and borough are aggregated into one row.
ZONE_PERFORMANCE = Rollup(
    keys=("pickup_zone", "pickup_borough"),
    measures={
        "total_trips": RowCount(),
        "total_revenue": Total("total_amount"),
        "avg_fare": Mean("fare_amount"),
        "avg_distance_miles": Mean("trip_distance"),
    },
    order=("-total_revenue", "pickup_zone", "pickup_borough"),
)

PAYMENT_ANALYSIS = Rollup(
    keys=("pickup_borough", "pickup_month", "payment_label"),
    derived={
        "payment_label": lambda: map_codes_to_labels("payment_type", PAYMENT_LABELS)
    },
    measures={
        "total_trips": RowCount(),
        "total_revenue": Total("total_amount"),
        "avg_tip": Mean("tip_amount"),
    },
)

GOLD_TABLES = {
    "daily_revenue": DAILY_REVENUE,
    "hourly_demand": HOURLY_DEMAND,
    "zone_performance": ZONE_PERFORMANCE,
    "payment_analysis": PAYMENT_ANALYSIS,
}


def publish_gold_table(lake: Lakehouse, name: str, silver_df: DataFrame) -> Table:
    """Overwrite one gold table. Schema changes are rejected because dashboards depend on its columns."""
    table = lake.table(name)
    rollup = GOLD_TABLES[name]
    table.overwrite(rollup.arranged(rollup.of(silver_df)))
    return table


def build_gold(lake: Lakehouse) -> dict[str, int]:
    """Rebuild all gold tables from the registered silver table and return their row counts."""
    silver_df = lake.silver.read()

    def publish_and_count(name: str) -> tuple[str, int]:
        return name, publish_gold_table(lake, name, silver_df).read().count()

    counts = dict(run_concurrently(lake.spark, publish_and_count, GOLD_TABLES))
    log.info("%s: gold rows: %s", lake.database, counts)
    return counts
