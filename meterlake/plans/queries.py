"""Gold table and report queries that run on the initial load of a dataset directory.

Each call publishes its tables to its own scratch lakehouse and reads the result back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.dataset import Dataset
from meterlake.plans import reports
from meterlake.plans.bronze import count_rows_by_month
from meterlake.plans.gold import build_gold, publish_gold_table
from meterlake.sql_views import (
    BRONZE_SQL,
    SILVER_SQL,
    cents_sql,
    daily_revenue_sql,
    half_up_sql,
    mean_sql,
    sum_sql,
    zone_performance_sql,
)
from meterlake.storage.lakehouse import Lakehouse
from meterlake.trips import MONTH_COLUMNS


def _publish_and_read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    silver_df = Dataset(spark, data_dir).first_load_silver(ends=["pickup"])
    return publish_gold_table(Lakehouse.scratch(spark), name, silver_df).read()


def bronze_rows_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per pickup month as an initial completeness check on the monthly files."""
    return count_rows_by_month(Dataset(spark, data_dir).first_load())


BRONZE_ROWS_BY_MONTH_SQL = f"""
SELECT month(tpep_pickup_datetime)::INT AS pickup_month, count(*) AS total_rows FROM {BRONZE_SQL} GROUP BY ALL"""


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, fares, revenue, distance and duration by day and pickup borough."""
    return _publish_and_read(spark, data_dir, "daily_revenue")


GOLD_DAILY_REVENUE_SQL = daily_revenue_sql(SILVER_SQL)


def gold_hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand by hour of day, day of week and pickup borough."""
    return _publish_and_read(spark, data_dir, "hourly_demand")


GOLD_HOURLY_DEMAND_SQL = f"""
SELECT hour(tpep_pickup_datetime)::INT AS pickup_hour, dayofweek(tpep_pickup_datetime)::INT + 1 AS day_of_week,
       pickup_borough, count(*) AS total_trips,
       {mean_sql("fare_amount")} AS avg_fare, {mean_sql("passenger_count")} AS avg_passengers
FROM {SILVER_SQL} GROUP BY ALL"""


def gold_zone_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue, fare and distance by pickup zone."""
    return _publish_and_read(spark, data_dir, "zone_performance")


GOLD_ZONE_PERFORMANCE_SQL = zone_performance_sql(SILVER_SQL)


def gold_payment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue and tips by pickup borough, month and payment method."""
    return _publish_and_read(spark, data_dir, "payment_analysis")


GOLD_PAYMENT_ANALYSIS_SQL = f"""
SELECT pickup_borough, pickup_month,
       CASE payment_type WHEN 0 THEN 'Unknown' WHEN 1 THEN 'Credit Card' WHEN 2 THEN 'Cash'
            WHEN 3 THEN 'No Charge' WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided'
            ELSE payment_type::VARCHAR END AS payment_label,
       count(*) AS total_trips, {sum_sql("total_amount")} AS total_revenue, {mean_sql("tip_amount")} AS avg_tip
FROM {SILVER_SQL} GROUP BY ALL"""


def gold_build_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all four gold tables from stored silver and return each registered table's row and trip counts."""
    lake = Lakehouse.scratch(spark)
    lake.silver.overwrite(Dataset(spark, data_dir).first_load_silver(), MONTH_COLUMNS)
    build_gold(lake)
    return reports.gold_totals(lake)


GOLD_BUILD_AND_PUBLISH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count, coalesce(sum(total_trips), 0)::BIGINT AS total_trips"
    f" FROM ({query})"
    for name, query in [
        ("daily_revenue", GOLD_DAILY_REVENUE_SQL),
        ("hourly_demand", GOLD_HOURLY_DEMAND_SQL),
        ("zone_performance", GOLD_ZONE_PERFORMANCE_SQL),
        ("payment_analysis", GOLD_PAYMENT_ANALYSIS_SQL),
    ]
)


def report_borough_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all pickup boroughs by revenue, using the daily gold table."""
    return reports.borough_revenue(gold_daily_revenue(spark, data_dir))


REPORT_BOROUGH_REVENUE_SQL = f"""
SELECT *, row_number() OVER (ORDER BY total_revenue DESC, pickup_borough NULLS LAST)::INT AS revenue_rank
FROM (SELECT pickup_borough, {sum_sql("total_amount")} AS total_revenue, count(*) AS total_trips
      FROM {SILVER_SQL} GROUP BY ALL)"""


def report_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest hours of the day, using the hourly gold table."""
    return reports.peak_hours(gold_hourly_demand(spark, data_dir))


REPORT_PEAK_HOURS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY total_trips DESC, pickup_hour)::INT AS trips_rank
FROM (SELECT hour(tpep_pickup_datetime)::INT AS pickup_hour, count(*) AS total_trips
      FROM {SILVER_SQL} GROUP BY ALL)
QUALIFY trips_rank <= 5"""


def report_top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five pickup zones by revenue, using the zone gold table."""
    return reports.top_zones(gold_zone_performance(spark, data_dir))


REPORT_TOP_ZONES_SQL = f"""
SELECT pickup_zone, pickup_borough, total_revenue, total_trips,
       row_number() OVER (ORDER BY total_revenue DESC, pickup_zone NULLS LAST, pickup_borough NULLS LAST)::INT
           AS revenue_rank
FROM ({GOLD_ZONE_PERFORMANCE_SQL}) QUALIFY revenue_rank <= 5"""


def report_payment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trips, revenue and tips by payment method, using the payment gold table."""
    return reports.payment_split(gold_payment_analysis(spark, data_dir))


REPORT_PAYMENT_SPLIT_SQL = f"""
WITH gold AS (
    SELECT *, {cents_sql("avg_tip")} * total_trips AS tips, if(avg_tip IS NULL, 0, total_trips) AS weight
    FROM ({GOLD_PAYMENT_ANALYSIS_SQL}))
SELECT payment_label, sum(total_trips)::BIGINT AS total_trips, {sum_sql("total_revenue")} AS total_revenue,
       {mean_sql("avg_tip")} AS avg_tip, {half_up_sql("sum(tips)", "sum(weight)")} AS avg_tip_weighted
FROM gold GROUP BY payment_label"""
