"""Jobs for late-arriving files. Each runs on a dataset directory, storing `trips` and then applying `trips_late`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterlake.corrections.bronze import (
    apply_reissues,
    summarize_merge,
    merge_supplements,
)
from meterlake.corrections.gold import IncrementalDailyRevenue, find_restatements
from meterlake.corrections.late_files import (
    summarize_reissue_changes,
    get_supplement_rows,
    drop_superseded_rows,
)
from meterlake.corrections.refresh import refresh_gold
from meterlake.corrections.silver import (
    backfill_months,
    summarize_backfill,
    replace_reissued_files,
)
from meterlake.dataset import Dataset
from meterlake.plans.bronze import DELIVERY
from meterlake.plans.gold import publish_gold_table
from meterlake.plans.silver import transform_to_silver
from meterlake.sql_views import (
    SUPPLEMENTS_SQL,
    TRIP_COLUMNS_SQL,
    VALID_TRIPS_SQL,
    daily_revenue_sql,
    silver_sql,
    sum_sql,
    zone_performance_sql,
)
from meterlake.storage.lakehouse import Lakehouse
from meterlake.storage.table import Table
from meterlake.trips import MONTH_COLUMNS, TRIP_COLUMNS


def _create_bronze_table(dataset: Dataset) -> Table:
    bronze = Lakehouse.scratch(dataset.spark).bronze
    bronze.overwrite(
        dataset.table("trips").withColumn(DELIVERY, col("source_file")), [DELIVERY]
    )
    return bronze


def _load_supplements(dataset: Dataset) -> DataFrame:
    return get_supplement_rows(dataset.table("trips_late"), dataset.table("deliveries"))


def bronze_merge_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge supplements into bronze, inserting only new trips, and return totals per source file."""
    dataset = Dataset(spark, data_dir)
    bronze = _create_bronze_table(dataset)
    report = merge_supplements(bronze, _load_supplements(dataset))
    return summarize_merge(bronze.read(), report)


BRONZE_MERGE_LATE_ROWS_SQL = f"""
WITH inserted AS (
    SELECT min(source_file) AS source_file, total_amount
    FROM (SELECT *, false AS held FROM {SUPPLEMENTS_SQL} UNION ALL BY NAME SELECT *, true AS held FROM trips)
    GROUP BY {TRIP_COLUMNS_SQL} HAVING NOT bool_or(held))
SELECT source_file, count(*) AS total_rows, count(is_new) AS inserted_rows, {sum_sql("total_amount")} AS amount_sum
FROM (FROM trips UNION ALL BY NAME SELECT *, true AS is_new FROM inserted) GROUP BY ALL"""


def bronze_replace_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bronze after replacing each reissued file with its latest version."""
    dataset = Dataset(spark, data_dir)
    bronze = _create_bronze_table(dataset)
    apply_reissues(bronze, dataset.table("trips_late"), dataset.table("deliveries"))
    return bronze.read().select("source_file", "replaces_file", *TRIP_COLUMNS)


_WINNERS_SQL = """(
    SELECT source_file, replaces_file FROM deliveries
    WHERE replaces_file IS NOT NULL AND source_file IN (SELECT source_file FROM trips_late)
    QUALIFY row_number() OVER (PARTITION BY replaces_file ORDER BY arrived_at DESC, source_file DESC) = 1)"""

BRONZE_REPLACE_REISSUED_FILES_SQL = f"""
WITH winners AS {_WINNERS_SQL}
SELECT source_file, replaces_file, {TRIP_COLUMNS_SQL} FROM trips_late JOIN winners USING (source_file)
UNION ALL
SELECT source_file, NULL, {TRIP_COLUMNS_SQL} FROM trips
WHERE source_file NOT IN (SELECT replaces_file FROM winners)"""


def reissue_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unchanged, removed and added row counts and the billed amount change for each file's latest reissue."""
    dataset = Dataset(spark, data_dir)
    return summarize_reissue_changes(
        dataset.table("trips"), dataset.table("trips_late"), dataset.table("deliveries")
    )


REISSUE_CHANGE_REPORT_SQL = f"""
WITH winners AS {_WINNERS_SQL},
original AS (
    SELECT replaces_file, w.source_file, {TRIP_COLUMNS_SQL}
    FROM trips t JOIN winners w ON t.source_file = replaces_file),
reissue AS (SELECT replaces_file, source_file, {TRIP_COLUMNS_SQL} FROM trips_late JOIN winners USING (source_file))
SELECT replaces_file, source_file, count(*) FILTER (sign = 0) AS unchanged_rows,
       count(*) FILTER (sign < 0) AS withdrawn_rows, count(*) FILTER (sign > 0) AS added_rows,
       {sum_sql("sign * coalesce(total_amount, 0)")} AS amount_change
FROM (SELECT *, 0 AS sign FROM (FROM original INTERSECT ALL FROM reissue)
      UNION ALL SELECT *, -1 FROM (FROM original EXCEPT ALL FROM reissue)
      UNION ALL SELECT *, 1 FROM (FROM reissue EXCEPT ALL FROM original))
GROUP BY ALL"""


def silver_replace_reissued_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace reissued files in silver, rewriting only affected partitions, and compare each month before and after."""
    dataset = Dataset(spark, data_dir)
    silver = Lakehouse.scratch(spark).silver
    zones = dataset.zones()
    previous_version = silver.overwrite(
        transform_to_silver(dataset.table("trips"), zones), MONTH_COLUMNS
    )
    replace_reissued_files(
        silver, dataset.table("trips_late"), dataset.table("deliveries"), zones
    )
    return summarize_backfill(silver, previous_version)


_ALL_EDITIONS_SQL = f"""(
    SELECT *, true AS was, source_file NOT IN (SELECT replaces_file FROM {_WINNERS_SQL}) AS stays FROM trips
    UNION ALL BY NAME
    SELECT *, false AS was, true AS stays FROM trips_late SEMI JOIN {_WINNERS_SQL} USING (source_file))"""

SILVER_REPLACE_REISSUED_FILES_SQL = f"""
SELECT pickup_year, pickup_month, count(*) FILTER (was) AS rows_before, count(*) FILTER (stays) AS rows_after,
       {sum_sql("if(stays, total_amount, 0)")} AS revenue_after, bool_or(was != stays) AS rewritten
FROM {silver_sql(_ALL_EDITIONS_SQL)} GROUP BY ALL"""


def silver_month_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill supplements into silver, rewriting only affected partitions, and compare each month before and after."""
    dataset = Dataset(spark, data_dir)
    silver = Lakehouse.scratch(spark).silver
    zones = dataset.zones()
    previous_version = silver.overwrite(
        transform_to_silver(dataset.table("trips"), zones), MONTH_COLUMNS
    )
    backfill_months(silver, _load_supplements(dataset), zones)
    return summarize_backfill(silver, previous_version)


_SUPPLEMENTED_SILVER_SQL = silver_sql(
    f"(SELECT *, false AS late FROM trips UNION ALL BY NAME SELECT *, true AS late FROM {SUPPLEMENTS_SQL})"
)

SILVER_MONTH_BACKFILL_SQL = f"""
SELECT pickup_year, pickup_month, count(*) FILTER (NOT late) AS rows_before, count(*) AS rows_after,
       {sum_sql("total_amount")} AS revenue_after, bool_or(late) AS rewritten
FROM {_SUPPLEMENTED_SILVER_SQL} GROUP BY ALL"""


def gold_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue after upserting supplements, recomputing only the affected days and boroughs."""
    dataset = Dataset(spark, data_dir)
    daily_revenue = IncrementalDailyRevenue(Lakehouse.scratch(spark))
    zones = dataset.zones()
    daily_revenue.rebuild(
        transform_to_silver(dataset.table("trips"), zones, ends=["pickup"])
    )
    return daily_revenue.upsert(
        transform_to_silver(_load_supplements(dataset), zones, ends=["pickup"])
    )


GOLD_INCREMENTAL_UPSERT_SQL = f"""
WITH silver AS {_SUPPLEMENTED_SILVER_SQL},
kinds AS (
    SELECT tpep_pickup_datetime::DATE AS day, pickup_borough AS borough,
           CASE WHEN bool_and(late) THEN 'inserted' WHEN bool_or(late) THEN 'updated' ELSE 'kept' END AS change_kind
    FROM silver GROUP BY ALL)
SELECT gold.*, change_kind FROM ({daily_revenue_sql("silver")}) gold
JOIN kinds ON day = trip_date AND borough IS NOT DISTINCT FROM pickup_borough"""


def gold_refresh_changed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh all gold tables, reading only the months changed by supplements, and return zone performance."""
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    zones = dataset.zones()
    lake.silver.overwrite(
        transform_to_silver(dataset.table("trips"), zones), MONTH_COLUMNS
    )
    refresh_gold(lake)
    lake.silver.append(transform_to_silver(_load_supplements(dataset), zones))
    refresh_gold(lake)
    return lake.table("zone_performance").read()


GOLD_REFRESH_CHANGED_MONTHS_SQL = zone_performance_sql(_SUPPLEMENTED_SILVER_SQL)


def gold_restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish daily revenue before and after applying all late files, and compare the two table versions."""
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    zones = dataset.zones()
    trips_df = dataset.table("trips")
    all_trips_df = trips_df.unionByName(
        dataset.table("trips_late"), allowMissingColumns=True
    )
    restated_df = drop_superseded_rows(all_trips_df, dataset.table("deliveries"))
    previous_version = publish_gold_table(
        lake, "daily_revenue", transform_to_silver(trips_df, zones, ends=["pickup"])
    ).edition()
    table = publish_gold_table(
        lake, "daily_revenue", transform_to_silver(restated_df, zones, ends=["pickup"])
    )
    return find_restatements(table.read_files(previous_version), table.read_files())


GOLD_RESTATEMENT_DIFF_SQL = f"""
WITH superseded AS (
    SELECT replaces_file FROM deliveries WHERE replaces_file IS NOT NULL
    UNION SELECT a.source_file FROM deliveries a JOIN deliveries b USING (replaces_file)
    WHERE (a.arrived_at, a.source_file) < (b.arrived_at, b.source_file)),
restated AS (FROM (FROM trips UNION ALL BY NAME FROM trips_late) WHERE source_file NOT IN (FROM superseded))
SELECT tpep_pickup_datetime::DATE::TIMESTAMP AS trip_date, pickup_borough,
       count(*) FILTER (edition = 1) AS trips_before, count(*) FILTER (edition = 2) AS trips_after,
       {sum_sql("if(edition = 1, total_amount, 0)")} AS revenue_before,
       {sum_sql("if(edition = 2, total_amount, 0)")} AS revenue_after
FROM (SELECT *, 1 AS edition FROM {VALID_TRIPS_SQL}
      UNION ALL BY NAME SELECT *, 2 AS edition FROM {silver_sql("restated")})
GROUP BY ALL HAVING trips_before != trips_after OR revenue_before != revenue_after"""
