"""Table write jobs that run on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from meterlake.dataset import Dataset
from meterlake.functions.money import exact_sum
from meterlake.sql_views import sum_sql
from meterlake.storage.lakehouse import Lakehouse


def append_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two feeds that each add a column, then read the table by path and aggregate old and new rows."""
    dataset = Dataset(spark, data_dir)
    table = Lakehouse.scratch(spark).table("all_feeds")
    table.overwrite(dataset.table("trips_nofee"))
    table.append(dataset.table("trips"))
    table.append(dataset.table("trips_late"))
    return (
        table.read_files()
        .groupBy("source_file", "booking_channel")
        .agg(
            count("*").alias("total_rows"),
            count("airport_fee").alias("rows_with_airport_fee"),
            exact_sum("airport_fee").alias("airport_fee_sum"),
            exact_sum("total_amount").alias("amount_sum"),
        )
    )


APPEND_SCHEMA_EVOLUTION_SQL = f"""
SELECT source_file, booking_channel, count(*) AS total_rows, count(airport_fee) AS rows_with_airport_fee,
       {sum_sql("airport_fee")} AS airport_fee_sum, {sum_sql("total_amount")} AS amount_sum
FROM (FROM trips_nofee UNION ALL BY NAME FROM trips UNION ALL BY NAME FROM trips_late) GROUP BY ALL"""
