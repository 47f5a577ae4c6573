"""Check referential integrity between trips and the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, col, count, count_if, posexplode, when

from meterlake.trips import ROUTE_COLUMNS


def audit_zone_usage(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups and dropoffs per location id in either table, with a status of 'unknown_id', 'unused' or 'ok'.

    `ids_sharing_name` counts the ids, including this one, that grouping by borough and zone name would merge.
    """
    usage_counts = (
        trips.select(posexplode(array(*ROUTE_COLUMNS)).alias("end", "locationid"))
        .filter("locationid IS NOT NULL")
        .groupBy(col("locationid").cast("bigint").alias("locationid"))
        .agg(
            count_if(col("end") == 0).alias("pickups"),
            count_if(col("end") == 1).alias("dropoffs"),
        )
    )
    zone_lookup = zones.withColumn(
        "ids_sharing_name", count("*").over(Window.partitionBy("borough", "zone_name"))
    )
    status = (
        when(col("ids_sharing_name") == 0, "unknown_id")
        .when(col("pickups") + col("dropoffs") == 0, "unused")
        .otherwise("ok")
    )
    count_columns = ["pickups", "dropoffs", "ids_sharing_name"]
    return (
        zone_lookup.join(usage_counts, "locationid", "full")
        .fillna(0, count_columns)
        .select(
            "locationid", status.alias("status"), "borough", "zone_name", *count_columns
        )
    )
