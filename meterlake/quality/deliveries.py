"""Audit bronze against the delivery log. Trips are aggregated by file and day or month before any join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    dayofmonth,
    last_day,
    lit,
    month,
    trunc,
    when,
    year,
)

from meterlake.functions.times import day_of, month_index
from meterlake.sources.landing import TRIP_FILE_SUFFIX
from meterlake.trips import PICKUP, REPORTING_PERIOD, Period


def check_completeness(bronze: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the load status and report-month day coverage of each file in the delivery log or in bronze."""
    daily_counts = bronze.groupBy("source_file", day_of(PICKUP).alias("day")).agg(
        count("*").alias("rows")
    )
    logged_files = deliveries.select(
        "source_file", "report_month", lit(True).alias("listed")
    )
    file_stats = (
        daily_counts.join(logged_files, "source_file", "full")
        .groupBy("source_file", "report_month", "listed")
        .agg(
            coalesce(F.sum("rows"), lit(0)).alias("total_rows"),
            count_if(month_index("day") == month_index("report_month"))
            .cast("int")
            .alias("days"),
        )
    )
    status = (
        when(col("listed").isNull(), "unlisted")
        .when(col("total_rows") > 0, "loaded")
        .when(~col("source_file").endswith(TRIP_FILE_SUFFIX), "ignored")
        .otherwise("not_loaded")
    )
    return file_stats.select(
        "source_file",
        status.alias("status"),
        "report_month",
        "total_rows",
        when(col("report_month").isNotNull(), col("days")).alias("days_covered"),
        (dayofmonth(last_day("report_month")) - col("days")).alias("days_missing"),
    )


def find_out_of_period_pickups(
    bronze: DataFrame, deliveries: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Summarize the pickups outside each file's report month, by file and pickup month.

    Months flagged `in_window` indicate late-arriving rows, which reach silver; other months indicate a clock error.
    """
    monthly_stats = bronze.groupBy(
        "source_file", trunc(day_of(PICKUP), "month").alias("month")
    ).agg(
        count("*").alias("total_rows"),
        F.min(PICKUP).alias("min_pickup"),
        F.max(PICKUP).alias("max_pickup"),
    )
    return (
        monthly_stats.join(
            deliveries.select("source_file", "report_month"), "source_file"
        )
        .select(
            "source_file",
            year("month").alias("pickup_year"),
            month("month").alias("pickup_month"),
            (month_index("month") - month_index("report_month")).alias("months_off"),
            "total_rows",
            "min_pickup",
            "max_pickup",
            col("month")
            .between(period.start.replace(day=1), period.last_day)
            .alias("in_window"),
        )
        .filter("months_off != 0")
    )
