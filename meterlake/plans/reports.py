"""Summary reports computed only from the gold tables.

Rankings run over a small number of aggregated rows and use tie-breakers to keep results deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    lit,
    row_number,
    when,
)

from meterlake.functions.money import (
    exact_mean,
    exact_sum,
    rounded_ratio,
    to_scaled_units,
)
from meterlake.operators.conform import union_all
from meterlake.plans.gold import GOLD_TABLES
from meterlake.storage.lakehouse import Lakehouse


def borough_revenue(daily_revenue: DataFrame) -> DataFrame:
    """Rank all pickup boroughs by revenue."""
    totals = daily_revenue.groupBy("pickup_borough").agg(
        exact_sum("total_revenue").alias("total_revenue"),
        F.sum("total_trips").alias("total_trips"),
    )
    return _with_rank(
        totals,
        [desc("total_revenue"), asc_nulls_last("pickup_borough")],
        "revenue_rank",
    )


def peak_hours(hourly_demand: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` hours of the day by trip count, across all days of the week and boroughs."""
    totals = hourly_demand.groupBy("pickup_hour").agg(
        F.sum("total_trips").alias("total_trips")
    )
    order_by = [desc("total_trips"), asc("pickup_hour")]
    return _with_rank(totals.orderBy(*order_by).limit(k), order_by, "trips_rank")


def top_zones(zone_performance: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` pickup zones by revenue."""
    zones = zone_performance.select(
        "pickup_zone", "pickup_borough", "total_revenue", "total_trips"
    )
    order_by = [
        desc("total_revenue"),
        asc_nulls_last("pickup_zone"),
        asc_nulls_last("pickup_borough"),
    ]
    return _with_rank(zones.orderBy(*order_by).limit(k), order_by, "revenue_rank")


def payment_split(payment_analysis: DataFrame) -> DataFrame:
    """Aggregate trips, revenue and tips by payment method.

    `avg_tip` is the unweighted mean of the gold rows' means, so low- and high-volume boroughs count
    equally. `avg_tip_weighted` weights those means by trip count.
    """
    weight = when(col("avg_tip").isNotNull(), col("total_trips"))
    return payment_analysis.groupBy("payment_label").agg(
        F.sum("total_trips").alias("total_trips"),
        exact_sum("total_revenue").alias("total_revenue"),
        exact_mean("avg_tip").alias("avg_tip"),
        rounded_ratio(
            F.sum(to_scaled_units("avg_tip") * weight), F.sum(weight) * 100
        ).alias("avg_tip_weighted"),
    )


def build_reports(lake: Lakehouse) -> dict[str, DataFrame]:
    """Build the four reports from the registered gold tables, keyed by title and in display order."""
    gold = {name: lake.table(name).read() for name in GOLD_TABLES}
    return {
        "Boroughs by revenue": borough_revenue(gold["daily_revenue"]).orderBy(
            "revenue_rank"
        ),
        "Peak hours": peak_hours(gold["hourly_demand"]).orderBy("trips_rank"),
        "Top zones by revenue": top_zones(gold["zone_performance"]).orderBy(
            "revenue_rank"
        ),
        "Payment methods": payment_split(gold["payment_analysis"]).orderBy(
            desc("total_trips"), "payment_label"
        ),
    }


def gold_totals(lake: Lakehouse) -> DataFrame:
    """Count rows and trips in each registered gold table. All four trip totals equal the silver row count."""
    return union_all(
        lake.table(name)
        .read()
        .agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            coalesce(F.sum("total_trips"), lit(0)).alias("total_trips"),
        )
        for name in GOLD_TABLES
    )


def _with_rank(df: DataFrame, order_by: Sequence[Column], rank_col: str) -> DataFrame:
    return df.withColumn(rank_col, row_number().over(Window.orderBy(*order_by)))
