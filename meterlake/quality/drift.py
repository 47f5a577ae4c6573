"""Detect distribution drift and daily volume anomalies, which row-level checks cannot catch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    percentile,
    sequence,
    sqrt,
    try_divide,
    weekday,
    when,
)

from meterlake.functions.times import day_of, month_index
from meterlake.operators.ranks import running_totals
from meterlake.storage.scratch import materialize
from meterlake.trips import KEY_MEASURES, PICKUP, REPORTING_PERIOD, Period


def compute_monthly_drift(
    trips: DataFrame, measures: Sequence[str] = KEY_MEASURES
) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between consecutive months for each measure."""
    histogram = (
        trips.select(
            month_index(day_of(PICKUP)).alias("month"),
            *[col(name).cast("double") for name in measures],
        )
        .unpivot("month", list(measures), "column_name", "value")
        .filter("value IS NOT NULL")
        .groupBy("column_name", "month", "value")
        .agg(count("*").alias("n"))
    )
    # Each month's counts are used twice: for that month, and as the baseline for the next month.
    paired_counts = materialize(
        histogram.withColumn("lag", explode(lit([0, 1])))
        .groupBy("column_name", (col("month") + col("lag")).alias("month"), "value")
        .agg(
            F.sum(col("n") * (1 - col("lag"))).alias("own"),
            F.sum(col("n") * col("lag")).alias("previous"),
        )
    )
    cdf_diff = try_divide("own_through", "own_total") - try_divide(
        "previous_through", "previous_total"
    )
    return (
        running_totals(
            paired_counts, ["column_name", "month"], "value", ["own", "previous"]
        )
        .filter("own_total > 0 AND previous_total > 0")
        .groupBy("column_name", "month")
        .agg(
            (col("month") % 12 + 1).alias("pickup_month"),
            F.max("own_total").alias("value_count"),
            F.max("previous_total").alias("previous_count"),
            F.max(F.abs(cdf_diff)).alias("ks_distance"),
        )
        .drop("month")
    )


def detect_volume_anomalies(
    trips: DataFrame,
    by: str,
    period: Period = REPORTING_PERIOD,
    lookback_weeks: int = 4,
    num_stddevs: float = 4.0,
) -> DataFrame:
    """Compare daily row counts per `by` value in `period` to the same-weekday median of the prior `lookback_weeks`.

    `alert` is 'drop' or 'spike' if a count deviates by more than 25% and by more than the noise threshold:
    `num_stddevs` times the square root of the expected count. Days with no rows are also checked, since they are
    the only sign of an outage. The first two weeks have no baseline.
    """
    daily_counts = (
        trips.filter(period.holds())
        .groupBy(by, day_of(PICKUP).alias("pickup_date"))
        .count()
    )
    date_spine = explode(sequence(lit(period.start), lit(period.last_day)))
    lookback_window = (
        Window.partitionBy(by, weekday("pickup_date"))
        .orderBy("pickup_date")
        .rowsBetween(-lookback_weeks, -1)
    )
    baseline = when(
        count("*").over(lookback_window) > 1,
        percentile("total_rows", 0.5).over(lookback_window),
    )
    expected = col("expected_rows")
    deviation = col("total_rows") - col("expected_rows")
    is_anomaly = F.abs(deviation) > greatest(
        expected / 4, num_stddevs * sqrt(greatest(expected, lit(1)))
    )
    return (
        daily_counts.union(
            daily_counts.select(by).distinct().select(by, date_spine, lit(0))
        )
        .groupBy(by, "pickup_date")
        .agg(F.sum("count").alias("total_rows"))
        .withColumn("expected_rows", baseline)
        .withColumn(
            "alert",
            when(is_anomaly & (deviation < 0), "drop").when(is_anomaly, "spike"),
        )
    )
