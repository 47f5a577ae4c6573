"""Reconcile trip counts and revenue exactly across the bronze, silver and gold layers."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, expr, lit

from meterlake.functions.columns import all_of
from meterlake.functions.money import exact_sum
from meterlake.operators.conform import union_all
from meterlake.plans.reissues import ActiveBronze
from meterlake.storage.lakehouse import Lakehouse
from meterlake.trips import (
    MONTH_COLUMNS,
    REPORTING_PERIOD,
    Period,
    pickup_month_columns,
    validity_rules,
)

log = logging.getLogger(__name__)


def compute_layer_totals(
    lake: Lakehouse, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return each stored layer's trip count and revenue per pickup month, with a `balanced` flag.

    Files superseded by a reissue are excluded. The payment table has no year column, so the year is inferred
    from `period`, which must not span more than twelve calendar months.
    """
    if period.end > period.start.replace(year=period.start.year + 1, day=1):
        raise ValueError(
            "the payment table cannot be reconciled over more than twelve calendar months"
        )

    def aggregate_by_month(df: DataFrame, **metrics: Column) -> DataFrame:
        return df.groupBy(*MONTH_COLUMNS).agg(
            *[metric.alias(name) for name, metric in metrics.items()]
        )

    bronze = (
        ActiveBronze(lake.bronze)
        .rows(lake.bronze.read())
        .withColumns(pickup_month_columns())
    )
    daily = (
        lake.table("daily_revenue")
        .read()
        .withColumns(pickup_month_columns("trip_date"))
    )
    inferred_year = period.start.year + (col("pickup_month") < period.start.month).cast(
        "int"
    )
    payment = (
        lake.table("payment_analysis").read().withColumn("pickup_year", inferred_year)
    )
    trip_count = F.sum("total_trips")
    revenue = exact_sum("total_revenue")
    layer_totals = union_all(
        [
            aggregate_by_month(
                bronze,
                bronze_rows=count("*"),
                rejected_rows=count_if(~validity_rules(period).passes()),
            ),
            aggregate_by_month(
                lake.silver.read(),
                silver_rows=count("*"),
                silver_revenue=exact_sum("total_amount"),
            ),
            aggregate_by_month(daily, daily_trips=trip_count, daily_revenue=revenue),
            aggregate_by_month(
                payment, payment_trips=trip_count, payment_revenue=revenue
            ),
        ]
    )
    metrics = {
        name: coalesce(F.max(name), lit(0))
        for name in layer_totals.columns
        if name not in MONTH_COLUMNS
    }
    balance_checks = [
        "silver_rows = bronze_rows - rejected_rows",
        "daily_trips = silver_rows AND daily_revenue = silver_revenue",
        "payment_trips = silver_rows AND payment_revenue = silver_revenue",
    ]
    return aggregate_by_month(layer_totals, **metrics).withColumn(
        "balanced", all_of(map(expr, balance_checks))
    )


def reconcile_layers(lake: Lakehouse, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Write `compute_layer_totals` to the `reconciliation` table, and log an error for each unbalanced month."""
    table = lake.table("reconciliation")
    table.overwrite(compute_layer_totals(lake, period))
    totals = table.read()
    for row in totals.filter("NOT balanced").toLocalIterator():
        log.error("%s: the layers disagree: %s", lake.database, row.asDict())
    return totals
