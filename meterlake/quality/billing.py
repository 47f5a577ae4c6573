"""Data quality checks on metered billing amounts, computed in integer cents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, xxhash64

from meterlake.functions.money import to_cents
from meterlake.operators.joins import sieve
from meterlake.operators.rules import RuleSet
from meterlake.trips import (
    CHARGE_COLUMNS,
    RIDE_KEY,
    VALIDITY_RULES,
    pickup_month_columns,
)
from meterlake.zones import Zones


def reconcile_billed_totals(trips: DataFrame) -> DataFrame:
    """Summarize discrepancies between billed totals and itemized charges by vendor and payment type."""
    diff_cents = to_cents("total_amount") - sum(
        coalesce(to_cents(charge), lit(0)) for charge in CHARGE_COLUMNS
    )
    return (
        trips.filter("total_amount IS NOT NULL")
        .withColumn("gap", diff_cents)
        .groupBy("vendorid", "payment_type")
        .agg(
            F.count("*").alias("total_rows"),
            count_if(col("gap") > 0).alias("over_rows"),
            count_if(col("gap") < 0).alias("under_rows"),
            F.sum("gap").alias("net_gap_cents"),
            F.max(F.abs("gap")).alias("max_gap_cents"),
        )
    )


def match_reversals(trips: DataFrame) -> DataFrame:
    """Match each reversal (a negative total) to at most one charge with the same ride key and absolute amount.

    Reversals and charges are counted per ride rather than joined pairwise, so duplicates add no extra cost.
    Reversals are rare, so charges that cannot match one are filtered out before the shuffle.
    """
    match_key = xxhash64(*RIDE_KEY, F.abs(to_cents("total_amount")))
    candidates_df = sieve(
        trips,
        match_key,
        trips.filter("total_amount < 0").select(match_key.alias("key")),
    )
    matched_count = least("reversals", "charges")
    return (
        _aggregate_ride_charges(candidates_df)
        .filter("reversals > 0")
        .withColumns(
            {
                "matched": matched_count,
                "unmatched_reversals": col("reversals") - matched_count,
            }
        )
    )


def compute_net_revenue(
    trips: DataFrame, zones: Zones, rules: RuleSet = VALIDITY_RULES
) -> DataFrame:
    """Compute gross (as reported in gold), reversed and net revenue by month and pickup borough.

    Validation drops reversals because they are negative, but keeps the charges they cancel.
    """
    rides = _aggregate_ride_charges(
        trips, count_if(rules.passes()).alias("valid")
    ).filter("valid > 0")
    reversed_trips = least("reversals", "valid")
    gross_cents, reversed_cents = (
        F.sum(count * col("amount_cents")) for count in (col("valid"), reversed_trips)
    )
    return (
        zones.name(rides, ends=["pickup"], parts=["borough"])
        .groupBy(
            *[expr.alias(name) for name, expr in pickup_month_columns().items()],
            "pickup_borough",
        )
        .agg(
            F.sum("valid").alias("total_trips"),
            F.sum(reversed_trips).alias("reversed_trips"),
            (gross_cents / 100).alias("total_revenue"),
            (reversed_cents / 100).alias("reversed_revenue"),
            ((gross_cents - reversed_cents) / 100).alias("net_revenue"),
        )
    )


def _aggregate_ride_charges(trips: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count `reversals` and `charges` and compute any `extra_aggs`, grouped by ride key and absolute amount."""
    total = col("total_amount")
    return (
        trips.filter(total != 0)
        .groupBy(*RIDE_KEY, F.abs(to_cents(total)).alias("amount_cents"))
        .agg(
            count_if(total < 0).alias("reversals"),
            count_if(total > 0).alias("charges"),
            *extra_aggs,
        )
    )
