"""Silver layer: validated, typed trips enriched with month, duration and zone names. Built without a shuffle."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, format_string

from meterlake.functions.times import wall_clock
from meterlake.operators.conform import RESCUED_DATA_COLUMN
from meterlake.operators.rules import RuleSet
from meterlake.plans.reissues import ActiveBronze
from meterlake.storage.table import Table
from meterlake.trips import (
    MONTH_COLUMNS,
    PICKUP,
    VALIDITY_RULES,
    duration_seconds,
    pickup_month_columns,
)
from meterlake.zones import TRIP_ENDPOINTS, Zones

log = logging.getLogger(__name__)

_INTEGER_COLUMNS = (
    "vendorid",
    "passenger_count",
    "ratecodeid",
    "pulocationid",
    "dolocationid",
    "payment_type",
)


@dataclass(frozen=True)
class SilverReport:
    bronze_rows: int
    rows_after: dict[str, int]
    """The row count remaining after each rule is applied in order, starting with the null location check."""
    silver_rows: int
    partitions: list[str]


def cast_and_derive_columns(valid_df: DataFrame) -> DataFrame:
    """Cast IDs and codes to int and derive month and duration.

    Validate first: the cast truncates, and a passenger count of 6.5 must be rejected.
    """
    return (
        valid_df.withColumns(
            {
                name: col(name).try_cast("int")
                for name in valid_df.columns
                if name in _INTEGER_COLUMNS
            }
        )
        .withColumns(
            {**pickup_month_columns(), "trip_duration_min": duration_seconds() / 60}
        )
        .drop("store_and_fwd_flag", RESCUED_DATA_COLUMN)
    )


def transform_to_silver(
    bronze_df: DataFrame,
    zones: Zones,
    rules: RuleSet = VALIDITY_RULES,
    ends: Sequence[str] = TRIP_ENDPOINTS,
) -> DataFrame:
    """Transform batch or streaming bronze rows into silver rows. Duplicates are kept."""
    return zones.name(cast_and_derive_columns(rules.keep(bronze_df)), ends)


def build_silver(
    bronze: Table, silver: Table, zones: Zones, rules: RuleSet = VALIDITY_RULES
) -> SilverReport:
    """Overwrite silver and its schema from the active bronze files, collecting row counts in the same scan."""
    pass_counts = [
        count_if(rules.passes(*rules.names[: step + 1])).alias(name)
        for step, name in enumerate(rules.names)
    ]
    bronze.recover_partitions()
    observation = Observation()
    active_bronze = ActiveBronze(bronze)
    observed_df = active_bronze.rows(bronze.read()).observe(
        observation, count("*").alias("_all"), *pass_counts
    )
    edition = silver.overwrite(
        transform_to_silver(observed_df, zones, rules),
        MONTH_COLUMNS,
        replace_schema=True,
        absorbed=active_bronze.stamps,
    )

    row_counts = observation.get
    report = SilverReport(
        bronze_rows=row_counts.pop("_all"),
        rows_after=row_counts,
        silver_rows=row_counts[rules.names[-1]],
        partitions=list(silver.partitions(edition)),
    )
    log.info("%s: %s", silver.name, report)
    return report


def trips_in_window(
    silver_df: DataFrame, start: datetime, end: datetime, borough: str | None = None
) -> DataFrame:
    """Return trips with a pickup time in [`start`, `end`), optionally filtered by pickup borough.

    Spark cannot prune monthly partitions from a timestamp predicate, so a partition filter is applied as well.
    """
    in_window = (col(PICKUP) >= wall_clock(start)) & (col(PICKUP) < wall_clock(end))
    trips = silver_df.filter(month_range_filter(start, end) & in_window)
    return trips if borough is None else trips.filter(col("pickup_borough") == borough)


def month_range_filter(start: datetime, end: datetime) -> Column:
    """Build a partition filter for the months that overlap [`start`, `end`)."""
    end_inclusive = end - timedelta(microseconds=1)
    month_index = col("pickup_year") * 12 + col("pickup_month")
    return month_index.between(
        start.year * 12 + start.month, end_inclusive.year * 12 + end_inclusive.month
    )


def list_month_partitions(df: DataFrame) -> list[str]:
    """Return the distinct monthly partition names for the rows in `df`."""
    return [
        name
        for (name,) in df.select(*MONTH_COLUMNS)
        .distinct()
        .select(_partition_name())
        .collect()
    ]


def month_partition_filter(partitions: Iterable[str]) -> Column:
    """Build a filter for `partitions` that uses only partition columns, so other months are pruned."""
    return _partition_name().isin(list(partitions))


def _partition_name() -> Column:
    return format_string("pickup_year=%d/pickup_month=%d", *MONTH_COLUMNS)
