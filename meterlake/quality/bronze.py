"""Checks for reconciling bronze loads with their source files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, month

from meterlake.functions.columns import any_of
from meterlake.functions.money import exact_sum
from meterlake.functions.times import day_of
from meterlake.plans.bronze import AUDIT_COLUMNS
from meterlake.trips import PICKUP

# Columns that become null when a file is read with another file's schema, keyed by their null count alias.
_DRIFT_PRONE_COLUMNS = {
    "null_airport_fee": "airport_fee",
    "null_vendor_id": "vendorid",
    "null_passenger_count": "passenger_count",
    "null_pulocationid": "pulocationid",
    "null_dolocationid": "dolocationid",
}


def audit_loaded_files(bronze_df: DataFrame) -> DataFrame:
    """Compute control totals per loaded file. `null_audit_rows` counts rows with a null in any audit column."""
    return bronze_df.groupBy("source_file").agg(
        count("*").alias("total_rows"),
        _count_rows_with_nulls("pulocationid").alias("null_pulocationid"),
        _count_rows_with_nulls("airport_fee").alias("null_airport_fee"),
        exact_sum("total_amount").alias("amount_sum"),
        exact_sum("airport_fee").alias("airport_fee_sum"),
        _count_rows_with_nulls(*AUDIT_COLUMNS).alias("null_audit_rows"),
    )


def build_file_lineage(bronze_df: DataFrame) -> DataFrame:
    """Count total rows and nulls in drift-prone columns, by source file and pickup month of the year."""
    return bronze_df.groupBy(
        "source_file", month(day_of(PICKUP)).alias("pickup_month")
    ).agg(
        count("*").alias("total_rows"),
        *[
            _count_rows_with_nulls(column).alias(alias)
            for alias, column in _DRIFT_PRONE_COLUMNS.items()
        ],
    )


def count_nulls_by_month(file_lineage: DataFrame) -> DataFrame:
    """Roll up the output of `build_file_lineage` by month, adding the source file count."""
    sums = [F.sum(name).alias(name) for name in ("total_rows", *_DRIFT_PRONE_COLUMNS)]
    return file_lineage.groupBy("pickup_month").agg(
        *sums, count("source_file").alias("source_files")
    )


def _count_rows_with_nulls(*columns: str) -> Column:
    return count_if(any_of(col(name).isNull() for name in columns))
