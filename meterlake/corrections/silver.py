"""Apply corrections to the silver table by rewriting only the affected month partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from meterlake.corrections.late_files import get_file_versions, get_reissued_rows
from meterlake.functions.columns import any_of
from meterlake.functions.money import exact_sum
from meterlake.operators.joins import broadcast_if_small
from meterlake.operators.rules import RuleSet
from meterlake.plans.silver import (
    month_partition_filter,
    list_month_partitions,
    transform_to_silver,
)
from meterlake.storage.scratch import materialize
from meterlake.storage.table import Edition, Table
from meterlake.trips import MONTH_COLUMNS, VALIDITY_RULES
from meterlake.zones import ZONE_NAME_COLUMNS, Zones


def backfill_months(
    silver: Table, late_df: DataFrame, zones: Zones, rules: RuleSet = VALIDITY_RULES
) -> None:
    """Backfill the valid rows of complete late files into their pickup month partitions.

    Existing rows from those files are replaced, so the backfill is idempotent.
    """
    new_df = transform_to_silver(late_df, zones, rules)
    _replace_rows(silver, new_df.select("source_file", *MONTH_COLUMNS), new_df)


def replace_reissued_files(
    silver: Table,
    late_df: DataFrame,
    deliveries_df: DataFrame,
    zones: Zones,
    rules: RuleSet = VALIDITY_RULES,
) -> None:
    """Atomically replace the rows of each reissued file with the valid rows of its latest version.

    A month is rewritten if any version has rows in it, since a correction can move a trip to another month.
    """
    reissued_df = get_reissued_rows(late_df, deliveries_df)
    versions_df = broadcast_if_small(
        get_file_versions(reissued_df.select("replaces_file"), deliveries_df)
    )
    new_df = transform_to_silver(reissued_df.drop("replaces_file"), zones, rules)
    stale_keys_df = (
        silver.read()
        .join(versions_df, "source_file", "left_semi")
        .select("source_file", *MONTH_COLUMNS)
    )
    _replace_rows(
        silver, stale_keys_df.union(new_df.select(stale_keys_df.columns)), new_df
    )


def summarize_backfill(silver: Table, previous_version: Edition) -> DataFrame:
    """Return each month's previous and current row counts, current revenue, and whether it was rewritten."""
    old_dirs = silver.partitions(previous_version)
    rewritten = [
        name
        for name, directory in silver.partitions().items()
        if old_dirs.get(name) != directory
    ]
    before_df = (
        silver.read_files(previous_version)
        .groupBy(*MONTH_COLUMNS)
        .agg(count("*").alias("rows_before"))
    )
    after_df = (
        silver.read()
        .groupBy(*MONTH_COLUMNS)
        .agg(
            count("*").alias("rows_after"),
            exact_sum("total_amount").alias("revenue_after"),
        )
    )
    return (
        before_df.join(after_df, list(MONTH_COLUMNS), "full")
        .fillna(0)
        .withColumn("rewritten", month_partition_filter(rewritten))
    )


def rename_zones(silver: Table, zones: Zones) -> DataFrame:
    """Update zone names in silver from a revised lookup, without reprocessing bronze.

    Returns trip counts and revenue per pickup `old_borough` and `new_borough`, along with the number of
    trips whose pickup or dropoff names changed.
    """
    existing_df = silver.read_files()
    old_names = {name: f"_old_{name}" for name in ZONE_NAME_COLUMNS}
    renamed_df = zones.name(existing_df.withColumnsRenamed(old_names))
    is_changed = any_of(
        ~col(new).eqNullSafe(col(old)) for new, old in old_names.items()
    )
    borough_columns = col("_old_pickup_borough").alias("old_borough"), col(
        "pickup_borough"
    ).alias("new_borough")
    summary_df = materialize(
        renamed_df.groupBy(*MONTH_COLUMNS, *borough_columns).agg(
            count("*").alias("trips"),
            exact_sum("total_amount").alias("revenue"),
            count_if(is_changed).alias("changed"),
        )
    )
    months = list_month_partitions(summary_df.filter("changed > 0"))
    if months:
        silver.replace_partitions(
            renamed_df.filter(month_partition_filter(months)).drop(*old_names.values())
        )
    return summary_df.groupBy("old_borough", "new_borough").agg(
        F.sum("trips").alias("total_trips"),
        exact_sum("revenue").alias("total_revenue"),
        F.sum("changed").alias("changed_trips"),
    )


def _replace_rows(silver: Table, file_months_df: DataFrame, new_df: DataFrame) -> None:
    """Rewrite the affected partitions, deleting rows that match `file_months_df` and inserting `new_df`."""
    keys_df = broadcast_if_small(file_months_df.distinct())
    months = list_month_partitions(keys_df)
    if months:
        retained_df = (
            silver.read()
            .filter(month_partition_filter(months))
            .join(keys_df, ["source_file", *MONTH_COLUMNS], "left_anti")
        )
        silver.replace_partitions(
            retained_df.unionByName(new_df, allowMissingColumns=True), including=months
        )
