"""Audit and quarantine the rows and files that fail validation for silver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_if

from meterlake.functions.columns import any_of, concat_matching_names
from meterlake.operators.joins import broadcast_if_small
from meterlake.operators.rules import RuleSet
from meterlake.session import run_concurrently
from meterlake.storage.table import Table
from meterlake.trips import TRIP_COLUMNS, VALIDITY_RULES

_REQUIRED_COLUMNS = (
    "vendorid",
    "pulocationid",
    "dolocationid",
    "passenger_count",
    "ratecodeid",
    "airport_fee",
)

# Strict variant of the silver rules: every required column must be non-null, and any pickup year is allowed.
STRICT_RULES = RuleSet(
    filled=" AND ".join(f"{name} IS NOT NULL" for name in _REQUIRED_COLUMNS),
    **{
        name: rule
        for name, rule in VALIDITY_RULES.conditions.items()
        if name not in ("locations", "window")
    },
)


def audit_strict_rules(bronze: DataFrame) -> DataFrame:
    """Return one row counting the trips the strict rules would reject, by null checks and then by business rules."""
    total_count = count("*")
    non_null_count = count_if(STRICT_RULES.passes("filled"))
    valid_count = count_if(STRICT_RULES.passes())
    return bronze.agg(
        total_count.alias("bronze_total"),
        non_null_count.alias("after_null_drop"),
        valid_count.alias("after_business_rules"),
        (total_count - non_null_count).alias("null_drop_removed"),
        (non_null_count - valid_count).alias("business_rules_removed"),
    )


def quarantine(
    trips: DataFrame,
    accepted_table: Table,
    quarantine_table: Table,
    rules: RuleSet = VALIDITY_RULES,
) -> None:
    """Write every row to exactly one of the two tables; quarantined rows include all their `failed_rules`.

    Both tables are staged before either is published, so they always come from the same input.
    """
    outputs = {accepted_table: rules.keep(trips), quarantine_table: rules.reject(trips)}
    staged_versions = run_concurrently(
        trips.sparkSession, lambda table: table.stage(outputs[table]), outputs
    )
    for table, version in zip(outputs, staged_versions):
        table.publish(version)


def validate_deliveries(
    bronze: DataFrame,
    rules: RuleSet = VALIDITY_RULES,
    min_valid_percent: int = 90,
    optional_columns: Sequence[str] = ("airport_fee",),
) -> DataFrame:
    """Validate each file. `passed` is true if enough rows are valid and no required column is entirely null."""
    total_count = count("*")
    valid_count = count_if(rules.passes())
    all_null_checks = {name: count(name) == 0 for name in sorted(TRIP_COLUMNS)}
    has_empty_required_column = any_of(
        check for name, check in all_null_checks.items() if name not in optional_columns
    )
    return bronze.groupBy("source_file").agg(
        total_count.alias("total_rows"),
        valid_count.alias("valid_rows"),
        (valid_count / total_count).alias("valid_share"),
        concat_matching_names(all_null_checks).alias("empty_columns"),
        (
            (valid_count * 100 >= total_count * min_valid_percent)
            & ~has_empty_required_column
        ).alias("passed"),
    )


def apply_quality_gate(
    bronze: DataFrame,
    results_table: Table,
    released_table: Table,
    rules: RuleSet = VALIDITY_RULES,
) -> None:
    """Record each file's validation result, and write the valid rows of passing files to `released_table`."""
    results_table.overwrite(validate_deliveries(bronze, rules))
    failed_files = broadcast_if_small(
        results_table.read().filter("NOT passed").select("source_file")
    )
    released_table.overwrite(
        rules.keep(bronze).join(failed_files, "source_file", "left_anti"),
        replace_schema=True,
    )
