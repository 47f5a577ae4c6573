"""Apply late-arriving files to an existing bronze table. Both jobs are idempotent."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if, lit

from meterlake.corrections.late_files import get_reissued_rows
from meterlake.functions.money import exact_sum
from meterlake.functions.times import day_of
from meterlake.operators.duplicates import find_new_rows
from meterlake.operators.joins import join_null_safe
from meterlake.plans.bronze import DELIVERY, LOAD_ID, new_load_id
from meterlake.storage.summaries import refresh_summary
from meterlake.storage.table import Table
from meterlake.trips import PICKUP, TRIP_DEDUP_KEY

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    load_id: str
    inserted: int
    skipped: int


def merge_supplements(bronze: Table, supplements_df: DataFrame) -> MergeReport:
    """Deduplicate supplemental trips, keeping the first source file by name, and append those not in bronze.

    Trips have no id, so the deduplication key consists of all trip columns. Only deliveries that share a pickup
    date with the supplements are read. Existing files are not rewritten, and inserted rows are tagged with the
    report's `load_id`.
    """
    _require_delivery_partitioning(bronze)
    load_id = new_load_id()
    input_count = supplements_df.count()
    observation = Observation()
    source_file_first_df = supplements_df.select(
        "source_file", *supplements_df.drop("source_file").columns
    )
    new_df = find_new_rows(
        source_file_first_df,
        _read_overlapping_deliveries(supplements_df, bronze),
        TRIP_DEDUP_KEY,
    )
    inserts_df = new_df.withColumns(
        {LOAD_ID: lit(load_id), DELIVERY: col("source_file")}
    )
    bronze.append(inserts_df.observe(observation, count("*").alias("rows")))
    report = MergeReport(
        load_id,
        inserted=observation.get["rows"],
        skipped=input_count - observation.get["rows"],
    )
    log.info("%s: %s", bronze.name, report)
    return report


def summarize_merge(bronze_df: DataFrame, report: MergeReport) -> DataFrame:
    """Return the total row count, rows inserted by the merge, and total billed amount per bronze source file."""
    return bronze_df.groupBy("source_file").agg(
        count("*").alias("total_rows"),
        count_if(col(LOAD_ID) == report.load_id).alias("inserted_rows"),
        exact_sum("total_amount").alias("amount_sum"),
    )


def apply_reissues(bronze: Table, late_df: DataFrame, deliveries_df: DataFrame) -> None:
    """Overwrite each reissued file's partition with its latest version, so readers never see two versions at once."""
    _require_delivery_partitioning(bronze)
    bronze.replace_partitions(
        get_reissued_rows(late_df, deliveries_df).withColumn(
            DELIVERY, col("replaces_file")
        )
    )


def _require_delivery_partitioning(bronze: Table) -> None:
    if list(bronze.edition().partition_by) != [DELIVERY]:
        raise ValueError(
            f"{bronze.name} must be partitioned by {DELIVERY} to take late files"
        )


def _read_overlapping_deliveries(trips_df: DataFrame, bronze: Table) -> DataFrame:
    """Read the deliveries that share a pickup date with `trips_df`, pruning partitions with a sidecar date index."""
    day = day_of(PICKUP).alias("pickup_day")
    date_index = bronze.beside("pickup_days")
    refresh_summary(bronze, date_index, lambda df: df.select(DELIVERY, day).distinct())
    overlap_df = join_null_safe(
        date_index.read_files(),
        trips_df.select(day).distinct(),
        ["pickup_day"],
        "left_semi",
    )
    delivery_names = [
        name for (name,) in overlap_df.select(DELIVERY).distinct().collect()
    ]
    return bronze.read_files().filter(col(DELIVERY).isin(delivery_names))
