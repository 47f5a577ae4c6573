"""Incremental refresh of every layer, processing only changed data rather than the full history.

Each table is published with a fingerprint of every input partition it has processed. Comparing these with
the current input identifies the pending work. An interrupted run is therefore completed by the next one,
and a run with no new input writes nothing.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from meterlake.operators.rules import RuleSet
from meterlake.plans.bronze import DELIVERY, delivery_name
from meterlake.plans.gold import GOLD_TABLES
from meterlake.plans.reissues import ActiveBronze, record_reissues
from meterlake.plans.silver import (
    month_partition_filter,
    list_month_partitions,
    transform_to_silver,
)
from meterlake.session import run_concurrently
from meterlake.storage.lakehouse import Lakehouse
from meterlake.storage.summaries import refresh_summary
from meterlake.storage.table import changed_partitions
from meterlake.streaming.ingest import ingest_new_files
from meterlake.trips import MONTH_COLUMNS, VALIDITY_RULES
from meterlake.zones import Zones

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshReport:
    loaded_files: list[str]
    refined_files: list[str]
    summed_months: list[str]


def refresh(
    lake: Lakehouse,
    landing_dir: str,
    zones: Zones,
    deliveries_df: DataFrame | None = None,
    rules: RuleSet = VALIDITY_RULES,
) -> RefreshReport:
    """Ingest new files from `landing_dir` and propagate them to gold. Also works on an empty lakehouse.

    Reissues in the delivery log `deliveries_df` are persisted, so later runs need it only for new reissues.
    """
    if deliveries_df is not None:
        record_reissues(lake.bronze, deliveries_df)
    loaded_files = ingest_new_files(lake.bronze, landing_dir)
    refined_files = refresh_silver(lake, zones, rules)
    report = RefreshReport(loaded_files, refined_files, refresh_gold(lake))
    log.info("%s: %s", lake.database, report)
    return report


def refresh_silver(
    lake: Lakehouse, zones: Zones, rules: RuleSet = VALIDITY_RULES
) -> list[str]:
    """Apply new or changed bronze files to silver and return their names.

    New files are appended. Month partitions are rewritten only when rows must be deleted because their file
    was changed or superseded in bronze. Other stored rows are not re-evaluated, so run `build_silver` after
    a rule change and `rename_zones` after a zone change.
    """
    silver = lake.silver
    fingerprints = ActiveBronze(lake.bronze).stamps
    transformed_df = transform_to_silver(lake.bronze.read_files(), zones, rules)
    processed = silver.create_if_missing(transformed_df.schema, MONTH_COLUMNS).absorbed
    if not processed and silver.partitions():
        raise ValueError(
            f"{silver.name} does not say which files it holds; build it from bronze first"
        )

    pending = changed_partitions(fingerprints, since=processed)
    stale = changed_partitions(processed, since=fingerprints)
    new_df = transformed_df.filter(_in_delivery_partitions(pending))
    if stale:
        existing_df = silver.read_files()
        is_stale = _in_delivery_partitions(stale)
        months = list_month_partitions(
            existing_df.filter(is_stale)
            .select(*MONTH_COLUMNS)
            .union(new_df.select(*MONTH_COLUMNS))
        )
        merged_df = existing_df.filter(
            month_partition_filter(months) & ~is_stale
        ).unionByName(new_df, allowMissingColumns=True)
        silver.replace_partitions(merged_df, including=months, absorbed=fingerprints)
    elif pending:
        # If the append fails midway, the next run sees mismatched fingerprints and deletes the partial rows.
        silver.record_absorbed({**processed, **dict.fromkeys(pending, "unfinished")})
        silver.append(new_df)
        silver.record_absorbed(fingerprints)
    return sorted(map(delivery_name, pending))


def refresh_gold(lake: Lakehouse) -> list[str]:
    """Update the gold tables from silver month partitions whose files have changed, and return those months.

    Each gold table has a companion `<name>_by_month` table of monthly sums. The first call aggregates all months.
    """
    fingerprints = lake.silver.stamps()

    def refresh_table(name: str) -> list[str]:
        rollup = GOLD_TABLES[name]
        table = lake.table(name)
        monthly_table = lake.table(f"{name}_by_month")
        if table.exists() and table.absorbed() == fingerprints:
            return []
        stale_months = refresh_summary(
            lake.silver, monthly_table, lambda df: rollup.sums(df, per=MONTH_COLUMNS)
        )
        table.overwrite(
            rollup.arranged(rollup.merged(monthly_table.read_files())),
            absorbed=fingerprints,
        )
        return stale_months

    return sorted(
        {
            month
            for months in run_concurrently(lake.spark, refresh_table, GOLD_TABLES)
            for month in months
        }
    )


def _in_delivery_partitions(partitions: Iterable[str]) -> Column:
    return col(DELIVERY).isin([delivery_name(name) for name in partitions])
