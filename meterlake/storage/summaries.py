"""Small per-partition summary tables that let jobs prune the partitions of a large table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from meterlake.storage.catalog import partition_filter
from meterlake.storage.table import Table, changed_partitions


def refresh_summary(
    source: Table, summary: Table, summarise: Callable[[DataFrame], DataFrame]
) -> list[str]:
    """Incrementally refresh `summary`, scanning only the changed partitions of `source`, and return their names.

    `summarise` must preserve the partition columns and must not aggregate across partitions.
    """
    edition = source.edition()
    stamps = source.stamps()
    if summary.exists() and summary.absorbed() == stamps:
        return []
    stale_partitions = changed_partitions(stamps, since=summary.absorbed())
    df = summarise(
        source.read_files(edition).filter(
            partition_filter(edition.partition_by, stale_partitions)
        )
    )
    if unchanged_partitions := stamps.keys() - stale_partitions:
        df = df.unionByName(
            summary.read_files().filter(
                partition_filter(edition.partition_by, unchanged_partitions)
            )
        )
    summary.overwrite(df.hint("rebalance"), absorbed=stamps)
    return stale_partitions
