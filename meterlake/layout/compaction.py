"""Compaction of the small files produced by repeated appends."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from meterlake.functions.money import exact_sum
from meterlake.layout.stats import StorageSize, get_file_stats, get_partition_sizes
from meterlake.operators.joins import join_null_safe
from meterlake.session import run_concurrently
from meterlake.storage.table import Edition, Table

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20


class RowCountMismatchError(RuntimeError):
    """Raised when a rewrite's output row counts differ from its input. The rewrite is not committed."""


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Compact partitions whose average file size is below half of `target_bytes`, and return their names.

    No shuffle is needed: each task coalesces several small files into one. Other partitions are not read,
    and the operation is idempotent.
    """
    compacted_partitions: set[str] = set()
    while file_counts := _compute_target_file_counts(
        get_partition_sizes(table), target_bytes
    ):
        _rewrite_partitions(table, file_counts)
        compacted_partitions.update(file_counts)
        # Compacted files compress better, so a partition written as several files may need another pass.
        if max(file_counts.values()) == 1:
            break
    log.info("%s: compacted %d partitions", table.name, len(compacted_partitions))
    return sorted(compacted_partitions)


def validate_row_counts(
    before_df: DataFrame, after_df: DataFrame, partition_by: Sequence[str]
) -> None:
    """Raise RowCountMismatchError if a rewrite changed the row count of any partition."""
    deltas_df = before_df.select(*partition_by, lit(-1).alias("gained")).union(
        after_df.select(*partition_by, lit(1))
    )
    mismatches = (
        deltas_df.groupBy(*partition_by)
        .agg(F.sum("gained").alias("gained"))
        .filter("gained != 0")
        .take(5)
    )
    if mismatches:
        raise RowCountMismatchError(f"the rewrite changed row counts: {mismatches}")


def summarize_compaction(table: Table, previous_edition: Edition) -> DataFrame:
    """Return each trip partition's row count, billed amount, and file counts before and after compaction."""
    partition_columns = previous_edition.partition_by
    summary_df = (
        table.read()
        .groupBy(*partition_columns)
        .agg(
            count("*").alias("total_rows"),
            exact_sum("total_amount").alias("amount_sum"),
        )
    )
    for name, edition in (
        ("files_before", previous_edition),
        ("files_after", table.edition()),
    ):
        file_counts_df = get_file_stats(table, edition).select(
            *partition_columns, col("num_files").alias(name)
        )
        summary_df = join_null_safe(summary_df, file_counts_df, partition_columns)
    return summary_df


def _compute_target_file_counts(
    sizes: Mapping[str, StorageSize], target_bytes: int
) -> dict[str, int]:
    return {
        partition: max(1, round(size.bytes / target_bytes))
        for partition, size in sizes.items()
        if size.files > 1 and size.bytes / size.files < target_bytes / 2
    }


def _rewrite_partitions(table: Table, file_counts: Mapping[str, int]) -> None:
    edition = table.edition()
    partition_paths = table.partitions(edition)
    staged = table.draft(edition.schema, edition.partition_by)

    def compact_partition(partition: str) -> None:
        partition_df = table.read_folders(edition, [partition_paths[partition]]).drop(
            *edition.partition_by
        )
        writer = partition_df.coalesce(file_counts[partition]).write.option(
            "maxRecordsPerFile", 0
        )
        writer.mode("append").parquet(f"{staged.location}/{partition}")

    run_concurrently(table.spark, compact_partition, file_counts)
    source_df = table.read_folders(
        edition, [partition_paths[partition] for partition in file_counts]
    )
    validate_row_counts(source_df, table.read_files(staged), edition.partition_by)
    table.switch_partitions(staged)
