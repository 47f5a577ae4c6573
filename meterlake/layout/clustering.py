"""Z-order clustering, which narrows each file's value range so that selective queries can skip most files."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from meterlake.functions.zorder import BUCKETS, z_value
from meterlake.layout.compaction import TARGET_FILE_BYTES, validate_row_counts
from meterlake.layout.stats import get_partition_sizes
from meterlake.storage.table import Table

# Each task sorts one file and holds its rows uncompressed in memory: about 300 MB for this many trips.
TARGET_FILE_ROWS = 1_000_000

_SAMPLE_ROWS = 200 * BUCKETS


def cluster(
    table: Table,
    columns: Sequence[str],
    target_bytes: int = TARGET_FILE_BYTES,
    min_files_per_partition: int = 1,
    only: Sequence[str] | None = None,
    target_rows: int = TARGET_FILE_ROWS,
) -> None:
    """Z-order all partitions, or those listed in `only`, so each file covers a narrow range of all `columns`.

    The data and schema are unchanged. The new files are committed only after their row counts are validated.
    Files are sized to about `target_bytes` or `target_rows`, whichever gives smaller files, because size on disk
    is a poor estimate of the memory needed to sort them.
    """
    edition = table.edition()
    sizes = {
        name: size
        for name, size in get_partition_sizes(table, edition).items()
        if only is None or name in only
    }
    if not sizes:
        return
    partition_paths = table.partitions(edition)
    df = table.read_folders(
        edition, [partition_paths[partition] for partition in sizes]
    )
    num_files = sum(
        max(min_files_per_partition, math.ceil(size.bytes / target_bytes))
        for size in sizes.values()
    )
    row_count = df.count()
    num_files = max(num_files, math.ceil(row_count / target_rows))

    sort_columns = [*edition.partition_by, "_z", *columns]
    # Break ties on the source file's row index: it is stable across retries and lets a hot key span many files.
    keyed_df = df.select(
        "*",
        _build_zorder_key(df, row_count, columns).alias("_z"),
        col("_metadata.row_index").alias("_tie"),
    )
    sorted_df = (
        keyed_df.repartitionByRange(num_files, *sort_columns, "_tie")
        .sortWithinPartitions(*sort_columns)
        .drop("_z", "_tie")
    )

    staged = table.stage(sorted_df, edition.partition_by)
    validate_row_counts(df, table.read_files(staged), edition.partition_by)
    table.switch_partitions(staged)


def _build_zorder_key(df: DataFrame, row_count: int, columns: Sequence[str]) -> Column:
    """Build the Z-order key, bucketing by the quantiles of a fixed-size sample so skew does not leave buckets empty."""
    fraction = min(1.0, _SAMPLE_ROWS / max(1, row_count))
    sample = df.select(*columns).sample(fraction, seed=0).toArrow()

    def get_boundaries(name: str) -> list[Column]:
        return [
            lit(str(boundary)).cast(df.schema[name].dataType)
            for boundary in _compute_bucket_boundaries(sample[name])
        ]

    return z_value([(col(name), get_boundaries(name)) for name in columns])


def _compute_bucket_boundaries(values: pa.ChunkedArray) -> list:
    """Return the lower bound of every bucket except the first.

    Low-cardinality columns get one bucket per value, so rare values do not share a bucket with frequent ones.
    """
    sorted_values = values.drop_null().sort()
    if len(sorted_values.unique()) > BUCKETS:
        sorted_values = sorted_values.take(
            [len(sorted_values) * bucket // BUCKETS for bucket in range(BUCKETS)]
        )
    return sorted_values.unique().to_pylist()[1:]
