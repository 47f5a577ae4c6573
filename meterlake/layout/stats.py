"""File and partition statistics for a table's storage layout."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, regexp_replace, substring_index
from pyspark.sql.types import StructType

from meterlake.operators.joins import join_null_safe
from meterlake.storage.files import LISTING_DDL, literal_path
from meterlake.storage.table import Edition, Table
from meterlake.trips import PICKUP


class StorageSize(NamedTuple):
    files: int
    bytes: int


def list_files(table: Table, edition: Edition | None = None) -> DataFrame:
    """Return the `path`, `length` and partition columns of each data file without opening it."""
    edition = edition or table.edition()
    listing_fields = StructType.fromDDL(LISTING_DDL).fields
    partition_paths = table.partitions(edition).values()
    schema = StructType(
        listing_fields + [edition.schema[name] for name in edition.partition_by]
    )
    reader = (
        table.spark.read.format("binaryFile")
        .schema(schema)
        .option("basePath", table.data_folder)
    )
    files_df = reader.load([literal_path(path) for path in partition_paths]).drop(
        "content"
    )
    # With no files, Spark cannot discover the partition columns and scanning for them would fail.
    return (
        files_df
        if any(map(table.files.bytes_in, partition_paths))
        else files_df.limit(0)
    )


def get_file_stats(table: Table, edition: Edition | None = None) -> DataFrame:
    """Return `num_files` and `size_bytes` for each `partition`, along with its partition column values."""
    edition = edition or table.edition()
    files_df = list_files(table, edition)
    parent_dir = regexp_replace("path", "/[^/]*$", "")
    partition = substring_index(parent_dir, "/", -len(edition.partition_by)).alias(
        "partition"
    )
    return files_df.groupBy(partition, *edition.partition_by).agg(
        count("*").alias("num_files"), F.sum("length").alias("size_bytes")
    )


def get_partition_sizes(
    table: Table, edition: Edition | None = None
) -> dict[str, StorageSize]:
    return {
        row.partition: StorageSize(row.num_files, row.size_bytes)
        for row in get_file_stats(table, edition).collect()
    }


def get_table_size(table: Table, edition: Edition | None = None) -> StorageSize:
    sizes = get_partition_sizes(table, edition).values()
    return StorageSize(
        sum(size.files for size in sizes), sum(size.bytes for size in sizes)
    )


def describe_partitions(table: Table) -> DataFrame:
    """Return the row count, pickup time range, file count and size of each non-empty partition of a trip table."""
    edition = table.edition()
    row_stats_df = (
        table.read()
        .groupBy(*edition.partition_by)
        .agg(
            count("*").alias("row_count"),
            F.min(PICKUP).alias("min_pickup"),
            F.max(PICKUP).alias("max_pickup"),
        )
    )
    return join_null_safe(
        row_stats_df,
        get_file_stats(table, edition).drop("partition"),
        edition.partition_by,
    )
