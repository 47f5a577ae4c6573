"""Read Parquet footers in parallel on the executors, without scanning row data."""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Callable, Collection, Iterator, Mapping
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyarrow.parquet import (
    ColumnChunkMetaData,
    FileMetaData,
    RowGroupMetaData,
    read_metadata,
)
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterlake.session import register_modules_by_value

register_modules_by_value(sys.modules[__name__])


def with_schema_digest(files: DataFrame) -> DataFrame:
    """Add a `digest` column with the schema hash of each `path`; null if PyArrow cannot open the file."""
    return _map_footers(files, "digest string", _hash_schema)


def with_scan_bytes(
    files: DataFrame, columns: Collection[str], equality_filters: Mapping[str, str]
) -> DataFrame:
    """Add a `bytes` column with the scan size of each `path`; null if PyArrow cannot open the file.

    Counts the footer and the chunks of `columns` in row groups whose statistics may match the string `equality_filters`.
    """

    def compute_scan_bytes(footer: FileMetaData) -> int:
        row_groups = (
            _get_column_chunks(footer.row_group(index))
            for index in range(footer.num_row_groups)
        )
        scanned_groups = (
            chunks
            for chunks in row_groups
            if all(
                _may_contain(chunks.get(name), equality_filters[name])
                for name in equality_filters
            )
        )
        chunk_sizes = (
            chunks[name].total_compressed_size
            for chunks in scanned_groups
            for name in columns
            if name in chunks
        )
        return footer.serialized_size + sum(chunk_sizes)

    return _map_footers(files, "bytes bigint", compute_scan_bytes)


def _map_footers(
    files: DataFrame, ddl: str, extract_value: Callable[[FileMetaData], object]
) -> DataFrame:
    added_schema = StructType.fromDDL(ddl)
    field = to_arrow_schema(added_schema).field(0)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [
                None if footer is None else extract_value(footer)
                for footer in map(_read_footer, batch["path"].to_pylist())
            ]
            yield batch.append_column(field, pa.array(values, field.type))

    return files.mapInArrow(process_batches, StructType([*files.schema, *added_schema]))


def _read_footer(path: str) -> FileMetaData | None:
    try:
        file_system, file_path = FileSystem.from_uri(
            quote(path, safe=":/@").replace("s3a://", "s3://", 1)
        )
        return read_metadata(file_path, filesystem=file_system)
    except (OSError, ValueError, pa.ArrowException):
        return None


def _hash_schema(footer: FileMetaData) -> str:
    leaf_columns = [
        (leaf.path, leaf.physical_type, str(leaf.logical_type))
        for leaf in footer.schema
    ]
    spark_schema = (footer.metadata or {}).get(
        b"org.apache.spark.sql.parquet.row.metadata"
    )
    return hashlib.sha256(repr((leaf_columns, spark_schema)).encode()).hexdigest()


def _get_column_chunks(row_group: RowGroupMetaData) -> dict[str, ColumnChunkMetaData]:
    return {
        chunk.path_in_schema: chunk
        for chunk in map(row_group.column, range(row_group.num_columns))
    }


def _may_contain(chunk: ColumnChunkMetaData | None, value: str) -> bool:
    if chunk is None or chunk.statistics is None or not chunk.statistics.has_min_max:
        return True
    return chunk.statistics.min <= value <= chunk.statistics.max
