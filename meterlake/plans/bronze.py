"""Bronze layer: every raw row, conformed to one schema, with lineage back to its source file.

Bronze is partitioned by `delivery`, the file's original name. Each delivery can therefore be loaded, skipped
or replaced by a corrected version as a unit, without affecting other partitions.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, current_timestamp, lit, month
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from meterlake.functions.times import day_of
from meterlake.operators.conform import RESCUED_DATA_COLUMN
from meterlake.sources.landing import (
    Layout,
    find_layouts,
    read_layouts,
    list_trip_files,
)
from meterlake.sources.schema_drift import SchemaTracker, widest_schema
from meterlake.storage.catalog import parse_partition_values
from meterlake.storage.schemas import with_new_columns
from meterlake.storage.table import Edition, Table
from meterlake.trips import PICKUP, TRIP_SCHEMA

log = logging.getLogger(__name__)

DELIVERY = "delivery"
LOAD_ID = "_load_id"
AUDIT_COLUMNS = ("_ingested_at", "_source_file", "_file_size", "_file_modified")

BRONZE_SCHEMA = (
    StructType([StructField("source_file", StringType()), *TRIP_SCHEMA])
    .add(RESCUED_DATA_COLUMN, StringType())
    .add("_source_file", StringType())
    .add("_file_size", LongType())
    .add("_file_modified", TimestampType())
    .add("_ingested_at", TimestampType())
    .add(LOAD_ID, StringType())
    .add(DELIVERY, StringType())
)
_METADATA_COLUMNS = set(BRONZE_SCHEMA.names) - set(TRIP_SCHEMA.names)


def new_load_id() -> str:
    return uuid.uuid4().hex


def delivery_name(partition: str) -> str:
    """Extract the source file name from a bronze partition name."""
    return parse_partition_values(partition)[DELIVERY]


def get_schema_tracker(spark: SparkSession, edition: Edition) -> SchemaTracker:
    """Return the tracker for source schema history, which is stored next to the file stream's checkpoint."""
    return SchemaTracker(spark, f"{edition.progress_folder}/schema")


def bronze_rows(
    spark: SparkSession, layouts: Sequence[Layout], schema: StructType, load_id: str
) -> DataFrame:
    """Read raw files as bronze rows with the trip columns and any additional columns in `schema`.

    A source column whose name collides with a bronze metadata column goes to the rescued data column instead.
    """
    source_schema = StructType(
        [field for field in schema if field.name not in _METADATA_COLUMNS]
    )
    raw_df = read_layouts(spark, layouts, with_new_columns(TRIP_SCHEMA, source_schema))
    return raw_df.withColumns(
        {
            "_ingested_at": current_timestamp(),
            LOAD_ID: lit(load_id),
            DELIVERY: col("source_file"),
        }
    )


def load_layouts(bronze: Table, layouts: Sequence[Layout], load_id: str) -> list[str]:
    """Load files into bronze, adding any new columns to its schema, and return the names of the files with rows."""
    if not layouts:
        return []
    edition = bronze.edition()
    schema = with_new_columns(
        edition.schema, get_schema_tracker(bronze.spark, edition).observe(layouts)
    )
    return list(
        map(
            delivery_name,
            bronze.add_partitions(bronze_rows(bronze.spark, layouts, schema, load_id)),
        )
    )


def rebuild_bronze(
    bronze: Table, landing_dir: str, load_id: str | None = None
) -> Edition:
    """Rebuild bronze, including its schema, from all trip files in `landing_dir`.

    The previous data, its catalog entry and its stream checkpoint are superseded in a single swap but remain
    in storage. The next incremental load starts from a new checkpoint and skips the files loaded here.
    """
    spark = bronze.spark
    layouts = find_layouts(list_trip_files(spark, landing_dir))
    if not layouts:
        raise FileNotFoundError(f"there are no trip files in {landing_dir}")
    bronze_df = bronze_rows(
        spark, layouts, widest_schema(layouts), load_id or new_load_id()
    )
    staged = bronze.stage(bronze_df, [DELIVERY])
    get_schema_tracker(spark, staged).observe(layouts)
    file_count = sum(len(layout.paths) for layout in layouts)
    log.info("%s: read %d files in %d layouts", bronze.name, file_count, len(layouts))
    return bronze.publish(staged)


def count_rows_by_month(bronze_df: DataFrame) -> DataFrame:
    """Count rows per pickup month of the year. A missing month or low count indicates a misread file."""
    return bronze_df.groupBy(month(day_of(PICKUP)).alias("pickup_month")).agg(
        count("*").alias("total_rows")
    )


def reingest(bronze: Table, landing_dir: str) -> dict[int | None, int]:
    """Rebuild bronze, expire all previous table versions, and return the new row counts per pickup month.

    Old data and checkpoints are deleted only after the swap, so a failed rebuild loses nothing. Data written by
    an earlier process is logged in a warning instead of being deleted (see `Table.expire`).
    """
    rebuild_bronze(bronze, landing_dir)
    if stale_paths := bronze.expire().left:
        log.warning(
            "%s no longer needs these, which an earlier process made: %s",
            bronze.name,
            " ".join(stale_paths),
        )
    counts = dict(
        sorted(
            count_rows_by_month(bronze.read()).collect(),
            key=lambda row: row.pickup_month or 0,
        )
    )
    log.info("%s: rows by pickup month: %s", bronze.name, counts)
    return counts
