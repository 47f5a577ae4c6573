"""JSON Lines ingestion and profiling jobs that run on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_sort,
    col,
    json_object_keys,
    lit,
    lower,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructType

from meterlake.dataset import Dataset
from meterlake.sources.json_lines import (
    conform_lines,
    profile_json_fields,
    promote_rescued,
)
from meterlake.storage.lakehouse import Lakehouse
from meterlake.storage.table import Table
from meterlake.trips import TRIP_COLUMNS, TRIP_SCHEMA


def _store_json_lines(spark: SparkSession, data_dir: str) -> Table:
    table = Lakehouse.scratch(spark).table("bronze_lines")
    table.overwrite(
        conform_lines(Dataset(spark, data_dir).table("trip_lines"), TRIP_SCHEMA)
    )
    return table


def ingest_rescued_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every JSON line with the bronze schema, keeping type mismatches and unknown keys as rescued data."""
    return _store_json_lines(spark, data_dir).read()


def bronze_promote_rescued(
    spark: SparkSession,
    data_dir: str,
    ddl: str = "booking_channel string, driver_note string, shared_ride boolean",
) -> DataFrame:
    """Ingest the JSON lines, promote the rescued keys in `ddl` to columns, and report the remaining unknown keys."""
    table = _store_json_lines(spark, data_dir)
    promoted_schema = StructType.fromDDL(ddl)
    promote_rescued(table, promoted_schema)
    rescued_keys = transform(
        json_object_keys(when(~col("is_malformed"), col("rescued_data"))), lower
    )
    extra_keys = array_sort(array_except(rescued_keys, lit(list(TRIP_COLUMNS))))
    unknown_keys = when(size(extra_keys) > 0, array_join(extra_keys, ","))
    return table.read().select(
        "line_id",
        "source_file",
        *promoted_schema.names,
        unknown_keys.alias("unknown_keys"),
    )


def field_drift_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in each JSON file to detect schema drift before loading."""
    return profile_json_fields(Dataset(spark, data_dir).table("trip_lines"))
