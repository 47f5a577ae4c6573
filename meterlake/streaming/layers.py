"""Incremental updates to silver and daily revenue from a stream of bronze rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from meterlake.operators.rules import RuleSet
from meterlake.plans.gold import DAILY_REVENUE
from meterlake.plans.silver import transform_to_silver
from meterlake.storage.files import can_be_streamed, literal_path
from meterlake.storage.table import Table
from meterlake.streaming.running import run_available_now, publish_streaming_aggregate
from meterlake.trips import MONTH_COLUMNS, VALIDITY_RULES
from meterlake.zones import Zones


def stream_appended_rows(table: Table, files_per_batch: int = 1000) -> DataFrame:
    """Read an append-only table, such as incrementally loaded bronze, as a stream."""
    edition = table.edition()
    if edition.relocated:
        raise ValueError(
            f"{table.name} has had partitions replaced, which a stream of appends cannot express"
        )
    if not all(map(can_be_streamed, table.partitions(edition).values())):
        raise ValueError(
            f"{table.name} has a folder named like a glob pattern, so a stream would repeat its rows"
        )
    reader = table.spark.readStream.schema(edition.schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(literal_path(edition.location))


def append_to_silver(
    trips: DataFrame, zones: Zones, silver: Table, rules: RuleSet = VALIDITY_RULES
) -> None:
    """Validate and enrich streaming trips, and append the valid ones to monthly partitions, however late they arrive.

    The batch ID is used as an idempotency key, so no batch is appended twice. Unlike Spark's built-in file sink,
    this produces a plain table whose small files can be compacted between runs.
    """
    silver_df = transform_to_silver(trips, zones, rules)
    edition = silver.create_if_missing(silver_df.schema, MONTH_COLUMNS)
    if silver.partitions(edition) and not silver.files.exists(edition.progress_folder):
        raise ValueError(
            f"{silver.name} was built by a batch job; a new stream would add its rows again"
        )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        silver.append(batch_df, once_as=f"batch-{batch_id}")

    run_available_now(
        silver_df.writeStream.foreachBatch(append_batch), edition.progress_folder
    )


def maintain_daily_revenue(
    trips: DataFrame, zones: Zones, table: Table, rules: RuleSet = VALIDITY_RULES
) -> None:
    """Publish daily revenue after every batch. The state is one row per borough and day of the period."""
    publish_streaming_aggregate(
        DAILY_REVENUE.of(transform_to_silver(trips, zones, rules, ends=["pickup"])),
        table,
    )
