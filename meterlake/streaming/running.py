"""Helpers for running streaming queries with the `availableNow` trigger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from meterlake.storage.table import Table

# Gives in-flight reads the duration of one batch to finish before their files expire.
RETAINED_EDITIONS = 2


def run_available_now(writer: DataStreamWriter, checkpoint_location: str) -> None:
    """Process all data available since the last checkpoint, then stop. Raises if a batch fails."""
    query = (
        writer.option("checkpointLocation", checkpoint_location)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def publish_streaming_aggregate(
    aggregate_df: DataFrame, table: Table, editions_kept: int = RETAINED_EDITIONS
) -> None:
    """Keep `table` in sync with a low-cardinality streaming aggregate held in Spark's state store.

    Each batch overwrites the table with the complete result, so retries are idempotent. There is no
    watermark: state is never evicted and late data is always included.
    """

    def publish_batch(batch_df: DataFrame, _: int) -> None:
        table.overwrite(batch_df)
        table.expire(editions_kept)

    table.create_if_missing(aggregate_df.schema)
    run_available_now(
        aggregate_df.writeStream.outputMode("complete").foreachBatch(publish_batch),
        f"{table.root}/_progress",
    )
