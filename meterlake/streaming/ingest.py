"""Exactly-once ingestion of new trip files into bronze."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from meterlake.plans.bronze import (
    BRONZE_SCHEMA,
    DELIVERY,
    delivery_name,
    load_layouts,
    new_load_id,
)
from meterlake.sources.landing import (
    stream_trip_files,
    find_layouts,
    exclude_files_by_name,
)
from meterlake.storage.table import Table
from meterlake.streaming.running import run_available_now

log = logging.getLogger(__name__)


def ingest_new_files(
    bronze: Table,
    landing_dir: str,
    files_per_batch: int = 1000,
    load_id: str | None = None,
) -> list[str]:
    """Append new trip files from `landing_dir` to bronze and return the names of the non-empty ones.

    Each file is read with its own schema. New columns extend the bronze schema, and values that do not fit their
    column type are rescued. Each file is committed as one partition by an atomic rename, and files that already
    have a partition are skipped. A batch that was written but not checkpointed is therefore not loaded twice.
    """
    spark, load_id, loaded_files = bronze.spark, load_id or new_load_id(), []
    edition = bronze.create_if_missing(BRONZE_SCHEMA, [DELIVERY])
    bronze.recover_partitions()
    existing_files = set(map(delivery_name, bronze.partitions()))

    def load_batch(files_df: DataFrame, _: int) -> None:
        new_files = load_layouts(
            bronze,
            find_layouts(exclude_files_by_name(files_df, existing_files)),
            load_id,
        )
        loaded_files.extend(new_files)
        existing_files.update(new_files)

    run_available_now(
        stream_trip_files(spark, landing_dir, files_per_batch).writeStream.foreachBatch(
            load_batch
        ),
        edition.progress_folder,
    )
    log.info("%s: load %s added %d files", bronze.name, load_id, len(loaded_files))
    return loaded_files
