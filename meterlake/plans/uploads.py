"""Ingest a landing directory that contains failed uploads.

The file stream processes each file name once, so it would fail on a corrupt file and never retry an empty one.
This job checks the current state of every file missing from bronze, so it picks up re-uploaded files.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row

from meterlake.plans.bronze import (
    BRONZE_SCHEMA,
    DELIVERY,
    delivery_name,
    load_layouts,
    new_load_id,
)
from meterlake.session import create_small_df
from meterlake.sources.landing import (
    file_inventory,
    classify_files,
    list_trip_files,
    exclude_files_by_name,
)
from meterlake.storage.files import base_name
from meterlake.storage.table import Table

log = logging.getLogger(__name__)

SKIPPED_STATUSES = ("empty", "unreadable")


def load_readable_files(bronze: Table, landing_dir: str) -> DataFrame:
    """Load readable files that are not yet in bronze and skip the rest. All source files are left in place.

    Returns each file's name, size and `status`, which are also stored in `<bronze>_uploads`. The status is 'ignored'
    if the file is not named like a trip file, 'empty' if it has zero bytes, 'unreadable' if it has no Parquet
    footer, and 'loaded' otherwise.
    """
    spark = bronze.spark
    bronze.create_if_missing(BRONZE_SCHEMA, [DELIVERY])
    bronze.recover_partitions()
    files = file_inventory(spark, landing_dir).collect()
    loaded_names = set(map(delivery_name, bronze.partitions()))
    layouts, _ = classify_files(
        exclude_files_by_name(list_trip_files(spark, landing_dir), loaded_names)
    )
    load_layouts(bronze, layouts, new_load_id())
    loaded_names.update(base_name(path) for layout in layouts for path in layout.paths)

    file_statuses = [
        (file.file_name, file.size_bytes, _get_load_status(file, loaded_names))
        for file in files
    ]
    for name, _, status in file_statuses:
        if status in SKIPPED_STATUSES:
            log.warning(
                "%s: %s is %s, and is held back until it is sent again",
                bronze.name,
                name,
                status,
            )
    uploads_table = bronze.beside("uploads")
    status_df = create_small_df(
        spark, file_statuses, "file_name string, size_bytes bigint, status string"
    )
    return uploads_table.read_files(
        uploads_table.overwrite(status_df.hint("rebalance"))
    )


def _get_load_status(file: Row, loaded_names: set[str]) -> str:
    if not file.is_parquet:
        return "ignored"
    if not file.size_bytes:
        return "empty"
    return "loaded" if file.file_name in loaded_names else "unreadable"
