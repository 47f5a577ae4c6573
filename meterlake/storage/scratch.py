"""Store intermediate results on shared storage so that they survive executor loss.

All results are written under one temporary folder per process, which is deleted when the process exits.
"""

from __future__ import annotations

import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from meterlake.storage.files import Files, literal_path

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scratch_folders: dict[str, str] = {}


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the cluster's shared folder."""
    shared_folder = _get_shared_folder(spark)
    if shared_folder not in _scratch_folders:
        _scratch_folders[shared_folder] = Files(
            spark, shared_folder
        ).make_temporary_folder("meterlake")
    return f"{_scratch_folders[shared_folder]}/{prefix}-{uuid.uuid4().hex[:16]}"


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write `df` to scratch storage and read it back, using `read_session` if provided.

    This truncates the lineage and gives the planner accurate size statistics.
    """
    folder = new_scratch_path(df.sparkSession, "step")
    df.write.parquet(folder)
    return (
        (read_session or df.sparkSession)
        .read.schema(df.schema)
        .parquet(literal_path(folder))
    )


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()
