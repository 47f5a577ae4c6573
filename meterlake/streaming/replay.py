"""Replay stored data as a stream to backfill a streaming job before it goes live."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession

from meterlake.storage.files import Files, can_be_streamed, literal_path
from meterlake.storage.scratch import new_scratch_path

_MIN_ROWS_PER_TASK = 25_000


def replay_table(
    spark: SparkSession, path: str, columns: Sequence[str] = ("*",), batches: int = 3
) -> DataFrame:
    """Stream `columns` of the Parquet table at `path` in about `batches` micro-batches.

    The file source cannot split a file across batches. A table with enough files and no glob-like paths is read
    in place; otherwise it is first split into files in a scratch directory.
    """
    df = spark.read.parquet(literal_path(path)).select(*columns)
    files = df.inputFiles()
    if len(files) < max(batches, 2) or not all(
        can_be_streamed(unquote(file)) for file in files
    ):
        path = new_scratch_path(spark, "replay")
        rows_per_batch = math.ceil(df.count() / batches)
        num_tasks = max(
            1,
            min(
                spark.sparkContext.defaultParallelism,
                rows_per_batch // _MIN_ROWS_PER_TASK,
            ),
        )
        df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / num_tasks)
        ).parquet(path)
        files = Files(spark, path).names(path)
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", math.ceil(len(files) / batches)
    )
    return reader.parquet(literal_path(path))


def replay_in_waves(df: DataFrame, wave_index: Column) -> Iterator[DataFrame]:
    """Replay `df` in groups (waves), in ascending order of the integer column `wave_index`.

    The same stream is yielded after each wave is added to its source. Process all available data before advancing.
    """
    spark = df.sparkSession
    files = Files(spark, new_scratch_path(spark, "replay"))
    staging_dir = f"{files.root}/waiting"
    source_dir = f"{files.root}/arrived"
    df.withColumn("wave", wave_index).write.partitionBy("wave").parquet(staging_dir)
    files.make_folder(source_dir)
    stream = (
        spark.readStream.schema(df.schema)
        .option("recursiveFileLookup", True)
        .parquet(literal_path(source_dir))
    )
    wave_indices = sorted(
        int(name.removeprefix("wave=")) for name in files.names(staging_dir)
    )
    if not wave_indices:
        yield stream
    for index in wave_indices:
        files.move(f"{staging_dir}/wave={index}", f"{source_dir}/{index}")
        yield stream
