"""Write partitioned Parquet with concurrent output writers to avoid a sort.

By default, each task sorts its rows by the partition columns and writes one file at a time. Rows being sorted take
about ten times their Parquet size, so even a typical task exhausts its memory and spills. Keeping one file open
per partition lets rows be encoded as they arrive.
"""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 32

# Every open file buffers a page and a row group.
_SMALL_BUFFER_OPTIONS = {"parquet.page.size": 256 << 10, "parquet.block.size": 32 << 20}

_lock = threading.Lock()
_running_writes: Counter = Counter()


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), **options: str | int
) -> None:
    """Append `df` to `path` without repartitioning.

    A task falls back to sorting its remaining rows only if it reaches `MAX_OPEN_FILES` partitions. An existing
    session value for `MAX_OPEN_FILES_SETTING` takes precedence.
    """
    writer = df.write.mode("append")
    if not partition_by:
        writer.options(**options).parquet(path)
        return
    with _enable_concurrent_writers(df.sparkSession):
        writer.options(**_SMALL_BUFFER_OPTIONS | options).partitionBy(
            *partition_by
        ).parquet(path)


@contextmanager
def _enable_concurrent_writers(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent writers. The setting is session-scoped, so the last active write unsets it."""
    session = spark._jsparkSession
    with _lock:
        owns_setting = (
            session in _running_writes
            or spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None
        )
        if owns_setting:
            spark.conf.set(MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)
            _running_writes[session] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _lock:
                _running_writes[session] -= 1
                if not _running_writes[session]:
                    del _running_writes[session]
                    spark.conf.unset(MAX_OPEN_FILES_SETTING)
