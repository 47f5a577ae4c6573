"""Helpers for inspecting Spark physical plans."""

from __future__ import annotations

import io
import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter


def physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        rows.explain("formatted")
    return buffer.getvalue()


def operators(rows: DataFrame) -> Counter:
    """Count the operators in the physical plan, keyed by the first word of each operator's name."""
    return Counter(re.findall(r"^\(\d+\) (\w+)", physical_plan(rows), re.MULTILINE))


@contextmanager
def partitioned_writes() -> Iterator[list[tuple[DataFrame, int]]]:
    """Record the DataFrame and concurrent writer limit of each partitioned write.

    The limit is the number of files a task may keep open before it falls back to sorting.
    """
    writes = []
    original_partition_by = DataFrameWriter.partitionBy

    def record_write(writer, *columns):
        if columns:
            df = writer._df
            writes.append(
                (
                    df,
                    int(
                        df.sparkSession.conf.get(
                            "spark.sql.maxConcurrentOutputFileWriters"
                        )
                    ),
                )
            )
        return original_partition_by(writer, *columns)

    with mock.patch.object(DataFrameWriter, "partitionBy", record_write):
        yield writes
