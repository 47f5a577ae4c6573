"""Partitioned writes avoid a sort under Spark's default settings and restore the session config afterwards."""

from threading import Barrier
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from meterlake.session import run_concurrently, clone_session
from meterlake.storage.writing import (
    MAX_OPEN_FILES,
    MAX_OPEN_FILES_SETTING,
    write_parquet,
)
from tests.builders import collect_multiset
from tests.plans import partitioned_writes


@pytest.mark.parametrize("partitions", [3, 2 * MAX_OPEN_FILES])
def test_overwrite_sets_max_open_files_and_preserves_rows_for_any_partition_count(
    spark, lake, partitions
):
    df = spark.range(500, numPartitions=1).selectExpr(
        "id", f"nullif(id % {partitions}, 0) AS part"
    )
    with partitioned_writes() as writes:
        lake.silver.overwrite(df, ["part"])
    assert [max_open_files for _, max_open_files in writes] == [MAX_OPEN_FILES]
    assert spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None
    assert collect_multiset(lake.silver.read_files()) == collect_multiset(df)


def test_write_respects_max_open_files_set_by_caller(spark, tmp_path):
    session = clone_session(spark, {MAX_OPEN_FILES_SETTING: "0"})
    with partitioned_writes() as writes:
        write_parquet(
            session.range(2).selectExpr("id", "id AS part"), str(tmp_path), ["part"]
        )
    assert (writes[0][1], session.conf.get(MAX_OPEN_FILES_SETTING, None)) == (0, "0")


def test_failed_write_unsets_max_open_files(spark, tmp_path):
    with pytest.raises(Exception, match="missing"):
        write_parquet(spark.range(2), str(tmp_path), ["missing"])
    assert spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None


def test_max_open_files_stays_set_until_last_concurrent_write_finishes(spark):
    both_started = Barrier(2, timeout=60)
    first_finished = Barrier(2, timeout=60)
    observed_limits = []

    def fake_parquet(writer, path):
        both_started.wait()
        if path == "last":
            first_finished.wait()
        observed_limits.append(spark.conf.get(MAX_OPEN_FILES_SETTING))

    def write(path):
        write_parquet(spark.range(1), path, ["id"])
        if path == "first":
            first_finished.wait()

    with mock.patch.object(DataFrameWriter, "parquet", fake_parquet):
        run_concurrently(spark, write, ["first", "last"])
    assert observed_limits == [str(MAX_OPEN_FILES)] * 2
    assert spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None
