"""Shared fixtures: a local Spark session and input datasets for query tests."""

from __future__ import annotations

import os
import uuid

import pyarrow.csv
import pytest

from meterlake.session import build_session
from meterlake.storage.lakehouse import Lakehouse
from meterlake.zones import Zones
from tests import builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[4]",
        "spark.driver.memory": "4g",
        # Test jobs are too short to benefit from the optimizing JIT compiler or parallel GC.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with DST to catch jobs that treat wall-clock times as instants.
        "spark.sql.session.timeZone": "America/Chicago",
    }
    session = build_session("meterlake-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def no_automatic_broadcast(spark):
    """Disable automatic broadcast joins so that, as with large tables, broadcasting requires a hint."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lake"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    return landing_dir


@pytest.fixture(scope="session")
def zones(spark):
    return Zones(spark.createDataFrame(builders.ZONES))


@pytest.fixture(scope="session")
def zones_csv(tmp_path_factory):
    path = tmp_path_factory.mktemp("lookup") / "zones.csv"
    pyarrow.csv.write_csv(
        builders.ZONES.rename_columns(builders.ZONE_CSV_LINES[0].split(",")), path
    )
    return str(path)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the path to a generated dataset large enough for model training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write a few hundred rows covering nulls, duplicates, ties, boundary values and names with special characters."""
    return builders.write_dataset(
        tmp_path_factory.mktemp("odd"), builders.make_dirty_tables()
    )


@pytest.fixture(scope="session")
def rejected_dir(tmp_path_factory):
    """Write a dataset with no valid trips, no late-arriving rows and no zones."""
    return builders.write_dataset(
        tmp_path_factory.mktemp("rejected"), builders.make_rejected_tables()
    )
