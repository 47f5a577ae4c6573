"""SparkSession utilities. Every job also runs on a caller-provided session, in any time zone."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from types import ModuleType
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site costs several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_CONCURRENT_JOBS = 8


def build_session(
    app_name: str = "meterlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; master and resources are left to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a new session with the config of `spark` overridden by `settings`, leaving `spark` unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value:
            # Spark rejects changes to application-level settings, which both sessions share anyway.
            with suppress(AnalysisException):
                new_session.conf.set(key, value)
    for key, value in settings.items():
        new_session.conf.set(key, value)
    return new_session


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark job per item concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each job gets its own copy of the caller's job group and scheduler pool.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def register_modules_by_value(*modules: ModuleType) -> None:
    """Register `modules` to be pickled by value with their tasks, so that executors do not need meterlake installed."""
    for module in modules:
        cloudpickle.register_pickle_by_value(module)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows, with size statistics available to the planner."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
