"""DDL for registering Parquet folders as external tables. Dropping an external table does not delete its files."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, lit
from pyspark.sql.types import StructType

from meterlake.functions.columns import quoted, text_literal

_EDITION_PROPERTY = "meterlake.edition"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def parse_partition_values(partition: str) -> dict[str, str | None]:
    """The column values that a folder path such as `pickup_year=2023/pickup_month=4` stands for."""
    pairs = (part.split("=", 1) for part in partition.split("/") if part)
    return {
        unquote(name): None if value == _NULL_PARTITION else unquote(value)
        for name, value in pairs
    }


def partition_filter(partition_by: Sequence[str], partitions: Iterable[str]) -> Column:
    """Build a predicate that selects the given partitions and references only the partition columns."""
    columns = [
        coalesce(col(quoted(name)).cast("string"), lit(_NULL_PARTITION))
        for name in partition_by
    ]
    keys = (
        [value or _NULL_PARTITION for value in parse_partition_values(name).values()]
        for name in partitions
    )
    return concat_ws("\0", *columns).isin(["\0".join(values) for values in keys])


def get_registered_edition(spark: SparkSession, name: str, root: str) -> int | None:
    """Return the edition registered as `name`, if any. Raises ValueError if the table does not belong to `root`."""
    if not spark.catalog.tableExists(name):
        return None
    value = spark.sql(f"SHOW TBLPROPERTIES {name} ('{_EDITION_PROPERTY}')").first()[
        "value"
    ]
    root_hash, _, edition = value.partition(":")
    if root_hash != _hash_table_root(root):
        raise ValueError(
            f"the catalog already holds a table {name} that was made by something else"
        )
    return int(edition)


def replace_table(
    spark: SparkSession,
    name: str,
    root: str,
    edition: int,
    location: str,
    schema: StructType,
    partition_by: Sequence[str],
    partitions: Mapping[str, str],
) -> None:
    """Create or replace table `name` at `location`. A staging name keeps readers from seeing a partial table."""
    table_exists = get_registered_edition(spark, name, root) is not None
    staging_name = (
        f"{name}_{uuid.uuid4().hex[:12]}" if table_exists or partition_by else name
    )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE {staging_name} ({schema.toDDL()}) USING parquet {partition_clause} "
        f"LOCATION {text_literal(location)} TBLPROPERTIES ('{_EDITION_PROPERTY}' = '{_hash_table_root(root)}:{edition}')"
    )
    if partition_by:
        _add_partitions(spark, staging_name, partitions)
    if table_exists:
        spark.sql(f"DROP TABLE {name}")
    if staging_name != name:
        spark.sql(f"ALTER TABLE {staging_name} RENAME TO {name}")


def refresh_partitions(
    spark: SparkSession, name: str, partitions: Mapping[str, str]
) -> None:
    """Register any new `partitions` and refresh the table so that newly written files are visible."""
    _add_partitions(
        spark,
        name,
        {
            partition: location
            for partition, location in partitions.items()
            if partition
        },
    )
    spark.catalog.refreshTable(name)


def _hash_table_root(root: str) -> str:
    """Hash the root path, because Spark would redact a raw path containing a word such as 'token'."""
    return hashlib.sha256(root.encode()).hexdigest()[:16]


def _add_partitions(
    spark: SparkSession, name: str, partitions: Mapping[str, str]
) -> None:
    """Register partitions from a mapping of relative partition path to storage location."""
    clauses = []
    for partition, location in partitions.items():
        values = parse_partition_values(partition).items()
        spec = ", ".join(
            f"{quoted(column)} = {text_literal(value)}" for column, value in values
        )
        clauses.append(f"PARTITION ({spec}) LOCATION {text_literal(location)}")
    if clauses:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(clauses)}")
