"""A collection of tables that share a root folder and a catalog database."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.columns import text_literal
from meterlake.storage.files import Files, base_name
from meterlake.storage.scratch import new_scratch_path
from meterlake.storage.table import Table

_IDENTIFIER_PATTERN = re.compile(r"[a-z][a-z0-9_]*")


class Lakehouse:
    """Manages tables stored at `<root>/<name>` and registered as `<database>.<name>`."""

    def __init__(
        self, spark: SparkSession, root: str, database: str = "meterlake"
    ) -> None:
        self.spark = spark
        self.database = _validate_identifier(database)
        self.files = Files(spark, root)
        self.root = self.files.root
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {text_literal(self.root)}"
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lakehouse:
        """Create an empty, temporary lakehouse in the cluster's shared folder."""
        return cls(
            spark, new_scratch_path(spark, "lake"), f"meterlake_{uuid.uuid4().hex[:16]}"
        )

    def table(self, name: str) -> Table:
        return Table(
            self.spark,
            f"{self.database}.{_validate_identifier(name)}",
            f"{self.root}/{name}",
        )

    def tables(self) -> list[Table]:
        """Return all published tables."""
        names = filter(_IDENTIFIER_PATTERN.fullmatch, self.files.names(self.root))
        return [table for table in map(self.table, names) if table.exists()]

    def register_all(self) -> dict[str, str]:
        """Register tables whose catalog entries are missing or stale, and return all table paths by name."""
        tables = self.tables()
        for table in tables:
            table.ensure_registered()
        return {base_name(table.root): table.path() for table in tables}

    def sql(self, statement: str) -> DataFrame:
        """Run SQL against the published tables, resolving unqualified table names in this database."""
        self.register_all()
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(statement)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    @property
    def bronze(self) -> Table:
        return self.table("bronze")

    @property
    def silver(self) -> Table:
        return self.table("silver")


def _validate_identifier(name: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(name):
        raise ValueError(
            f"{name!r} is not a name of lower-case letters, digits and underscores"
        )
    return name
