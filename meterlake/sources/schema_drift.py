"""Detect schema drift across source files and track schema evolution."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StructField,
    StructType,
)

from meterlake.session import create_small_df
from meterlake.sources.landing import Layout
from meterlake.storage.files import Files, Journal, base_name, literal_path

_TYPE_WIDENING_ORDER = (IntegerType(), LongType(), DoubleType())


def build_drift_report(spark: SparkSession, layouts: Sequence[Layout]) -> DataFrame:
    """Return one row per file and lowercased column name, with the original name and type (null if missing).

    Three flags indicate whether the column's type, casing or presence differs across files.
    """
    rows = []
    for name in sorted(
        {name.lower() for layout in layouts for name in layout.schema.names}
    ):
        fields_by_layout = [
            [field for field in layout.schema if field.name.lower() == name]
            for layout in layouts
        ]
        fields = [field for matches in fields_by_layout for field in matches]
        type_conflict = len({field.dataType for field in fields}) > 1
        case_conflict = len({field.name for field in fields}) > 1
        for layout_id, matches in enumerate(fields_by_layout):
            name_and_type = (
                (matches[0].name, matches[0].dataType.simpleString())
                if matches
                else (None, None)
            )
            rows.append(
                (
                    layout_id,
                    name,
                    *name_and_type,
                    type_conflict,
                    case_conflict,
                    not all(fields_by_layout),
                )
            )

    columns_df = create_small_df(
        spark,
        rows,
        "layout int, column_name string, spelling string, data_type string, "
        "type_conflict boolean, case_conflict boolean, sometimes_absent boolean",
    )
    file_rows = [
        (layout_id, base_name(path))
        for layout_id, layout in enumerate(layouts)
        for path in layout.paths
    ]
    return (
        create_small_df(spark, file_rows, "layout int, source_file string")
        .join(columns_df, "layout")
        .drop("layout")
    )


def evolve_schema(
    schema: StructType, layouts: Sequence[Layout]
) -> Iterator[tuple[str, StructType]]:
    """Yield (file name, evolved schema) for each file that adds or widens a column, in file name order.

    Only the first file of each layout can change the schema, so the rest are skipped.
    """
    types = {field.name: field.dataType for field in schema}
    for layout in sorted(layouts, key=lambda layout: base_name(layout.paths[0])):
        previous_types = dict(types)
        for field in layout.schema:
            name = field.name.lower()
            if name not in types or _is_widening(types[name], field.dataType):
                types[name] = field.dataType
        if types != previous_types:
            yield base_name(layout.paths[0]), StructType(
                [StructField(*item) for item in types.items()]
            )


def widest_schema(layouts: Sequence[Layout]) -> StructType:
    """Merge the file schemas, lowercasing column names and using the widest type found for each column."""
    versions = [schema for _, schema in evolve_schema(StructType(), layouts)]
    return versions[-1] if versions else StructType()


class SchemaTracker:
    """Tracks the merged schema of all files seen so far, stored in `folder` as one JSON file per version."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        files = Files(spark, folder)
        files.make_folder(files.root)
        self._versions = Journal(files, files.root)

    def schema(self) -> StructType:
        version = self._versions.last_number()
        return (
            StructType.fromJson(self._versions.read(version)["schema"])
            if version
            else StructType()
        )

    def observe(self, layouts: Sequence[Layout]) -> StructType:
        """Record a new version for each file that changes the schema. Reprocessing a file is a no-op."""
        schema = self.schema()
        for source_file, evolved_schema in evolve_schema(schema, layouts):
            old_types, new_types = _type_names(schema), _type_names(evolved_schema)
            changes = [
                {
                    "column_name": name,
                    "old_type": old_types.get(name),
                    "new_type": new_types[name],
                }
                for name in new_types
                if new_types[name] != old_types.get(name)
            ]
            version = self._versions.last_number() + 1
            entry = {
                "schema_version": version,
                "source_file": source_file,
                "changes": changes,
            }
            self._versions.write(
                version, {**entry, "schema": evolved_schema.jsonValue()}
            )
            schema = evolved_schema
        return schema

    def history(self) -> DataFrame:
        """Return one row per schema version and changed column; `old_type` is null for added columns."""
        versions_df = self._spark.read.schema(
            "schema_version int, source_file string, "
            "changes array<struct<column_name: string, old_type: string, new_type: string>>"
        ).json(literal_path(self._versions.folder))
        changes_df = versions_df.select(
            "schema_version", "source_file", inline("changes")
        )
        return changes_df.select(
            "schema_version", "column_name", "source_file", "old_type", "new_type"
        )


def _is_widening(old: DataType, new: DataType) -> bool:
    return (
        old in _TYPE_WIDENING_ORDER
        and new in _TYPE_WIDENING_ORDER[_TYPE_WIDENING_ORDER.index(old) + 1 :]
    )


def _type_names(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
