"""Schema comparison, merging and alignment for table writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from meterlake.functions.columns import quoted


class SchemaMismatchError(ValueError):
    """Raised when `columns` do not match the table schema. The write is rejected before any data is modified."""

    def __init__(self, columns: Sequence[str]) -> None:
        super().__init__(
            f"the rows differ from the stored table in: {', '.join(columns)}"
        )
        self.columns = list(columns)


def as_nullable(schema: StructType) -> StructType:
    return StructType([StructField(field.name, field.dataType) for field in schema])


def find_mismatched_columns(existing: StructType, incoming: StructType) -> list[str]:
    """Return the columns that are missing from either schema or differ in type, ignoring order, case and nullability."""
    left = _get_column_types(existing)
    right = _get_column_types(incoming)
    return sorted(
        name for name in left.keys() | right.keys() if left.get(name) != right.get(name)
    )


def with_new_columns(schema: StructType, other: StructType) -> StructType:
    """Return `schema` with any new columns from `other` appended."""
    existing_columns = _get_column_types(schema)
    return as_nullable(
        StructType(
            [
                *schema,
                *(
                    field
                    for field in other
                    if field.name.lower() not in existing_columns
                ),
            ]
        )
    )


def merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    """Return the merged schema for an append. Type changes are rejected because existing files keep the old type."""
    common_columns = (
        _get_column_types(existing).keys() & _get_column_types(incoming).keys()
    )
    type_conflicts = [
        name
        for name in find_mismatched_columns(existing, incoming)
        if name in common_columns
    ]
    if type_conflicts:
        raise SchemaMismatchError(type_conflicts)
    return with_new_columns(existing, incoming)


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema` in order, filling any that are missing from `df` with nulls."""
    input_columns = _get_column_types(df.schema)

    def get_column_or_null(field: StructField):
        return (
            col(quoted(field.name))
            if field.name.lower() in input_columns
            else lit(None).cast(field.dataType)
        )

    return df.select([get_column_or_null(field).alias(field.name) for field in schema])


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}
