"""Conform DataFrames to a target schema without losing data."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from meterlake.functions.casts import fit, typed_null
from meterlake.functions.columns import quoted

RESCUED_DATA_COLUMN = "_rescued_data"


def build_conform_exprs(
    source_schema: StructType, target_schema: StructType
) -> list[str]:
    """Build SQL expressions that project `source_schema` onto `target_schema`, followed by `_rescued_data`.

    Column names match case-insensitively, and missing columns are null. If several source columns match one
    target column, the first value that casts successfully is used. All other values (failed casts, conflicting
    values and unknown columns) go to `_rescued_data`: a JSON object keyed by source column name, or null if empty.
    """
    source_cols_by_name = defaultdict(dict)
    for field in source_schema:
        source_cols_by_name[field.name.lower()][quoted(field.name)] = field.dataType

    exprs, rescue_conditions = [], {}
    for target_field in target_schema:
        matches = source_cols_by_name.pop(target_field.name.lower(), {})
        cast_exprs = {
            name: fit(name, data_type, target_field.dataType)
            for name, data_type in matches.items()
        }
        value = (
            f"coalesce({', '.join(cast_exprs.values())})"
            if matches
            else typed_null(target_field.dataType)
        )
        exprs.append(f"{value} AS {quoted(target_field.name)}")
        if list(matches.values()) != [target_field.dataType]:
            for name, cast_expr in cast_exprs.items():
                rescue_conditions[name] = (
                    f"{name} IS NOT NULL AND ({cast_expr} = {value}) IS NOT TRUE"
                )
    for unmatched_cols in source_cols_by_name.values():
        rescue_conditions.update(
            {name: f"{name} IS NOT NULL" for name in unmatched_cols}
        )

    return [*exprs, f"{_rescued_data_sql(rescue_conditions)} AS {RESCUED_DATA_COLUMN}"]


def conform(df: DataFrame, target_schema: StructType) -> DataFrame:
    return df.selectExpr(build_conform_exprs(df.schema, target_schema))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _rescued_data_sql(rescue_conditions: dict[str, str]) -> str:
    if not rescue_conditions:
        return typed_null(StringType())
    values = ", ".join(
        f"IF({condition}, {name}, NULL) AS {name}"
        for name, condition in rescue_conditions.items()
    )
    json_expr = f"to_json(struct({values}), map('ignoreNullFields', 'true'))"
    return f"IF({' OR '.join(rescue_conditions.values())}, {json_expr}, NULL)"
