"""Parse JSON Lines feeds that have no fixed schema. All parsing runs in the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    array_sort,
    coalesce,
    col,
    concat,
    lit,
    lower,
    make_valid_utf8,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import BooleanType, DataType, StructType

from meterlake.functions.casts import try_cast_number, try_cast_text
from meterlake.functions.columns import quoted, text_literal
from meterlake.sources.json_members import json_string, with_members
from meterlake.storage.table import Table


def conform_lines(
    lines: DataFrame, schema: StructType, json_column: str = "json_text"
) -> DataFrame:
    """Replace `json_column` with the lowercase columns of `schema`, rescuing data that does not match the schema.

    Keys match case-insensitively, and the first non-null value on the line is used. `rescued_keys` lists unknown
    keys and keys whose selected value failed to cast; `rescued_data` holds their values as JSON. A line that is
    not exactly one JSON object is flagged `is_malformed` and stored in full in `rescued_data`.
    """
    line = make_valid_utf8(json_column)
    parsed_df = _with_rescued_indices(
        _with_target_columns(with_members(lines, line), schema), schema
    )
    names = col("_names")
    keys = col("_keys")
    literals = col("_literals")
    rescued_names = array_sort(
        array_distinct(transform("_lost", lambda index: names[index]))
    )
    rescued_members = transform(
        "_lost",
        lambda index: concat(json_string(keys[index]), lit(":"), literals[index]),
    )
    has_rescued = size("_lost") > 0
    return parsed_df.select(
        *map(quoted, [*lines.drop(json_column, *schema.names).columns, *schema.names]),
        keys.isNull().alias("is_malformed"),
        when(has_rescued, array_join(rescued_names, ",")).alias("rescued_keys"),
        when(has_rescued, concat(lit("{"), array_join(rescued_members, ","), lit("}")))
        .when(
            keys.isNull() & line.isNotNull(),
            to_json(struct(line.alias("_malformed_line"))),
        )
        .alias("rescued_data"),
    )


def promote_rescued(table: Table, columns: StructType) -> None:
    """Promote keys rescued by `conform_lines` to `columns` of the stored table, without rereading the raw lines.

    Values that cast successfully move to their column; the rest stay in `rescued_data`. The operation is idempotent.
    """
    version = table.edition()
    stored_df = table.read_files(version)
    rescued_json = when(~col("is_malformed"), col("rescued_data"))
    reparsed_df = conform_lines(
        stored_df.select(struct("*").alias("_stored"), rescued_json.alias("json_text")),
        columns,
    )

    column_exprs = {name: col("_stored")[name] for name in stored_df.columns}
    for name in columns.names:
        column_exprs[name] = coalesce(
            column_exprs.get(name, lit(None)), col(quoted(name))
        )
    for name in ("rescued_keys", "rescued_data"):
        column_exprs[name] = when(col("is_malformed"), column_exprs[name]).otherwise(
            col(name)
        )
    promoted_df = reparsed_df.select(
        [expr.alias(name) for name, expr in column_exprs.items()]
    )
    table.overwrite(
        promoted_df,
        version.partition_by,
        replace_schema=True,
        absorbed=version.absorbed,
    )


def profile_json_fields(lines: DataFrame, json_column: str = "json_text") -> DataFrame:
    """Count values by JSON type and infer a common Spark type, per `source_file` and case-sensitive key.

    Every well-formed line is included. If a line repeats an identical key, only its first value is counted.
    """

    def count_of_types(*json_types: str) -> Column:
        return F.sum(when(col("kind").isin(*json_types), col("count")).otherwise(0))

    non_null_count = F.sum("count") - count_of_types("null")
    numeric_count = count_of_types("integer", "fraction")
    inferred_type = (
        when(non_null_count == 0, None)
        .when(count_of_types("integer") == non_null_count, "bigint")
        .when(numeric_count == non_null_count, "double")
        .when(count_of_types("boolean") == non_null_count, "boolean")
        .otherwise("string")
    )
    # With an inner explode or a plain '=', Spark would infer a filter on the keys and reparse each line to evaluate it.
    return (
        with_members(
            lines.select("source_file", json_column), make_valid_utf8(json_column)
        )
        .selectExpr(
            "source_file",
            "_keys",
            "_literals",
            "posexplode_outer(_keys) AS (place, spelling)",
        )
        .filter("place IS NOT NULL AND array_position(_keys, spelling) <=> place + 1")
        .groupBy(
            "source_file",
            "spelling",
            F.expr(_json_type_sql("_literals[place]")).alias("kind"),
        )
        .count()
        .groupBy("source_file", "spelling")
        .agg(
            lower("spelling").alias("column_name"),
            F.sum("count").alias("lines_with_key"),
            count_of_types("null").alias("null_values"),
            numeric_count.alias("number_values"),
            count_of_types("string").alias("string_values"),
            count_of_types("boolean", "nested").alias("other_values"),
            inferred_type.alias("inferred_type"),
        )
    )


def _with_target_columns(members_df: DataFrame, schema: StructType) -> DataFrame:
    """Add the `schema` columns, `_names` (lowercase keys of non-null members) and `_filled` (their count)."""
    names_sql = (
        "zip_with(_keys, _texts, (key, text) -> IF(text IS NULL, NULL, lower(key)))"
    )
    fields_by_index_column = {f"_winner_{i}": field for i, field in enumerate(schema)}
    index_exprs = {
        index_column: array_position("_names", field.name).cast("int") - 1
        for index_column, field in fields_by_index_column.items()
    }
    cast_exprs = {
        field.name: F.expr(_cast_member_sql(index_column, field.dataType))
        for index_column, field in fields_by_index_column.items()
    }
    # A lambda in the projection makes Spark compile the casts separately; fused, they exceed the JIT method size limit.
    non_null_count = size(F.filter("_names", lambda name: name.isNotNull()))
    return (
        members_df.withColumn("_names", F.expr(names_sql))
        .withColumns(index_exprs)
        .withColumns(cast_exprs | {"_filled": non_null_count})
    )


def _with_rescued_indices(typed_df: DataFrame, schema: StructType) -> DataFrame:
    """Add `_lost`, the indices of unknown members and failed casts. Most lines have none and skip the search."""
    known_names_sql = ", ".join(map(text_literal, schema.names))
    cast_count_sql = " + ".join(
        f"int({quoted(name)} IS NOT NULL)" for name in schema.names
    )
    null_columns_sql = ", ".join(
        f"IF({quoted(name)} IS NULL, {text_literal(name)}, NULL)"
        for name in schema.names
    )
    is_rescued_sql = f"name NOT IN ({known_names_sql}) OR (array_contains(_unfit, name) AND array_position(_names, name) = place + 1)"
    rescued_indices_sql = f"array_remove(transform(_names, (name, place) -> IF({is_rescued_sql}, place, -1)), -1)"
    flagged_df = typed_df.withColumn(
        "_unfit",
        F.expr(f"IF(_filled > {cast_count_sql}, array({null_columns_sql}), NULL)"),
    )
    return flagged_df.withColumn(
        "_lost", F.expr(f"IF(_unfit IS NULL, NULL, {rescued_indices_sql})")
    )


def _json_type_sql(literal: str) -> str:
    """Return SQL that classifies a JSON literal by type."""
    return f"""CASE WHEN {literal} LIKE '"%' THEN 'string'
                    WHEN {literal} = 'null' THEN 'null'
                    WHEN {literal} IN ('true', 'false') THEN 'boolean'
                    WHEN {literal} LIKE ANY ('[%', '{{%') THEN 'nested'
                    WHEN {literal} LIKE ANY ('%.%', '%e%', '%E%') THEN 'fraction'
                    ELSE 'integer' END"""


def _cast_member_sql(index_column: str, target_type: DataType) -> str:
    """Return SQL that casts the member at `index_column` to `target_type`; null if it is missing or the cast fails."""
    literal = f"get(_literals, {index_column})"
    text = f"get(_texts, {index_column})"
    if isinstance(target_type, BooleanType):
        return f"CASE {literal} WHEN 'true' THEN true WHEN 'false' THEN false END"
    return f"""CASE WHEN {literal} LIKE '"%' THEN {try_cast_text(text, target_type)}
                    WHEN left({literal}, 1) BETWEEN '-' AND '9' THEN {try_cast_number(literal, target_type)} END"""
