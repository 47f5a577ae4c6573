"""Extract the members of a JSON line using only built-in functions, preserving order and duplicate keys.

Spark's JSON parser validates a line and returns its keys and values as strings. It does not distinguish 12 from "12"
or preserve the original digits, so the raw literals are also extracted with a regex.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    col,
    concat,
    from_json,
    get,
    lit,
    map_contains_key,
    map_keys,
    map_values,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    struct,
    to_json,
    when,
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_PATTERN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
# Matches a key at any depth with the first token of its value, or a string element of an array.
_KEY_VALUE_PATTERN = (
    rf"{_STRING_PATTERN}(?:\s*+:\s*+({_STRING_PATTERN}|[\[{{]|[^\s,}}]++))?"
)


def with_members(lines: DataFrame, line: Column) -> DataFrame:
    """Add three arrays with one entry per member of the line; all are null unless it is exactly one JSON object.

    _keys       the key, unescaped
    _texts      the value as a string, unescaped; null for a JSON null
    _literals   the raw JSON literal, except that arrays and objects are reserialized by Spark

    Spark's parser also rejects nesting deeper than about 1,000 levels, and numbers longer than 1,000 digits.
    """
    # The parser stops after the first value, so append a random sentinel that no line can forge to detect trailing content.
    sentinel = uuid.uuid4().hex
    parsed = from_json(
        concat(lit("["), line, lit(f',{{"{sentinel}":""}}]')),
        "array<map<string, string>>",
        _STRICT_JSON_OPTIONS,
    )
    members = when(map_contains_key(get("_both", 1), sentinel), get("_both", 0))
    return (
        lines.withColumn("_both", parsed)
        .withColumns(
            {
                "_keys": map_keys(members),
                "_texts": map_values(members),
                "_literals": when(
                    members.isNotNull(),
                    regexp_extract_all(line, lit(_KEY_VALUE_PATTERN), 1),
                ),
            }
        )
        .withColumn(
            "_literals", _filter_top_level_values(col("_literals"), col("_texts"))
        )
        .drop("_both")
    )


def json_string(text: Column) -> Column:
    """Encode `text` as a JSON string literal."""
    return regexp_replace(to_json(array(text)), r"\A\[|\]\z", "")


def _filter_top_level_values(matches: Column, texts: Column) -> Column:
    """Return the top-level member values from the regex `matches`, skipping matches inside nested values."""

    def append_value(acc: Column, text: Column) -> Column:
        is_nested = matches[acc["next"]].isin("[", "{")
        nested_match_count = when(
            is_nested, regexp_count(text, lit(_KEY_VALUE_PATTERN))
        ).otherwise(0)
        values = array_append(
            acc["taken"], when(is_nested, text).otherwise(matches[acc["next"]])
        )
        return struct(
            (acc["next"] + 1 + nested_match_count).alias("next"), values.alias("taken")
        )

    initial_acc = struct(
        lit(0).alias("next"), array().cast("array<string>").alias("taken")
    )
    has_nested = array_contains(matches, "[") | array_contains(matches, "{")
    return when(
        has_nested, aggregate(texts, initial_acc, append_value)["taken"]
    ).otherwise(matches)
