"""Helpers for building column expressions and SQL fragments."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, expr, lit, nullif, when


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote an identifier so that dots and spaces in a source header are treated as part of the name."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str | None) -> str:
    """Escape `text` as a SQL literal, for DDL clauses that do not support bind parameters."""
    if text is None:
        return "NULL"
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in the given order; null if none is true."""
    names = concat_ws(
        ",", *[when(condition, name) for name, condition in conditions.items()]
    )
    return nullif(names, lit(""))


def map_codes_to_labels(code_column: str, labels: Mapping[int, str]) -> Column:
    """Map codes to labels. Unmapped codes are cast to string, and nulls are preserved."""
    cases = " ".join(
        f"WHEN {code} THEN {text_literal(label)}" for code, label in labels.items()
    )
    return expr(
        f"CASE {quoted(code_column)} {cases} ELSE string({quoted(code_column)}) END"
    )
