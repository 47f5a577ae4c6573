"""SQL expressions for lossless casts, which return null instead of altering a value.

`try_cast` turns 2.7 into 2, 'NaN' into a number and '2023' into a timestamp. Bronze must preserve source
values, so these casts return null here and the caller keeps the original as rescued data.
"""

from __future__ import annotations

from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Accepted string formats for decimals, integers and timestamps.
DECIMAL_PATTERN = r" *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *"
INTEGER_PATTERN = r" *[+-]?([0-9]+(\.0*)?|\.0+) *"
TIMESTAMP_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-9]{2}:[0-9]{2}"
)
_SCIENTIFIC_PATTERN = r"([0-9]+)\.?([0-9]*)[eE](.+)"


def typed_null(target_type: DataType) -> str:
    return _try_cast("NULL", target_type)


def try_cast_text(expr: str, target_type: DataType) -> str:
    """Parse a string as `target_type`. Numbers must be plain decimals, and timestamps `yyyy-MM-dd HH:mm:ss`."""
    if isinstance(target_type, StringType):
        return expr
    if isinstance(target_type, IntegralType):
        return _if_matches(
            expr,
            INTEGER_PATTERN,
            _try_cast(f"try_cast({expr} AS decimal(38, 0))", target_type),
        )
    if isinstance(target_type, DoubleType):
        return _if_matches(expr, DECIMAL_PATTERN, _try_cast_finite_double(expr))
    if isinstance(target_type, TimestampNTZType):
        return _if_matches(expr, TIMESTAMP_PATTERN, _try_cast(expr, target_type))
    return typed_null(target_type)


def try_cast_number(expr: str, target_type: DataType) -> str:
    """Parse the text of a JSON number, which may use scientific notation, as `target_type`."""
    if isinstance(target_type, DoubleType):
        return _try_cast_finite_double(expr)
    if not isinstance(target_type, IntegralType):
        return typed_null(target_type)
    integer, fraction, exponent = (
        f"regexp_extract({expr}, r'{_SCIENTIFIC_PATTERN}', {group})"
        for group in (1, 2, 3)
    )
    is_integer = f"length(rtrim('0', {integer} || {fraction})) <= greatest(length({integer}) + double({exponent}), 0)"
    scientific_cast = f"IF({is_integer}, {_try_cast(f'try_cast({expr} AS decimal(38, 0))', target_type)}, NULL)"
    # JSON parsing has already validated the syntax, so a plain number needs no regex check or decimal cast.
    plain_cast = _try_cast(f"substring_index({expr}, '.', 1)", target_type)
    return f"""CASE WHEN {expr} LIKE '%e%' OR {expr} LIKE '%E%' THEN {scientific_cast}
                    WHEN {expr} NOT LIKE '%.%' OR rtrim('0', {expr}) LIKE '%.' THEN {plain_cast} END"""


def fit(expr: str, source_type: DataType, target_type: DataType) -> str:
    """Cast `expr` from `source_type` to `target_type`, or to null if the target cannot represent the value."""
    if source_type == target_type:
        return expr
    if isinstance(source_type, StringType):
        return try_cast_text(expr, target_type)
    if isinstance(source_type, NumericType) and isinstance(target_type, NumericType):
        return f"IF({_try_cast(expr, target_type)} = {expr}, {_try_cast(expr, target_type)}, NULL)"
    if isinstance(source_type, (DateType, TimestampType)) and isinstance(
        target_type, TimestampNTZType
    ):
        return _try_cast(expr, target_type)
    if (
        isinstance(target_type, StringType)
        and isinstance(source_type, AtomicType)
        and source_type != BinaryType()
    ):
        return _try_cast(expr, target_type)
    return typed_null(target_type)


def _try_cast(expr: str, target_type: DataType) -> str:
    return f"try_cast({expr} AS {target_type.simpleString()})"


def _try_cast_finite_double(expr: str) -> str:
    return f"IF(abs(try_cast({expr} AS double)) < double('inf'), try_cast({expr} AS double), NULL)"


def _if_matches(expr: str, pattern: str, result_expr: str) -> str:
    return f"IF({expr} RLIKE r'\\A{pattern}\\z', {result_expr}, NULL)"
