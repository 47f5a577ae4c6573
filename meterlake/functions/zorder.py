"""Z-order (Morton) sort key for clustering rows on multiple columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

BITS = 6
BUCKETS = 1 << BITS
MAX_COLUMNS = 63 // BITS


def z_value(column_boundaries: Sequence[tuple[Column, Sequence[Column]]]) -> Column:
    """Interleave the bits of each column's bucket index into one key.

    Each column is paired with fewer than `BUCKETS` ascending bucket boundaries. Bucket indexes are scaled to
    the full range, so low- and high-cardinality columns carry equal weight.
    """
    if not 0 < len(column_boundaries) <= MAX_COLUMNS:
        raise ValueError(
            f"a Z-order takes 1 to {MAX_COLUMNS} columns, not {len(column_boundaries)}"
        )
    key = lit(0).cast("bigint")
    for position, (column, boundaries) in enumerate(reversed(column_boundaries)):
        num_buckets = len(boundaries) + 1
        codes = [
            _spread_bits(bucket * BUCKETS // num_buckets, len(column_boundaries))
            << position
            for bucket in range(num_buckets)
        ]
        key = key + _binary_search_expr(column, boundaries, codes)
    return key


def _spread_bits(number: int, stride: int) -> int:
    """Move bit i of `number` to bit i * stride."""
    return sum((number >> bit & 1) << (bit * stride) for bit in range(BITS))


def _binary_search_expr(
    column: Column, boundaries: Sequence[Column], codes: Sequence[int]
) -> Column:
    """Build a binary search as nested CASE expressions. Nulls map to the first code, since they sort first."""
    if not boundaries:
        return lit(codes[0])
    middle = len(boundaries) // 2
    upper_expr = _binary_search_expr(
        column, boundaries[middle + 1 :], codes[middle + 1 :]
    )
    lower_expr = _binary_search_expr(column, boundaries[:middle], codes[: middle + 1])
    return when(column >= boundaries[middle], upper_expr).otherwise(lower_expr)
