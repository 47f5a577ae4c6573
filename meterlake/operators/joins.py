"""Join helpers that broadcast a DataFrame only after measuring its size.

DataFrames too large to broadcast fall back to a shuffle join, where adaptive query execution handles skewed keys.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    expr,
    get,
    lit,
    shiftright,
    when,
)

from meterlake.functions.columns import all_of
from meterlake.storage.scratch import materialize

MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 64 << 20
SIEVE_WORDS = 1 << 21

_BLOCK_WORDS = 16
_ROW_BYTES = "octet_length(to_csv(struct(*)))"


class DuplicateKeyError(ValueError):
    """Raised when a lookup table has duplicate keys, which would cause a join to fan out."""


class Lookup:
    """A dimension table with a unique key, validated once and reusable across joins."""

    def __init__(self, rows: DataFrame, key: str) -> None:
        self.rows = rows
        self.key = key
        row_sizes = (
            rows.selectExpr(key, _ROW_BYTES).limit(MAX_BROADCAST_ROWS + 1).collect()
        )
        self.is_small = _fits_broadcast(
            len(row_sizes), sum(size for _, size in row_sizes)
        )
        if self.is_small:
            key_counts = Counter(value for value, _ in row_sizes if value is not None)
            duplicates = [value for value, count in key_counts.items() if count > 1]
        else:
            duplicates = [row[key] for row in find_duplicate_keys(rows, key).take(10)]
        if duplicates:
            raise DuplicateKeyError(
                f"{key} must be unique, but these come more than once: {sorted(duplicates)[:10]}"
            )

    def attach(
        self, fact_df: DataFrame, on: str, columns: Mapping[str, str]
    ) -> DataFrame:
        """Left join `columns` (output name to lookup column) onto `fact_df`, with nulls for unmatched keys."""
        lookup_df = self.rows.select(
            col(self.key).alias("_lookup_key"),
            *[col(old).alias(new) for new, old in columns.items()],
        )
        lookup_df = broadcast(lookup_df) if self.is_small else lookup_df
        return fact_df.join(lookup_df, col(on) == col("_lookup_key"), "left").drop(
            "_lookup_key"
        )


def find_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys that occur more than once, with their row count as `copies`."""
    key_counts = (
        rows.filter(col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("copies"))
    )
    return key_counts.filter("copies > 1")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize a derived DataFrame and add a broadcast hint if it is within the broadcast limits.

    Adaptive query execution would also detect the size, but only after shuffling the large side as well.
    """
    observation = Observation()
    metrics = F.count("*").alias("rows"), F.sum(expr(_ROW_BYTES)).alias("bytes")
    df = materialize(rows.observe(observation, *metrics))
    return (
        broadcast(df)
        if _fits_broadcast(observation.get["rows"], observation.get["bytes"] or 0)
        else df
    )


def broadcast_if_few_rows(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow numeric DataFrame if its known `row_count` is small enough."""
    return (
        broadcast(rows)
        if _fits_broadcast(row_count, row_count * 8 * len(rows.columns))
        else rows
    )


def sieve(rows: DataFrame, row_hash: Column, wanted: DataFrame) -> DataFrame:
    """Filter `rows` by 64-bit `row_hash` using a Bloom filter of the single column of `wanted`, without a shuffle.

    Each hash in `wanted` sets four bits. The filter is broadcast as at most `SIEVE_WORDS` words, regardless of
    the number of hashes. The false positive rate is about 1 in 10,000 for a million hashes and 1 in 100 for
    ten million, so callers must follow up with an exact check.
    """

    def block_index(hash_col: Column) -> Column:
        return shiftright(hash_col, 8).bitwiseAND(SIEVE_WORDS // _BLOCK_WORDS - 1)

    def word_index(hash_col: Column) -> Column:
        return hash_col.bitwiseAND(_BLOCK_WORDS - 1).cast("int")

    def bitmask(hash_col: Column) -> Column:
        positions = (
            shiftright(hash_col, offset).bitwiseAND(63).cast("int")
            for offset in (40, 46, 52, 58)
        )
        single_bit_masks = (
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in positions
        )
        return reduce(lambda acc, mask: acc.bitwiseOR(mask), single_bit_masks)

    hash_col = col(wanted.columns[0])
    masks = wanted.select(
        block_index(hash_col).alias("_block"),
        word_index(hash_col).alias("word"),
        bitmask(hash_col).alias("bits"),
    )
    # Pack multiple words into each row, because per-row overhead is several times the size of a word.
    words = (
        bit_or(when(col("word") == i, col("bits")).otherwise(0))
        for i in range(_BLOCK_WORDS)
    )
    blocks = materialize(masks.groupBy("_block").agg(array(*words).alias("_words")))
    unset_bits = bitmask(row_hash).bitwiseAND(
        bitwise_not(get("_words", word_index(row_hash)))
    )
    return rows.join(
        broadcast(blocks),
        (block_index(row_hash) == col("_block")) & (unset_bits == 0),
        "left_semi",
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. Supports inner joins and all left join types."""
    right_keys = {key: f"_right_{key}" for key in keys}
    join_condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_keys.items()
    )
    return left.join(right.withColumnsRenamed(right_keys), join_condition, how).drop(
        *right_keys.values()
    )


def _fits_broadcast(rows: int, size: int) -> bool:
    return rows <= MAX_BROADCAST_ROWS and size <= MAX_BROADCAST_BYTES
