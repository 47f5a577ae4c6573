"""Deduplication operators. Rows are compared by value with null-safe equality, never by hash alone.

All operators use aggregations, so duplicates are combined map-side before the shuffle, even under heavy skew
such as one row making up a third of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    lit,
    size,
    struct,
    xxhash64,
)

from meterlake.functions.columns import quoted
from meterlake.operators.joins import sieve

ROW_HASH = "_row_hash"


def deduplicate_with_counts(
    df: DataFrame, keys: Sequence[str], file_col: str = "source_file"
) -> DataFrame:
    """Return one row per distinct key, with its `copies`, `file_count` and `first_file` (in name order).

    Source file names are collected into a set, which does not grow with the number of duplicates. A distinct
    count would shuffle the whole table a second time.
    """
    files = collect_set(file_col)
    return df.groupBy(*keys).agg(
        count("*").alias("copies"),
        size(files).cast("bigint").alias("file_count"),
        array_min(files).alias("first_file"),
    )


def find_duplicate_candidates(
    existing: DataFrame, incoming: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `existing` rows whose key hash matches an incoming row's, plus a few false positives.

    Only hashes are shuffled, never full rows. If `existing` has a `ROW_HASH` column, matching reads only that column.
    Hashes are prefiltered with a Bloom filter of the incoming hashes, so each task aggregates only likely matches.
    """
    row_hash = xxhash64(*keys).alias(ROW_HASH)
    if ROW_HASH not in existing.columns:
        existing = existing.withColumn(ROW_HASH, row_hash)
    incoming_hashes = incoming.select(row_hash)
    candidate_hashes = sieve(existing.select(ROW_HASH), col(ROW_HASH), incoming_hashes)
    matching_hashes = candidate_hashes.distinct().join(
        incoming_hashes.distinct(), ROW_HASH
    )
    return sieve(existing, col(ROW_HASH), matching_hashes)


def find_new_rows(
    incoming: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row for each key that is in `incoming` but not in `existing`.

    Among incoming duplicates, the row whose non-key columns sort first is kept. Only the existing rows returned
    by `find_duplicate_candidates` are shuffled and compared.
    """
    existing = find_duplicate_candidates(existing, incoming, keys).select(*keys)
    non_key_cols = [quoted(name) for name in incoming.columns if name not in keys]
    flagged = incoming.withColumn("_known", lit(False))
    agg_exprs = [F.max("_known").alias("_known")]
    if non_key_cols:
        flagged = flagged.select(
            *keys, "_known", struct(*non_key_cols).alias("_others")
        )
        agg_exprs.append(F.min("_others").alias("_others"))
    combined = flagged.unionByName(
        existing.withColumn("_known", lit(True)), allowMissingColumns=True
    )
    new_rows = combined.groupBy(*keys).agg(*agg_exprs).filter(~col("_known"))
    return new_rows.select(*keys, *(["_others.*"] if non_key_cols else []))
