"""Exact order statistics for groups of any size.

Spark's `percentile` buffers a whole group in one task's memory, and a window sorts it in one task. These operators
first count rows per distinct value, then split each group's values into narrow buckets. A task only ever sorts
one bucket of values, or one group's bucket totals, of which there are a few hundred.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    exists,
    floor,
    greatest,
    least,
    lit,
    log2,
    row_number,
    shiftright,
    when,
)

from meterlake.operators.joins import join_null_safe

BUCKETS_PER_DOUBLING = 8

Rank = Callable[[Column], Column]
"""Maps a group's value count to a 1-based position in its sorted values."""


def percentile_rank(percent: int) -> Rank:
    """Return the `Rank` of the smallest value with at least `percent`% of values at or below it (nearest rank)."""
    return lambda count: greatest(
        call_function("div", count * percent + 99, lit(100)), lit(1)
    )


def lower_middle(count: Column) -> Column:
    return shiftright(count + 1, 1)


def upper_middle(count: Column) -> Column:
    return shiftright(count, 1) + 1


def running_totals(
    counts: DataFrame, keys: Sequence[str], value_col: str, weights: Sequence[str]
) -> DataFrame:
    """Compute cumulative sums of `weights`, partitioned by `keys` and ordered by ascending `value_col`.

    `counts` must have one row per group and non-null numeric value. Adds `w_through` (inclusive running sum) and
    `w_total` (group total) for each weight `w`. `counts` is read twice, so materialize it if it is expensive.
    """
    counts = counts.withColumn("_block", _log_bucket(col(value_col)))
    return _with_cumulative_sums(
        counts, _compute_bucket_offsets(counts, keys, weights), keys, value_col, weights
    )


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    ranks: Mapping[str, Rank],
    count_col: str,
) -> DataFrame:
    """Return one row per group with its non-null value count as `count_col` and the value at each named rank."""
    values = df.select(*keys, value.alias("_value")).filter("_value IS NOT NULL")
    counts = values.groupBy(*keys, "_value").agg(F.count("*").alias("_n"))
    counts = counts.withColumn("_block", _log_bucket(col("_value")))
    positions = {name: rank(col("_n_total")) for name, rank in ranks.items()}

    contains_rank = exists(
        array(*positions.values()),
        lambda position: position.between(
            col("_n_before") + 1, col("_n_before") + col("_n_block")
        ),
    )
    target_buckets = _compute_bucket_offsets(counts, keys, ["_n"]).filter(contains_rank)
    agg_exprs = [
        F.min(when(col("_n_through") >= position, col("_value"))).alias(name)
        for name, position in positions.items()
    ]
    cumulative_counts = _with_cumulative_sums(
        counts, target_buckets, keys, "_value", ["_n"]
    )
    return cumulative_counts.groupBy(*keys).agg(
        F.max("_n_total").alias(count_col), *agg_exprs
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top `k` rows per group, ranked from 1. Each task keeps only its local top `k` before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= k)


def _log_bucket(value: Column) -> Column:
    """Return a bucket index that is non-decreasing in `value`. Buckets have equal width on a log scale."""
    shifted_log2 = log2(least(F.abs(value.cast("double")), lit(1e308))) + 1075
    magnitude = coalesce(floor(shifted_log2 * BUCKETS_PER_DOUBLING), lit(0))
    return when(value < 0, -magnitude).otherwise(magnitude)


def _compute_bucket_offsets(
    counts: DataFrame, keys: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    bucket_totals = counts.groupBy(*keys, "_block").agg(
        *[F.sum(w).alias(f"{w}_block") for w in weights]
    )
    running_window = Window.partitionBy(*keys).orderBy("_block")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return bucket_totals.withColumns(
        {
            f"{w}_before": F.sum(f"{w}_block").over(running_window) - col(f"{w}_block")
            for w in weights
        }
        | {f"{w}_total": F.sum(f"{w}_block").over(full_window) for w in weights}
    )


def _with_cumulative_sums(
    counts: DataFrame,
    offsets: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weights: Sequence[str],
) -> DataFrame:
    bucket_window = Window.partitionBy(*keys, "_block").orderBy(value_col)
    return (
        join_null_safe(counts, offsets, [*keys, "_block"])
        .withColumns(
            {
                f"{w}_through": col(f"{w}_before") + F.sum(w).over(bucket_window)
                for w in weights
            }
        )
        .drop(
            "_block",
            *[f"{w}_{suffix}" for w in weights for suffix in ("before", "block")],
        )
    )
