"""Deterministic stratified sampling that depends only on the data and the seed, not on row order or partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    col,
    count,
    explode,
    least,
    lit,
    log,
    pmod,
    sequence,
    shiftrightunsigned,
    xxhash64,
)

from meterlake.operators.joins import broadcast_if_small, join_null_safe
from meterlake.operators.ranks import top_k_per_group


def stratified_sample(
    df: DataFrame, stratum_col: str, bucket_expr: Column, size: int, seed: int
) -> DataFrame:
    """Sample `size` rows per stratum (all rows if it has fewer), with equal probability and without replacement.

    Samples are first allocated systematically to the buckets defined by `bucket_expr`, such as hours. This keeps
    the sample proportional across buckets, and only rows in selected buckets are shuffled. The result adds
    `stratum_rows` and `sample_weight`; the weights sum to the input row count.
    """
    bucket_keys = [stratum_col, "_cell"]
    bucketed_df = df.withColumn("_cell", bucket_expr)
    candidates_df = (
        join_null_safe(
            bucketed_df,
            broadcast_if_small(_allocate_samples(bucketed_df, stratum_col, size, seed)),
            bucket_keys,
        )
        .groupBy(*bucketed_df.columns, "_draws", "stratum_rows")
        .agg(count("*").alias("_copies"))
        .withColumn("_copy", explode(sequence(lit(1), least("_copies", "_draws"))))
        .withColumn(
            "_ticket",
            _exponential_order_statistic(
                xxhash64(lit(seed), *df.columns), col("_copy"), col("_copies")
            ),
        )
    )
    order_by = [col(name) for name in ("_ticket", *df.columns)]
    weight = col("stratum_rows") / least("stratum_rows", lit(size))
    sampled_df = top_k_per_group(
        candidates_df, bucket_keys, order_by, size, "_rank"
    ).filter("_rank <= _draws")
    return sampled_df.select(*df.columns, "stratum_rows", weight.alias("sample_weight"))


def _allocate_samples(
    bucketed_df: DataFrame, stratum_col: str, size: int, seed: int
) -> DataFrame:
    """Compute each bucket's sample size by systematic sampling of its stratum, starting at a random offset."""
    counts = bucketed_df.groupBy(stratum_col, "_cell").agg(count("*").alias("_rows"))
    window = Window.partitionBy(stratum_col)
    counts = counts.withColumns(
        {
            "_through": F.sum("_rows").over(window.orderBy("_cell")),
            "stratum_rows": F.sum("_rows").over(window),
        }
    )
    stratum_rows = col("stratum_rows")
    offset = pmod(xxhash64(lit(seed), stratum_col), stratum_rows)

    def count_samples_up_to(cumulative_rows: Column) -> Column:
        return call_function(
            "div",
            cumulative_rows * least(stratum_rows, lit(size)) + offset,
            stratum_rows,
        )

    sample_count = count_samples_up_to(col("_through")) - count_samples_up_to(
        col("_through") - col("_rows")
    )
    return counts.select(
        stratum_col, "_cell", "stratum_rows", sample_count.alias("_draws")
    ).filter("_draws > 0")


def _exponential_order_statistic(row_hash: Column, k: Column, n: Column) -> Column:
    """Return the `k`-th smallest of `n` independent exponential random values.

    The value is a sum of spacings between order statistics (Renyi, 1953), so a row that occurs a billion times
    is sampled as a billion rows without materializing them.
    """

    def add_spacing(acc: Column, index: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(row_hash, index), 12) + 0.5) / float(
            1 << 52
        )
        return acc - log(uniform) / (n - index + 1)

    return aggregate(sequence(lit(1), k), lit(0.0), add_spacing)
