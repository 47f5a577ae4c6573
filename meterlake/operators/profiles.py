"""Column profiling operators. Each scans the table once and returns results in long format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    lit,
    percentile_approx,
    struct,
    try_divide,
    when,
    xxhash64,
)

from meterlake.functions.columns import quoted

# 2**14 registers give a standard error of 0.8%, and count small sets exactly.
SKETCH_PRECISION = 14
QUANTILE_ACCURACY = 5000


def audit(df: DataFrame, measure_cols: Sequence[str]) -> DataFrame:
    """Compute data quality metrics as rows of `metric`, `column_name` and `metric_value`.

    Reports the null count of every column; the min, max, mean and count of `measure_cols`; and the total,
    distinct and duplicate row counts under the column name '*'. Rows are deduplicated first and weighted by
    their occurrence count, so the duplicate check shares the same scan.
    """
    row_count = col("_copies")

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, row_count)), lit(0))

    metrics = {
        ("null_count", name): count_where(col(quoted(name)).isNull())
        for name in df.columns
    }
    for name in measure_cols:
        value = col(quoted(name)).cast("double")
        metrics["min", name] = F.min(value)
        metrics["max", name] = F.max(value)
        metrics["mean", name] = try_divide(
            F.sum(value * row_count), count_where(value.isNotNull())
        )
        metrics["count", name] = count_where(value.isNotNull())
    metrics["total_rows", "*"] = coalesce(F.sum(row_count), lit(0))
    metrics["distinct_rows", "*"] = count("*")
    metrics["duplicate_rows", "*"] = (
        metrics["total_rows", "*"] - metrics["distinct_rows", "*"]
    )

    entries = [
        _named_struct(
            metric=lit(metric),
            column_name=lit(name.lower()),
            metric_value=agg_expr.cast("double"),
        )
        for (metric, name), agg_expr in metrics.items()
    ]
    distinct_df = df.groupBy(*map(quoted, df.columns)).agg(count("*").alias("_copies"))
    return distinct_df.agg(array(*entries).alias("entries")).select(inline("entries"))


def value_counts(
    df: DataFrame, columns: Sequence[str], file_col: str = "source_file"
) -> DataFrame:
    """Return the row count, row share and file count per column and value (as a string, including null).

    Categorical columns have few distinct combinations, so these are counted first and then unpivoted.
    """
    combinations = df.groupBy(file_col, *columns).agg(count("*").alias("_rows"))
    string_cols = [col(name).cast("string").alias(name) for name in columns]
    counts = (
        combinations.unpivot(
            [file_col, "_rows"], string_cols, "column_name", "code_value"
        )
        .groupBy("column_name", "code_value")
        .agg(
            F.sum("_rows").alias("total_rows"),
            count_distinct(file_col).alias("file_count"),
        )
    )
    share = col("total_rows") / F.sum("total_rows").over(
        Window.partitionBy("column_name")
    )
    return counts.select(
        "column_name",
        "code_value",
        "total_rows",
        share.alias("row_share"),
        "file_count",
    )


def distinct_sketch(key: Column) -> Column:
    """Aggregate the non-null values of a bigint column into a mergeable HyperLogLog sketch of at most 16 kB."""
    return hll_sketch_agg(key, SKETCH_PRECISION)


def distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count. Merging the sketch with itself makes the result independent of input order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def profile_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""

    def profile_column(name: str) -> Column:
        value = col(quoted(name))
        sketch = distinct_sketch(when(value.isNotNull(), xxhash64(value)))
        return _named_struct(
            column_name=lit(name.lower()),
            non_null_rows=count(value),
            distinct_estimate=distinct_estimate(sketch),
        )

    return df.agg(array(*map(profile_column, df.columns)).alias("entries")).select(
        inline("entries")
    )


def profile_quantiles(
    df: DataFrame, group_col: str, measure_cols: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Return approximate quantiles per group, measure and percent, with a rank error of at most 0.1%."""

    def profile_column(name: str) -> Column:
        fractions = [percent / 100 for percent in percents]
        quantiles = percentile_approx(
            col(name).cast("double"), fractions, QUANTILE_ACCURACY
        )
        return _named_struct(
            column_name=lit(name), value_count=count(name), quantile_value=quantiles
        )

    return (
        df.groupBy(group_col)
        .agg(array(*map(profile_column, measure_cols)).alias("entries"))
        .select(group_col, inline("entries"), lit(list(percents)).alias("pct"))
        .select(
            group_col,
            "column_name",
            "value_count",
            inline(arrays_zip("pct", "quantile_value")),
        )
        .select(group_col, "column_name", "pct", "value_count", "quantile_value")
    )


def _named_struct(**fields: Column) -> Column:
    return struct(*[value.alias(name) for name, value in fields.items()])
