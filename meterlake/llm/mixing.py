"""Mix sources to target weights with Efraimidis-Spirakis sampling, using only DataFrame operations.

Each source's target is filled with full epochs first. To fill the remainder, each document gets a sampling key (an
exponential random value divided by its quality), and documents are selected in ascending key order until their
cumulative size reaches the remainder.

To avoid sorting an entire source, its n keys are bucketed into about sqrt(n) bins. A running total of sizes is
computed over the bins, then over the keys of the bin where the budget is exhausted. This yields a single cutoff key
per source, so the document text is never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expm1,
    floor,
    greatest,
    least,
    lit,
    log,
    nanvl,
    octet_length,
    regexp_count,
    row_number,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from meterlake.llm.frames import WORD_PATTERN, attach, make_temp_column_name, uniform
from meterlake.operators.joins import broadcast_if_small, join_null_safe
from meterlake.storage.scratch import materialize

MIN_QUALITY = 0.01

# Characters that are common in leftover markup and spam but rare in prose.
_SYMBOL_PATTERN = "[#*$%&|<>!]"
_ZERO_QUALITY_SYMBOL_RATIO = 0.15

SourceWeights = Mapping[str | None, float] | Sequence[float]
"""Weights by source (default 0), or a sequence assigned round-robin to sources in code point order, nulls last."""


def add_size_and_quality(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add `size` (word count) and `quality` (a score that decreases from 1 to 0 as the symbol ratio increases).

    Null text is treated as empty, with size 0 and quality 1.
    """
    text = coalesce(col(text_column), lit(""))
    symbol_ratio = regexp_count(text, lit(_SYMBOL_PATTERN)) / greatest(
        octet_length(text), lit(1)
    )
    quality = greatest(1 - symbol_ratio / _ZERO_QUALITY_SYMBOL_RATIO, lit(0.0))
    return documents.withColumns(
        {
            "size": regexp_count(text, lit(WORD_PATTERN)).cast("bigint"),
            "quality": quality,
        }
    )


def mix_sources(
    documents: DataFrame,
    weights: SourceWeights,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    `documents` must have `size` and `quality` columns (see `add_size_and_quality`). Adds `source_size`, the source's
    `target`, `copies` and `taken` (copies times size).

    The budget is `budget_share` of the total size and is allocated to sources by weight. Each target is capped at
    `max_epochs` times the source's size, and the excess is redistributed to the other sources. Documents are never
    split, so a source can miss its target by up to half the size of the document at the cutoff.

    A null source is treated as its own source, a null size as 0, and a quality that is null or below `MIN_QUALITY`
    as `MIN_QUALITY`. Rows with the same id and quality get the same sampling key and are included or excluded
    together. A source with no words gets no copies. The result depends on `seed` but not on partitioning.
    """
    size = coalesce(col("size").cast("bigint"), lit(0))
    quality = greatest(nanvl(col("quality").cast("double"), lit(0.0)), lit(MIN_QUALITY))
    key = -log(uniform(col(id_column), lit(seed))) / quality
    source = col(source_column).cast("string")
    sampling_keys = materialize(
        documents.select(
            source.alias("source"),
            size.alias("size"),
            quality.alias("quality"),
            key.alias("key"),
        )
    )
    source_stats = sampling_keys.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        ceil(sqrt(count("*"))).alias("bins"),
        avg("quality").alias("mean_quality"),
    )
    budgets = broadcast_if_small(
        _allocate_budgets(
            source_stats.withColumn("weight", _source_weight(weights)),
            budget_share,
            max_epochs,
        )
    )

    plan_column = make_temp_column_name("plan")
    plans = join_null_safe(
        budgets, _find_sampling_cutoffs(sampling_keys, budgets), ["source"], "left"
    ).select(
        "source",
        "source_size",
        "target",
        struct("epochs", "last_key", "takes_last").alias(plan_column),
    )
    epochs, cutoff_key, is_inclusive = (
        col(plan_column)[field] for field in ("epochs", "last_key", "takes_last")
    )
    is_sampled = when(is_inclusive, key <= cutoff_key).otherwise(key < cutoff_key)
    return (
        attach(documents, broadcast_if_small(plans), {"source": source})
        .withColumn("copies", (epochs + when(is_sampled, 1).otherwise(0)).cast("int"))
        .withColumn("taken", col("copies") * size)
        .drop(plan_column)
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a zero-based `epoch` to each copy."""
    return mixed.filter("copies > 0").withColumn(
        "epoch", explode(sequence(lit(0), col("copies") - 1))
    )


def _source_weight(weights: SourceWeights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("give at least one weight, and none below 0")
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return coalesce(*cases, lit(0.0))
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in values])[source_index % len(values)]


def _allocate_budgets(
    source_stats: DataFrame, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add each source's `target`, split into full `epochs` and a `remainder`, using water-filling.

    Sources saturate in ascending order of capacity per unit weight. Each source yields a candidate water level by
    assuming all preceding sources are saturated and dividing the remaining budget by the remaining weight. No
    candidate exceeds the true level and one equals it, so the maximum is used.

    The windows are unpartitioned, but process only one row per source.
    """
    capacity = col("source_size") * max_epochs
    saturation_window = Window.orderBy(
        try_divide(capacity, col("weight")).asc_nulls_last(), "source"
    )
    preceding_rows = saturation_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_budget = F.sum("source_size").over(all_rows) * budget_share - zeroifnull(
        F.sum(capacity).over(preceding_rows)
    )
    remaining_weight = F.sum("weight").over(all_rows) - zeroifnull(
        F.sum("weight").over(preceding_rows)
    )
    water_level = zeroifnull(F.max("level").over(all_rows))
    return (
        source_stats.withColumn(
            "level",
            when(col("weight") > 0, try_divide(remaining_budget, remaining_weight)),
        )
        .withColumn(
            "target", least(capacity.cast("double"), water_level * col("weight"))
        )
        .withColumn("epochs", zeroifnull(floor(try_divide("target", "source_size"))))
        .withColumn("remainder", col("target") - col("epochs") * col("source_size"))
    )


def _find_sampling_cutoffs(sampling_keys: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the cutoff key (`last_key`) for each source with a positive remainder.

    `takes_last` is true if including that key gets at least as close to the target as excluding it.
    """
    quantile = -expm1(-col("key") * col("mean_quality"))
    binned = (
        join_null_safe(sampling_keys, budgets, ["source"])
        .filter("remainder > 0")
        .select(
            "source",
            "remainder",
            floor(quantile * col("bins")).alias("bin"),
            "key",
            "size",
        )
    )
    cutoff_bins = broadcast_if_small(_find_cutoff_step(binned, "bin").drop("size"))
    cutoff_keys = _find_cutoff_step(
        join_null_safe(binned.drop("remainder"), cutoff_bins, ["source", "bin"]), "key"
    )
    return cutoff_keys.selectExpr(
        "source", "key AS last_key", "2 * remainder >= size AS takes_last"
    )


def _find_cutoff_step(df: DataFrame, step_column: str) -> DataFrame:
    """Return the first `step_column` value per source at which the cumulative size exceeds the remainder.

    The output `remainder` is the budget still available at the start of that step.
    """
    step_sizes = df.groupBy("source", "remainder", step_column).agg(
        F.sum("size").alias("size")
    )
    preceding_size = F.sum("size").over(
        Window.partitionBy("source").orderBy(step_column)
    ) - col("size")
    return step_sizes.withColumn("remainder", col("remainder") - preceding_size).filter(
        "remainder >= 0 AND remainder < size"
    )
