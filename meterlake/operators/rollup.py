"""Aggregate tables that are defined once and computed either in full or by merging partial aggregates.

Every measure is derived from integer sums. These are independent of row order and, unlike rounded means,
can be stored per month or per file and merged later without loss of precision.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from meterlake.functions.money import (
    combine_partial_sums,
    rounded_ratio,
    sum_by_magnitude,
    to_scaled_units,
)


@dataclass(frozen=True)
class RowCount:
    """A measure that counts rows."""

    def sums(self) -> dict[str, Column]:
        return {"row_count": count("*")}

    def figure(self) -> Column:
        return col("row_count")


@dataclass(frozen=True)
class Total:
    """The exact sum of a column whose values are multiples of 1 / `steps`; null if it has no non-null values."""

    column: str
    steps: int = 100

    def sums(self) -> dict[str, Column]:
        regular_sum, large_sum = sum_by_magnitude(
            to_scaled_units(self.column, self.steps)
        )
        return {
            f"{self.column}_steps": regular_sum,
            f"{self.column}_large_steps": large_sum,
        }

    def figure(self) -> Column:
        return self._all_steps() / self.steps

    def _all_steps(self) -> Column:
        return combine_partial_sums(
            col(f"{self.column}_steps"), col(f"{self.column}_large_steps")
        )


@dataclass(frozen=True)
class Mean(Total):
    """The exact mean of a column's non-null values (see `Total`), rounded half up to two decimal places."""

    def sums(self) -> dict[str, Column]:
        return super().sums() | {f"{self.column}_count": count(self.column)}

    def figure(self) -> Column:
        return rounded_ratio(
            self._all_steps(), col(f"{self.column}_count") * self.steps
        )


@dataclass(frozen=True)
class Rollup:
    """An aggregation that computes the named `measures` for each combination of `keys`, including null keys."""

    keys: Sequence[str]
    measures: Mapping[str, RowCount | Total]
    derived: Mapping[str, Callable[[], Column]] = field(default_factory=dict)
    """Expressions for keys that are not input columns. Callables, because a Column needs an active Spark session."""
    shown_as: Mapping[str, str] = field(default_factory=dict)
    """Output types for keys that are cast after aggregation, because casting every input row would be expensive."""
    order: Sequence[str] = ()
    """SQL sort expressions for the stored rows. Defaults to the keys."""

    def of(self, df: DataFrame) -> DataFrame:
        """Aggregate a batch or streaming DataFrame into the final table."""
        return self._figures(self.sums(df))

    def sums(self, df: DataFrame, per: Sequence[str] = ()) -> DataFrame:
        """Compute the integer partial sums, grouped by the keys and any additional `per` columns."""
        keys = dict.fromkeys([*self.keys, *per])
        grouped = df.groupBy(
            [
                self.derived[key]().alias(key) if key in self.derived else key
                for key in keys
            ]
        )
        sums_df = grouped.agg(
            *[expr.alias(name) for name, expr in self._sums().items()]
        )
        return sums_df.withColumns(
            {key: col(key).cast(data_type) for key, data_type in self.shown_as.items()}
        )

    def merged(self, sums_df: DataFrame) -> DataFrame:
        """Merge the partial sums from any number of `sums` calls into the final table."""
        return self._figures(
            sums_df.groupBy(*self.keys).agg(
                *[F.sum(name).alias(name) for name in self._sums()]
            )
        )

    def arranged(self, df: DataFrame) -> DataFrame:
        """Rebalance and sort within partitions, so the file count follows data size, not shuffle partition count."""
        return df.hint("rebalance").sortWithinPartitions(
            *map(F.expr, self.order or self.keys)
        )

    def _sums(self) -> dict[str, Column]:
        return {
            name: expr
            for measure in self.measures.values()
            for name, expr in measure.sums().items()
        }

    def _figures(self, sums_df: DataFrame) -> DataFrame:
        return sums_df.select(
            *self.keys,
            *[measure.figure().alias(name) for name, measure in self.measures.items()],
        )
