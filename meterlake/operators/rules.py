"""Named row-level validation rules. One definition drives filtering, rejection reasons and the funnel report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, inline, lit, struct, try_divide

from meterlake.functions.columns import concat_matching_names


class RuleSet:
    """An ordered set of named SQL conditions. A row fails a rule when its condition is false or null."""

    def __init__(self, **conditions: str) -> None:
        if not 0 < len(conditions) < 63:
            raise ValueError("a rule set takes 1 to 62 rules")
        self.conditions = conditions

    @property
    def names(self) -> list[str]:
        return list(self.conditions)

    def passes(self, *names: str) -> Column:
        """Return a non-null predicate for passing the named rules, or all rules if no names are given."""
        return expr(f"({self._conjunction(*names)}) IS TRUE")

    def keep(self, df: DataFrame) -> DataFrame:
        """Return the rows that pass every rule. Conditions are left unwrapped to allow predicate pushdown."""
        return df.filter(self._conjunction())

    def reject(self, df: DataFrame) -> DataFrame:
        """Return the invalid rows, listing every rule that each one fails in `failed_rules`."""
        failed_rules = concat_matching_names(
            {name: ~self.passes(name) for name in self.names}
        )
        return df.filter(~self.passes()).withColumn("failed_rules", failed_rules)

    def funnel(self, df: DataFrame) -> DataFrame:
        """Count the rows each rule rejects in sequence, in isolation and as the only failed rule, in one scan."""
        bits = [1 << index for index in range(len(self.names))]
        bitmask_sql = " + ".join(
            f"IF({rule}, 0L, {bit}L)"
            for rule, bit in zip(self.conditions.values(), bits)
        )
        bitmask_counts = df.groupBy(expr(bitmask_sql).alias("failures")).count()

        def count_where(condition: str) -> Column:
            return expr(f"coalesce(sum(count) FILTER (WHERE {condition}), 0)")

        steps = [
            struct(
                lit(step).alias("step"),
                lit(name).alias("rule_name"),
                count_where(f"failures & {bit - 1} = 0").alias("rows_in"),
                count_where(f"failures & {2 * bit - 1} = 0").alias("rows_out"),
                count_where(f"failures & {2 * bit - 1} = {bit}").alias("removed"),
                count_where(f"failures & {bit} > 0").alias("failing_rows"),
                count_where(f"failures = {bit}").alias("failing_only_this"),
            )
            for step, (name, bit) in enumerate(zip(self.names, bits), start=1)
        ]
        return (
            bitmask_counts.agg(
                array(*steps).alias("steps"), F.sum("count").alias("all_rows")
            )
            .select(inline("steps"), "all_rows")
            .withColumn("yield_so_far", try_divide("rows_out", "all_rows"))
            .drop("all_rows")
        )

    def _conjunction(self, *names: str) -> str:
        return " AND ".join(
            f"({self.conditions[name]})" for name in names or self.names
        )
