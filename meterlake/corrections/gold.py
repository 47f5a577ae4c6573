"""Incremental daily revenue updates for late-arriving files, and reporting of the resulting restatements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from meterlake.operators.joins import join_null_safe
from meterlake.plans.gold import DAILY_REVENUE
from meterlake.storage.lakehouse import Lakehouse
from meterlake.storage.scratch import materialize

DAILY_KEY = DAILY_REVENUE.keys


class IncrementalDailyRevenue:
    """Maintains `daily_revenue` using a ledger of partial aggregates per source file, day and borough.

    An upsert reads the late rows and the ledger without scanning silver, and matches a full rebuild.
    A redelivered file replaces its own ledger entries, so it is not double counted.
    """

    def __init__(self, lake: Lakehouse) -> None:
        self.table = lake.table("daily_revenue")
        self._ledger = lake.table("daily_revenue_by_file")

    def rebuild(self, silver_df: DataFrame) -> None:
        self._ledger.overwrite(DAILY_REVENUE.sums(silver_df, per=["source_file"]))
        self.table.overwrite(
            DAILY_REVENUE.arranged(DAILY_REVENUE.merged(self._ledger.read()))
        )

    def upsert(self, late_silver_df: DataFrame) -> DataFrame:
        """Recompute the days and boroughs affected by `late_silver_df`, which must contain complete files.

        Returns the stored table with a `change_kind` per row: 'inserted' if only these files contribute to it,
        'updated' if other files also do, and 'kept' if it is unaffected. The operation is idempotent.
        """
        new_entries_df = materialize(
            DAILY_REVENUE.sums(late_silver_df, per=["source_file"])
        )
        old_ledger_df = self._ledger.read_files()
        old_revenue_df = self.table.read_files()
        replaced_entries_df = old_ledger_df.join(
            new_entries_df, "source_file", "left_semi"
        )
        retained_entries_df = old_ledger_df.join(
            new_entries_df, "source_file", "left_anti"
        )
        ledger_df = retained_entries_df.unionByName(new_entries_df)
        affected_keys_df = (
            new_entries_df.unionByName(replaced_entries_df)
            .select(*DAILY_KEY)
            .distinct()
        )

        recomputed_df = DAILY_REVENUE.merged(
            join_null_safe(ledger_df, affected_keys_df, DAILY_KEY, "left_semi")
        )
        unaffected_df = join_null_safe(
            old_revenue_df, affected_keys_df, DAILY_KEY, "left_anti"
        )
        self.table.overwrite(
            DAILY_REVENUE.arranged(unaffected_df.unionByName(recomputed_df))
        )
        # Write the ledger last: if the job fails before this, a retry finds the same affected keys.
        self._ledger.overwrite(ledger_df)

        existing_df = retained_entries_df.select(
            *DAILY_KEY, lit("updated").alias("change_kind")
        ).distinct()
        changes_df = join_null_safe(
            affected_keys_df, existing_df, DAILY_KEY, "left"
        ).fillna({"change_kind": "inserted"})
        return join_null_safe(self.table.read(), changes_df, DAILY_KEY, "left").fillna(
            {"change_kind": "kept"}
        )


def find_restatements(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Return the days and boroughs whose trips or revenue differ between two versions; missing rows count as 0."""

    def select_metrics(df: DataFrame, suffix: str) -> DataFrame:
        return df.select(
            *DAILY_KEY,
            col("total_trips").alias(f"trips_{suffix}"),
            col("total_revenue").alias(f"revenue_{suffix}"),
        )

    metric_columns = ("trips_before", "trips_after", "revenue_before", "revenue_after")
    return (
        select_metrics(before_df, "before")
        .unionByName(select_metrics(after_df, "after"), allowMissingColumns=True)
        .groupBy(*DAILY_KEY)
        .agg(*[coalesce(F.max(name), lit(0)).alias(name) for name in metric_columns])
        .filter("trips_before != trips_after OR revenue_before != revenue_after")
    )
