"""Track which bronze files are active and which are superseded by corrected versions.

Bronze retains every delivered file. Reissue entries from the delivery log are stored in the companion table
`<bronze>_reissues`, which persists across rebuilds. Every job that counts trips reads bronze through
`ActiveBronze`, so a reissued file is counted once whether or not the job is given the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from meterlake.corrections.late_files import get_superseded_files
from meterlake.plans.bronze import DELIVERY, delivery_name
from meterlake.storage.table import Table


def record_reissues(bronze: Table, deliveries: DataFrame) -> None:
    """Merge a delivery log's reissues, loaded or not, into storage. Entries for files not in the log are kept."""
    table = bronze.beside("reissues")
    reissues_df = deliveries.select(
        "source_file", "arrived_at", "replaces_file"
    ).dropna(subset="replaces_file")
    existing_df = table.read_files() if table.exists() else reissues_df.limit(0)
    merged_df = (
        existing_df.join(deliveries, "source_file", "left_anti")
        .unionByName(reissues_df)
        .distinct()
    )
    if (
        not merged_df.union(existing_df)
        .groupBy(merged_df.columns)
        .count()
        .filter("count = 1")
        .isEmpty()
    ):
        table.overwrite(merged_df)


class ActiveBronze:
    """A view of bronze that excludes superseded files. A reissue that is logged but not loaded has no effect."""

    def __init__(self, bronze: Table) -> None:
        self.stamps = bronze.stamps()
        self.superseded: set[str] = set()
        reissues_table = bronze.beside("reissues")
        if reissues_table.exists():
            partitions = {
                delivery_name(partition): partition for partition in self.stamps
            }
            loaded_df = reissues_table.read_files().filter(
                col("source_file").isin(list(partitions))
            )
            self.superseded = {
                row.source_file for row in get_superseded_files(loaded_df).collect()
            } & partitions.keys()
            for name in self.superseded:
                del self.stamps[partitions[name]]

    def rows(self, bronze_df: DataFrame) -> DataFrame:
        """Filter out superseded files. Partition pruning ensures they are never read."""
        return (
            bronze_df.filter(~col(DELIVERY).isin(sorted(self.superseded)))
            if self.superseded
            else bronze_df
        )
