"""Upsert a revised zone lookup into the stored lookup table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from meterlake.sources.zone_csv import parse_zone_csv
from meterlake.storage.table import Table
from meterlake.zones import ZONE_ATTRIBUTES


def merge_revision(zones_df: DataFrame, revision_df: DataFrame) -> DataFrame:
    """Return one merged row per id in either input, with its `change_kind`.

    The revision overwrites all attributes of a matching id, even with nulls. Ids missing from the revision
    are retained because stored trips still reference them.
    """

    def pack_attributes(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            col("locationid").cast("bigint"), struct(*ZONE_ATTRIBUTES).alias(alias)
        )

    old, new = col("old"), col("new")
    change_kind = (
        when(old.isNull(), "inserted")
        .when(new.isNull(), "not_in_revision")
        .when(old.eqNullSafe(new), "unchanged")
        .otherwise("updated")
    )
    return (
        pack_attributes(zones_df, "old")
        .join(pack_attributes(revision_df, "new"), "locationid", "full")
        .select(
            "locationid",
            coalesce(new, old).alias("merged"),
            change_kind.alias("change_kind"),
        )
        .select("locationid", "merged.*", "change_kind")
    )


def upsert_zones(zones_table: Table, revision_path: str) -> None:
    """Upsert a CSV revision into the lookup table, recording its effect on each row in `change_kind`."""
    revision_df = parse_zone_csv(
        zones_table.spark, revision_path, id_type="bigint"
    ).last_per_id()
    zones_table.overwrite(
        merge_revision(zones_table.read_files(), revision_df), replace_schema=True
    )
