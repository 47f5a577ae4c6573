"""SCD Type 2 history of the zone lookup, so later revisions never change the zone names of earlier trips."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead

from meterlake.functions.times import wall_clock
from meterlake.operators.conform import union_all
from meterlake.operators.joins import broadcast_if_small
from meterlake.sources.zone_csv import MissingColumnsError, parse_zone_csv
from meterlake.storage.table import Table
from meterlake.trips import PICKUP
from meterlake.zones import TRIP_ENDPOINTS, LOCATION_ID_COLUMNS, ZONE_ATTRIBUTES

log = logging.getLogger(__name__)


def record_lookup_snapshots(
    history: Table, snapshot_paths: Mapping[datetime, str]
) -> dict[str, list[str]]:
    """Record CSV lookup snapshots keyed by effective time. Snapshots can be loaded in any order and safely reloaded.

    The table has one row per id and snapshot containing it, valid from `valid_from` (inclusive) to `valid_until`
    (exclusive; null if current). An id missing from a snapshot keeps its previous names. Returns the rejected
    files mapped to their missing columns; these files do not affect the history.
    """
    snapshots, rejected_files = {}, {}
    for effective_at, path in snapshot_paths.items():
        try:
            snapshot_df = parse_zone_csv(
                history.spark, path, id_type="bigint"
            ).last_per_id()
        except MissingColumnsError as error:
            log.warning("%s: %s", history.name, error)
            rejected_files[path] = error.columns
        else:
            snapshots[effective_at] = snapshot_df.withColumn(
                "valid_from", wall_clock(effective_at)
            )
    if snapshots:
        dfs = list(snapshots.values())
        if history.exists():
            dfs.append(
                history.read_files().filter(
                    ~col("valid_from").isin(*map(wall_clock, snapshots))
                )
            )
        valid_until = lead("valid_from").over(
            Window.partitionBy("locationid").orderBy("valid_from")
        )
        history_df = union_all(dfs).select(
            "locationid",
            *ZONE_ATTRIBUTES,
            "valid_from",
            valid_until.alias("valid_until"),
        )
        history.overwrite(history_df)
    return rejected_files


def add_zone_names_as_of_pickup(
    trips_df: DataFrame, history_df: DataFrame, ends: Sequence[str] = TRIP_ENDPOINTS
) -> DataFrame:
    """Add `<end>_borough` and `<end>_zone` with a point-in-time join on pickup time; null if no version was valid.

    An id's validity periods do not overlap, so no trip is dropped or duplicated.
    """
    periods_df = broadcast_if_small(
        history_df.select(
            "locationid", "valid_from", "valid_until", "borough", "zone_name"
        )
    )
    is_effective = (col("_from") <= col(PICKUP)) & (
        col("_until").isNull() | (col(PICKUP) < col("_until"))
    )
    for end in ends:
        lookup_df = periods_df.toDF(
            "_id", "_from", "_until", f"{end}_borough", f"{end}_zone"
        )
        trips_df = trips_df.join(
            lookup_df,
            (col(LOCATION_ID_COLUMNS[end]) == col("_id")) & is_effective,
            "left",
        ).drop("_id", "_from", "_until")
    return trips_df
