"""Classify late-arriving files as supplements or reissues using the delivery log.

A supplement adds trips to a month. A reissue is a corrected version of an entire earlier file, which the log
identifies in `replaces_file`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, struct

from meterlake.functions.money import to_cents
from meterlake.operators.joins import broadcast_if_small
from meterlake.trips import TRIP_COLUMNS


def get_supplement_rows(late_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Return late rows from files that are not reissues, including files missing from the delivery log."""
    return late_df.join(
        _filter_reissues(deliveries_df).select("source_file"),
        "source_file",
        "left_anti",
    )


def get_reissued_rows(late_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Return the rows of each file's latest available reissue, with the original file name in `replaces_file`."""
    available_df = _filter_reissues(deliveries_df).join(
        late_df.select("source_file").distinct(), "source_file", "left_semi"
    )
    return late_df.join(
        broadcast_if_small(_get_latest_reissues(available_df)), "source_file"
    )


def get_file_versions(originals_df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Return the `source_file` of every version of the files in `originals_df`, including the originals."""
    originals_df = originals_df.toDF("replaces_file").distinct()
    return (
        _filter_reissues(deliveries_df)
        .join(originals_df, "replaces_file")
        .select("source_file")
        .union(originals_df)
    )


def summarize_reissue_changes(
    trips_df: DataFrame, late_df: DataFrame, deliveries_df: DataFrame
) -> DataFrame:
    """Summarize what each file's latest reissue would change, for review before it is applied.

    Trips have no id, so a corrected row counts as one removal and one addition. Duplicates count individually.
    """
    reissued_df = get_reissued_rows(late_df, deliveries_df)
    latest_df = broadcast_if_small(
        reissued_df.select("replaces_file", "source_file").distinct()
    )
    originals_df = trips_df.withColumnRenamed("source_file", "replaces_file").join(
        latest_df, "replaces_file"
    )
    file_columns = ("replaces_file", "source_file")
    old_count = col("before")
    new_count = col("after")
    return (
        originals_df.select(*file_columns, *TRIP_COLUMNS, lit(False).alias("is_new"))
        .union(reissued_df.select(*file_columns, *TRIP_COLUMNS, lit(True)))
        .groupBy(*file_columns, *TRIP_COLUMNS)
        .agg(
            count_if(~col("is_new")).alias("before"), count_if("is_new").alias("after")
        )
        .groupBy(*file_columns)
        .agg(
            F.sum(least(old_count, new_count)).alias("unchanged_rows"),
            F.sum(old_count - least(old_count, new_count)).alias("withdrawn_rows"),
            F.sum(new_count - least(old_count, new_count)).alias("added_rows"),
            (
                coalesce(
                    F.sum((new_count - old_count) * to_cents("total_amount")), lit(0)
                )
                / 100
            ).alias("amount_change"),
        )
    )


def get_superseded_files(deliveries_df: DataFrame) -> DataFrame:
    """Return the `source_file` of every file that has a later version in the delivery log."""
    reissues_df = _filter_reissues(deliveries_df)
    outdated_df = reissues_df.select("source_file").subtract(
        _get_latest_reissues(reissues_df).select("source_file")
    )
    return outdated_df.union(reissues_df.select("replaces_file"))


def drop_superseded_rows(df: DataFrame, deliveries_df: DataFrame) -> DataFrame:
    """Drop rows from the files returned by `get_superseded_files`."""
    return df.join(
        broadcast_if_small(get_superseded_files(deliveries_df)),
        "source_file",
        "left_anti",
    )


def _filter_reissues(deliveries_df: DataFrame) -> DataFrame:
    return deliveries_df.filter("replaces_file IS NOT NULL")


def _get_latest_reissues(reissues_df: DataFrame) -> DataFrame:
    """Return the latest reissue of each replaced file by arrival time, breaking ties by greatest file name."""
    latest = F.max(struct("arrived_at", "source_file"))
    return reissues_df.groupBy("replaces_file").agg(
        latest["source_file"].alias("source_file")
    )
