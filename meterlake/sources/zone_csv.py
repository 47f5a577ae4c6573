"""Read the zone lookup CSV. Columns are matched by header, in any order or case; extra columns are ignored."""

from __future__ import annotations

import csv
import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    from_csv,
    inline,
    lit,
    max_by,
    monotonically_increasing_id,
    regexp_replace,
    struct,
    trim,
    when,
)

from meterlake.operators.joins import find_duplicate_keys
from meterlake.storage.files import literal_path
from meterlake.storage.lakehouse import Lakehouse
from meterlake.storage.table import Table
from meterlake.zones import ZONE_ATTRIBUTES

log = logging.getLogger(__name__)

# Maps CSV headers to column names. The service zone is optional.
_HEADER_TO_COLUMN = {
    "locationid": "id",
    "borough": "borough",
    "zone": "zone_name",
    "service_zone": "service_zone",
}
_REQUIRED_HEADERS = ("LocationID", "Borough", "Zone")
_STANDARD_QUOTING = {"quote": '"', "escape": '"'}


class MissingColumnsError(ValueError):
    """Raised when a lookup file's header is missing the required `columns`."""

    def __init__(self, path: str, columns: Sequence[str]) -> None:
        super().__init__(f"the header of {path} lacks {', '.join(columns)}")
        self.columns = list(columns)


@dataclass(frozen=True)
class ParsedCsv:
    """Valid and rejected rows of a hand-edited CSV. Both include `position`, which increases with the line number."""

    records: DataFrame
    rejected: DataFrame

    def last_per_id(self) -> DataFrame:
        """Deduplicate by ID, keeping the last record. Later lines are treated as corrections."""
        last_record = max_by(struct(*ZONE_ATTRIBUTES), "position").alias("last")
        return (
            self.records.groupBy("locationid")
            .agg(last_record)
            .select("locationid", "last.*")
        )


@dataclass(frozen=True)
class ZoneLoadResult:
    records: Table
    rejected: Table
    repeated_ids: DataFrame


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a well-formed lookup CSV, preserving quoted empty strings. Fails on any malformed row."""
    columns = _read_header_columns(spark, path)
    schema = ", ".join(
        f"{name} {'bigint' if name == 'id' else 'string'}" for name in columns
    )
    reader = spark.read.schema(schema).options(**_STANDARD_QUOTING)
    rows = reader.csv(
        literal_path(path), header=True, multiLine=True, nullValue="\0", mode="FAILFAST"
    )
    return _with_all_attributes(rows).select(
        col("id").alias("locationid"), *ZONE_ATTRIBUTES
    )


def parse_zone_csv(spark: SparkSession, path: str, id_type: str = "int") -> ParsedCsv:
    """Parse a single hand-edited CSV line by line, so that a malformed line does not affect the others.

    A valid record has as many fields as the header and an integer ID that fits `id_type`. Empty fields, quoted
    or not, become null; all other text is preserved.
    """
    lines_df = spark.read.text(literal_path(path), lineSep="\n")
    if len(lines_df.inputFiles()) != 1:
        raise ValueError(
            f"{path} must be a single file, since the order of its lines matters"
        )
    fields = from_csv(
        "line",
        ", ".join(
            f"{name} string" for name in [*_read_header_columns(spark, path), "broken"]
        ),
        {**_STANDARD_QUOTING, "columnNameOfCorruptRecord": "broken"},
    )
    locationid = when(col("id").rlike(r"\A[+-]?[0-9]+\z"), col("id").try_cast(id_type))
    rejection_reason = (
        when(trim("line") == "", "blank")
        .when(col("broken").isNotNull(), "wrong number of fields")
        .when(col("locationid").isNull(), "no integer id")
    )
    validated_df = (
        lines_df.select(
            monotonically_increasing_id().alias("position"),
            regexp_replace("value", r"\r\z", "").alias("line"),
        )
        .filter("position > 0")
        .select("position", "line", inline(array(fields)))
        .transform(_with_all_attributes)
        .withColumn("locationid", locationid)
        .withColumn("reason", rejection_reason)
    )
    return ParsedCsv(
        records=validated_df.filter("reason IS NULL").select(
            "position", "locationid", *ZONE_ATTRIBUTES
        ),
        rejected=validated_df.filter("reason IS NOT NULL").select(
            "position", "line", "reason"
        ),
    )


def load_zone_csv(lake: Lakehouse, path: str) -> ZoneLoadResult:
    """Load a hand-edited CSV into `zone_records` and `zone_rejects`, logging a warning for each duplicate ID."""
    parsed = parse_zone_csv(lake.spark, path)
    records_table = lake.table("zone_records")
    rejects_table = lake.table("zone_rejects")
    records_table.overwrite(parsed.records.drop("position"))
    rejects_table.overwrite(parsed.rejected)
    duplicate_ids_df = find_duplicate_keys(records_table.read(), "locationid")
    for row in duplicate_ids_df.toLocalIterator():
        log.warning("%s lists zone %d on %d lines", path, row.locationid, row.copies)
    return ZoneLoadResult(records_table, rejects_table, duplicate_ids_df)


def _read_header_columns(spark: SparkSession, path: str) -> list[str]:
    """Return a column name for each CSV field. If a header is duplicated, only its first occurrence is used."""
    first_line = spark.read.text(literal_path(path)).first()
    headers = (
        [name.strip().lower() for name in next(csv.reader([first_line.value]))]
        if first_line
        else []
    )
    if missing := [name for name in _REQUIRED_HEADERS if name.lower() not in headers]:
        raise MissingColumnsError(path, missing)
    unmatched_headers = dict(_HEADER_TO_COLUMN)
    return [
        unmatched_headers.pop(name, f"ignored_{index}")
        for index, name in enumerate(headers)
    ]


def _with_all_attributes(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: lit(None).cast("string")
            for name in ZONE_ATTRIBUTES
            if name not in rows.columns
        }
    )
