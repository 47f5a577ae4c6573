"""A directory of source tables, each stored as `<name>.parquet`, used as input by the `queries` modules.

    trips, trips_legacy, trips_nofee   the initial load, one table per source schema
    trips_late                         late-arriving supplements and reissues
    trip_lines                         JSON lines from the schemaless feeds
    deliveries                         the delivery log, one row per file
    zones                              the zone lookup
    zone_csv_lines                     raw CSV lines of a revised zone lookup

The trip tables record each row's originating file in `source_file`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from meterlake.operators.conform import (
    RESCUED_DATA_COLUMN,
    build_conform_exprs,
    union_all,
)
from meterlake.plans.silver import transform_to_silver, cast_and_derive_columns
from meterlake.storage.files import literal_path
from meterlake.trips import ROUTE_COLUMNS, TRIP_SCHEMA, VALIDITY_RULES
from meterlake.zones import TRIP_ENDPOINTS, ZONE_ATTRIBUTES, Zones

INITIAL_LOAD_TABLES = ("trips", "trips_legacy", "trips_nofee")

_BRONZE_TYPES = {"source_file": "string"} | {
    field.name: field.dataType.simpleString() for field in TRIP_SCHEMA
}
_CURRENT_TYPES = _BRONZE_TYPES | dict.fromkeys(
    ("passenger_count", "ratecodeid"), "bigint"
)

# Explicit schemas avoid a schema inference job on every read.
TABLE_TYPES = {
    "trips": _CURRENT_TYPES,
    "trips_legacy": _BRONZE_TYPES
    | dict.fromkeys(("vendorid", *ROUTE_COLUMNS), "bigint"),
    "trips_nofee": {
        name: dtype for name, dtype in _CURRENT_TYPES.items() if name != "airport_fee"
    },
    "trips_late": _CURRENT_TYPES | {"booking_channel": "string"},
    "trip_lines": {"line_id": "bigint", "source_file": "string", "json_text": "string"},
    "deliveries": {
        "source_file": "string",
        "report_month": "date",
        "arrived_at": "timestamp_ntz",
        "replaces_file": "string",
    },
    "zones": {"locationid": "bigint"} | dict.fromkeys(ZONE_ATTRIBUTES, "string"),
    "zone_csv_lines": {"line_no": "bigint", "csv_text": "string"},
}


class Dataset:
    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.folder = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        schema = ", ".join(
            f"{column} {dtype}" for column, dtype in TABLE_TYPES[name].items()
        )
        return self.spark.read.schema(schema).parquet(literal_path(self.path(name)))

    def zones(self) -> Zones:
        return Zones(self.table("zones"))

    def first_load(self, table_names: Sequence[str] = INITIAL_LOAD_TABLES) -> DataFrame:
        """Union the given initial load tables, cast to the bronze types, keeping duplicates and invalid rows."""
        dfs = map(self.table, table_names)
        return union_all(
            df.selectExpr(
                "source_file",
                *build_conform_exprs(df.drop("source_file").schema, TRIP_SCHEMA),
            )
            for df in dfs
        ).drop(RESCUED_DATA_COLUMN)

    def first_load_silver(self, ends: Sequence[str] = TRIP_ENDPOINTS) -> DataFrame:
        """Return the initial load as silver rows, with zone names for the trip endpoints in `ends`."""
        return transform_to_silver(self.first_load(), self.zones(), ends=ends)

    def valid_trips(self) -> DataFrame:
        """Return the valid rows of `trips` cast to the silver types, without zone names."""
        return cast_and_derive_columns(VALIDITY_RULES.keep(self.table("trips")))

    def named_trips(self, ends: Sequence[str] = TRIP_ENDPOINTS) -> DataFrame:
        """Return the valid rows of `trips` as silver rows, with zone names for the trip endpoints in `ends`."""
        return transform_to_silver(self.table("trips"), self.zones(), ends=ends)
