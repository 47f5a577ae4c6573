"""Builders for small test tables. All trips, names and malformed lines are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from meterlake.plans.silver import transform_to_silver
from meterlake.trips import CHARGE_COLUMNS, DROPOFF, PICKUP, ROUTE_COLUMNS, TRIP_COLUMNS
from meterlake.zones import Zones

_TIMESTAMP_TYPE = pa.timestamp("us")
_CURRENT_TYPES = {
    "source_file": pa.string(),
    **dict.fromkeys(TRIP_COLUMNS, pa.float64()),
    **dict.fromkeys(("vendorid", *ROUTE_COLUMNS), pa.int32()),
    **dict.fromkeys(("passenger_count", "ratecodeid", "payment_type"), pa.int64()),
    **dict.fromkeys((PICKUP, DROPOFF), _TIMESTAMP_TYPE),
    "store_and_fwd_flag": pa.string(),
}
CURRENT_SCHEMA = pa.schema(_CURRENT_TYPES)
LEGACY_SCHEMA = pa.schema(
    _CURRENT_TYPES
    | dict.fromkeys(("vendorid", *ROUTE_COLUMNS), pa.int64())
    | dict.fromkeys(("passenger_count", "ratecodeid"), pa.float64())
)
NO_FEE_SCHEMA = CURRENT_SCHEMA.remove(CURRENT_SCHEMA.get_field_index("airport_fee"))
LATE_SCHEMA = CURRENT_SCHEMA.append(pa.field("booking_channel", pa.string()))
DELIVERIES_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "report_month": pa.date32(),
        "arrived_at": _TIMESTAMP_TYPE,
        "replaces_file": pa.string(),
    }
)

ZONES = pa.table(
    {
        "locationid": [1, 2, 3, 4, 5, 6, 7, 8, 9],
        "borough": [
            "Corvane",
            "Corvane",
            "Corvane",
            "Esk",
            "Esk",
            "N/A",
            None,
            "corvane ",
            "Esk",
        ],
        "zone_name": [
            "Quay",
            "Quay",
            'The "Yard", East',
            "Airfield",
            "Pré Vert ",
            None,
            "Quay",
            "",
            "Unvisited",
        ],
        "service_zone": [
            "Core",
            "Core",
            "Core",
            "Airfield",
            "Outer",
            "N/A",
            None,
            "Core",
            "Outer",
        ],
    }
)

ZONE_CSV_LINES = [
    "LocationID,Borough,Zone,service_zone",
    '1,"Corvane","Quay","Core"',
    '2,"Esk","Quay","Core"',
    '3,"Corvane","The ""Yard"", West","Core"',
    '5,Esk,"",',
    "",
    'x7,"Esk","No id","Outer"',
    ',"Esk","No id either","Outer"',
    '8,"Esk","Too short"',
    '9,"Esk","Too","long","Outer"',
    '77,"Île","First try","Outer"',
    '77,"Île","Second try ","N/A"',
    '3000000000,"Esk","Beyond int","Outer"',
]


def trip(
    pickup: datetime | str | None = "2023-03-15 10:00:00", minutes: float = 12, **values
) -> dict:
    """Return a trip record with valid defaults, overridden by `values`."""
    pickup = datetime.fromisoformat(pickup) if isinstance(pickup, str) else pickup
    return {
        "source_file": "march.parquet",
        "vendorid": 1,
        PICKUP: pickup,
        DROPOFF: pickup and pickup + timedelta(seconds=round(60 * minutes)),
        "passenger_count": 1,
        "trip_distance": 2.5,
        "ratecodeid": 1,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 4,
        "payment_type": 1,
        **dict.fromkeys(CHARGE_COLUMNS, 0.0),
        "fare_amount": 10.0,
        "tip_amount": 2.0,
        "total_amount": 12.0,
        **values,
    }


def make_trips_df(
    spark: SparkSession, trips: Iterable[dict], schema: pa.Schema = CURRENT_SCHEMA
) -> DataFrame:
    table = pa.Table.from_pylist(list(trips), schema)
    return spark.createDataFrame(
        table, from_arrow_schema(schema, prefer_timestamp_ntz=True)
    )


def make_silver_df(
    spark: SparkSession, zones: Zones, trips: Iterable[dict]
) -> DataFrame:
    return transform_to_silver(make_trips_df(spark, trips), zones)


def delivery(
    source_file: str,
    arrived_at: str,
    replaces: str | None = None,
    month: int | None = 3,
) -> dict:
    report_month = month and date(2023, month, 1)
    return dict(
        zip(
            DELIVERIES_SCHEMA.names,
            (source_file, report_month, datetime.fromisoformat(arrived_at), replaces),
        )
    )


def write_trip_file(
    path: Path,
    trips: Iterable[dict],
    schema: pa.Schema = CURRENT_SCHEMA,
    **renames: str,
) -> None:
    """Write trips as a raw feed file, dropping `source_file` and applying the column `renames`."""
    table = pa.Table.from_pylist(list(trips), schema).drop_columns("source_file")
    pq.write_table(
        table.rename_columns([renames.get(name, name) for name in table.column_names]),
        path,
    )


def write_dataset(output_dir: Path, tables: Mapping[str, pa.Table]) -> str:
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, optionally selecting only `columns`."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def list_data_files(directory: str) -> set[Path]:
    return set(Path(directory.removeprefix("file:")).rglob("*.parquet"))


def make_dirty_trips(min_rows: int, source_files: list[str], seed: int) -> list[dict]:
    """Generate trips that include duplicates, reversals and ties. About a third are invalid."""
    rng = random.Random(seed)
    # Cover period boundaries, month ends and the hour skipped by daylight saving time.
    edge_times = [
        "2023-01-01",
        "2023-01-31 23:59:59",
        "2023-03-12 01:55",
        "2023-03-12 02:30",
        "2023-03-31",
        "2023-04-02",
    ]
    edge_times += [
        "2023-06-30 23:59:59",
        "2023-07-01",
        "2022-12-31 23:59:59",
        "2009-03-05",
    ]
    trips = []
    while len(trips) < min_rows:
        random_time = datetime(2023, 1, 1) + timedelta(
            seconds=rng.randrange(181 * 86400)
        )
        fare = rng.choice([10.0] * 6 + [10.01, 9.99, 12.35, 8.2, 1005.0, 0.0, -4.0])
        tip = rng.choice([0.0, 0.01, 1.15, 2.0, 2.47, -1.0])
        row = trip(
            rng.choice(edge_times) if rng.random() < 0.3 else random_time,
            rng.choice([0, 1 / 60, 5, 5, 12.5, 12.5, 31, 61, 3000, -7]),
            source_file=rng.choice(source_files),
            vendorid=rng.choice([1, 2, 2, 7]),
            passenger_count=rng.choice([1, 1, 1, 1, 2, 2, 5, 6, 6, 0, 7]),
            trip_distance=rng.choice([0.01, 1.0, 1.25, 2.5, 2.5, 7.33, 180000.5, 0.0]),
            ratecodeid=rng.choice([1, 1, 1, 2, 99]),
            store_and_fwd_flag=rng.choice(["N", "N", "Y", "", " n"]),
            pulocationid=rng.choice([1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 8, 77]),
            dolocationid=rng.choice([1, 4, 4, 4, 5, 7, 77, -3]),
            payment_type=rng.choice([1, 1, 1, 1, 2, 0, 5, 6, 9]),
            fare_amount=fare,
            tip_amount=tip,
            airport_fee=rng.choice([0.0, 0.0, 1.75]),
            total_amount=round(fare + tip + rng.choice([0, 0, 1.75, -0.01]), 2),
        )
        trips.append(
            row | {name: None for name in TRIP_COLUMNS if rng.random() < 0.015}
        )
        if rng.random() < 0.1:
            trips += [trips[-1], trips[-1] | {"source_file": rng.choice(source_files)}]
        if rng.random() < 0.1:
            trips += [
                trips[-1] | {"total_amount": -row["total_amount"], "payment_type": 4}
            ] * rng.randint(1, 2)
    return trips


def make_dirty_tables() -> dict[str, pa.Table]:
    files = ["a.parquet", "b c+d%20.parquet", "é [1].parquet", "unlisted.parquet"]
    current = (
        make_dirty_trips(500, files, seed=1)
        + [dict.fromkeys(TRIP_COLUMNS) | {"source_file": "blank.parquet"}] * 2
    )
    legacy = make_dirty_trips(60, ["legacy.parquet"], seed=2)
    legacy += [
        trip(source_file="legacy.parquet", passenger_count=count)
        for count in (0.5, 2.7, 6.5)
    ]
    legacy += [
        trip(source_file="legacy.parquet", pulocationid=1 << 32),
        trip(source_file="legacy.parquet"),
    ]
    redelivered = [
        row | {"source_file": name}
        for row in current[:20]
        for name in ("extra1.parquet", "extra2.parquet")
    ]
    corrected = [
        row | {"source_file": "a_r2.parquet"}
        for row in current
        if row["source_file"] == "a.parquet"
    ][5:]
    late_files = [
        "extra1.parquet",
        "extra2.parquet",
        "a_r1.parquet",
        "a_r2.parquet",
        "lost_r1.parquet",
    ]
    late = (
        redelivered
        + corrected
        + [
            row | {"booking_channel": "app"}
            for row in make_dirty_trips(80, late_files, seed=3)
        ]
    )
    deliveries = [
        delivery("a.parquet", "2023-04-02"),
        delivery("b c+d%20.parquet", "2023-04-02", month=2),
        delivery("é [1].parquet", "2023-07-03", month=6),
        delivery("blank.parquet", "2023-02-01", month=None),
        delivery("legacy.parquet", "2023-02-03", month=1),
        delivery("missing.parquet", "2023-05-03", month=4),
        delivery("read me.txt", "2023-05-04", month=None),
        delivery("extra1.parquet", "2023-08-01"),
        delivery("a_r1.parquet", "2023-08-05", replaces="a.parquet"),
        delivery("a_r2.parquet", "2023-08-05", replaces="a.parquet"),
        delivery("lost_r1.parquet", "2023-08-06", replaces="missing.parquet"),
        delivery("empty_r1.parquet", "2023-08-07", replaces="é [1].parquet"),
    ]
    json_lines = [
        json.dumps({name: row[name] for name in TRIP_COLUMNS}, default=str)
        for row in current[:30]
    ]
    no_fee = make_dirty_trips(40, ["nofee.parquet"], seed=4)
    return _make_tables(
        current,
        legacy,
        no_fee,
        late,
        deliveries,
        [*json_lines, '{"VendorID": "x"', "", None],
        ZONES,
    )


def make_rejected_tables() -> dict[str, pa.Table]:
    current = [trip(fare_amount=0.0), trip(None), trip("2009-01-01")]
    return _make_tables(
        current,
        [],
        [],
        [],
        [delivery("march.parquet", "2023-04-02")],
        [],
        ZONES.slice(0, 0),
    )


def _make_tables(
    current, legacy, no_fee, late, deliveries, json_lines, zones
) -> dict[str, pa.Table]:
    return {
        "trips": pa.Table.from_pylist(current, CURRENT_SCHEMA),
        "trips_legacy": pa.Table.from_pylist(legacy, LEGACY_SCHEMA),
        "trips_nofee": pa.Table.from_pylist(no_fee, NO_FEE_SCHEMA),
        "trips_late": pa.Table.from_pylist(late, LATE_SCHEMA),
        "deliveries": pa.Table.from_pylist(deliveries, DELIVERIES_SCHEMA),
        "trip_lines": pa.table(
            [range(len(json_lines)), ["feed.jsonl"] * len(json_lines), json_lines],
            schema=pa.schema(
                {
                    "line_id": pa.int64(),
                    "source_file": pa.string(),
                    "json_text": pa.string(),
                }
            ),
        ),
        "zones": zones,
        "zone_csv_lines": pa.table(
            {
                "line_no": range(1, len(ZONE_CSV_LINES) + 1),
                "csv_text": [f"{line}\r" for line in ZONE_CSV_LINES],
            }
        ),
    }
