"""Tests for JSON Lines ingestion. All input lines are synthetic, and many are intentionally malformed."""

import json
import random
from datetime import datetime

import pytest
from pyspark.sql.types import StructType

from meterlake.sources.json_lines import (
    conform_lines,
    profile_json_fields,
    promote_rescued,
)
from meterlake.sources.queries import (
    bronze_promote_rescued,
    field_drift_by_file,
    ingest_rescued_data,
)
from meterlake.trips import TRIP_COLUMNS
from tests.builders import collect_multiset
from tests.comparison import run_sql
from tests.plans import physical_plan

TARGET_DDL = "id int, code bigint, fare double, at timestamp_ntz, flag string"
LONG_NOTE = 'é \\ "🚕"\n' * 20_000

# Each case is (input line, expected non-null columns, expected rescued data).
WELL_FORMED_CASES = [
    ("{}", {}, None),
    (
        ' {"ID": 7, "Fare": " -2.50 ", "flag": " y"}\r',
        {"id": 7, "fare": -2.5, "flag": " y"},
        None,
    ),
    (
        '{"id": 7.0, "code": 1e3, "fare": 1E-2}',
        {"id": 7, "code": 1000, "fare": 0.01},
        None,
    ),
    ('{"code": 9007199254740993.0}', {"code": 2**53 + 1}, None),
    ('{"id": -2147483648.000, "code": -0.0}', {"id": -(2**31), "code": 0}, None),
    ('{"id": 100, "code": 10.010}', {"id": 100}, {"code": 10.01}),
    ('{"id": -0.50, "code": 9223372036854775808}', {}, {"id": -0.5, "code": 2**63}),
    ('{"at": "2023-03-12 02:30:00"}', {"at": datetime(2023, 3, 12, 2, 30)}, None),
    ('{"fare": null, "FARE": 2, "Fare": 3, "other": null}', {"fare": 2.0}, None),
    ('{"FARE": "free", "fare": 3}', {}, {"FARE": "free"}),
    (
        '{"id": 2147483648, "code": 2.5, "fare": "1e3"}',
        {},
        {"id": 2**31, "code": 2.5, "fare": "1e3"},
    ),
    (
        '{"at": "2023-02-30 10:00:00", "flag": 5, "id": true}',
        {},
        {"at": "2023-02-30 10:00:00", "flag": 5, "id": True},
    ),
    (
        '{"id": [1], "Extra": {"a": [null, "x"]}, "extra": 0}',
        {},
        {"id": [1], "Extra": {"a": [None, "x"]}, "extra": 0},
    ),
    (
        '{"x": ["a", ":1", {"id": [2]}], "flag": "{", "id": 3}',
        {"flag": "{", "id": 3},
        {"x": ["a", ":1", {"id": [2]}]},
    ),
    (
        '{"\\u0069d": 120e-1, "code": 0e-5, "a\\"b": 1}',
        {"id": 12, "code": 0},
        {'a"b': 1},
    ),
    (
        '{"is_malformed": 1, "rescued_keys": ""}',
        {},
        {"is_malformed": 1, "rescued_keys": ""},
    ),
    ('{"half": "\\ud83d"}', {}, {"half": "\ud83d"}),
    (json.dumps({"id": 1, "note": LONG_NOTE}), {"id": 1}, {"note": LONG_NOTE}),
]
MALFORMED_LINES = [
    "",
    " ",
    "null",
    "7",
    '[{"id": 1}]',
    '{"id": 1',
    '{"id": 1} x',
    "{}{}",
    "{'id': 1}",
    '{"fare": NaN}',
]


def create_lines_df(spark, lines):
    rows = [(line_id, "feed.jsonl", line) for line_id, line in enumerate(lines)]
    return spark.createDataFrame(
        rows, "line_id bigint, source_file string, json_text string"
    )


def collect_conformed_rows(spark, lines):
    return (
        conform_lines(create_lines_df(spark, lines), StructType.fromDDL(TARGET_DDL))
        .orderBy("line_id")
        .collect()
    )


def test_values_are_cast_or_rescued(spark):
    rows = collect_conformed_rows(spark, [case[0] for case in WELL_FORMED_CASES])
    columns = StructType.fromDDL(TARGET_DDL).names
    for row, (line, expected_values, expected_rescued) in zip(
        rows, WELL_FORMED_CASES, strict=True
    ):
        assert row.is_malformed is False
        assert {
            name: row[name] for name in columns if row[name] is not None
        } == expected_values, line
        assert (row.rescued_data and json.loads(row.rescued_data)) == expected_rescued
        assert row.rescued_keys == (
            expected_rescued
            and ",".join(sorted({key.lower() for key in expected_rescued}))
        )


def test_rescued_numbers_preserve_original_text(spark):
    (row,) = collect_conformed_rows(
        spark, ['{"fare": 1e400, "code": 1e-99999999999999999999, "x": 1.10, "x": -0}']
    )
    assert (
        row.rescued_data
        == '{"fare":1e400,"code":1e-99999999999999999999,"x":1.10,"x":-0}'
    )


def test_malformed_lines_are_rescued_verbatim(spark):
    *rows, null_row = collect_conformed_rows(spark, [*MALFORMED_LINES, None])
    assert [json.loads(row.rescued_data) for row in rows] == [
        {"_malformed_line": line} for line in MALFORMED_LINES
    ]
    assert null_row.rescued_data is None
    for row in (*rows, null_row):
        assert row.is_malformed
        assert all(
            row[name] is None
            for name in (*StructType.fromDDL(TARGET_DDL).names, "rescued_keys")
        )


@pytest.mark.parametrize("depth", [800, 200_000])
def test_deeply_nested_json_does_not_fail_ingestion(spark, depth):
    (row,) = collect_conformed_rows(spark, ['{"x": ' + "[" * depth + "]" * depth + "}"])
    assert "[" * depth in row.rescued_data


def test_parsing_of_fuzzed_lines_matches_python_json(spark):
    rng, lines = random.Random(0), []
    for _ in range(3000):
        line = list(
            '{"a": -1.5e3, "b": [true, {"c": "x\\n\\"y"}], "d": null, "e": "0"}'
        )
        for _ in range(rng.randint(1, 2)):
            line[rng.randrange(len(line))] = rng.choice(
                [*'{}[]:,"\\ \t01.e-', "", "", "},{", "}]"]
            )
        lines.append("".join(line))
    for line, row in zip(lines, collect_conformed_rows(spark, lines)):
        try:
            expected = {
                key: value
                for key, value in json.loads(line).items()
                if value is not None
            }
        except ValueError:
            expected = {"_malformed_line": line}
        assert json.loads(row.rescued_data) == expected


def test_plans_parse_json_once_without_python_udfs(spark, sample_dir):
    lines_df = spark.read.parquet(f"{sample_dir}/trip_lines.parquet")
    for plan in map(
        physical_plan,
        (
            conform_lines(lines_df, StructType.fromDDL(TARGET_DDL)),
            profile_json_fields(lines_df),
        ),
    ):
        assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
        assert plan.count("from_json") == 1


def test_promote_rescued_adds_columns_and_is_idempotent(spark, lake):
    table = lake.table("lines")
    new_fields = StructType.fromDDL("note string, shared boolean")
    lines = [
        '{"id": 1, "NOTE": "a\\tb", "note": 2, "shared": "true"}',
        '{"id": "x", "shared": false}',
        '{"note',
        "{}",
    ]
    table.overwrite(
        conform_lines(create_lines_df(spark, lines), StructType.fromDDL(TARGET_DDL))
    )
    for _ in range(2):
        promote_rescued(table, new_fields)
        assert collect_multiset(
            table.read(), "id", "note", "shared", "rescued_keys", "rescued_data"
        ) == {
            (1, "a\tb", None, "shared", '{"shared":"true"}'): 1,
            (None, None, False, "id", '{"id":"x"}'): 1,
            (None, None, None, None, '{"_malformed_line":"{\\"note"}'): 1,
            (None, None, None, None, None): 1,
        }


def test_promoted_columns_match_sample_json(spark, sample_dir):
    promoted = {
        row.line_id: row for row in bronze_promote_rescued(spark, sample_dir).collect()
    }
    for line in run_sql(
        "FROM trip_lines WHERE json_valid(json_text)", sample_dir
    ).to_pylist():
        pairs = json.loads(line["json_text"], object_pairs_hook=list)
        values = {
            key.lower(): value for key, value in reversed(pairs) if value is not None
        }
        for name, dtype in {
            "booking_channel": str,
            "driver_note": str,
            "shared_ride": bool,
        }.items():
            assert promoted[line["line_id"]][name] == (
                values.pop(name) if type(values.get(name)) is dtype else None
            )
        assert (promoted[line["line_id"]].unknown_keys or "") == ",".join(
            sorted(values.keys() - TRIP_COLUMNS)
        )


def test_field_profile_infers_types_from_all_values(spark):
    lines = [
        '{"n": 1, "x": 1, "X": true, "s": 1, "e": null, "o": {"n": 2}, "twice": null, "twice": 1}',
        '{"n": -20, "x": 1.0, "X": false, "s": "2", "e": null, "o": true}',
        '{"n": null, "x": 1e2}',
        *MALFORMED_LINES,
        None,
    ]
    assert set(
        collect_multiset(
            profile_json_fields(create_lines_df(spark, lines)).drop("source_file")
        )
    ) == {
        ("n", "n", 3, 1, 2, 0, 0, "bigint"),
        ("x", "x", 3, 0, 3, 0, 0, "double"),
        ("X", "x", 2, 0, 0, 0, 2, "boolean"),
        ("s", "s", 2, 0, 1, 1, 0, "string"),
        ("e", "e", 2, 2, 0, 0, 0, None),
        ("o", "o", 2, 0, 0, 0, 2, "string"),
        ("twice", "twice", 1, 1, 0, 0, 0, None),
    }


def test_json_round_trip_preserves_trips(spark, odd_dir):
    ingested_df = ingest_rescued_data(spark, odd_dir)
    expected = run_sql(
        f"SELECT {', '.join(TRIP_COLUMNS)} FROM trips LIMIT 30", odd_dir
    ).to_pylist()
    assert [
        row.asDict()
        for row in ingested_df.orderBy("line_id").select(*TRIP_COLUMNS).take(30)
    ] == expected
    assert collect_multiset(ingested_df, "is_malformed") == {(False,): 30, (True,): 3}


def test_field_drift_key_counts_match_duckdb(spark, sample_dir):
    key_counts_sql = """SELECT source_file, spelling, count(*)
              FROM (SELECT source_file, unnest(list_distinct(json_keys(json_text))) AS spelling
                    FROM (FROM trip_lines WHERE json_valid(json_text)))
              GROUP BY ALL"""
    expected = {
        tuple(row.values()): 1
        for row in run_sql(key_counts_sql, sample_dir).to_pylist()
    }
    assert (
        collect_multiset(
            field_drift_by_file(spark, sample_dir),
            "source_file",
            "spelling",
            "lines_with_key",
        )
        == expected
    )


@pytest.mark.parametrize("query", [ingest_rescued_data, field_drift_by_file])
def test_empty_input_returns_no_rows(spark, rejected_dir, query):
    assert query(spark, rejected_dir).isEmpty()
