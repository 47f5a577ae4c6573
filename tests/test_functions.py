"""Tests for column expressions: monetary aggregates, wall-clock time, casts, labels and the Z-order key."""

import json
import random
from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from meterlake.functions import times
from meterlake.functions.casts import fit, try_cast_text
from meterlake.functions.columns import map_codes_to_labels, quoted, text_literal
from meterlake.functions.money import exact_mean, exact_sum
from meterlake.functions.zorder import z_value
from meterlake.sources.json_lines import conform_lines
from meterlake.trips import PAYMENT_LABELS


def collect_first_column(df):
    return [row[0] for row in df.collect()]


@pytest.mark.parametrize("partitions", [1, 7])
def test_exact_sum_and_mean_match_decimal_arithmetic(spark, partitions):
    rng = random.Random(0)
    amounts = [Decimal(rng.randint(-(10**9), 10**9)) / 100 for _ in range(2000)]
    df = spark.createDataFrame(
        [(float(amount),) for amount in amounts] + [(None,)], "x double"
    )
    total, mean = (
        df.repartition(partitions).agg(exact_sum("x"), exact_mean("x")).first()
    )
    assert total == float(sum(amounts))
    assert mean == float(
        (sum(amounts) / len(amounts)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )


@pytest.mark.parametrize(
    ("amounts", "mean"),
    [
        ([1.0, 1.01], 1.01),
        ([-1.0, -1.01], -1.01),
        ([1.0, 1.0, 1.01], 1.0),
        ([None], None),
    ],
)
def test_exact_mean_rounds_half_cent_away_from_zero(spark, amounts, mean):
    assert (
        spark.createDataFrame([(x,) for x in amounts], "x double")
        .agg(exact_mean("x"))
        .first()[0]
        == mean
    )


def test_exact_sum_preserves_precision_when_extreme_amounts_cancel(spark):
    df = spark.createDataFrame(
        [(x,) for x in (0.01, 1e17, 12.34, -1e17, 25_000_000.01)], "x double"
    )
    assert df.coalesce(1).agg(exact_sum("x")).first()[0] == 25_000_012.36


def test_wall_clock_arithmetic_ignores_daylight_saving(spark):
    before_dst = times.wall_clock(datetime(2023, 3, 12, 1, 30))
    in_dst_gap = times.wall_clock(datetime(2023, 3, 12, 2, 45))
    df = spark.range(1).select(
        times.seconds_between(
            before_dst, times.wall_clock(datetime(2023, 3, 12, 3, 30))
        ),
        times.time_bucket_start(
            times.time_bucket(in_dst_gap, times.SECONDS_PER_HOUR),
            times.SECONDS_PER_HOUR,
        ),
        times.add_minutes(before_dst, 60),
        times.time_bucket_start(
            times.time_bucket(in_dst_gap, times.SECONDS_PER_DAY), times.SECONDS_PER_DAY
        ),
    )
    assert tuple(df.first()) == (
        7200,
        datetime(2023, 3, 12, 2),
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 3, 12),
    )


def test_date_parts_match_python_datetime(spark):
    iso_strings = (
        "0001-01-01 00:00:01",
        "1969-12-31 23:59:59",
        "2023-03-12 02:30:00",
        "2023-11-04",
        "9999-12-31 23:59:59",
    )
    timestamps = list(map(datetime.fromisoformat, iso_strings))
    df = spark.range(1).select(
        explode(array(*map(times.wall_clock, timestamps))).alias("moment")
    )
    parts_df = df.select(
        times.day_of("moment"), times.hour_of_day("moment"), times.is_weekend("moment")
    )
    assert parts_df.collect() == [
        (ts.date(), ts.hour, ts.weekday() >= 5) for ts in timestamps
    ]


TEXT_CASES = {
    IntegerType(): {
        "7": 7,
        " +7.00 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "2.7": None,
        "1e2": None,
    },
    LongType(): {
        "9007199254740993": 2**53 + 1,
        "9" * 19: None,
        "9" * 50: None,
        "": None,
        "٣": None,
        "7\n": None,
    },
    DoubleType(): {
        ".5": 0.5,
        "5.": 5.0,
        "NaN": None,
        "Infinity": None,
        "1,5": None,
        "1d": None,
        "9" * 400: None,
    },
    TimestampNTZType(): {
        "2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
        "2023-02-30 10:00:00": None,
        "2023-03-12 24:00:00": None,
        "2023-03-12 10:00:60": None,
        "2023-03-12T10:00:00": None,
        "2023": None,
    },
}


@pytest.mark.parametrize("target", TEXT_CASES, ids=str)
def test_string_casts_are_consistent_for_files_and_json_lines(spark, target):
    cases = TEXT_CASES[target]
    df = spark.createDataFrame([(text,) for text in cases], "x string")
    assert collect_first_column(df.selectExpr(try_cast_text("x", target))) == list(
        cases.values()
    )
    lines_df = spark.createDataFrame(
        [(json.dumps({"x": text}),) for text in cases], "json_text string"
    )
    assert collect_first_column(
        conform_lines(lines_df, StructType().add("x", target))
    ) == list(cases.values())


def test_lossy_numeric_cast_returns_null(spark):
    df = spark.createDataFrame(
        [(2.0,), (2.7,), (3e9,), (float("nan"),), (None,)], "x double"
    )
    assert collect_first_column(
        df.selectExpr(fit("x", DoubleType(), IntegerType()))
    ) == [2, None, None, None, None]
    assert collect_first_column(
        df.limit(1).selectExpr(fit("x", DoubleType(), StringType()))
    ) == ["2.0"]


def test_unmapped_codes_are_cast_to_strings(spark):
    codes_df = spark.createDataFrame([(0,), (1,), (5,), (9,), (None,)], "code int")
    labels_df = codes_df.select(map_codes_to_labels("code", PAYMENT_LABELS))
    assert collect_first_column(labels_df) == [
        "Unknown",
        "Credit Card",
        "Unknown",
        "9",
        None,
    ]


def test_sql_identifiers_and_literals_escape_special_characters(spark):
    text = "it's a `b`.c \\ d"
    row = spark.sql(f"SELECT {text_literal(text)} AS {quoted(text)}").first()
    assert row.asDict() == {text: text}


def test_z_order_sorts_points_by_quadrant(spark):
    boundaries = [lit(1), lit(2), lit(3)]
    grid_df = spark.createDataFrame(
        [(x, y) for x in range(4) for y in range(4)], "x int, y int"
    )
    sorted_points = grid_df.orderBy(
        z_value([(col("x"), boundaries), (col("y"), boundaries)])
    ).collect()
    assert [(x // 2, y // 2) for x, y in sorted_points] == [
        (x, y) for x in (0, 1) for y in (0, 1) for _ in range(4)
    ]
