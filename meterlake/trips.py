"""Trip schema, code values and validation rules."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import col, month, year
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from meterlake.functions.times import day_of, seconds_between
from meterlake.operators.rules import RuleSet

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
ROUTE_COLUMNS = ("pulocationid", "dolocationid")
# Trips have no ID. This natural key identifies a ride regardless of its charges.
RIDE_KEY = ("vendorid", PICKUP, DROPOFF, *ROUTE_COLUMNS)
MONTH_COLUMNS = ("pickup_year", "pickup_month")

# Canonical trip schema, with types wide enough for every feed.
TRIP_SCHEMA = (
    StructType()
    .add("vendorid", IntegerType())
    .add(PICKUP, TimestampNTZType())
    .add(DROPOFF, TimestampNTZType())
    .add("passenger_count", DoubleType())
    .add("trip_distance", DoubleType())
    .add("ratecodeid", DoubleType())
    .add("store_and_fwd_flag", StringType())
    .add("pulocationid", IntegerType())
    .add("dolocationid", IntegerType())
    .add("payment_type", LongType())
    .add("fare_amount", DoubleType())
    .add("extra", DoubleType())
    .add("mta_tax", DoubleType())
    .add("tip_amount", DoubleType())
    .add("tolls_amount", DoubleType())
    .add("improvement_surcharge", DoubleType())
    .add("total_amount", DoubleType())
    .add("congestion_surcharge", DoubleType())
    .add("airport_fee", DoubleType())
)
TRIP_COLUMNS = tuple(TRIP_SCHEMA.names)
# Key for exact duplicates. Pickup time comes first, since sorting is faster with a high-cardinality leading column.
TRIP_DEDUP_KEY = tuple(dict.fromkeys((PICKUP, *TRIP_COLUMNS)))

# The charges that should sum to total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)
KEY_MEASURES = ("fare_amount", "trip_distance", "passenger_count", "total_amount")
CODED_COLUMNS = (
    "vendorid",
    "passenger_count",
    "ratecodeid",
    "store_and_fwd_flag",
    "payment_type",
)

# Labels for the meter's payment_type codes.
PAYMENT_LABELS = {
    0: "Unknown",
    1: "Credit Card",
    2: "Cash",
    3: "No Charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided",
}
CARD_PAYMENT = 1
STANDARD_RATE = 1


@dataclass(frozen=True)
class Period:
    """A date range from `start` (inclusive) to `end` (exclusive)."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start >= self.end:
            raise ValueError(
                f"a period must end after it starts, not {self.start} to {self.end}"
            )

    @property
    def last_day(self) -> date:
        return self.end - timedelta(days=1)

    @property
    def day_count(self) -> int:
        return (self.end - self.start).days

    def split_last_month(self) -> tuple[Period, Period]:
        """Split into training and test periods, holding out the last calendar month for model evaluation."""
        cutoff = self.last_day.replace(day=1)
        return Period(self.start, cutoff), Period(cutoff, self.end)

    def holds(self, column: str = PICKUP) -> str:
        """Return a SQL predicate that checks whether the wall-clock timestamp in `column` is within the period."""
        return f"{column} >= TIMESTAMP_NTZ '{self.start}' AND {column} < TIMESTAMP_NTZ '{self.end}'"


REPORTING_PERIOD = Period(date(2023, 1, 1), date(2023, 7, 1))


def validity_rules(period: Period = REPORTING_PERIOD) -> RuleSet:
    """Return the validation rules for silver. The period check rejects trips from meters with an incorrect clock."""
    return RuleSet(
        locations="pulocationid IS NOT NULL AND dolocationid IS NOT NULL",
        fare="fare_amount > 0",
        total="total_amount > 0",
        distance="trip_distance > 0",
        passengers="passenger_count IS NULL OR passenger_count BETWEEN 1 AND 6",
        time_order=f"{PICKUP} < {DROPOFF}",
        window=period.holds(),
    )


VALIDITY_RULES = validity_rules()
VALIDATED_COLUMNS = (PICKUP, DROPOFF, *ROUTE_COLUMNS, *KEY_MEASURES)


def duration_seconds() -> Column:
    return seconds_between(PICKUP, DROPOFF)


def pickup_month_columns(pickup_column: str = PICKUP) -> dict[str, Column]:
    """Return the partition column expressions for tables partitioned by pickup month."""
    return {
        "pickup_year": year(day_of(pickup_column)),
        "pickup_month": month(day_of(pickup_column)),
    }


def has_recorded_tip() -> Column:
    """Match card payments with a non-null tip. Meters do not record cash tips, so a zero cash tip means unknown."""
    return (col("payment_type") == CARD_PAYMENT) & col("tip_amount").isNotNull()
