"""Shared SQL fragments for the `*_SQL` reference queries defined alongside the Spark jobs.

The reference queries compute each expected result in DuckDB SQL over a dataset's tables and are not optimized.
They share no code with the Spark jobs, so the tests can compare two independent implementations.
"""

TRIP_COLUMNS_SQL = """vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
    ratecodeid, store_and_fwd_flag, pulocationid, dolocationid, payment_type, fare_amount, extra, mta_tax,
    tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, airport_fee"""

RULES_SQL = {
    "locations": "pulocationid IS NOT NULL AND dolocationid IS NOT NULL",
    "fare": "fare_amount > 0",
    "total": "total_amount > 0",
    "distance": "trip_distance > 0",
    "passengers": "coalesce(passenger_count, 1) BETWEEN 1 AND 6",
    "time_order": "tpep_pickup_datetime < tpep_dropoff_datetime",
    "window": "year(tpep_pickup_datetime) = 2023 AND month(tpep_pickup_datetime) <= 6",
}
IS_VALID_SQL = "coalesce(" + " AND ".join(RULES_SQL.values()) + ", false)"
PASSES_SQL = (
    "[" + ", ".join(f"coalesce({rule}, false)" for rule in RULES_SQL.values()) + "]"
)
RULE_STEPS_SQL = (
    f"(SELECT unnest({list(RULES_SQL)}) AS rule_name, unnest(range(1, 8))::INT AS step)"
)

BRONZE_SQL = """(
    SELECT * REPLACE (
        try_cast(vendorid AS INT) AS vendorid,
        try_cast(pulocationid AS INT) AS pulocationid,
        try_cast(dolocationid AS INT) AS dolocationid)
    FROM (FROM trips UNION ALL BY NAME FROM trips_legacy UNION ALL BY NAME FROM trips_nofee))"""

SUPPLEMENTS_SQL = """(
    SELECT * EXCLUDE (booking_channel) FROM trips_late
    WHERE source_file NOT IN (SELECT source_file FROM deliveries WHERE replaces_file IS NOT NULL))"""

SECONDS_SQL = "date_diff('second', tpep_pickup_datetime, tpep_dropoff_datetime)"


def silver_sql(source: str) -> str:
    """Build a subquery that derives the silver rows from `source`, a table name or subquery."""
    return f"""(
    SELECT t.* EXCLUDE (store_and_fwd_flag) REPLACE (
               try_cast(trunc(passenger_count) AS INT) AS passenger_count,
               try_cast(trunc(ratecodeid) AS INT) AS ratecodeid,
               try_cast(payment_type AS INT) AS payment_type),
           year(tpep_pickup_datetime)::INT AS pickup_year, month(tpep_pickup_datetime)::INT AS pickup_month,
           {SECONDS_SQL} / 60 AS trip_duration_min,
           p.borough AS pickup_borough, p.zone_name AS pickup_zone,
           d.borough AS dropoff_borough, d.zone_name AS dropoff_zone
    FROM {source} t
    LEFT JOIN zones p ON p.locationid = pulocationid
    LEFT JOIN zones d ON d.locationid = dolocationid
    WHERE {IS_VALID_SQL})"""


SILVER_SQL = silver_sql(BRONZE_SQL)
VALID_TRIPS_SQL = silver_sql("trips")


def cents_sql(expr: str) -> str:
    return f"(({expr})::DECIMAL(30, 2) * 100)::BIGINT"


def sum_sql(expr: str) -> str:
    return f"sum(({expr})::DECIMAL(30, 2))::DOUBLE"


def half_up_sql(cents: str, divisor: str) -> str:
    """Build SQL that rounds `cents / divisor` half away from zero to whole cents, using integer arithmetic."""
    return f"(sign({cents}) * ((2 * abs({cents}) + {divisor}) // nullif(2 * {divisor}, 0))) / 100"


def mean_sql(expr: str) -> str:
    return half_up_sql(f"sum({cents_sql(expr)})", f"count({expr})")


def daily_revenue_sql(silver: str) -> str:
    return f"""
SELECT tpep_pickup_datetime::DATE::TIMESTAMP AS trip_date, pickup_borough, count(*) AS total_trips,
       {sum_sql("fare_amount")} AS total_fare, {sum_sql("total_amount")} AS total_revenue,
       {mean_sql("trip_distance")} AS avg_distance_miles,
       {half_up_sql(f"sum(100 * {SECONDS_SQL})", "(60 * count(*))")} AS avg_duration_min
FROM {silver} GROUP BY ALL"""


def zone_performance_sql(silver: str) -> str:
    return f"""
SELECT pickup_zone, pickup_borough, count(*) AS total_trips, {sum_sql("total_amount")} AS total_revenue,
       {mean_sql("fare_amount")} AS avg_fare, {mean_sql("trip_distance")} AS avg_distance_miles
FROM {silver} GROUP BY ALL"""
