"""Analytics queries that run on the valid rows of the `trips` table in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.analytics import demand, network, revenue, routes
from meterlake.dataset import Dataset
from meterlake.sql_views import SECONDS_SQL, VALID_TRIPS_SQL, cents_sql, sum_sql
from meterlake.storage.lakehouse import Lakehouse


def _load_trips_with_pickup_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir).named_trips(ends=["pickup"])


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue and trips by pickup zone, with borough subtotals, a grand total and shares."""
    return revenue.compute_zone_rollup(_load_trips_with_pickup_names(spark, data_dir))


REVENUE_ROLLUP_SQL = f"""
WITH levels AS (
    SELECT ['zone', 'borough', NULL, 'all'][grouping(pickup_borough, pickup_zone) + 1] AS grain,
           pickup_borough, pickup_zone, count(*) AS total_trips, {sum_sql("total_amount")} AS total_revenue
    FROM {VALID_TRIPS_SQL} GROUP BY ROLLUP (pickup_borough, pickup_zone) HAVING count(*) > 0)
SELECT own.*, own.total_trips / parent.total_trips AS trip_share,
       own.total_revenue / parent.total_revenue AS revenue_share
FROM levels own JOIN levels parent ON if(own.grain = 'zone',
    parent.grain = 'borough' AND parent.pickup_borough IS NOT DISTINCT FROM own.pickup_borough,
    parent.grain = 'all')"""


def daily_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily revenue per borough, with 7-day mean, week-over-week ratio and month-to-date total."""
    return revenue.compute_daily_trend(_load_trips_with_pickup_names(spark, data_dir))


DAILY_REVENUE_TREND_SQL = f"""
WITH silver AS {VALID_TRIPS_SQL},
days AS (
    SELECT pickup_borough, moment::DATE AS pickup_date, {sum_sql("amount")} AS total_revenue
    FROM (SELECT pickup_borough, tpep_pickup_datetime AS moment, total_amount AS amount FROM silver
          UNION ALL
          SELECT pickup_borough, unnest(range(DATE '2023-01-01', DATE '2023-07-01', INTERVAL 1 DAY)), 0
          FROM (SELECT DISTINCT pickup_borough FROM silver))
    GROUP BY ALL)
SELECT *, avg(total_revenue) OVER (in_order ROWS 6 PRECEDING) AS mean_7d,
       total_revenue / nullif(lag(total_revenue, 7) OVER in_order, 0) AS week_ratio,
       sum(total_revenue) OVER (PARTITION BY pickup_borough, month(pickup_date) ORDER BY pickup_date)
           AS month_to_date
FROM days WINDOW in_order AS (PARTITION BY pickup_borough ORDER BY pickup_date)"""


def service_zone_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare airport and city trips by revenue per trip, per mile and per hour."""
    dataset = Dataset(spark, data_dir)
    return revenue.compute_service_zone_metrics(dataset.valid_trips(), dataset.zones())


SERVICE_ZONE_ECONOMICS_SQL = f"""
SELECT p.service_zone AS pickup_service_zone, d.service_zone AS dropoff_service_zone, count(*) AS total_trips,
       {sum_sql("total_amount")} AS total_revenue, {sum_sql("coalesce(airport_fee, 0)")} AS total_airport_fee,
       total_revenue / total_trips AS revenue_per_trip, total_revenue / sum(trip_distance) AS revenue_per_mile,
       total_revenue / sum(trip_duration_min / 60) AS revenue_per_hour
FROM {VALID_TRIPS_SQL}
LEFT JOIN zones p ON p.locationid = pulocationid LEFT JOIN zones d ON d.locationid = dolocationid
GROUP BY 1, 2"""


def card_tip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tip rates by borough and hour for card payments only, since cash tips are not recorded."""
    return revenue.compute_tip_rates(_load_trips_with_pickup_names(spark, data_dir))


CARD_TIP_RATES_SQL = f"""
SELECT pickup_borough, hour(tpep_pickup_datetime)::INT AS pickup_hour, count(*) AS card_trips,
       count(*) FILTER (tip_amount > 0) AS tipped_trips, sum(tip_amount) / sum(fare_amount) AS tip_rate,
       median(tip_amount / fare_amount) AS median_tip_rate
FROM {VALID_TRIPS_SQL} WHERE payment_type = 1 AND tip_amount IS NOT NULL GROUP BY ALL"""


def peak_hours_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest hours per borough, separately for weekdays and weekends."""
    return demand.get_peak_hours(_load_trips_with_pickup_names(spark, data_dir))


PEAK_HOURS_BY_BOROUGH_SQL = f"""
SELECT pickup_borough, is_weekend,
       row_number() OVER (days ORDER BY total_trips DESC, pickup_hour)::INT AS trips_rank,
       pickup_hour, total_trips, total_trips / sum(total_trips) OVER days AS trip_share
FROM (SELECT pickup_borough, isodow(tpep_pickup_datetime) > 5 AS is_weekend,
             hour(tpep_pickup_datetime)::INT AS pickup_hour, count(*) AS total_trips
      FROM {VALID_TRIPS_SQL} GROUP BY ALL)
WINDOW days AS (PARTITION BY pickup_borough, is_weekend) QUALIFY trips_rank <= 5"""


def zone_hourly_net_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the net flow of cabs (arrivals minus departures) per zone and hour."""
    return demand.compute_hourly_net_flow(Dataset(spark, data_dir).valid_trips())


ZONE_HOURLY_NET_FLOW_SQL = f"""
SELECT *, arrivals - departures AS net_flow,
       sum(arrivals - departures) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start)::BIGINT
           AS day_balance
FROM (SELECT locationid, date_trunc('hour', moment) AS hour_start,
             count(*) FILTER (leaves) AS departures, count(*) FILTER (NOT leaves) AS arrivals
      FROM (SELECT unnest([pulocationid, dolocationid]) AS locationid, unnest([true, false]) AS leaves,
                   unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS moment
            FROM {VALID_TRIPS_SQL})
      GROUP BY ALL)"""


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return peak concurrent trips per pickup borough and day, as a proxy for the required fleet size."""
    return demand.compute_peak_concurrency(
        _load_trips_with_pickup_names(spark, data_dir)
    )


PEAK_CONCURRENT_TRIPS_SQL = f"""
SELECT pickup_borough, moment::DATE AS pickup_date, count(*) AS total_trips, max(under_way)::BIGINT AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM (SELECT *, sum(change) OVER (PARTITION BY pickup_borough ORDER BY moment) AS under_way
      FROM (SELECT pickup_borough, unnest([tpep_pickup_datetime, tpep_dropoff_datetime]) AS moment,
                   unnest([1, -1]) AS change
            FROM {VALID_TRIPS_SQL}))
WHERE change = 1 GROUP BY ALL"""


def stratified_trip_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a small weighted sample stratified by pickup zone, for quick approximate reports."""
    return demand.sample_trips_by_zone(Dataset(spark, data_dir).valid_trips())


def borough_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly origin-destination matrix between boroughs."""
    return routes.compute_borough_flows(Dataset(spark, data_dir).named_trips())


BOROUGH_FLOW_MATRIX_SQL = f"""
SELECT pickup_month, pickup_borough, dropoff_borough, count(*) AS total_trips,
       {sum_sql("total_amount")} AS total_revenue, avg(trip_duration_min) AS avg_duration_min,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_month, pickup_borough) AS origin_share
FROM {VALID_TRIPS_SQL} GROUP BY 1, 2, 3"""


def top_routes_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten routes by revenue for each pickup borough and month."""
    dataset = Dataset(spark, data_dir)
    return routes.get_top_routes(dataset.valid_trips(), dataset.zones())


TOP_ROUTES_BY_BOROUGH_SQL = f"""
SELECT pickup_borough, pickup_month,
       row_number() OVER (PARTITION BY pickup_borough, pickup_month
                          ORDER BY total_revenue DESC, pulocationid, dolocationid)::INT AS revenue_rank,
       pulocationid, dolocationid, pickup_zone, dropoff_zone, total_trips, total_revenue
FROM (SELECT pickup_borough, pickup_month, pulocationid, dolocationid, pickup_zone, dropoff_zone,
             count(*) AS total_trips, {sum_sql("total_amount")} AS total_revenue
      FROM {VALID_TRIPS_SQL} GROUP BY ALL)
QUALIFY revenue_rank <= 10"""


def route_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact p50, p90 and p99 trip durations per route, which are more robust to outliers than means."""
    return routes.compute_duration_percentiles(Dataset(spark, data_dir).valid_trips())


def _percentile_sql(value_expr: str, percentile: int) -> str:
    return f"list_sort(list({value_expr}))[(count(*) * {percentile} + 99) // 100]"


ROUTE_DURATION_PERCENTILES_SQL = f"""
SELECT pulocationid, dolocationid, count(*) AS total_trips, {_percentile_sql(SECONDS_SQL, 50)} AS p50_seconds,
       {_percentile_sql(SECONDS_SQL, 90)} AS p90_seconds, {_percentile_sql(SECONDS_SQL, 99)} AS p99_seconds
FROM {VALID_TRIPS_SQL} GROUP BY 1, 2"""


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that pass validation but whose fare is an outlier for their route."""
    return routes.find_fare_outliers(Dataset(spark, data_dir).valid_trips())


ROUTE_FARE_OUTLIERS_SQL = f"""
WITH fares AS (SELECT *, {cents_sql("fare_amount")} AS fare FROM {VALID_TRIPS_SQL}),
quartiles AS (
    SELECT pulocationid, dolocationid, count(*) AS route_trips,
           {_percentile_sql("fare", 25)} AS q1, {_percentile_sql("fare", 75)} AS q3
    FROM fares GROUP BY 1, 2)
SELECT source_file, tpep_pickup_datetime, pulocationid, dolocationid, trip_distance, fare_amount, route_trips,
       q1 / 100 AS q1_fare, q3 / 100 AS q3_fare
FROM fares JOIN quartiles USING (pulocationid, dolocationid)
WHERE route_trips >= 10 AND greatest(fare - q3, q1 - fare) > 3 * (q3 - q1)"""


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes that account for at least 0.1% of all trips."""
    return routes.find_frequent_routes(Dataset(spark, data_dir).valid_trips())


APPROX_HEAVY_ROUTES_SQL = f"""
SELECT pulocationid, dolocationid, count(*) AS trips_estimate, (sum(count(*)) OVER ())::BIGINT AS all_trips
FROM {VALID_TRIPS_SQL} GROUP BY 1, 2 QUALIFY 1000 * trips_estimate >= all_trips"""


def approx_route_count_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct routes per borough by day, month and half-year from persisted daily HyperLogLog sketches."""
    sketch_table = Lakehouse.scratch(spark).table("daily_route_sketches")
    sketch_table.overwrite(
        routes.build_daily_route_sketches(
            _load_trips_with_pickup_names(spark, data_dir)
        )
    )
    return routes.estimate_distinct_routes(sketch_table.read())


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank on the route graph, weighted by trip count."""
    return network.flow_rank(Dataset(spark, data_dir).valid_trips())


def zone_fastest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest zone-to-zone travel times, including pairs with no direct trips."""
    return network.compute_shortest_paths(Dataset(spark, data_dir).valid_trips())


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into service areas using community detection on trip flows."""
    dataset = Dataset(spark, data_dir)
    return network.detect_service_areas(dataset.valid_trips(), dataset.zones())
