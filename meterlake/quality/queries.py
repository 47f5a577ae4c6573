"""Data quality audit and profiling queries that run on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterlake.dataset import Dataset
from meterlake.operators import profiles
from meterlake.operators.duplicates import deduplicate_with_counts
from meterlake.plans.gold import publish_gold_table
from meterlake.plans.silver import build_silver
from meterlake.quality.billing import (
    match_reversals,
    compute_net_revenue,
    reconcile_billed_totals,
)
from meterlake.quality.bronze import build_file_lineage, count_nulls_by_month
from meterlake.quality.deliveries import check_completeness, find_out_of_period_pickups
from meterlake.quality.drift import detect_volume_anomalies, compute_monthly_drift
from meterlake.quality.layers import reconcile_layers
from meterlake.quality.validation import (
    audit_strict_rules,
    apply_quality_gate,
    quarantine,
)
from meterlake.quality.zone_usage import audit_zone_usage
from meterlake.session import run_concurrently
from meterlake.sql_views import (
    BRONZE_SQL,
    IS_VALID_SQL,
    PASSES_SQL,
    RULE_STEPS_SQL,
    RULES_SQL,
    TRIP_COLUMNS_SQL,
    VALID_TRIPS_SQL,
    cents_sql,
    sum_sql,
)
from meterlake.storage.lakehouse import Lakehouse
from meterlake.trips import (
    CHARGE_COLUMNS,
    CODED_COLUMNS,
    KEY_MEASURES,
    TRIP_COLUMNS,
    TRIP_DEDUP_KEY,
    VALIDITY_RULES,
)


def bronze_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the initial load: null counts per column, key measure statistics and duplicate row counts."""
    return profiles.audit(Dataset(spark, data_dir).first_load(), KEY_MEASURES)


BRONZE_AUDIT_SQL = f"WITH bronze AS {BRONZE_SQL} " + " UNION ALL ".join(
    f"SELECT '{metric}' AS metric, '{name}' AS column_name, ({agg_sql})::DOUBLE AS metric_value FROM bronze"
    for metric, name, agg_sql in [
        *[
            ("null_count", name, f"count(*) - count({name})")
            for name in ("source_file", *TRIP_COLUMNS)
        ],
        *[
            (stat, name, f"{stat}({name})")
            for stat in ("min", "max", "mean", "count")
            for name in KEY_MEASURES
        ],
        ("total_rows", "*", "count(*)"),
        ("distinct_rows", "*", "count(DISTINCT bronze)"),
        ("duplicate_rows", "*", "count(*) - count(DISTINCT bronze)"),
    ]
)


def bronze_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bronze lineage table, with row counts and key-column null counts per source file and month."""
    table = Lakehouse.scratch(spark).table("bronze_lineage")
    table.overwrite(build_file_lineage(Dataset(spark, data_dir).first_load()))
    return table.read()


_MONTH_NULLS_SQL = """month(tpep_pickup_datetime)::INT AS pickup_month, count(*) AS total_rows,
    count(*) - count(airport_fee) AS null_airport_fee, count(*) - count(vendorid) AS null_vendor_id,
    count(*) - count(passenger_count) AS null_passenger_count,
    count(*) - count(pulocationid) AS null_pulocationid, count(*) - count(dolocationid) AS null_dolocationid"""

BRONZE_LINEAGE_SQL = (
    f"SELECT source_file, {_MONTH_NULLS_SQL} FROM {BRONZE_SQL} GROUP BY ALL"
)


def bronze_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return key-column null counts per month, rolled up from the lineage table."""
    return count_nulls_by_month(bronze_lineage(spark, data_dir))


BRONZE_DIAGNOSIS_SQL = f"""
SELECT {_MONTH_NULLS_SQL}, count(DISTINCT source_file) AS source_files FROM {BRONZE_SQL} GROUP BY ALL"""


def validation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the initial-load rows each silver rule rejects, alone and in sequence, with the cumulative pass rate."""
    return VALIDITY_RULES.funnel(Dataset(spark, data_dir).first_load())


VALIDATION_FUNNEL_SQL = f"""
WITH judged AS (
    SELECT {PASSES_SQL} AS passes, coalesce(list_position(passes, false), 8) AS stops_at,
           list_sum(passes::INT[]) AS passed, unnest(range(1, 8)) AS step
    FROM {BRONZE_SQL})
SELECT step, rule_name, count(*) FILTER (stops_at >= step) AS rows_in,
       count(*) FILTER (stops_at > step) AS rows_out, rows_in - rows_out AS removed,
       count(*) FILTER (NOT passes[step]) AS failing_rows,
       count(*) FILTER (NOT passes[step] AND passed = 6) AS failing_only_this,
       rows_out / nullif(count(passes), 0) AS yield_so_far
FROM {RULE_STEPS_SQL} LEFT JOIN judged USING (step) GROUP BY step, rule_name"""


def silver_closing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the initial-load rows that the strict rules, which allow no null codes, would reject."""
    return audit_strict_rules(Dataset(spark, data_dir).first_load())


SILVER_CLOSING_AUDIT_SQL = f"""
SELECT count(*) AS bronze_total, count(filled) AS after_null_drop,
       count(filled) FILTER (fare_amount > 0 AND total_amount > 0 AND trip_distance > 0
           AND passenger_count BETWEEN 1 AND 6 AND tpep_pickup_datetime < tpep_dropoff_datetime)
           AS after_business_rules,
       bronze_total - after_null_drop AS null_drop_removed,
       after_null_drop - after_business_rules AS business_rules_removed
FROM (SELECT *, airport_fee + vendorid + pulocationid + dolocationid + passenger_count + ratecodeid AS filled
      FROM {BRONZE_SQL})"""


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split trips into accepted and quarantine tables, and return the quarantined rows with all failed rules."""
    lake = Lakehouse.scratch(spark)
    quarantine_table = lake.table("quarantine")
    quarantine(
        Dataset(spark, data_dir).table("trips"),
        lake.table("accepted"),
        quarantine_table,
    )
    return quarantine_table.read()


SILVER_QUARANTINE_SQL = f"""
SELECT *, array_to_string(list_where({list(RULES_SQL)}, [NOT ok FOR ok IN {PASSES_SQL}]), ',') AS failed_rules
FROM trips WHERE NOT {IS_VALID_SQL}"""


def delivery_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release only files with enough valid rows and no all-null required column, and return each file's result."""
    lake = Lakehouse.scratch(spark)
    results_table = lake.table("delivery_verdicts")
    apply_quality_gate(
        Dataset(spark, data_dir).first_load(), results_table, lake.table("released")
    )
    return results_table.read()


_EMPTY_COLUMNS_SQL = ", ".join(
    f"if(count({name}) = 0, '{name}', NULL)" for name in sorted(TRIP_COLUMNS)
)

DELIVERY_QUALITY_GATE_SQL = f"""
SELECT source_file, count(*) AS total_rows, count(*) FILTER ({IS_VALID_SQL}) AS valid_rows,
       valid_rows / total_rows AS valid_share, nullif(concat_ws(',', {_EMPTY_COLUMNS_SQL}), '') AS empty_columns,
       10 * valid_rows >= 9 * total_rows AND coalesce(empty_columns, 'airport_fee') = 'airport_fee' AS passed
FROM {BRONZE_SQL} GROUP BY source_file"""


def delivery_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which logged files are in the initial load, and how many days of their report month are missing."""
    dataset = Dataset(spark, data_dir)
    return check_completeness(dataset.first_load(), dataset.table("deliveries"))


DELIVERY_COMPLETENESS_SQL = f"""
SELECT source_file,
       CASE WHEN count(d.source_file) = 0 THEN 'unlisted' WHEN count(b.source_file) > 0 THEN 'loaded'
            WHEN source_file NOT LIKE '%.parquet' THEN 'ignored' ELSE 'not_loaded' END AS status,
       report_month, count(b.source_file) AS total_rows,
       if(report_month IS NULL, NULL, count(DISTINCT tpep_pickup_datetime::DATE)
           FILTER (last_day(tpep_pickup_datetime) = last_day(report_month)))::INT AS days_covered,
       day(last_day(report_month))::INT - days_covered AS days_missing
FROM deliveries d FULL JOIN {BRONZE_SQL} b USING (source_file) GROUP BY source_file, report_month"""


def out_of_period_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pickups outside their file's report month, which indicate late-arriving rows or clock errors."""
    dataset = Dataset(spark, data_dir)
    return find_out_of_period_pickups(dataset.first_load(), dataset.table("deliveries"))


OUT_OF_PERIOD_ROWS_SQL = f"""
SELECT source_file, year(tpep_pickup_datetime)::INT AS pickup_year,
       month(tpep_pickup_datetime)::INT AS pickup_month,
       date_diff('month', report_month, tpep_pickup_datetime)::INT AS months_off, count(*) AS total_rows,
       min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup,
       {RULES_SQL["window"]} AS in_window
FROM {BRONZE_SQL} JOIN deliveries USING (source_file) WHERE months_off != 0 GROUP BY ALL"""


def dedup_across_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trips across current and late files, adding each trip's copy count, file count and first file."""
    dataset = Dataset(spark, data_dir)
    all_trips = dataset.table("trips").unionByName(
        dataset.table("trips_late"), allowMissingColumns=True
    )
    return deduplicate_with_counts(all_trips, TRIP_DEDUP_KEY).select(
        *TRIP_COLUMNS, "copies", "file_count", "first_file"
    )


DEDUP_ACROSS_FILES_SQL = f"""
SELECT {TRIP_COLUMNS_SQL}, count(*) AS copies, count(DISTINCT source_file) AS file_count,
       min(source_file) AS first_file
FROM (FROM trips UNION ALL BY NAME FROM trips_late) GROUP BY ALL"""


def zone_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the zone lookup for missing location ids, unused zones and names shared by several ids."""
    dataset = Dataset(spark, data_dir)
    return audit_zone_usage(dataset.table("trips"), dataset.table("zones"))


ZONE_LOOKUP_AUDIT_SQL = """
WITH p AS (SELECT pulocationid::BIGINT AS locationid, count(*) AS n FROM trips GROUP BY ALL),
     d AS (SELECT dolocationid::BIGINT AS locationid, count(*) AS n FROM trips GROUP BY ALL),
     z AS (SELECT *, count(*) OVER (PARTITION BY borough, zone_name) AS n FROM zones)
SELECT locationid,
       CASE WHEN z.n IS NULL THEN 'unknown_id' WHEN p.n IS NULL AND d.n IS NULL THEN 'unused' ELSE 'ok' END
           AS status,
       borough, zone_name, coalesce(p.n, 0) AS pickups, coalesce(d.n, 0) AS dropoffs,
       coalesce(z.n, 0) AS ids_sharing_name
FROM z FULL JOIN p USING (locationid) FULL JOIN d USING (locationid) WHERE locationid IS NOT NULL"""


def code_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for the coded columns, to expose unmapped codes and spelling variants."""
    return profiles.value_counts(Dataset(spark, data_dir).table("trips"), CODED_COLUMNS)


CODE_VALUE_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, {name}::VARCHAR AS code_value, count(*) AS total_rows,
               count(*) / (SELECT count(*) FROM trips) AS row_share, count(DISTINCT source_file) AS file_count
        FROM trips GROUP BY {name}"""
    for name in CODED_COLUMNS
)


def amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed totals against the sum of their charges, by meter vendor and payment type."""
    return reconcile_billed_totals(Dataset(spark, data_dir).table("trips"))


_GAP_SQL = " - ".join(
    cents_sql(f"coalesce({name}, 0)") for name in ("total_amount", *CHARGE_COLUMNS)
)

AMOUNT_RECONCILIATION_SQL = f"""
SELECT vendorid, payment_type, count(*) AS total_rows, count(*) FILTER (gap > 0) AS over_rows,
       count(*) FILTER (gap < 0) AS under_rows, sum(gap)::BIGINT AS net_gap_cents, max(abs(gap)) AS max_gap_cents
FROM (SELECT *, {_GAP_SQL} AS gap FROM trips WHERE total_amount IS NOT NULL) GROUP BY ALL"""


def reversal_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match reversals to the charges they cancel; dropping only the negative rows overstates revenue."""
    return match_reversals(Dataset(spark, data_dir).table("trips"))


REVERSAL_MATCHING_SQL = f"""
SELECT *, least(reversals, charges) AS matched, greatest(reversals - charges, 0) AS unmatched_reversals
FROM (SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, pulocationid, dolocationid,
             {cents_sql("abs(total_amount)")} AS amount_cents,
             count(*) FILTER (total_amount < 0) AS reversals, count(*) FILTER (total_amount > 0) AS charges
      FROM trips GROUP BY ALL)
WHERE reversals > 0"""


def revenue_net_of_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net revenue per month and borough, and how much gold overstates it by keeping reversed charges."""
    dataset = Dataset(spark, data_dir)
    return compute_net_revenue(dataset.table("trips"), dataset.zones())


_RIDE_SQL = "[vendorid, epoch_us(tpep_pickup_datetime), epoch_us(tpep_dropoff_datetime), pulocationid, dolocationid]"

REVENUE_NET_OF_REVERSALS_SQL = f"""
WITH charges AS (
    SELECT *, {_RIDE_SQL}::VARCHAR AS ride, row_number() OVER (PARTITION BY ride, total_amount) AS copy
    FROM {VALID_TRIPS_SQL}),
reversals AS (
    SELECT {_RIDE_SQL}::VARCHAR AS ride, -total_amount AS refund,
           row_number() OVER (PARTITION BY ride, total_amount) AS copy
    FROM trips WHERE total_amount < 0)
SELECT pickup_year, pickup_month, pickup_borough, count(*) AS total_trips, count(refund) AS reversed_trips,
       {sum_sql("total_amount")} AS total_revenue, {sum_sql("coalesce(refund, 0)")} AS reversed_revenue,
       {sum_sql("total_amount - coalesce(refund, 0)")} AS net_revenue
FROM charges c LEFT JOIN reversals r ON c.ride = r.ride AND c.copy = r.copy AND total_amount = refund
GROUP BY ALL"""


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vendor's daily row count with recent weeks, to detect meter outages or duplicate deliveries."""
    return detect_volume_anomalies(Dataset(spark, data_dir).first_load(), by="vendorid")


DAILY_VOLUME_ALERTS_SQL = f"""
WITH counted AS (SELECT vendorid, tpep_pickup_datetime::DATE AS day FROM {BRONZE_SQL} WHERE {RULES_SQL["window"]}),
days AS (
    SELECT v.vendorid, pickup_date::DATE AS pickup_date, count(day) AS total_rows
    FROM (SELECT vendorid, unnest(range(DATE '2023-01-01', DATE '2023-07-01', INTERVAL 1 DAY)) AS pickup_date
          FROM (SELECT DISTINCT vendorid FROM counted)) v
    LEFT JOIN counted c ON c.vendorid IS NOT DISTINCT FROM v.vendorid AND day = pickup_date GROUP BY ALL)
SELECT *, if(abs(total_rows - expected_rows) > greatest(expected_rows / 4, 4 * sqrt(expected_rows), 4),
             if(total_rows < expected_rows, 'drop', 'spike'), NULL) AS alert
FROM (SELECT *, (SELECT if(count(*) > 1, median(e.total_rows), NULL) FROM days e
                 WHERE e.vendorid IS NOT DISTINCT FROM d.vendorid
                   AND d.pickup_date - e.pickup_date IN (7, 14, 21, 28)) AS expected_rows
      FROM days d)"""


def monthly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month distribution drift for the key measures of valid trips."""
    return compute_monthly_drift(Dataset(spark, data_dir).valid_trips())


MONTHLY_DISTRIBUTION_DRIFT_SQL = f"""
WITH readings AS (
    SELECT pickup_month, unnest({list(KEY_MEASURES)}) AS column_name, unnest([{", ".join(KEY_MEASURES)}]) AS x
    FROM {VALID_TRIPS_SQL}),
pairs AS (
    SELECT column_name, pickup_month, x, x AS own, NULL AS previous FROM readings
    UNION ALL SELECT column_name, pickup_month + 1, x, NULL, x FROM readings),
shares AS (
    SELECT column_name, pickup_month, count(own) OVER whole AS value_count,
           count(previous) OVER whole AS previous_count,
           count(own) OVER so_far / value_count - count(previous) OVER so_far / previous_count AS gap
    FROM pairs
    WINDOW whole AS (PARTITION BY column_name, pickup_month), so_far AS (whole ORDER BY x))
SELECT column_name, pickup_month, value_count, previous_count, max(abs(gap)) AS ks_distance
FROM shares WHERE value_count > 0 AND previous_count > 0 GROUP BY ALL"""


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every trip column in a single scan, without a wide shuffle."""
    return profiles.profile_distinct_counts(Dataset(spark, data_dir).table("trips"))


def approx_quantile_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the key measures per file, since outliers dominate the minimum, maximum and mean."""
    trips = Dataset(spark, data_dir).table("trips")
    return profiles.profile_quantiles(
        trips, "source_file", KEY_MEASURES, percents=(1, 25, 50, 75, 99)
    )


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the layers from the initial load, and reconcile their trip counts and revenue by month."""
    dataset = Dataset(spark, data_dir)
    lake = Lakehouse.scratch(spark)
    lake.bronze.overwrite(dataset.first_load())
    build_silver(lake.bronze, lake.silver, dataset.zones())
    silver = lake.silver.read()
    run_concurrently(
        spark,
        lambda name: publish_gold_table(lake, name, silver),
        ["daily_revenue", "payment_analysis"],
    )
    return reconcile_layers(lake)


LAYER_RECONCILIATION_SQL = f"""
SELECT *, silver_rows AS daily_trips, silver_revenue AS daily_revenue, silver_rows AS payment_trips,
       silver_revenue AS payment_revenue, true AS balanced
FROM (SELECT year(tpep_pickup_datetime)::INT AS pickup_year, month(tpep_pickup_datetime)::INT AS pickup_month,
             count(*) AS bronze_rows, count(*) FILTER (NOT ok) AS rejected_rows,
             count(*) FILTER (ok) AS silver_rows, {sum_sql("if(ok, total_amount, 0)")} AS silver_revenue
      FROM (SELECT *, {IS_VALID_SQL} AS ok FROM {BRONZE_SQL}) GROUP BY ALL)"""
