"""Tests for analytics with no SQL equivalent, checked against brute-force pandas and NumPy references."""

from collections import Counter
from datetime import datetime

import numpy as np
import pandas as pd
import pytest

from meterlake.analytics import queries
from meterlake.analytics.demand import compute_peak_concurrency
from meterlake.sql_views import VALID_TRIPS_SQL
from meterlake.trips import PICKUP, ROUTE_COLUMNS
from tests.builders import collect_multiset, make_silver_df, trip
from tests.comparison import run_sql, run_sql_to_pandas


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def valid(data_dir):
    return run_sql_to_pandas(f"FROM {VALID_TRIPS_SQL}", data_dir)


def build_flow_matrix(trips_pdf):
    zone_ids = sorted({*trips_pdf.pulocationid, *trips_pdf.dolocationid})
    return pd.crosstab(trips_pdf.pulocationid, trips_pdf.dolocationid).reindex(
        index=zone_ids, columns=zone_ids, fill_value=0
    )


def test_flow_rank_matches_pagerank_stationary_distribution(spark, data_dir, valid):
    ranks_pdf = (
        queries.zone_flow_rank(spark, data_dir).toPandas().sort_values("locationid")
    )
    flows = build_flow_matrix(valid)
    assert list(ranks_pdf.locationid) == list(flows.index)
    assert (list(ranks_pdf.trips_out), list(ranks_pdf.trips_in)) == (
        list(flows.sum(axis=1)),
        list(flows.sum(axis=0)),
    )
    num_zones = len(flows)
    transition_matrix = (
        flows.div(flows.sum(axis=1), axis=0).fillna(1 / num_zones).to_numpy()
    )
    expected = np.linalg.solve(
        np.eye(num_zones) - 0.85 * transition_matrix.T,
        np.full(num_zones, 0.15 / num_zones),
    )
    np.testing.assert_allclose(ranks_pdf.flow_rank, expected, rtol=1e-7)


def test_fastest_paths_match_floyd_warshall(spark, data_dir, valid):
    zone_ids = list(build_flow_matrix(valid).index)
    edge_seconds = {}
    # Encode cost as 1000 * seconds + hops, so one minimum compares duration and breaks ties by hop count.
    cost = np.full((len(zone_ids), len(zone_ids)), np.inf)
    for (src, dst), minutes in valid.groupby(list(ROUTE_COLUMNS)).trip_duration_min:
        if src != dst and len(minutes) >= 3:
            edge_seconds[src, dst] = round(
                60 * sorted(minutes)[(len(minutes) - 1) // 2]
            )
            cost[zone_ids.index(src), zone_ids.index(dst)] = (
                1000 * edge_seconds[src, dst] + 1
            )
    for via in range(len(zone_ids)):
        cost = np.minimum(cost, cost[:, [via]] + cost[[via], :])
    assert collect_multiset(queries.zone_fastest_paths(spark, data_dir)) == {
        (
            zone_ids[src],
            zone_ids[dst],
            *divmod(int(cost[src, dst]), 1000),
            edge_seconds.get((zone_ids[src], zone_ids[dst])),
        ): 1
        for src, dst in np.argwhere(np.isfinite(cost))
        if src != dst
    }


def test_community_modularity_is_at_least_borough_modularity(spark, sample_dir):
    areas_pdf = (
        queries.zone_communities(spark, sample_dir).toPandas().sort_values("locationid")
    )
    flows = build_flow_matrix(run_sql_to_pandas(f"FROM {VALID_TRIPS_SQL}", sample_dir))
    assert list(areas_pdf.locationid) == list(flows.index)
    edge_weights = (flows + flows.T).to_numpy() / (2 * flows.to_numpy().sum())
    modularity_matrix = edge_weights - np.outer(
        edge_weights.sum(axis=0), edge_weights.sum(axis=0)
    )

    def compute_modularity(labels):
        return modularity_matrix[np.equal.outer(labels, labels)].sum()

    community_modularity = compute_modularity(areas_pdf.area_id.to_numpy())
    assert (
        community_modularity
        >= compute_modularity(pd.factorize(areas_pdf.borough)[0])
        > 0
    )
    reported_modularity = (
        areas_pdf.drop_duplicates("area_id")
        .eval("expected_share * (internal_share - expected_share)")
        .sum()
    )
    assert reported_modularity == pytest.approx(community_modularity)


def test_stratified_sample_covers_every_zone_and_is_subset_of_input(
    spark, data_dir, valid
):
    sample_pdf = queries.stratified_trip_sample(spark, data_dir).toPandas()
    zone_counts = valid.groupby("pulocationid").size()
    sample_by_zone = sample_pdf.groupby("pulocationid")
    assert dict(sample_by_zone.size()) == dict(zone_counts.clip(upper=100))
    assert (
        dict(sample_by_zone.zone_trips.max())
        == dict(zone_counts)
        == pytest.approx(dict(sample_by_zone.sample_weight.sum()))
    )
    sampled_rows, input_rows = (
        Counter(pdf[sample_pdf.columns[:6]].itertuples(index=False))
        for pdf in (sample_pdf, valid)
    )
    assert not sampled_rows - input_rows
    share_before_april = np.average(
        sample_pdf[PICKUP] < "2023-04-01", weights=sample_pdf.sample_weight
    )
    assert share_before_april == pytest.approx(
        (valid[PICKUP] < "2023-04-01").mean(), abs=0.01
    )


def test_approx_route_counts_are_within_tolerance_at_every_grain(spark, data_dir):
    exact_sql = f"""
        SELECT grain, start, pickup_borough, count(*), count(DISTINCT (pulocationid, dolocationid))
        FROM (SELECT *, unnest(['day', 'month', 'all']) AS grain,
                     unnest([{PICKUP}, date_trunc('month', {PICKUP}), date_trunc('year', {PICKUP})])::DATE AS start
              FROM {VALID_TRIPS_SQL})
        GROUP BY ALL"""
    expected = {
        row[:3]: row[3:]
        for row in zip(*run_sql(exact_sql, data_dir).to_pydict().values())
    }
    for row in queries.approx_route_count_rollup(spark, data_dir).collect():
        trip_count, route_count = expected.pop(row[:3])
        assert (row.total_trips, row.routes_estimate) == (
            trip_count,
            pytest.approx(route_count, rel=0.05),
        )
    assert not expected


@pytest.mark.parametrize(
    "query",
    [
        queries.zone_flow_rank,
        queries.zone_fastest_paths,
        queries.zone_communities,
        queries.stratified_trip_sample,
        queries.approx_route_count_rollup,
    ],
)
def test_returns_no_rows_without_valid_trips(spark, rejected_dir, query):
    assert query(spark, rejected_dir).collect() == []


def test_peak_concurrency_matches_hand_computed_values(spark, zones):
    trip_specs = [
        ("03-15 10:00", 30),
        ("03-15 10:10", 10),
        ("03-15 10:20", 5),
        ("03-15 23:50", 40),
        ("03-16 00:10", 5),
    ]
    silver_df = make_silver_df(
        spark,
        zones,
        [trip(f"2023-{pickup}", minutes) for pickup, minutes in trip_specs],
    )
    # End times are exclusive, so the trip ending at 10:20 is not active then. The 23:50 trip stays active past midnight.
    assert set(
        collect_multiset(
            compute_peak_concurrency(silver_df), "total_trips", "peak_trips", "peak_at"
        )
    ) == {
        (4, 2, datetime(2023, 3, 15, 10, 10)),
        (1, 2, datetime(2023, 3, 16, 0, 10)),
    }
