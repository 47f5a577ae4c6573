"""Tests that top-k search with the threshold algorithm matches brute-force scoring."""

import math
import random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import col

from meterlake.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from meterlake.llm.top_k import SortedLists, quantize, top_inner_products
from tests.builders import collect_multiset
from tests.llm.corpora import with_conflicting_columns
from tests.plans import physical_plan

VECTORS_DDL = "vec_id bigint, embedding array<bigint>"


def brute_force_top_k(queries, candidates, k):
    results = {}
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in candidates
            if i != query_id
        )
        results |= {
            (query_id, rank, i, -neg_score): 1
            for rank, (neg_score, i) in enumerate(scored[:k], start=1)
        }
    return results


@pytest.mark.parametrize("seed", range(40))
def test_sorted_lists_match_brute_force_with_many_ties(seed):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-2, 3, (rng.integers(1, 120), rng.integers(1, 4)))
    ids = np.arange(len(vectors))
    k = int(rng.integers(1, 8))
    query_idx = rng.integers(len(vectors), size=1)
    _, result_ids, scores = SortedLists(ids, vectors).search(
        ids[query_idx], vectors[query_idx], k
    )
    expected = brute_force_top_k(
        zip(query_idx, vectors[query_idx]), list(enumerate(vectors)), k
    )
    assert list(zip(result_ids, scores)) == [row[2:] for row in expected]


def test_search_stops_early_when_upper_bound_cannot_beat_kth_score():
    rng = np.random.default_rng(0)
    vectors = rng.integers(0, 10_000, (20_000, 1)) + rng.integers(0, 100, (20_000, 8))
    index = SortedLists(np.arange(20_000), vectors)
    _, _, scores = index.search(np.array([-1]), np.ones((1, 8), int), 5)
    assert scores.tolist() == sorted(vectors.sum(axis=1))[:-6:-1]
    assert index.rows_scored < 1000


@pytest.mark.parametrize("part_rows", [40, 10_000])
def test_result_is_independent_of_shard_size(spark, part_rows):
    rng = random.Random(0)
    rows = [
        (i, [3, 3, 3] if i % 3 == 0 else [rng.randint(-4, 4) for _ in range(3)])
        for i in range(150)
    ]
    vectors_df = spark.createDataFrame(rows, VECTORS_DDL)
    top_k_df = top_inner_products(vectors_df, vectors_df, 4, part_rows=part_rows)
    assert collect_multiset(top_k_df) == brute_force_top_k(rows, rows, 4)
    assert "Cartesian" not in physical_plan(
        top_k_df
    ) and "NestedLoop" not in physical_plan(top_k_df)


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [5]),
        (3, []),
        (4, [0, -1, 7]),
        (5, [2**31 + 1, 1]),
        (6, [2**31 + 1, 2]),
    ]
    rows = [*valid_rows, (1, [1, 2]), (2, [4, 9]), (None, [9, 9]), (7, None)]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_DDL))
    assert collect_multiset(
        top_inner_products(vectors_df, vectors_df, 9)
    ) == brute_force_top_k(valid_rows, valid_rows, 9)
    assert top_inner_products(vectors_df, vectors_df.limit(0), 3).isEmpty()
    assert top_inner_products(vectors_df.limit(0), vectors_df, 3).isEmpty()


def test_score_saturates_on_int64_overflow(spark):
    vectors_df = spark.createDataFrame([(1, [2**62]), (2, [4]), (3, [-4])], VECTORS_DDL)
    top_k_df = top_inner_products(vectors_df.filter("vec_id = 1"), vectors_df, 2)
    assert collect_multiset(top_k_df, "vec_id", "score") == {
        (2, 2**63 - 1): 1,
        (3, 1 - 2**63): 1,
    }


def test_only_finite_vectors_are_quantized(spark):
    rows = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    vectors_df = spark.createDataFrame([(row,) for row in rows], "v array<float>")
    assert [row[0] for row in vectors_df.select(quantize(col("v"), 256)).collect()] == [
        [128, -1],
        [],
    ] + [None] * 4


def test_nearest_vectors_match_sql_on_sample_data(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(NEAREST_VECTORS_SQL).fetchall()
    assert collect_multiset(nearest_vectors(spark, sample_dir)) == dict.fromkeys(
        expected, 1
    )
