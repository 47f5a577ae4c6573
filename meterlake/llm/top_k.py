"""Exact top-k inner product search using Fagin's threshold algorithm.

Candidates are hash-partitioned by id into shards, and queries into blocks, so duplicate vectors do not cause skew.
Each task searches one shard for one block, and only its top k results per query are shuffled again.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from meterlake.llm.sequences import lengths_to_sequence_ids, lengths_to_positions
from meterlake.operators.ranks import top_k_per_group

MAX_PARTITION_VALUES = 1 << 20
MAX_PARTITION_ROWS = 1 << 14
QUERY_BATCH_SIZE = 256

_INT64_MAX = 2**63 - 1
_NO_SCORE = -(2**63)


def quantize(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) per component, or null if the vector is null or has a null or non-finite component."""
    components = vector.cast("array<double>")
    all_finite = forall(components, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(all_finite, transform(components, lambda x: floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    part_rows: int = MAX_PARTITION_ROWS,
) -> DataFrame:
    """Return each query's top `k` candidates, excluding its own id, as query_id, rank (1-based), vec_id and score.

    Vectors must contain integers (see `quantize`). Ties go to the smaller id, and a query with fewer than `k`
    candidates gets them all. Rows with a null id or vector are dropped; duplicate ids keep the greatest vector.
    Shorter vectors are zero-padded, and scores saturate at the 64-bit limit. Other columns are ignored.
    `part_rows` limits the number of queries and candidates per task; it does not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, num_blocks = _prepare_vectors(queries, id_column, vector_column, part_rows)
    candidates, num_shards = _prepare_vectors(
        candidates, id_column, vector_column, part_rows
    )
    num_shards = max(
        num_shards,
        math.ceil(candidates.sparkSession.sparkContext.defaultParallelism / num_blocks),
    )

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [np.empty((3, 0), np.int64)]
        if len(block) and len(shard):
            (query_ids, query_vectors), (ids, vectors) = _to_ids_and_matrix(
                block
            ), _to_ids_and_matrix(shard)
            shared_dims = min(query_vectors.shape[1], vectors.shape[1])
            index = SortedLists(ids, vectors[:, :shared_dims])
            for start in range(0, len(query_vectors), QUERY_BATCH_SIZE):
                batch = slice(start, start + QUERY_BATCH_SIZE)
                results.append(
                    index.search(
                        query_ids[batch], query_vectors[batch, :shared_dims], k
                    )
                )
        return pa.table(dict(zip(("query_id", "vec_id", "score"), np.hstack(results))))

    query_groups = _partition_and_replicate(
        queries, "block", num_blocks, "shard", num_shards
    ).groupBy("block", "shard")
    candidate_groups = _partition_and_replicate(
        candidates, "shard", num_shards, "block", num_blocks
    ).groupBy("block", "shard")
    local_top_k = query_groups.cogroup(candidate_groups).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score bigint"
    )
    global_top_k = top_k_per_group(
        local_top_k, ["query_id"], [desc("score"), asc("vec_id")], k, "rank"
    )
    return global_top_k.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """An index of a shard's rows with one sorted list per dimension. `ids` must be in ascending order."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.rising = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.rising, axis=0)
        self.rows_scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return the query ids, row ids and scores of each query's top `k` rows.

        A query scans a list in descending order if its component in that dimension is positive, and in ascending
        order if it is negative. Every visited row is fully scored. The values at the current depth give an upper
        bound on the score of any unseen row, so a query stops once its kth score exceeds that bound. Queries
        advance through the lists together and share all visited rows.
        """
        scores = np.full((len(queries), k), _NO_SCORE)
        rows = np.zeros((len(queries), k), np.int64)
        frontier_weights = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        unseen = np.ones(len(self.ids), bool)
        active, depth = np.arange(len(queries)), 0
        while len(active) and unseen.any():
            window = slice(depth, min(len(self.ids), depth + 1 + depth // 2))
            descending = queries[active] >= 0
            high = self.rising[::-1][window, descending.any(axis=0)]
            low = self.rising[window, ~descending.all(axis=0)]
            new_rows = np.union1d(high, low)
            new_rows = new_rows[unseen[new_rows]]
            unseen[new_rows] = False
            self.rows_scored += len(new_rows)

            new_scores = _compute_inner_products(
                queries[active], self.vectors[new_rows]
            )
            new_scores[query_ids[active, None] == self.ids[new_rows]] = _NO_SCORE
            scores[active], rows[active] = _merge_top_k(
                scores[active], rows[active], new_scores, new_rows
            )

            depth = window.stop
            frontier = np.concatenate([self.values[-depth], self.values[depth - 1]])
            active = active[
                scores[active, -1]
                <= _compute_inner_products(frontier_weights[active], frontier[None])[
                    :, 0
                ]
            ]
        query_idx, rank_idx = np.nonzero(scores != _NO_SCORE)
        return np.stack(
            [
                query_ids[query_idx],
                self.ids[rows[query_idx, rank_idx]],
                scores[query_idx, rank_idx],
            ]
        )


def _compute_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, using float64 when it is lossless and Python integers otherwise."""
    left_float = left.astype(float)
    right_float = right.astype(float)
    if (
        np.abs(left_float).sum(axis=1).max() * np.abs(right_float).max(initial=0)
        < 2**52
    ):
        return (left_float @ right_float.T).astype(np.int64)
    return np.clip(
        left.astype(object) @ right.astype(object).T, -_INT64_MAX, _INT64_MAX
    ).astype(np.int64)


def _merge_top_k(
    scores: np.ndarray, rows: np.ndarray, new_scores: np.ndarray, new_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge `new_rows` and their `new_scores` into each query's sorted top-k results."""
    num_queries, k = scores.shape
    beats_kth = (new_scores > scores[:, -1:]) | (
        (new_scores == scores[:, -1:]) & (new_rows < rows[:, -1:])
    )
    query_idx, candidate_idx = np.nonzero(beats_kth)
    merged_query_idx = np.concatenate([np.repeat(np.arange(num_queries), k), query_idx])
    scores = np.append(scores, new_scores[query_idx, candidate_idx])
    rows = np.append(rows, new_rows[candidate_idx])
    order = np.lexsort((rows, ~scores, merged_query_idx))
    top_k_idx = order[
        np.searchsorted(merged_query_idx[order], np.arange(num_queries))[:, None]
        + np.arange(k)
    ]
    return scores[top_k_idx], rows[top_k_idx]


def _prepare_vectors(
    df: DataFrame, id_column: str, vector_column: str, part_rows: int
) -> tuple[DataFrame, int]:
    """Return the vectors deduplicated by id, and the number of partitions needed for each to fit in task memory."""
    vectors = df.select(
        col(id_column).cast("bigint").alias("id"),
        col(vector_column).cast("array<bigint>").alias("vector"),
    ).dropna()
    row_count, max_dims = vectors.agg(count("*"), F.max(size("vector"))).first()
    num_partitions = max(
        1,
        math.ceil(row_count / part_rows),
        math.ceil(row_count * (max_dims or 0) / MAX_PARTITION_VALUES),
    )
    return vectors.groupBy("id").agg(F.max("vector").alias("vector")), num_partitions


def _partition_and_replicate(
    vectors: DataFrame,
    partition_column: str,
    num_partitions: int,
    replica_column: str,
    num_replicas: int,
) -> DataFrame:
    return vectors.withColumn(
        partition_column, pmod(xxhash64("id"), lit(num_partitions)).cast("int")
    ).withColumn(replica_column, explode(sequence(lit(0), lit(num_replicas - 1))))


def _to_ids_and_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("id")
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(table), max(lengths.max(), 1)), np.int64)
    matrix[lengths_to_sequence_ids(lengths), lengths_to_positions(lengths)] = (
        vectors.flatten().to_numpy()
    )
    return table["id"].to_numpy(), matrix
