"""Tests that keys are distributed by shard weight and are only reassigned where weights change."""

from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, collect_list, lit, sort_array

from meterlake.llm.queries import document_shards
from meterlake.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_shard_tree,
    shard_for_key,
    write_shards,
)
from tests.builders import collect_multiset, list_data_files
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df
from tests.plans import physical_plan

NUM_KEYS = 40_000
SHARD_TREE = build_uniform_shard_tree(16)


def count_moved_keys(spark, old_tree, new_tree):
    """Count reassigned keys for each (old shard, new shard) pair."""
    counts_df = (
        spark.range(NUM_KEYS)
        .groupBy(shard_for_key(col("id"), old_tree), shard_for_key(col("id"), new_tree))
        .count()
    )
    return Counter(
        {(old, new): count for old, new, count in counts_df.collect() if old != new}
    )


def reweight_shards(weights):
    return [replace(shard, weight=weights.get(shard.number, 1)) for shard in SHARD_TREE]


def assert_contiguous_slots(assigned_df):
    slots_df = assigned_df.groupBy("shard").agg(sort_array(collect_list("slot")))
    assert all(slots == list(range(len(slots))) for _, slots in slots_df.collect())


def test_shard_sizes_are_proportional_to_weights(spark):
    tree = reweight_shards({0: 4, 5: 0.5, 9: 0})
    counts = dict(
        spark.range(NUM_KEYS).groupBy(shard_for_key(col("id"), tree)).count().collect()
    )
    assert counts == pytest.approx(
        {s.number: NUM_KEYS * s.weight / 17.5 for s in tree if s.weight}, rel=0.1
    )


def test_adding_shard_in_new_region_moves_keys_only_to_that_shard(spark):
    moved = count_moved_keys(spark, SHARD_TREE, build_uniform_shard_tree(17)[::-1])
    assert {new for _, new in moved} == {16}
    assert moved.total() == pytest.approx(NUM_KEYS / 17, rel=0.1)


def test_rebalancing_stays_within_rack_when_rack_weight_is_unchanged(spark):
    moved = count_moved_keys(spark, SHARD_TREE, reweight_shards({4: 1.5, 5: 0.5}))
    assert {shard for pair in moved for shard in pair} == {4, 5, 6, 7}
    assert all(old == 5 or new == 4 for old, new in moved)


def test_increasing_shard_weight_moves_keys_only_into_subtrees_containing_it(spark):
    for old, new in count_moved_keys(spark, SHARD_TREE, reweight_shards({0: 3})):
        depth = next(
            depth
            for depth in (1, 2, 3)
            if SHARD_TREE[old].path[:depth] != SHARD_TREE[new].path[:depth]
        )
        assert SHARD_TREE[new].path[:depth] == SHARD_TREE[0].path[:depth]


@pytest.mark.parametrize(
    "tree", [[], [Shard("a", "b", 0, 0)], [Shard("a", "b", 0), Shard("a", "c", 0)]]
)
def test_rejects_tree_with_zero_total_weight_or_duplicate_shard_numbers(spark, tree):
    with pytest.raises(ValueError, match="shard"):
        shard_for_key(lit(1), tree)


def test_slots_are_contiguous_and_deterministic_with_hot_key(spark):
    skewed_df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, 0, id) AS doc_id", "id AS line"
    )
    assigned_df = assign_shards(skewed_df, SHARD_TREE, order_columns=["line"])
    assert_contiguous_slots(assigned_df)
    assert collect_multiset(
        assign_shards(skewed_df.repartition(5), SHARD_TREE, order_columns=["line"])
    ) == collect_multiset(assigned_df)


def test_assigns_slot_to_every_edge_case_row(odd_documents, no_documents):
    assigned_df = assign_shards(odd_documents, build_uniform_shard_tree(2))
    assert_contiguous_slots(assigned_df)
    assert assigned_df.filter("count = 'theirs'").count() == len(EDGE_CASE_ROWS)
    assert assign_shards(no_documents, SHARD_TREE).isEmpty()


def test_each_output_file_contains_contiguous_slots(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(500), build_uniform_shard_tree(3), "id"),
        str(tmp_path / "shards"),
    )
    slots_per_file = [
        pq.read_table(file)["slot"].to_pylist()
        for file in list_data_files(str(tmp_path))
    ]
    assert sum(map(len, slots_per_file)) == 500 and all(
        slots == list(range(slots[0], slots[-1] + 1)) for slots in slots_per_file
    )


def test_document_shards_reports_size_and_checksum_without_python_udfs(spark, tmp_path):
    make_documents_df(spark, (1, "é"), (2, None), (3, "123456789")).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    manifest_df = document_shards(spark, str(tmp_path))
    assert not any(
        keyword in physical_plan(manifest_df)
        for keyword in ("Python", "Arrow", "SinglePartition")
    )
    same_or_new_shard_df = manifest_df.filter("grown_shard IN (shard, 16)")
    assert set(collect_multiset(same_or_new_shard_df, "size", "text_crc32")) == {
        (3, 235179326),
        (1, 0),
        (10, 0xCBF43926),
    }
