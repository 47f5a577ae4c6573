"""Shard assignment by hierarchical weighted rendezvous hashing, using only DataFrame operations.

Each key is routed from the root to a region, a rack and a shard. At each level, every child is scored as
-ln(u) / weight, where u is a hash of the key and the child's name, and the child with the lowest score is selected.
A child's weight is the total weight of the shards in its subtree.

Scores are independent across children, so when weights change, a key moves only into or out of a subtree whose
weight changed. A change that preserves a subtree's total weight moves keys only within that subtree.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    expr,
    lit,
    log,
    pmod,
    row_number,
    struct,
    transform,
    xxhash64,
)

from meterlake.llm.frames import attach, make_temp_column_name, uniform
from meterlake.operators.joins import broadcast_if_small

SLOT_RANGES = 1 << 16


@dataclass(frozen=True)
class Shard:
    region: str
    rack: str
    number: int
    weight: float = 1.0

    @property
    def path(self) -> tuple[str, str, int]:
        return self.region, self.rack, self.number


def build_uniform_shard_tree(
    num_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build equally weighted shards numbered 0 to `num_shards` - 1, filling racks and regions sequentially.

    Adding a shard in a new region moves keys only to that shard. Adding one to an existing region increases the
    weight of the whole region, so some of the reassigned keys go to the region's other shards.
    """
    racks = [shard_id // shards_per_rack for shard_id in range(num_shards)]
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", shard_id)
        for shard_id, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for `key`. Null is a valid key, and zero-weight shards receive no keys."""
    if len({shard.number for shard in tree}) < len(tree) or any(
        shard.weight < 0 for shard in tree
    ):
        raise ValueError("shards need distinct numbers and weights of 0 or more")
    tree = [shard for shard in tree if shard.weight > 0]
    if not tree:
        raise ValueError("no shard has any weight")

    def score_child(child: Column) -> Column:
        return struct(
            -log(uniform(key, child["name"])) / child["weight"],
            child["place"].alias("place"),
        )

    node_index, parents = lit(0), [()]
    for depth in (1, 2, 3):
        children, parents = _build_tree_level(tree, parents, depth)
        node_index = array_min(transform(children[node_index], score_child))["place"]
    return expr(_array_sql(str(shard_id) for _, _, shard_id in parents))[node_index]


def assign_shards(
    df: DataFrame,
    tree: Sequence[Shard],
    key_column: str = "doc_id",
    order_columns: Sequence[str] = (),
) -> DataFrame:
    """Add `shard` and `slot`, a contiguous zero-based row index within each shard, in pseudorandom order.

    Slot order is determined by a hash of the key and `order_columns`. Rows with the same key get the same shard and
    distinct slots. Pass tie-breaking columns in `order_columns` to make their slots deterministic and to spread a
    hot key across tasks.

    To avoid sorting an entire shard, hashes are split into `SLOT_RANGES` buckets across all shards. Rows are counted
    per bucket to compute offsets, then numbered within each bucket.
    """
    bucket_column = make_temp_column_name("range")
    offset_column = make_temp_column_name("first_slot")
    sort_hash = xxhash64(key_column, *order_columns)
    bucketed = df.withColumns(
        {
            "shard": shard_for_key(col(key_column), tree),
            bucket_column: pmod(sort_hash, math.ceil(SLOT_RANGES / len(tree))),
        }
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("shard").orderBy(bucket_column)
    )
    counts = bucketed.groupBy("shard", bucket_column).count()
    offsets = counts.select(
        "shard", bucket_column, (cumulative_count - col("count")).alias(offset_column)
    )
    bucket_window = Window.partitionBy("shard", bucket_column).orderBy(
        sort_hash, key_column, *order_columns
    )
    return (
        attach(
            bucketed,
            broadcast_if_small(offsets),
            {"shard": col("shard"), bucket_column: col(bucket_column)},
        )
        .withColumn("slot", col(offset_column) + row_number().over(bucket_window) - 1)
        .drop(bucket_column, offset_column)
    )


def write_shards(df: DataFrame, output_dir: str) -> None:
    """Write Parquet to a new directory, partitioned by shard. Each file holds a sorted, contiguous range of slots."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _build_tree_level(
    tree: Sequence[Shard], parents: Sequence[tuple], depth: int
) -> tuple[Column, list[tuple]]:
    """Return an array literal of each parent's children (name, weight and node index), and the nodes at `depth`."""
    weights = defaultdict(list)
    for shard in tree:
        weights[shard.path[:depth]].append(shard.weight)
    nodes = sorted(weights)
    children = defaultdict(list)
    for node_index, node in enumerate(nodes):
        node_hash = int.from_bytes(
            hashlib.sha256(repr(node).encode()).digest()[:7], "big"
        )
        weight = math.fsum(weights[node])
        children[node[:-1]].append(
            f"named_struct('name', {node_hash}L, 'weight', {weight!r}D, 'place', {node_index})"
        )
    return expr(_array_sql(_array_sql(children[parent]) for parent in parents)), nodes


def _array_sql(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"
