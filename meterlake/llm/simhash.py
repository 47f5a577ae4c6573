"""Near-duplicate detection with SimHash, using a segment-popcount embedding to generate candidate pairs.

Each fingerprint maps to a point whose coordinates are the popcounts of its segments. Flipping a bit changes one
coordinate by one, so the Manhattan distance between two points never exceeds the Hamming distance between their
fingerprints. A range join on the grid therefore finds every match, and an exact Hamming distance check removes
the false positives. Exact duplicates share a fingerprint, which enters the join only once.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    shiftleft,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from meterlake.llm.components import component_roots
from meterlake.llm.frames import apply_text_kernel, make_temp_column_name
from meterlake.operators.ranks import top_k_per_group
from meterlake.storage.scratch import materialize

HASH_SEED = 42
BITS = 64

_HASHES_AT_ONCE = 1 << 15


def with_fingerprints(
    documents: DataFrame, shingle_words: int = 3, text_column: str = "text"
) -> DataFrame:
    """Add `fingerprint` (bigint), the SimHash formed by a bitwise majority vote over the XXH64 shingle hashes.

    Shingles are sequences of `shingle_words` words, ASCII-lowercased and space-joined; duplicates are counted.
    A shorter text forms a single shingle. Null texts and texts with no words get fingerprint 0.
    """

    def fingerprint_batch(texts: pa.StringArray) -> list[list[int]]:
        return [
            [
                _compute_simhash(text, shingle_words)
                for text in texts.cast(pa.binary()).to_pylist()
            ]
        ]

    return apply_text_kernel(
        documents, text_column, "fingerprint bigint", fingerprint_batch
    )


def find_similar_pairs(
    fingerprints: DataFrame, max_distance: int, segment_bits: int = 2
) -> DataFrame:
    """Return pairs (`low`, `high`) of distinct `fingerprint` values within Hamming distance `max_distance`.

    Two points within that Manhattan distance share a grid cell within half the distance of each. Each point is
    therefore exploded to its neighbouring cells, with the cell as the join key; a pair appears once per shared
    cell. Two-bit segments yield under one false positive per point even among 10^10 unrelated texts, at a cost
    of about 50 cells per point for a distance of 2. Wider segments need fewer cells.
    """
    if max_distance < 0 or segment_bits not in (2, 4, 8, 16):
        raise ValueError(
            "the distance must be 0 or more, and segments 2, 4, 8 or 16 bits wide"
        )
    points = fingerprints.select(
        "fingerprint",
        _segment_popcounts(col("fingerprint"), segment_bits).alias("cell"),
    )
    left = _explode_neighbour_cells(
        points, (max_distance + 1) // 2, segment_bits
    ).withColumnRenamed("fingerprint", "low")
    right = _explode_neighbour_cells(
        points, max_distance // 2, segment_bits
    ).withColumnRenamed("fingerprint", "high")
    # Force a sort-merge join: Spark estimates size before the explode and would otherwise broadcast a large side.
    candidates = left.join(right.hint("merge"), "cell")
    return candidates.filter(
        f"low < high AND bit_count(low ^ high) <= {max_distance}"
    ).drop("cell")


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Texts with no words are matched like any others. Duplicate rows are preserved. `component_id` is null only if
    every id in the component is null. Other columns are ignored.
    """
    members = _assign_components(
        documents, shingle_words, max_distance, id_column, text_column
    )
    components = members.groupBy("root").agg(
        F.min("identity.id").alias("component_id"), count("*").alias("rows")
    )
    # Most rows are singletons and use their own id. Exclude them so Spark cannot broadcast a corpus-sized lookup.
    component_ids = materialize(components.filter("rows > 1").drop("rows"))
    component_id = coalesce("component_id", "identity.id").alias("component_id")
    return members.join(component_ids, "root", "left").select(
        col("identity.id").alias(id_column), "fingerprint", component_id
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per component, the one with the smallest id, even with null ids or duplicate rows."""
    members = _assign_components(
        documents, shingle_words, max_distance, id_column, text_column
    )
    key_column = make_temp_column_name("identity")
    rank_column = make_temp_column_name("copy")
    min_key = F.min(struct(col("identity.id").isNull(), "identity"))["identity"]
    # A string join key needs no cast, so the join can reuse the shuffle from the deduplication step.
    keys_to_keep = (
        members.groupBy("root")
        .agg(to_json(min_key).alias(key_column))
        .select(key_column)
    )
    keyed = documents.withColumn(
        key_column, to_json(_document_key(id_column, text_column))
    )
    deduplicated = top_k_per_group(
        keyed, [key_column], [col(id_column)], 1, rank_column
    )
    return deduplicated.join(keys_to_keep, key_column, "left_semi").drop(
        key_column, rank_column
    )


def _assign_components(
    documents: DataFrame,
    shingle_words: int,
    max_distance: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each row's `identity`, `fingerprint` and `root`, the smallest fingerprint in its component."""
    texts = documents.select(
        _document_key(id_column, text_column).alias("identity"),
        col(text_column).alias("text"),
    )
    fingerprints = materialize(with_fingerprints(texts, shingle_words).drop("text"))
    roots = component_roots(
        find_similar_pairs(fingerprints.select("fingerprint").distinct(), max_distance)
    )
    members = fingerprints.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return members.withColumn("root", coalesce("root", "fingerprint"))


def _document_key(id_column: str, text_column: str) -> Column:
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("text_hash"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _HASHES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _segment_popcounts(fingerprint: Column, segment_bits: int) -> Column:
    """Pack all coordinates into one bigint by replacing each segment with its popcount."""
    # Count the top segment separately, because a carry into the sign bit would overflow.
    top_offset = BITS - segment_bits
    lsb_mask = sum(1 << start for start in range(0, top_offset, segment_bits))
    lower_counts = sum(
        shiftrightunsigned(fingerprint, bit).bitwiseAND(lsb_mask)
        for bit in range(segment_bits)
    )
    return lower_counts.bitwiseOR(
        shiftleft(
            bit_count(shiftrightunsigned(fingerprint, top_offset)).cast("bigint"),
            top_offset,
        )
    )


def _explode_neighbour_cells(
    points: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Explode each fingerprint into one row per `cell` within Manhattan distance `radius` of its own cell."""
    moves = [(0, 0)] + [
        (start, step) for start in range(0, BITS, segment_bits) for step in (-1, 1)
    ]
    moves_sql = ", ".join(
        f"struct({start} AS start, {step} AS step)" for start, step in moves
    )
    coordinate = f"(shiftrightunsigned(cell, start) & {(1 << segment_bits) - 1})"
    for _ in range(radius):
        points = (
            points.selectExpr("fingerprint", "cell", f"inline(array({moves_sql}))")
            .filter(f"{coordinate} + step BETWEEN 0 AND {segment_bits}")
            .selectExpr(
                "fingerprint",
                f"cell ^ shiftleft({coordinate} ^ ({coordinate} + step), start) AS cell",
            )
        )
    return points.distinct() if radius > 1 else points
