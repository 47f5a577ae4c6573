"""Tests that SimHash fingerprints, similar pairs and duplicate groups match a brute-force reference."""

import itertools
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash

from meterlake.llm.components import component_roots
from meterlake.llm.queries import simhash_groups
from meterlake.llm.simhash import (
    find_similar_pairs,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.builders import collect_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text, words_of
from tests.plans import physical_plan


def reference_simhash(text):
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes))
        or "0",
        2,
    )


def signed(bits):
    return bits - (bits >> 63 << 64)


def find_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(1, 2), (2, 2), (2, 4), (3, 8), (4, 16)]
)
def test_finds_exactly_the_pairs_within_hamming_distance(spark, distance, segment_bits):
    rng, fingerprints = random.Random(distance), set()
    for centre in (0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(5))):
        bit_positions = [0, 1, 62, 63, *rng.sample(range(2, 62), 6)]
        fingerprints |= {
            centre ^ sum(1 << p for p in rng.sample(bit_positions, rng.randint(0, 4)))
            for _ in range(40)
        }
    expected_pairs = (
        pair
        for pair in itertools.combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    )
    fingerprints_df = spark.createDataFrame(
        [(signed(value),) for value in fingerprints], "fingerprint bigint"
    )
    assert set(
        collect_multiset(find_similar_pairs(fingerprints_df, distance, segment_bits))
    ) == {tuple(sorted(map(signed, pair))) for pair in expected_pairs}


@pytest.mark.parametrize("distance", [1, 2])
def test_aqe_does_not_broadcast_grid_cells_for_small_input(spark, distance):
    pairs_df = find_similar_pairs(
        spark.range(4).selectExpr("id % 2 AS fingerprint").distinct(), distance
    )
    assert set(pairs_df.collect()) == {(0, 1)}
    plan = physical_plan(pairs_df)
    assert "isFinalPlan=true" in plan and "Broadcast" not in plan


def test_component_root_is_smallest_node_for_chains_stars_and_cliques(spark):
    chain = random.Random(0).sample(range(-50, 50), 100)
    edges = [
        *itertools.pairwise(chain),
        *((node, 999) for node in range(100, 400)),
        (2000, 2001),
        (2000, 2001),
    ]
    edges = [
        tuple(sorted(edge))
        for edge in [*edges, *itertools.combinations(range(500, 510), 2)]
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    roots_df = component_roots(spark.createDataFrame(edges, "low bigint, high bigint"))
    assert collect_multiset(roots_df) == {
        (node, root): 1 for node, root in expected.items() if node != root
    }


def test_groups_edge_case_rows(odd_documents, no_documents):
    group_ids = [1, 1, 1, 3, 3, 3, 6, 7, 8, -9, 2**62, None, 3]
    expected = Counter(
        (row[0], signed(reference_simhash(row[1])), group_id)
        for row, group_id in zip(EDGE_CASE_ROWS, group_ids)
    )
    assert collect_multiset(group_near_duplicates(odd_documents)) == expected
    assert group_near_duplicates(no_documents).isEmpty()


def test_singletons_are_excluded_from_component_id_lookup(spark):
    singletons = [(doc_id, f"text number {doc_id}") for doc_id in range(10, 60)]
    groups_df = group_near_duplicates(
        make_documents_df(
            spark, (2, "one text twice"), (1, "one text twice"), *singletons
        )
    )
    assert collect_multiset(groups_df, "doc_id", "component_id") == Counter(
        [(1, 1), (2, 1), *((i, i) for i, _ in singletons)]
    )
    join_inputs_df = spark.read.schema("component_id bigint").parquet(
        *groups_df.inputFiles()
    )
    assert collect_multiset(join_inputs_df.dropna()) == {(1,): 1}


def test_deduplication_keeps_one_unchanged_row_per_group(odd_documents, no_documents):
    deduplicated_df = drop_near_duplicates(odd_documents)
    assert deduplicated_df.columns == odd_documents.columns
    assert collect_multiset(deduplicated_df, "doc_id") == {
        (doc_id,): 1 for doc_id in (1, 3, 6, 7, 8, -9, 2**62, None)
    }
    assert drop_near_duplicates(no_documents).isEmpty()


def test_drops_exact_and_near_duplicates_but_keeps_distinct_text_with_same_id(spark):
    text = generate_text(3000, 5)
    rows = [(doc_id, text) for doc_id in range(1, 200)] + [
        (500, text.upper() + " more"),
        (1, "something else"),
    ]
    assert collect_multiset(
        drop_near_duplicates(make_documents_df(spark, *rows)), "doc_id", "text"
    ) == {rows[0]: 1, rows[-1]: 1}


def test_text_column_is_shuffled_once(spark, no_automatic_broadcast):
    plan = physical_plan(
        drop_near_duplicates(make_documents_df(spark, (1, "a"), (2, "b")))
    )
    assert len(re.findall(r"\) Exchange\nInput .*\btext#", plan)) == 1


def test_simhash_groups_match_brute_force_on_sample_data(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    edges = [
        (a, b)
        for a, b in itertools.combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    group_ids = find_connected_components(fingerprints, edges)
    assert collect_multiset(simhash_groups(spark, sample_dir)) == {
        (i, f"{fingerprints[i]:016x}", group_ids[i]): 1 for i in fingerprints
    }
