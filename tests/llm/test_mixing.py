"""Tests that source mixing reaches target sizes using full epochs plus weighted sampling."""

import math

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, log

from meterlake.llm.frames import uniform
from meterlake.llm.mixing import add_size_and_quality, mix_sources, explode_copies
from meterlake.llm.queries import source_mix
from tests.builders import collect_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, words_of
from tests.plans import operators, physical_plan

SIZED_DOCS_DDL = "doc_id bigint, source string, size bigint, quality double"


def compute_capped_targets(sizes, weights, max_epochs=3):
    """Cap each target at `max_epochs` epochs and redistribute the excess until all targets fit."""
    capped = set()
    while True:
        remaining_budget = sum(sizes.values()) - sum(
            max_epochs * sizes[name] for name in capped
        )
        budget_per_weight = remaining_budget / sum(
            weights[name] for name in sizes.keys() - capped
        )
        targets = {
            name: (
                max_epochs * sizes[name]
                if name in capped
                else budget_per_weight * weights[name]
            )
            for name in sizes
        }
        over_cap = {name for name in sizes if targets[name] > max_epochs * sizes[name]}
        if not over_cap:
            return targets
        capped |= over_cap


def test_assigns_weights_in_code_point_order_and_redistributes_excess(spark):
    sizes = {"B": 10, "a": 95, "b": 900, "é": 0, "🚕": 400, None: 300}
    docs_df = spark.createDataFrame(
        [(i, *source_size, 1.0) for i, source_size in enumerate(sizes.items())],
        SIZED_DOCS_DDL,
    )
    targets = dict(mix_sources(docs_df, (5, 2, 1)).select("source", "target").collect())
    assert targets == pytest.approx(
        compute_capped_targets(sizes, dict(zip(sizes, (5, 2, 1, 5, 2, 1))))
    )
    assert (targets["B"], targets["a"], targets["é"]) == (30, 285, 0)


def test_sampling_matches_sorting_each_source_by_key(spark):
    docs_df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "IF(id % 3 = 0, 'hot', string(id % 7)) AS source",
        "id % 50 AS size",
        "1 / (1 + id % 4) quality",
    )
    sampling_key = -log(uniform(col("doc_id"), lit(0))) / col("quality")
    mixed_pdf = (
        mix_sources(docs_df, (5, 2, 1)).withColumn("key", sampling_key).toPandas()
    )
    for _, source_pdf in mixed_pdf.sort_values("key").groupby("source"):
        epochs, remainder = divmod(source_pdf.target.iloc[0], source_pdf["size"].sum())
        is_sampled = source_pdf["size"].cumsum() - source_pdf["size"] / 2 <= remainder
        assert (
            source_pdf.copies.tolist()
            == (epochs + (is_sampled & (remainder > 0))).tolist()
        )
    repartitioned_df = mix_sources(docs_df.repartition(5), (5, 2, 1))
    assert dict(repartitioned_df.select("doc_id", "copies").collect()) == dict(
        zip(mixed_pdf.doc_id, mixed_pdf.copies)
    )


def test_samples_documents_in_proportion_to_quality(spark):
    docs_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "'web' source", "1 size", "IF(id % 2 = 0, .9, .3) quality"
    )
    counts = collect_multiset(
        explode_copies(mix_sources(docs_df, {"web": 1}, budget_share=0.05)).selectExpr(
            "doc_id % 2"
        )
    )
    assert counts.total() == 2000
    assert math.log(1 - counts[0,] / 20_000) / math.log(
        1 - counts[1,] / 20_000
    ) == pytest.approx(3, rel=0.12)


def test_handles_unlisted_sources_and_null_size_or_quality(spark):
    rows = [
        (1, "a", 10, None),
        (2, "a", None, math.nan),
        (3, None, 10, 0.0),
        (4, "unnamed", 1000, 1.0),
    ]
    mixed_df = mix_sources(
        spark.createDataFrame(rows, SIZED_DOCS_DDL), {"a": 1, None: 2}
    )
    assert set(collect_multiset(mixed_df, "doc_id", "copies", "taken")) == {
        (1, 3, 30),
        (2, 3, 0),
        (3, 3, 30),
        (4, 0, 0),
    }
    assert collect_multiset(explode_copies(mixed_df), "epoch") == {
        (0,): 3,
        (1,): 3,
        (2,): 3,
    }


def test_symbols_lower_quality_score(spark):
    scored_df = add_size_and_quality(
        make_documents_df(spark, (1, "plain words"), (2, "buy$$$ now!!!"), (3, None))
    )
    assert set(collect_multiset(scored_df, "size", "quality")) == {
        (2, 1.0),
        (2, 0.0),
        (0, 1.0),
    }


def test_mixes_edge_case_rows_without_shuffling_text(odd_documents, no_documents):
    mixed_df = mix_sources(add_size_and_quality(odd_documents), (5, 2, 1))
    assert sorted(row["size"] for row in mixed_df.collect()) == sorted(
        len(words_of(row[1])) for row in EDGE_CASE_ROWS
    )
    assert mixed_df.where(
        "copies BETWEEN 0 AND 3 AND taken = copies * size AND key = 'theirs'"
    ).count() == len(EDGE_CASE_ROWS)
    assert not operators(mixed_df.select("*"))["Exchange"]
    assert mix_sources(add_size_and_quality(no_documents), (5, 2, 1)).isEmpty()


def test_source_mix_approximates_targets_without_python_udfs(spark, sample_dir):
    mixed_df = source_mix(spark, sample_dir)
    assert not any(
        keyword in physical_plan(mixed_df) for keyword in ("Python", "Arrow", "Pandas")
    )
    docs_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet")
    sizes = (
        docs_pdf.text.map(words_of).map(len).groupby(docs_pdf.source).sum().to_dict()
    )
    targets = compute_capped_targets(
        sizes, {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted(sizes))}
    )
    for name, source_pdf in mixed_df.toPandas().groupby("source"):
        assert source_pdf.target.unique() == pytest.approx([targets[name]])
        assert (
            abs(source_pdf.taken.sum() - targets[name]) <= source_pdf["size"].max() / 2
        )
