"""Tests for each pipeline stage on synthetic cases, edge-case rows and empty input. All toxic text is synthetic."""

from unittest import mock

import pytest

import corpus_pipeline
from meterlake.llm import simhash
from meterlake.storage.scratch import materialize
from tests.builders import collect_multiset
from tests.llm.corpora import make_documents_df, generate_text
from tests.plans import operators


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    languages = ["aa", "bb", "cc"]
    clean = [
        (
            i,
            generate_text(80, i, languages[i % 3]),
            languages[i % 3],
            "books" if i < 30 else "web",
        )
        for i in range(150)
    ]
    unknown_language = [
        (200, "1 2 3"),
        (201, None),
        (202, " ".join(generate_text(30, 0, lang) for lang in languages)),
    ]
    toxic = [
        (300 + i, f"{generate_text(60, 300 + i)} you stupid idiot") for i in range(12)
    ]
    duplicates = [(400, clean[0][1]), (401, clean[3][1].upper())]
    corpus_dir = tmp_path_factory.mktemp("corpus")
    make_documents_df(
        spark, *clean, *unknown_language, *toxic, *duplicates
    ).write.parquet(str(corpus_dir / "documents.parquet"))
    labels_df = spark.createDataFrame(
        [(1, 0), (2, 0), (300, 1), (301, 1)], "doc_id bigint, toxic int"
    )
    labels_df.write.parquet(str(corpus_dir / "labels.parquet"))
    return str(corpus_dir)


def get_stage_outputs(spark, docs_df, corpus_dir):
    outputs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], corpus_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in outputs[:-1])
    return outputs[1:]


def test_each_stage_removes_only_expected_documents(spark, folder):
    *filtered_dfs, mixed_df, encoded_df = get_stage_outputs(
        spark, spark.read.parquet(f"{folder}/documents.parquet"), folder
    )
    retained_ids = [sorted(row.doc_id for row in df.collect()) for df in filtered_dfs]
    assert retained_ids == [
        [*range(150), *range(300, 312), 400, 401],
        [*range(150), 400, 401],
        [*range(150)],
    ]
    assert collect_multiset(mixed_df, "source") == {("books",): 90, ("web",): 60}
    assert collect_multiset(
        encoded_df.filter("n_tokens = size(token_ids) AND n_tokens >= 80"), "doc_id"
    ) == collect_multiset(mixed_df, "doc_id")
    assert collect_multiset(
        corpus_pipeline.run(spark, folder), "doc_id", "ids_sha256"
    ) == collect_multiset(encoded_df, "doc_id", "ids_sha256")


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, folder, odd_documents, name, stage):
    result_df = stage(spark, odd_documents, folder)
    assert result_df.count() > 0
    assert (
        name == "bpe_encoding"
        or collect_multiset(result_df).keys() <= collect_multiset(odd_documents).keys()
    )


def test_removes_near_duplicates_without_broadcasting_grid(spark, folder):
    docs_df = make_documents_df(spark, (1, "a b c"), (2, "A B C"), (3, "d e f"))
    with mock.patch.object(
        simhash, "component_roots", wraps=simhash.component_roots
    ) as component_roots_spy:
        assert collect_multiset(
            corpus_pipeline.remove_near_duplicates(spark, docs_df, folder), "doc_id"
        ) == {(1,): 1, (3,): 1}
    (edges_df,) = component_roots_spy.call_args.args
    assert not operators(edges_df)["BroadcastExchange"]


def test_empty_input_produces_empty_output(spark, folder, no_documents):
    assert all(df.isEmpty() for df in get_stage_outputs(spark, no_documents, folder))
