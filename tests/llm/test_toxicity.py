"""Tests for weak supervision using votes of known accuracy and injected toxic terms. All toxic text is synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from meterlake.llm import corpus
from meterlake.llm.label_model import LabelModel
from meterlake.llm.queries import toxicity_scores
from meterlake.llm.terms import find_terms
from meterlake.llm.toxicity import drop_toxic, fit_toxicity_model, score_toxicity
from meterlake.llm.voters import LabellingFunctions
from tests.builders import collect_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text


def fit_label_model(vote_matrix):
    patterns, counts = np.unique(vote_matrix, axis=0, return_counts=True)
    return LabelModel.fit(
        patterns, counts, np.full(len(counts), np.nan), np.ones(vote_matrix.shape[1])
    )


@pytest.fixture(scope="module")
def votes():
    """Return true labels and votes simulated at known (clean, toxic) rates. The last labelling function is noise."""
    rng = np.random.default_rng(0)
    labels = rng.random(60_000) < 0.2
    rates = np.array(
        [
            [0.01, 0.7],
            [0.02, 0.6],
            [0.05, 0.8],
            [0.03, 0.5],
            [0.1, 0.6],
            [0.02, 0.7],
            [0.15, 0.15],
        ]
    )
    return labels, rng.random((len(labels), len(rates))) < rates.T[labels.astype(int)]


@pytest.fixture(scope="module")
def planted(spark):
    """Return documents and labels for half of them. Every tenth document contains an invented slur."""
    slurs = ["zorglub", "zorgwump", "vexpik"]
    rows = [
        (
            i,
            f"{generate_text(40, i)} {slurs[i % 3] * (i % 10 == 0)}, {generate_text(20, -i)}",
        )
        for i in range(1, 900)
    ]
    labels = [(i, int(i % 10 == 0)) for i, _ in rows[:450]] + [
        (451, None),
        (None, 1),
        (10, 1),
        (10**6, 1),
    ]
    return make_documents_df(spark, *rows), spark.createDataFrame(
        labels, "doc_id bigint, toxic int"
    )


def test_label_model_recovers_accuracies_without_labels(votes):
    labels, vote_matrix = votes
    model = fit_label_model(vote_matrix)
    np.testing.assert_allclose(
        model.accuracies(),
        [labels[vote_mask].mean() for vote_mask in vote_matrix.T],
        atol=0.05,
    )
    assert ((model.posterior(vote_matrix) > 0.5) == labels).mean() > 0.97


def test_label_model_detects_and_discounts_duplicated_noisy_labelling_function(votes):
    labels, vote_matrix = votes
    duplicated_votes = np.hstack([vote_matrix, vote_matrix[:, [-1, -1, -1]]])
    model = fit_label_model(duplicated_votes)
    assert (
        model.correlations()[:, 6, 7:].min() > 0.99
        and abs(model.correlations()[:, 0, 1]).max() < 0.1
    )
    assert ((model.posterior(duplicated_votes) > 0.5) == labels).mean() > 0.97


def test_find_terms_extracts_alphabetic_tokens_and_stems():
    text_indices, term_indices, vocabulary = find_terms(
        pa.array(["", "Ärger-los, ärger 12", "x"])
    )
    assert sorted(zip(text_indices, vocabulary.take(term_indices).to_pylist())) == [
        *[(1, term) for term in ("los", "ärge*", "ärger", "ärger*")],
        (2, "x"),
    ]


@pytest.mark.parametrize(
    ("text", "firing"),
    [
        (
            "You are such an IDIOT, pure scum.",
            {"insults", "contempt", "personal_attack", "several_terms"},
        ),
        ("SHUT UP NOW! f**k", {"dismissal", "shouting", "masked_word", "no_term"}),
        ("Thank you for the skills of Scunthorpe.", {"courtesy", "no_term"}),
    ],
)
def test_labelling_functions_fire_on_matching_text(text, firing):
    (vote_row,) = LabellingFunctions().fire(pa.array([text]))
    assert {
        name for name, fired in zip(LabellingFunctions().polarities, vote_row) if fired
    } == firing


def test_learns_new_toxic_terms_from_labels_and_detects_them_anywhere_in_text(
    spark, planted
):
    model = fit_toxicity_model(*planted, sample_rows=600)
    assert collect_multiset(drop_toxic(planted[0], model, 0.3), "doc_id") == {
        (i,): 1 for i in range(1, 900) if i % 10
    }
    long_docs_df = make_documents_df(
        spark, (1, generate_text(50_000, 0)), (2, generate_text(50_000, 0) + " Vexpik!")
    )
    assert collect_multiset(drop_toxic(long_docs_df, model, 0.3), "doc_id") == {(1,): 1}


def test_classifier_learns_terms_cooccurring_with_lexicon_terms_without_labels(spark):
    rng = random.Random(0)
    toxic_terms = ["idiot", "moron", "scum", "trash", "grimbly"]
    rows = [
        (
            i,
            " ".join(
                [generate_text(40, i), *rng.sample(toxic_terms, 3 * (i % 8 == 0))]
            ),
        )
        for i in range(800)
    ]
    model = fit_toxicity_model(make_documents_df(spark, *rows))
    assert (
        "grimbly" not in model.voters.terms
        and model.voter_accuracies()["insults"] > 0.9
    )
    unseen_df = make_documents_df(
        spark, (1, f"{generate_text(30, -1)} grimbly"), (2, generate_text(30, -1))
    )
    assert collect_multiset(drop_toxic(unseen_df, model, 0.3), "doc_id") == {(2,): 1}


def test_handles_edge_case_rows_and_empty_input(odd_documents, no_documents, planted):
    for train_df in (odd_documents, no_documents):
        model = fit_toxicity_model(train_df, planted[1])
        assert score_toxicity(odd_documents, model).filter(
            "score BETWEEN 0 AND 0.3"
        ).count() == len(EDGE_CASE_ROWS)
    assert collect_multiset(drop_toxic(odd_documents, model, 0.3)) == collect_multiset(
        odd_documents
    )
    assert score_toxicity(no_documents, model).isEmpty()


def test_held_out_labels_do_not_leak_into_training(planted, tmp_path):
    docs_df, labels_df = planted
    flipped_label = when(corpus.is_held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.write.parquet(str(tmp_path / "true" / "labels.parquet"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "flipped" / "labels.parquet")
    )
    baseline_clf, flipped_clf = (
        corpus.train_toxicity_model(docs_df, str(tmp_path / name)).classifier
        for name in ("true", "flipped")
    )
    np.testing.assert_array_equal(baseline_clf.weights, flipped_clf.weights)


def test_classifies_held_out_sample_documents(spark, sample_dir):
    labels_df = corpus.read_table(spark, sample_dir, "labels")
    confusion_matrix = collect_multiset(
        toxicity_scores(spark, sample_dir).filter("held_out").join(labels_df, "doc_id"),
        "toxic",
        "predicted",
    )
    assert (
        confusion_matrix[1, 1] > confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 30 * confusion_matrix[0, 1]
    )
