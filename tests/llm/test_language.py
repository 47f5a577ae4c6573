"""Test the CRF against brute-force enumeration of label sequences, and the trained model on held-out text."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from meterlake.llm import corpus
from meterlake.llm.crf import WordCrf, normalize_words
from meterlake.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from meterlake.llm.queries import document_languages
from meterlake.llm.sequences import TokenizedTexts
from tests.builders import collect_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text

LANGUAGES = ("aa", "bb", "cc")


@pytest.fixture(scope="module")
def labelled(spark):
    return make_documents_df(
        spark,
        *[
            (i, generate_text(100, i, LANGUAGES[i % 3]), LANGUAGES[i % 3])
            for i in range(100, 160)
        ],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


@pytest.fixture
def field():
    crf = WordCrf([["the"], ["der"], []])
    rng = np.random.default_rng(0)
    crf.weights = {
        name: rng.normal(0, 0.4, values.shape) for name, values in crf.weights.items()
    }
    return crf


def marginals(crf, *texts):
    tokenized = TokenizedTexts.of(pa.array(texts))
    return crf.marginals(tokenized, normalize_words(tokenized.vocabulary))


def compute_labelling_probabilities(crf, text):
    """Return the probability of every label sequence.

    A single word has no transitions, so its marginals give its normalized emission weights.
    """
    emissions = marginals(crf, *text.split())
    transitions = np.exp(crf.weights["transitions"])
    weights = {
        labels: emissions[range(len(emissions)), labels].prod()
        * transitions[labels[:-1], labels[1:]].prod()
        for labels in itertools.product(range(3), repeat=len(emissions))
    }
    return {
        labels: weight / sum(weights.values()) for labels, weight in weights.items()
    }


def test_forward_backward_matches_brute_force(field):
    texts = ["The cat, 12 der Hund", "über the"]
    expected = [
        sum(
            p * np.eye(3)[list(labels)]
            for labels, p in compute_labelling_probabilities(field, text).items()
        )
        for text in texts
    ]
    np.testing.assert_allclose(
        marginals(field, texts[0], "", texts[1]), np.vstack(expected), rtol=1e-9
    )


def test_gradients_match_finite_differences(field):
    text, labels = "the cat der Hund", (0, 0, 1, 2)
    for name, gradient in field.gradients(
        TokenizedTexts.of(pa.array([text])), np.array(labels)
    ).items():
        for index in np.argsort(-np.abs(gradient), axis=None)[:9]:
            base_loss = -np.log(compute_labelling_probabilities(field, text)[labels])
            field.weights[name].flat[index] += 1e-7
            numerical_gradient = (
                -np.log(compute_labelling_probabilities(field, text)[labels])
                - base_loss
            ) / 1e-7
            assert numerical_gradient == pytest.approx(gradient.flat[index], abs=1e-4)


def test_segments_code_switched_text_into_language_spans(spark, model):
    text = f"{generate_text(30, 1, 'aa')} 1999 {generate_text(9, 4, 'aa')} {generate_text(20, 2, 'cc')} {generate_text(35, 3, 'bb')}"
    mixed_df = make_documents_df(spark, (1, text))
    (row,) = identify_languages(mixed_df, model).collect()
    assert list(map(tuple, row.spans)) == [
        ("aa", 0, 40),
        ("cc", 40, 20),
        ("bb", 60, 35),
    ]
    assert (row.lang_pred, row.score) == ("aa", pytest.approx(39 / 94, abs=0.01))
    assert filter_by_language_score(mixed_df, model).isEmpty()


def test_learned_transitions_favour_same_language(model):
    assert model.field.weights["transitions"].argmax(axis=1).tolist() == [0, 1, 2]


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents, model):
    predictions_df = identify_languages(odd_documents, model)
    assert collect_multiset(
        predictions_df.filter("lang_pred = 'und' AND score = 0"), "doc_id"
    ) == {(i,): 1 for i in (3, 4, 5, 8, None)}
    assert predictions_df.filter("score BETWEEN 0 AND 1").count() == len(EDGE_CASE_ROWS)
    assert predictions_df.filter("doc_id = -9").first().lang_pred == "bb"
    filtered_df = filter_by_language_score(odd_documents, model, min_score=0)
    assert filtered_df.columns == odd_documents.columns and collect_multiset(
        filtered_df, "score"
    ) == {("theirs",): len(EDGE_CASE_ROWS) - 5}
    assert identify_languages(no_documents, model).isEmpty()


def test_fit_handles_edge_cases_single_language_and_empty_input(
    spark, odd_documents, no_documents
):
    assert fit_language_model(odd_documents, steps=5).languages == list(LANGUAGES)
    single_doc_df = make_documents_df(spark, (1, "word", "aa"))
    assert (
        identify_languages(single_doc_df, fit_language_model(single_doc_df))
        .first()
        .lang_pred
        == "aa"
    )
    assert (
        identify_languages(single_doc_df, fit_language_model(no_documents))
        .first()
        .lang_pred
        == "und"
    )


def test_training_ignores_held_out_rows_and_row_order(labelled):
    modified_df = labelled.withColumn(
        "lang", when(corpus.is_held_out(), "xx").otherwise(col("lang"))
    ).repartition(3)
    base_weights, modified_weights = (
        corpus.train_language_model(df).field.weights["features"]
        for df in (labelled, modified_df)
    )
    np.testing.assert_array_equal(base_weights, modified_weights)


def test_accuracy_on_held_out_sample_documents(spark, sample_dir):
    ground_truth_df = corpus.read_table(spark, sample_dir, "documents")
    held_out_df = (
        document_languages(spark, sample_dir)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
