"""Toxicity scoring with weak supervision.

1. Known labels, if any, extend the labelling functions (see `voters`) with lexicons in the corpus's languages.
2. The labelling functions run on all documents. Only vote pattern counts are collected to fit a label model.
3. A linear classifier over terms is trained on the posterior labels. It generalizes to terms that co-occur with
   those of the labelling functions, and is the only model used for scoring.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from meterlake.llm.adam import Adam, sigmoid
from meterlake.llm.frames import (
    apply_text_kernel,
    bounded_sample,
    make_temp_column_name,
)
from meterlake.llm.label_model import LabelModel
from meterlake.llm.terms import TermSample, find_terms, select_discriminative_terms
from meterlake.llm.voters import LabellingFunctions, learn_lexicons
from meterlake.operators.joins import broadcast_if_small
from meterlake.storage.scratch import materialize

MAX_VOTERS = 20

_TRAINING_STEPS = 300
_DROPOUT_RATE = 0.5
_REGULARIZATION_STRENGTH = 0.01


@dataclass(frozen=True)
class TermClassifier:
    """Logistic regression on binary term presence, so a term's contribution does not depend on text length."""

    terms: Sequence[str]
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, sample: TermSample) -> TermClassifier:
        """Train with 50% term dropout so the model does not rely only on terms known to the labelling functions."""
        weights = np.zeros(len(sample.terms))
        bias = np.full(1, -2.0)
        optimiser = Adam({"terms": weights, "bias": bias}, rate=0.15)
        rng = np.random.default_rng(0)
        for _ in range(_TRAINING_STEPS):
            keep_mask = rng.random(len(sample.term), np.float32) >= _DROPOUT_RATE
            text_ids = sample.text[keep_mask]
            term_ids = sample.term[keep_mask]
            errors = (
                sigmoid(
                    bias + np.bincount(text_ids, weights[term_ids], len(sample.labels))
                )
                - sample.labels
            )
            gradient = (
                np.bincount(term_ids, errors[text_ids], len(weights))
                + _REGULARIZATION_STRENGTH * weights
            )
            optimiser.step({"terms": gradient, "bias": errors.sum()})
        return cls(sample.terms, weights, float(bias[0]))

    def score(self, texts: pa.StringArray) -> np.ndarray:
        text_ids, term_ids, _ = find_terms(texts, pa.array(self.terms, pa.string()))
        return sigmoid(
            self.bias + np.bincount(text_ids, self.weights[term_ids], len(texts))
        )


@dataclass(frozen=True)
class ToxicityModel:
    voters: LabellingFunctions
    label_model: LabelModel
    classifier: TermClassifier

    def voter_accuracies(self) -> dict[str, float]:
        return dict(zip(self.voters.polarities, self.label_model.accuracies().tolist()))


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame | None = None,
    labelling_fns: LabellingFunctions | None = None,
    sample_rows: int = 20_000,
    max_terms: int = 4_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Fit a model from labelling function votes on all `documents` and optional `labels` (id, 0 or 1) for a subset.

    Lexicons are learned from at most `sample_rows` labelled documents. The classifier is trained on at most
    `sample_rows` of all documents and their `max_terms` most discriminative terms. Null labels are ignored, and
    duplicate ids keep the highest label. With no documents, the model gives every text the same low score.
    """
    labelling_fns = labelling_fns or LabellingFunctions()
    texts = documents.select(col(id_column).alias("id"), col(text_column).alias("text"))
    if labels is None:
        labels = documents.limit(0).withColumn(label_column, lit(0))
    known_labels = labels.groupBy(col(id_column).alias("id")).agg(
        F.max(label_column).cast("double").alias("label")
    )
    known_labels = broadcast_if_small(known_labels.dropna())

    sampled_labels = bounded_sample(
        texts.select("id").join(known_labels, "id"), "id", sample_rows
    ).distinct()
    labelled = materialize(texts.join(broadcast_if_small(sampled_labels), "id"))
    candidates = select_discriminative_terms(
        labelled, min_precision=0.8, min_evidence=10, max_terms=max_terms
    )
    labelling_fns = replace(
        labelling_fns,
        lexicons={
            **labelling_fns.lexicons,
            **learn_lexicons(TermSample.collect(labelled, candidates)),
        },
    )

    label_model = _fit_label_model(texts, known_labels, labelling_fns)
    sample = bounded_sample(texts, "id", sample_rows)
    sample = apply_text_kernel(
        sample,
        "text",
        "posterior double",
        lambda batch: [label_model.posterior(labelling_fns.fire(batch))],
    )
    sample = materialize(
        sample.join(known_labels, "id", "left").selectExpr(
            "text", "coalesce(label, posterior) AS label"
        )
    )
    terms = {
        *select_discriminative_terms(
            sample, min_precision=0.6, min_evidence=8, max_terms=max_terms
        ),
        *labelling_fns.terms,
    }
    return ToxicityModel(
        labelling_fns,
        label_model,
        TermClassifier.fit(TermSample.collect(sample, sorted(terms))),
    )


def score_toxicity(
    documents: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add a document-level toxicity probability. Null and empty texts score the same as texts with no known terms."""
    classifier = model.classifier
    return apply_text_kernel(
        documents,
        text_column,
        f"{score_column} double",
        lambda texts: [classifier.score(texts)],
    )


def drop_toxic(
    documents: DataFrame,
    model: ToxicityModel,
    threshold: float,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that score below `threshold`, with their columns unchanged."""
    score_column = make_temp_column_name("score")
    return (
        score_toxicity(documents, model, text_column, score_column)
        .filter(col(score_column) < threshold)
        .drop(score_column)
    )


def _fit_label_model(
    texts: DataFrame, known_labels: DataFrame, labelling_fns: LabellingFunctions
) -> LabelModel:
    """Fit the label model on counts by vote pattern and known label, collecting at most 3 * 2^`MAX_VOTERS` rows."""
    polarities = np.array(list(labelling_fns.polarities.values()))
    if len(polarities) > MAX_VOTERS:
        raise ValueError(f"there may be {MAX_VOTERS} voters at most")
    bit_masks = 1 << np.arange(len(polarities))
    votes = apply_text_kernel(
        texts,
        "text",
        "pattern bigint",
        lambda batch: [labelling_fns.fire(batch) @ bit_masks],
    )
    counts = (
        votes.drop("text")
        .join(known_labels, "id", "left")
        .groupBy("pattern", "label")
        .count()
        .toArrow()
    )
    counts = counts.sort_by([("pattern", "ascending"), ("label", "ascending")])
    fired = (counts["pattern"].to_numpy()[:, None] & bit_masks) > 0
    return LabelModel.fit(
        fired, counts["count"].to_numpy(), counts["label"].to_numpy(), polarities
    )
