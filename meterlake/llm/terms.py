"""Term extraction and supervised term selection. Terms are lowercased letter sequences and their prefix stems.

Stems end with a wildcard: `idio*` matches any text containing a word that starts with `idio`.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    log,
    make_valid_utf8,
    xxhash64,
    zeroifnull,
)

from meterlake.llm.frames import apply_text_kernel, slice_batch
from meterlake.llm.sequences import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    lengths_to_sequence_ids,
    lengths_to_positions,
)

STEM_LENGTHS = (4, 5, 6, 7)


def find_terms(
    texts: pa.StringArray, terms: pa.StringArray | None = None
) -> tuple[np.ndarray, np.ndarray, pa.StringArray]:
    """Return the distinct (text, term) matches as two index arrays sorted by text, plus the term vocabulary.

    If `terms` is None, use every term found in the texts.
    """
    tokens = TokenizedTexts.of(texts)
    forms, word_ids = _expand_word_forms(tokens.vocabulary)
    terms = forms.unique() if terms is None else terms
    form_term_ids = pc.index_in(forms, terms).fill_null(-1).to_numpy()
    word_ids = word_ids[form_term_ids >= 0]
    form_term_ids = form_term_ids[form_term_ids >= 0]

    terms_per_word = np.bincount(word_ids, minlength=len(tokens.vocabulary))
    match_counts = terms_per_word[tokens.codes]
    indices = np.repeat(
        lengths_to_offsets(terms_per_word)[tokens.codes], match_counts
    ) + lengths_to_positions(match_counts)
    term_ids = form_term_ids[np.argsort(word_ids, kind="stable")][indices]
    pairs = np.sort(
        np.repeat(lengths_to_sequence_ids(tokens.lengths), match_counts) << 32
        | term_ids
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs >> 32, pairs & 0xFFFFFFFF, terms


@dataclass(frozen=True)
class TermSample:
    """A sample's `labels` and its sparse document-term matrix over `terms`, as `text` and `term` index arrays."""

    terms: Sequence[str]
    labels: np.ndarray
    text: np.ndarray
    term: np.ndarray

    @classmethod
    def collect(cls, sample: DataFrame, terms: Sequence[str]) -> TermSample:
        """Collect a bounded `sample` (text, label) to the driver, with texts encoded as term indices."""
        vocabulary = pa.array(terms, pa.string())

        def encode_terms(texts: pa.StringArray) -> list[pa.Array]:
            text_ids, term_ids, _ = find_terms(texts, vocabulary)
            return [
                to_list_array(
                    term_ids, np.searchsorted(text_ids, np.arange(len(texts) + 1))
                )
            ]

        encoded = apply_text_kernel(
            sample.withColumn("order", xxhash64("text")),
            "text",
            "terms array<int>",
            encode_terms,
        )
        table = encoded.select("order", "label", "terms").toArrow()
        table = table.sort_by([("order", "ascending"), ("label", "ascending")])
        term_lists = table["terms"].combine_chunks()
        text_ids = lengths_to_sequence_ids(term_lists.value_lengths().to_numpy())
        return cls(
            terms, table["label"].to_numpy(), text_ids, term_lists.flatten().to_numpy()
        )


def select_discriminative_terms(
    sample: DataFrame, min_precision: float, min_evidence: float, max_terms: int
) -> list[str]:
    """Select terms whose texts in `sample` (text, label in [0, 1]) have a mean label of at least `min_precision`.

    Terms are sorted by descending evidence: the log-likelihood ratio of that mean against the sample's base rate.
    """
    base_rate = sample.agg(avg("label")).first()[0]
    if base_rate is None or not 0 < base_rate < 1:
        return []
    partial_sums = sample.select(
        make_valid_utf8("text").alias("text"), "label"
    ).mapInArrow(_sum_labels_by_term, "term string, texts bigint, labels double")
    term_stats = partial_sums.groupBy("term").agg(
        F.sum("texts").alias("texts"), F.round(F.sum("labels"), 6).alias("labels")
    )
    rate = col("labels") / col("texts")
    kl_divergence = rate * log(rate / base_rate) + zeroifnull(
        (1 - rate) * log((1 - rate) / (1 - base_rate))
    )
    selected = term_stats.withColumn("evidence", col("texts") * kl_divergence).filter(
        (rate >= max(min_precision, base_rate)) & (col("evidence") >= min_evidence)
    )
    return [
        row["term"]
        for row in selected.orderBy(desc("evidence"), desc("term")).take(max_terms)
    ]


def _sum_labels_by_term(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_batch(batch, "text"):
            text_ids, term_ids, terms = find_terms(
                chunk["text"].cast(pa.string()).fill_null("")
            )
            label_sums = np.bincount(
                term_ids, chunk["label"].to_numpy()[text_ids], len(terms)
            ).astype(float)
            yield pa.record_batch(
                {
                    "term": terms,
                    "texts": np.bincount(term_ids, minlength=len(terms)),
                    "labels": label_sums,
                }
            )


def _expand_word_forms(vocabulary: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    """Expand the vocabulary into terms and return them with the index of each term's source word."""
    split_words = pc.split_pattern_regex(pc.utf8_lower(vocabulary), r"[^\pL\pM]+")
    tokens = split_words.flatten()
    parent_ids = split_words.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(tokens).to_numpy()
    forms = [tokens.filter(lengths > 0)]
    word_ids = [parent_ids[lengths > 0]]
    for length in STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(tokens.filter(lengths >= length), 0, length)
        forms.append(pc.binary_join_element_wise(stems, "*", ""))
        word_ids.append(parent_ids[lengths >= length])
    return pa.concat_arrays(forms), np.concatenate(word_ids)
