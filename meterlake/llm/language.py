"""Word-level language identification with support for code-switched text.

Training labels are document-level, so the CRF (see `crf`) is trained on synthetic code-switched texts built by
concatenating word spans from those documents. Inference requires no shuffle.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    length,
    lit,
    make_valid_utf8,
    substring,
)

from meterlake.llm.adam import Adam
from meterlake.llm.crf import WordCrf, normalize_words
from meterlake.llm.frames import apply_text_kernel, make_temp_column_name, uniform
from meterlake.llm.sequences import (
    TokenizedTexts,
    to_list_array,
    lengths_to_offsets,
    lengths_to_sequence_ids,
    lengths_to_positions,
)
from meterlake.operators.ranks import top_k_per_group

UNDETERMINED = "und"
MAX_LANGUAGES = 200
LEXICON_WORDS = 300

_BATCH_SIZE = 48
_SPANS_PER_TEXT = 3
_MEAN_SPAN_WORDS = 20
_RESULT_DDL = "lang_pred string, score double, spans array<struct<lang: string, first_word: int, n_words: int>>"


@dataclass(frozen=True)
class LanguageModel:
    languages: Sequence[str]
    field: WordCrf

    def label(self, texts: pa.StringArray) -> tuple[pa.Array, np.ndarray, pa.ListArray]:
        """Return each text's dominant language, the fraction of words in that language, and its monolingual spans."""
        tokens = TokenizedTexts.of(texts)
        normalized_vocab = normalize_words(tokens.vocabulary)
        marginals = self.field.marginals(tokens, normalized_vocab)
        text_ids = lengths_to_sequence_ids(tokens.lengths)
        has_letter = (pc.binary_length(normalized_vocab).to_numpy() > 0)[tokens.codes]
        expected_counts = np.stack(
            [
                np.bincount(text_ids, column * has_letter, len(texts))
                for column in marginals.T
            ]
        )
        totals = expected_counts.sum(axis=0)
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        dominant_labels = np.where(
            totals > 0, expected_counts.argmax(axis=0), len(self.languages)
        )

        labels = np.where(
            totals[text_ids] > 0, marginals.argmax(axis=1), len(self.languages)
        )
        positions = lengths_to_positions(tokens.lengths)
        starts = np.flatnonzero((positions == 0) | (labels != np.roll(labels, 1)))
        spans = pa.StructArray.from_arrays(
            [
                lang_codes.take(labels[starts]),
                positions[starts],
                np.diff(starts, append=len(labels)),
            ],
            ["lang", "first_word", "n_words"],
        )
        spans_by_text = to_list_array(
            spans, np.searchsorted(starts, lengths_to_offsets(tokens.lengths))
        )
        return (
            lang_codes.take(dominant_labels),
            expected_counts.max(axis=0) / np.where(totals > 0, totals, 1),
            spans_by_text,
        )


def fit_language_model(
    labelled_df: DataFrame,
    documents_per_language: int = 800,
    excerpt_chars: int = 1200,
    steps: int = 120,
    text_column: str = "text",
    lang_column: str = "lang",
) -> LanguageModel:
    """Train on up to `documents_per_language` distinct texts per language, using one excerpt from each.

    Rows with a null language or no letters are ignored. If no rows remain, the model predicts `und` for every
    text. The sample and the model are deterministic and independent of row order.
    """
    words_by_language = _sample_words(
        labelled_df, documents_per_language, excerpt_chars, text_column, lang_column
    )
    languages = sorted(words_by_language)
    corpora = [words_by_language[language] for language in languages]
    crf = WordCrf([_build_lexicon(words) for words in corpora] or [[]])
    optimiser = Adam(crf.weights, rate=0.05)
    rng = np.random.default_rng(0)
    for _ in range(steps if len(languages) > 1 else 0):
        optimiser.step(crf.gradients(*_generate_code_switched_texts(corpora, rng)))
    return LanguageModel(languages or [UNDETERMINED], crf)


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred`, `score` and `spans` columns, computed solely from each row's full text.

    `lang_pred` is the language with the highest expected word count (ties are broken alphabetically), and `score` is
    its fraction of the words. Both ignore words without letters. `spans` lists runs of consecutive words with the same
    most likely language, using 0-based word indices. Null texts and texts without letters get `und` with score 0.
    """
    return apply_text_kernel(documents, text_column, _RESULT_DDL, model.label)


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Keep rows whose dominant language covers at least a `min_score` fraction of the words. No columns are added."""
    score_column = make_temp_column_name("score")
    scored_df = apply_text_kernel(
        documents,
        text_column,
        f"{score_column} double",
        lambda texts: [model.label(texts)[1]],
    )
    return scored_df.filter(
        (col(score_column) > 0) & (col(score_column) >= min_score)
    ).drop(score_column)


def _sample_words(
    labelled_df: DataFrame,
    max_docs: int,
    excerpt_chars: int,
    text_column: str,
    lang_column: str,
) -> dict[str, list[str]]:
    df = labelled_df.select(
        col(lang_column).cast("string").alias("lang"), col(text_column).alias("text")
    )
    df = df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    counts = df.groupBy("lang").count().take(MAX_LANGUAGES + 1)
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang_column} has more than {MAX_LANGUAGES} values")
    if not counts:
        return {}
    oversample_fractions = create_map(
        *(
            lit(value)
            for lang, count in counts
            for value in (lang, 2 * max_docs / count)
        )
    )
    max_offset = greatest(length("text") - excerpt_chars, lit(0))
    start = (uniform(col("text"), lit("start")) * max_offset).cast("int") + 1
    excerpts = (
        df.withColumn("draw", uniform(col("text")))
        .filter(col("draw") < oversample_fractions[col("lang")])
        .select(
            "lang",
            "draw",
            make_valid_utf8(substring("text", start, excerpt_chars)).alias("excerpt"),
        )
        .distinct()
    )
    words_by_language = defaultdict(list)
    for row in sorted(
        top_k_per_group(excerpts, ["lang"], [col("draw")], max_docs, "rank").collect()
    ):
        words_by_language[row["lang"]] += row["excerpt"].split()
    return {language: words for language, words in words_by_language.items() if words}


def _build_lexicon(words: Sequence[str]) -> list[str]:
    counts = Counter(filter(None, normalize_words(pa.array(words)).to_pylist()))
    return [word for word, _ in counts.most_common(LEXICON_WORDS)]


def _generate_code_switched_texts(
    corpora: Sequence[Sequence[str]], rng: np.random.Generator
) -> tuple[TokenizedTexts, np.ndarray]:
    """Concatenate word spans from random languages and return the texts with per-word language labels."""
    texts, labels = [], []
    for _ in range(max(_BATCH_SIZE, 4 * len(corpora))):
        words = []
        for language in rng.integers(len(corpora), size=_SPANS_PER_TEXT):
            start = rng.integers(len(corpora[language]))
            span = corpora[language][
                start : start + rng.geometric(1 / _MEAN_SPAN_WORDS)
            ]
            words += span
            labels += [language] * len(span)
        texts.append(" ".join(words))
    return TokenizedTexts.of(pa.array(texts)), np.array(labels)
