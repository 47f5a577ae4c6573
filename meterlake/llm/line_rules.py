"""Document quality filters: per-document text metrics and per-host boilerplate line removal.

The text is scanned once to compute metrics and line hashes. All later stages operate on the hashes.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    count_distinct,
    inline,
    lit,
    sequence,
    size,
    sort_array,
    split,
    transform,
    xxhash64,
    zeroifnull,
)

from meterlake.llm.frames import apply_text_kernel, attach, make_temp_column_name
from meterlake.operators.joins import broadcast_if_small
from meterlake.storage.scratch import materialize

WINDOW_WORDS = 3

_SYMBOLS = b"#*$%&|<>"
_WHITE_SPACE = b" \t\n\x0b\x0c\r"
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_DIGITS_TO_ZERO = bytes.maketrans(b"123456789", b"000000000")

_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_LINES_DDL = "lines array<struct<number: int, line: bigint, words: bigint>>"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for document filtering and boilerplate removal.

    A document fails the base rules if it has fewer than `min_words` words, or if more than `max_repeat_percent` of
    its words are in repeated n-grams.

    A line is boilerplate for a host if it appears in more than `max_documents` of the host's documents, or in more
    than `max_share` of them and at least `min_documents`. A document is dropped if boilerplate removal leaves no
    words, or less than `min_left_share` of its words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_documents: int = 20
    max_share: float = 0.05
    min_documents: int = 4
    min_left_share: float = 0.5


def evaluate_document_quality(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    id_column: str = "doc_id",
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Return the id, quality metrics and filter result for each row. Other columns are ignored.

    n_words, word_chars   number of words (split on ASCII whitespace) and their total code points
    n_symbols             number of characters in the set #*$%&|<>
    n_dup_lines           number of non-blank lines that duplicate an earlier line in the text
    n_repeat_words        number of words covered by a trigram that occurs more than once in the text
    base_failed           whether the text is too short or too repetitive
    removed_lines         zero-based indices of the host's boilerplate lines in the text
    n_removed_words       number of words in the removed lines
    kept                  whether the text passes the base rules and retains enough words after line removal

    Line comparison ignores case, spacing and digit values. Exact duplicates count as one document, so duplication
    alone does not turn a text into boilerplate. A null host is treated as its own host. A null text has all-zero
    metrics and fails.
    """
    results = _apply_quality_rules(
        documents, thresholds, col(id_column), text_column, host_column
    )
    return results.drop("document").withColumnRenamed("id", id_column)


def clean_documents(
    documents: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    text_column: str = "text",
    host_column: str = "source",
) -> DataFrame:
    """Return the rows that pass `evaluate_document_quality`, with boilerplate lines removed from their text."""
    removed_column = make_temp_column_name("removed")
    lines_column = make_temp_column_name("lines")
    results = _apply_quality_rules(
        documents, thresholds, lit(0), text_column, host_column
    )
    removals = (
        results.filter("kept")
        .select("document", col("removed_lines").alias(removed_column))
        .distinct()
    )
    joined = attach(
        documents,
        materialize(removals),
        {"document": _document_key(text_column, host_column)},
    )
    retained_indices = array_except(
        sequence(lit(0), size(lines_column) - 1), removed_column
    )
    return (
        joined.filter(col(removed_column).isNotNull())
        .withColumn(lines_column, split(text_column, "\n"))
        .withColumn(
            text_column,
            array_join(
                transform(retained_indices, lambda index: col(lines_column)[index]),
                "\n",
            ),
        )
        .drop(removed_column, lines_column)
    )


def _apply_quality_rules(
    documents: DataFrame,
    thresholds: QualityThresholds,
    row_id: Column,
    text_column: str,
    host_column: str,
) -> DataFrame:
    texts = documents.select(
        row_id.alias("id"),
        xxhash64(host_column).alias("host"),
        _document_key(text_column, host_column).alias("document"),
        col(text_column).alias("text"),
    )
    ddl = ", ".join([*(f"{name} bigint" for name in _METRIC_COLUMNS), _LINES_DDL])
    metrics = materialize(
        apply_text_kernel(texts, "text", ddl, _compute_batch_metrics).drop("text")
    )

    total_words = col("n_words")
    repeated_words = col("n_repeat_words")
    base_failed = (total_words < thresholds.min_words) | (
        100 * repeated_words > thresholds.max_repeat_percent * total_words
    )
    removed_words = zeroifnull("n_removed_words")
    too_few_words_left = (removed_words == total_words) | (
        total_words - removed_words < thresholds.min_left_share * total_words
    )
    return metrics.join(
        _find_boilerplate_lines(metrics, thresholds), "document", "left"
    ).select(
        "id",
        "document",
        *_METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (~base_failed & ~too_few_words_left).alias("kept"),
        coalesce("removed_lines", array().cast("array<int>")).alias("removed_lines"),
        removed_words.alias("n_removed_words"),
    )


def _find_boilerplate_lines(
    metrics: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return the boilerplate line indices and word count for each distinct document that contains boilerplate.

    Counts use partial aggregation and both joins read materialized tables, so skew from a hot host, line or text is
    handled by either a broadcast join or adaptive query execution.
    """
    host_counts = metrics.groupBy("host").agg(
        count_distinct("document").alias("host_documents")
    )
    lines = metrics.select("host", "document", inline("lines"))
    document_frequencies = lines.groupBy("host", "line").agg(
        count_distinct("document").alias("holders")
    )
    exceeds_max_documents = col("holders") > thresholds.max_documents
    meets_min_documents = col("holders") >= thresholds.min_documents
    boilerplate = (
        document_frequencies.filter(exceeds_max_documents | meets_min_documents)
        .join(broadcast_if_small(host_counts), "host")
        .filter(
            exceeds_max_documents
            | (col("holders") > thresholds.max_share * col("host_documents"))
        )
    )
    matched_lines = lines.join(
        broadcast_if_small(boilerplate.select("host", "line")),
        ["host", "line"],
        "left_semi",
    )
    removals = (
        matched_lines.select("document", "number", "words")
        .distinct()
        .groupBy("document")
    )
    return materialize(
        removals.agg(
            sort_array(collect_list("number")).alias("removed_lines"),
            F.sum("words").alias("n_removed_words"),
        )
    )


def _document_key(text_column: str, host_column: str) -> Column:
    """Return a hash key shared by exact duplicates on the same host."""
    return xxhash64(host_column, xxhash64(text_column))


def _compute_batch_metrics(texts: pa.StringArray) -> list[tuple]:
    return list(zip(*map(_compute_text_metrics, texts.cast(pa.binary()).to_pylist())))


def _compute_text_metrics(text: bytes) -> tuple:
    words = text.split()
    char_count = len(text.translate(None, _WHITE_SPACE + _CONTINUATION_BYTES))
    symbol_count = len(text) - len(text.translate(None, _SYMBOLS))
    non_blank_lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        char_count,
        symbol_count,
        len(non_blank_lines) - len(set(non_blank_lines)),
        _count_repeated_words(words),
        _hash_lines(text),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    first_seen: dict[tuple, int] = {}
    ngrams = zip(*(words[start:] for start in range(WINDOW_WORDS)))
    first_indices = np.fromiter(map(first_seen.setdefault, ngrams, count()), np.int64)
    if len(first_seen) == len(first_indices):
        return 0
    is_repeated = np.bincount(first_indices)[first_indices] > 1
    return int(np.count_nonzero(np.convolve(is_repeated, np.ones(WINDOW_WORDS))))


def _hash_lines(text: bytes) -> list[tuple[int, int, int]]:
    """Return (line index, hash, word count) for each non-blank line after normalization."""
    lines = map(
        bytes.split,
        text.decode().lower().encode().translate(_DIGITS_TO_ZERO).split(b"\n"),
    )
    return [
        (index, xxhash.xxh3_64_intdigest(b" ".join(words)) - 2**63, len(words))
        for index, words in enumerate(lines)
        if words
    ]
