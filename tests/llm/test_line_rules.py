"""Test quality metrics against a pure-Python reference, and per-host removal of frequent lines."""

from collections import Counter

import pyarrow.parquet as pq

from meterlake.llm.line_rules import (
    QualityThresholds,
    clean_documents,
    evaluate_document_quality,
)
from meterlake.llm.queries import quality_verdicts
from tests.builders import collect_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text, words_of

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def measures(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeat_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * len(repeat_positions) > len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
        base_failed,
    )


def test_metrics_match_hand_computed_values(spark):
    quality_df = evaluate_document_quality(
        make_documents_df(
            spark, (1, "a b c\n\n \na b c\na b c \n<é> 🚕"), (2, "x x x x")
        )
    )
    assert set(collect_multiset(quality_df, *BASE_COLUMNS)) == {
        (1, 11, 13, 2, 1, 9, True),
        (2, 4, 4, 0, 0, 4, True),
    }


def test_handles_edge_cases_and_preserves_columns(odd_documents, no_documents):
    assert collect_multiset(
        evaluate_document_quality(odd_documents), *BASE_COLUMNS
    ) == Counter(measures(*row[:2]) for row in EDGE_CASE_ROWS)
    cleaned_df = clean_documents(odd_documents)
    assert cleaned_df.columns == odd_documents.columns
    assert collect_multiset(cleaned_df, "doc_id", "text") == Counter(
        row[:2] for row in EDGE_CASE_ROWS if not measures(*row[:2])[-1]
    )
    assert (
        evaluate_document_quality(no_documents).isEmpty()
        and clean_documents(no_documents).isEmpty()
    )


def test_removes_frequent_lines_per_host_and_drops_mostly_boilerplate_documents(spark):
    boilerplate = generate_text(70, 99)
    footers = [
        "Page 1 of nine",
        "page 2 of NINE",
        " Page  3 of nine",
        "Page 4\tof nine\r",
    ]
    rows = [
        (i, f"{generate_text(60, i)}\n\n{footer}\nend{'x' * i}", "aa", None)
        for i, footer in enumerate(footers)
    ]
    rows += [
        (10 + i, f"{boilerplate}\n{generate_text(69 + i, 10 + i)}", "aa", "shop")
        for i in range(4)
    ]
    rows += [
        (20, f"{generate_text(60, 20)}\nPage 1 of nine\n{boilerplate}", "aa", "blog")
    ]
    thresholds = QualityThresholds(max_documents=3, max_share=1)
    documents_df = make_documents_df(spark, *rows)

    results = {
        row.doc_id: (row.removed_lines, row.kept)
        for row in evaluate_document_quality(documents_df, thresholds).collect()
    }
    assert results == {
        **dict.fromkeys(range(4), ([2], True)),
        10: ([0], False),
        **dict.fromkeys(range(11, 14), ([0], True)),
        20: ([], True),
    }
    cleaned = dict(
        clean_documents(documents_df, thresholds).select("doc_id", "text").collect()
    )
    assert (cleaned[1], cleaned[11], cleaned[20]) == (
        f"{generate_text(60, 1)}\n\nendx",
        generate_text(70, 11),
        rows[-1][1],
    )
    assert 10 not in cleaned


def test_document_frequency_counts_exact_duplicates_and_repeated_lines_once(spark):
    rows = [(i, generate_text(60, 0)) for i in range(30)] + [
        (30, generate_text(200, 1) + "\nagain" * 30)
    ]
    assert collect_multiset(
        evaluate_document_quality(make_documents_df(spark, *rows)),
        "n_removed_words",
        "kept",
    ) == {(0, True): 31}


def test_removes_lines_above_share_threshold_on_small_host(spark):
    rows = [
        (
            i,
            f"{generate_text(60, i)}\n{'Welcome' if i % 100 < 4 else ''}",
            "aa",
            str(i < 100),
        )
        for i in range(110)
    ]
    assert set(
        collect_multiset(
            evaluate_document_quality(make_documents_df(spark, *rows)).filter(
                "n_removed_words > 0"
            ),
            "doc_id",
        )
    ) == {(doc_id,) for doc_id in range(100, 104)}


def test_sample_metrics_match_reference_and_most_valid_documents_are_retained(
    spark, sample_dir
):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    quality_df = quality_verdicts(spark, sample_dir)
    assert collect_multiset(quality_df, *BASE_COLUMNS) == Counter(
        measures(row["doc_id"], row["text"]) for row in rows
    )
    counts = collect_multiset(quality_df, "base_failed", "kept")
    assert not counts[True, True] and counts[False, True] > 50 * counts[False, False]
