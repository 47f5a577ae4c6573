"""Test backoff scores from partitioned n-gram counts against an in-memory reference implementation."""

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from meterlake.llm.backoff import score_documents
from meterlake.llm.queries import backoff_scores
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents_df, generate_text, words_of


def count_ngrams(text, order):
    words = words_of((text or "").lower())
    return Counter(
        tuple(words[end - n : end])
        for end in range(1, len(words) + 1)
        for n in range(min(order, end) + 1)
    )


def brute_force_scores(rows, train_rows=None, order=3):
    counts, scores = Counter(), []
    for _, text, *_ in rows if train_rows is None else train_rows:
        counts.update(count_ngrams(text, order))
    for doc_id, text, *_ in rows:
        excluded_counts = count_ngrams(text, order) if train_rows is None else Counter()
        words = tuple(words_of((text or "").lower()))
        log10_score = 0.0
        n_backoffs = 0
        for end in range(1, len(words) + 1):
            ngram = words[max(0, end - order) : end]
            while ngram and counts[ngram] == excluded_counts[ngram]:
                ngram, n_backoffs = ngram[1:], n_backoffs + 1
            context_count = counts[ngram[:-1]] - excluded_counts[ngram[:-1]]
            log10_score += math.log10(
                (counts[ngram] - excluded_counts[ngram]) / context_count
                if ngram
                else 1 / (context_count + 1)
            )
        scores.append(
            (
                doc_id,
                len(words),
                n_backoffs,
                round(log10_score + n_backoffs * math.log10(0.4), 5),
            )
        )
    return Counter(scores)


def collect_scores(scores_df):
    return Counter(
        (row.doc_id, row.n_words, row.n_backoffs, round(row.log10_score, 5))
        for row in scores_df.collect()
    )


def test_score_matches_hand_computed_value(spark):
    train_df = make_documents_df(spark, (1, "a b c a b d"), (2, "b d"))
    (row,) = score_documents(
        make_documents_df(spark, (7, "A b d c z")), train_df
    ).collect()
    factors = [2 / 8, 2 / 2, 1 / 2, 0.4**2 * 1 / 8, 0.4**3 * 1 / 9]
    assert (row.n_words, row.n_backoffs) == (5, 5)
    assert row.log10_score == pytest.approx(math.log10(math.prod(factors)))
    assert row.perplexity == pytest.approx(math.prod(factors) ** (-1 / 5))


@pytest.mark.parametrize(("order", "block_bytes"), [(1, 10**6), (3, 2000), (5, 10**6)])
def test_leave_one_out_scores_match_brute_force_across_block_sizes(
    spark, order, block_bytes
):
    rows = [
        (i, "ka lo " * 200 if i % 3 == 0 else generate_text(i, i)) for i in range(90)
    ]
    scores_df = score_documents(
        make_documents_df(spark, *rows), order=order, block_bytes=block_bytes
    )
    assert collect_scores(scores_df) == brute_force_scores(rows, order=order)


def test_in_domain_text_has_lower_perplexity(spark):
    train_rows = [(i, generate_text(300, i)) for i in range(20)]
    rows = [(1, generate_text(100, 77)), (2, generate_text(100, 77, "bb"))]
    scores_df = score_documents(
        make_documents_df(spark, *rows),
        make_documents_df(spark, *train_rows),
        block_bytes=5000,
    )
    assert collect_scores(scores_df) == brute_force_scores(rows, train_rows)
    in_domain, out_of_domain = (
        row.perplexity for row in scores_df.orderBy("doc_id").collect()
    )
    assert 10 * in_domain < out_of_domain


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents):
    scores_df = score_documents(odd_documents)
    assert collect_scores(scores_df) == brute_force_scores(EDGE_CASE_ROWS)
    assert scores_df.filter("perplexity IS NULL").count() == 4
    assert collect_scores(
        score_documents(odd_documents, no_documents)
    ) == brute_force_scores(EDGE_CASE_ROWS, [])
    assert score_documents(no_documents).isEmpty()


def test_sample_scores_match_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    assert collect_scores(backoff_scores(spark, sample_dir)) == brute_force_scores(rows)
