"""Test the DataFrame and sequence utilities shared by the corpus operators."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import lit, repeat

from meterlake.llm.frames import apply_text_kernel, bounded_sample
from meterlake.llm.sequences import (
    PackedSequenceOrder,
    TokenizedTexts,
    lengths_to_offsets,
)
from tests.builders import collect_multiset
from tests.llm.corpora import EDGE_CASE_ROWS, words_of


def test_kernel_receives_whole_texts_in_bounded_batches(spark):
    df = spark.range(20, numPartitions=1).select(
        "id", repeat(lit("x"), 10).alias("text"), lit(0).alias("SEEN")
    )
    result_df = apply_text_kernel(
        df,
        "text",
        "seen int",
        lambda texts: [[pc.sum(pc.utf8_length(texts)).as_py()] * len(texts)],
        40,
    )
    assert result_df.columns == ["id", "text", "seen"]
    assert collect_multiset(result_df, "seen") == {(40,): 20}


def test_kernel_handles_invalid_utf8(spark):
    # The input is intentionally invalid UTF-8.
    df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        apply_text_kernel(
            df, "text", "copy string", lambda texts: [texts.to_pylist()]
        ).first()["copy"]
        == "a\ufffdb"
    )


def test_bounded_sample_respects_limit_regardless_of_duplicates_or_partitioning(spark):
    df = spark.range(5000)
    sample = collect_multiset(bounded_sample(df, "id", 100))
    assert (
        len(sample) == 100
        and collect_multiset(bounded_sample(df.repartition(7), "id", 100)) == sample
    )
    assert bounded_sample(df, "id", 5000).count() == 5000
    assert bounded_sample(df.selectExpr("id % 3 AS id"), "id", 2000).count() <= 2000


def test_splits_words_on_ascii_whitespace_only():
    texts = [text or "" for _, text, *_ in EDGE_CASE_ROWS] + [" a  b\x1cc\u2003d "]
    tokenized = TokenizedTexts.of(pa.array(["left out", *texts]).slice(1))
    decoded = np.split(
        np.array(tokenized.vocabulary.to_pylist(), object)[tokenized.codes],
        lengths_to_offsets(tokenized.lengths)[1:-1],
    )
    assert list(map(list, decoded)) == list(map(words_of, texts))


def test_packed_order_supports_bidirectional_recurrence():
    lengths = np.array([2, 0, 4, 1, 4])
    values = np.arange(1, 12)
    order = PackedSequenceOrder(lengths)
    sums = order.arrange(values, values)
    state = np.zeros((2, 5), int)
    for positions, batch_size in order.steps():
        sums[:, positions] = state = state[:, :batch_size] + sums[:, positions]
    forward, backward = order.restore(sums)
    assert forward.tolist() == [1, 3, 3, 7, 12, 18, 7, 8, 17, 27, 38]
    assert backward.tolist() == [3, 2, 18, 15, 11, 6, 7, 38, 30, 21, 11]
