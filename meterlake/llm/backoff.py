"""N-gram language model scoring with Stupid Backoff (Brants et al., 2007), using joins instead of an in-memory model.

1. Explode: each block of documents emits its distinct n-grams of every order, with their counts in the block.
2. Count and join: the n-grams are shuffled by hash partition, aggregated into that partition of the count table,
   and joined against it.
3. Sum: the counts are shuffled back to their blocks, where each word is scored and scores are summed per document.

Pre-aggregating per block prevents skew from frequent words, phrases or duplicated text. Blocks and partitions grow
in number with the corpus, not in size. Both are assigned by hash, so a retried task receives the same rows.

An n-gram's key is its partition plus 40 more bits of its hash. About one in a million collides with another n-gram
and shares its count.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    try_divide,
    xxhash64,
    zeroifnull,
)

from meterlake.llm.ngram_rows import (
    COUNTS_DDL,
    KEY_BITS,
    KEYS_DDL,
    pack_counts,
    pack_keys,
    unpack_counts,
    unpack_keys,
)
from meterlake.llm.sequences import (
    TokenizedTexts,
    lengths_to_sequence_ids,
    lengths_to_positions,
)

BLOCK_BYTES = 8 << 20

_BYTES_PER_ROW = 32
_MAX_TASKS = 100_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ADDRESS_DDL = "block int, n int, partition int"


def score_documents(
    documents: DataFrame,
    training: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each document's id, `n_words`, `log10_score` (summed over its words), `perplexity` and `n_backoffs`.

    N-gram counts come from all of `training`. If it is omitted, each document is scored leave-one-out against all
    the others, because counting its own n-grams would prevent any backoff. Duplicate documents still inflate each
    other's scores.

    A word's score is count(n-gram) / count(context) for the longest observed n-gram ending in it, multiplied by
    `backoff` for each backoff step. An out-of-vocabulary word backs off once more, to 1 / (words counted + 1). Text
    is split on ASCII whitespace and lowercased. Null or empty text has no words, a score of 0 and a null
    perplexity. Other columns are ignored. `block_bytes` is the amount of text a task holds in memory at a time.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError(
            "the order must be at least 1, and the backoff factor above 0 and at most 1"
        )
    leave_one_out = training is None
    total_bytes = _estimate_text_bytes(documents, text_column) + (
        0 if leave_one_out else _estimate_text_bytes(training, text_column)
    )
    num_partitions = max(
        math.ceil(total_bytes / block_bytes),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    if num_partitions > 1 << (64 - KEY_BITS):
        raise ValueError(
            "the corpus has more blocks than keys can tell apart; raise block_bytes"
        )
    scoring_blocks_df = _assign_blocks(
        documents, id_column, text_column, num_partitions
    )
    ngrams_df = _explode_ngrams(
        scoring_blocks_df,
        order,
        num_partitions,
        is_counted=leave_one_out,
        is_asked=True,
    )
    if not leave_one_out:
        training_blocks_df = _assign_blocks(
            training, id_column, text_column, num_partitions
        )
        ngrams_df = ngrams_df.union(
            _explode_ngrams(
                training_blocks_df,
                order,
                num_partitions,
                is_counted=True,
                is_asked=False,
            )
        )
    grouped_ngrams = _group_round_robin(ngrams_df, num_partitions, "partition", "n")
    counts_df = grouped_ngrams.applyInArrow(
        _count_and_join, f"{_ADDRESS_DDL}, {COUNTS_DDL}"
    )

    def score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _sum_per_document(
            block, counts, order, num_partitions, backoff, leave_one_out
        )

    schema = f"id {scoring_blocks_df.schema['id'].dataType.simpleString()}, n_words bigint, log10_score double, n_backoffs bigint"
    cogrouped = _group_round_robin(scoring_blocks_df, num_partitions, "block").cogroup(
        _group_round_robin(counts_df, num_partitions, "block")
    )
    scores_df = cogrouped.applyInArrow(score_block, schema)
    perplexity = F.pow(10.0, -try_divide("log10_score", "n_words")).alias("perplexity")
    return scores_df.select(
        col("id").alias(id_column), "n_words", "log10_score", perplexity, "n_backoffs"
    )


def _estimate_text_bytes(documents: DataFrame, text_column: str) -> int:
    return (
        documents.agg(
            F.sum(zeroifnull(octet_length(text_column)) + _BYTES_PER_ROW)
        ).first()[0]
        or 0
    )


def _assign_blocks(
    documents: DataFrame, id_column: str, text_column: str, num_blocks: int
) -> DataFrame:
    text = make_valid_utf8(coalesce(col(text_column), lit("")))
    block_id = pmod(xxhash64(id_column, text_column), num_blocks).cast("int")
    return documents.select(
        col(id_column).alias("id"), text.alias("text"), block_id.alias("block")
    )


def _group_round_robin(
    df: DataFrame, num_partitions: int, partition_column: str, *extra_keys: str
) -> GroupedData:
    """Group by a column of ids below `num_partitions`, assigned to tasks round-robin because hashing would cause skew."""
    return df.repartitionById(
        min(num_partitions, _MAX_TASKS), partition_column
    ).groupBy(partition_column, *extra_keys)


def _ngram_keys(
    words: TokenizedTexts, order: int, num_partitions: int
) -> Iterator[np.ndarray]:
    """For n from 0 to `order`, yield the key of the n-gram ending at each word, with its partition in the high bits.

    The empty n-gram is the context for unigrams, so its count is the total word count. An n-gram that would
    start before the beginning of its text gets a key distinct from those of complete n-grams.
    """
    word_hashes = words.hashes()
    is_first = lengths_to_positions(words.lengths) == 0
    ngram_hashes = np.zeros(len(word_hashes), np.uint64)
    yield ngram_hashes
    for n in range(1, order + 1):
        context_hashes = np.roll(ngram_hashes, 1)
        context_hashes[is_first] = n - 1
        ngram_hashes = (
            context_hashes ^ (context_hashes >> np.uint64(29))
        ) * _HASH_MULTIPLIER + word_hashes
        yield (ngram_hashes % np.uint64(num_partitions)) << np.uint64(
            KEY_BITS
        ) | ngram_hashes >> np.uint64(64 - KEY_BITS)


def _explode_ngrams(
    blocks_df: DataFrame,
    order: int,
    num_partitions: int,
    is_counted: bool,
    is_asked: bool,
) -> DataFrame:
    """Return each block's distinct n-grams and counts, sorted by key and packed into one row per order and partition."""

    def explode_block(block: pa.Table) -> pa.Table:
        tables = []
        for n, keys in enumerate(
            _ngram_keys(
                TokenizedTexts.of(block["text"].combine_chunks()), order, num_partitions
            )
        ):
            keys, counts = np.unique(keys, return_counts=True)
            partition_ids, starts = np.unique(
                (keys >> np.uint64(KEY_BITS)).astype(np.int32), return_index=True
            )
            offsets = np.append(starts, len(keys))
            group_columns = {
                "block": np.full_like(partition_ids, block["block"][0].as_py()),
                "n": np.full_like(partition_ids, n),
            }
            packed = {
                "partition": partition_ids,
                **pack_keys(keys, offsets),
                **pack_counts(counts, offsets),
            }
            tables.append(pa.table(group_columns | packed))
        return pa.concat_tables(tables)

    schema = f"{_ADDRESS_DDL}, {KEYS_DDL}, {COUNTS_DDL}"
    ngrams_df = _group_round_robin(blocks_df, num_partitions, "block").applyInArrow(
        explode_block, schema
    )
    return ngrams_df.withColumns(
        {"is_counted": lit(is_counted), "is_asked": lit(is_asked)}
    )


def _count_and_join(ngrams: pa.Table) -> pa.Table:
    """Aggregate one partition of the count table and return the totals for each `is_asked` row, in key order."""
    keys, offsets = unpack_keys(ngrams)
    counts = unpack_counts(ngrams) * np.repeat(
        ngrams["is_counted"].to_numpy(), np.diff(offsets)
    )
    key_indices = np.unique(keys, return_inverse=True)[1]
    count_table = np.bincount(key_indices, counts).astype(np.int64)
    group_columns = {name: ngrams[name] for name in ("block", "n", "partition")}
    return pa.table(
        group_columns | pack_counts(count_table[key_indices], offsets)
    ).filter(ngrams["is_asked"])


def _sum_per_document(
    block: pa.Table,
    ngram_counts: pa.Table,
    order: int,
    num_partitions: int,
    backoff: float,
    leave_one_out: bool,
) -> pa.Table:
    words = TokenizedTexts.of(block["text"].combine_chunks())
    doc_indices = lengths_to_sequence_ids(words.lengths)
    max_orders = np.minimum(lengths_to_positions(words.lengths) + 1, order).astype(
        np.int16
    )

    def iter_counts_by_order() -> Iterator[np.ndarray]:
        for n, keys in enumerate(_ngram_keys(words, order, num_partitions)):
            key_indices = np.unique(keys, return_inverse=True)[1]
            counts = unpack_counts(
                ngram_counts.filter(pc.equal(ngram_counts["n"], n)).sort_by("partition")
            )[key_indices]
            yield (
                counts - _count_occurrences(doc_indices * len(keys) + key_indices)
                if leave_one_out
                else counts
            )

    counts_by_order = iter_counts_by_order()
    context_counts = next(counts_by_order)
    frequencies = 1 / (context_counts + 1)
    matched_orders = np.zeros_like(max_orders)
    for n, counts in enumerate(counts_by_order, start=1):
        is_seen = (counts > 0) & (max_orders >= n)
        frequencies[is_seen] = counts[is_seen] / np.maximum(
            context_counts[is_seen], counts[is_seen]
        )
        matched_orders[is_seen] = n
        context_counts = np.roll(counts, 1)

    backoff_counts = np.bincount(doc_indices, max_orders - matched_orders, len(block))
    scores = np.bincount(
        doc_indices, np.log10(frequencies), len(block)
    ) + backoff_counts * math.log10(backoff)
    return pa.table(
        {
            "id": block["id"],
            "n_words": words.lengths,
            "log10_score": scores,
            "n_backoffs": backoff_counts.astype(np.int64),
        }
    )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    _, inverse_indices, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    return counts[inverse_indices]
