"""Main text extraction from web pages using a recurrent block labeller.

Each block (see `html_blocks`) is encoded as a feature vector of its tag path and hashed words. A bidirectional LSTM
runs over a page's vectors, so every block is labelled with the full page as context. Extraction needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, make_valid_utf8, octet_length

from meterlake.llm.adam import Adam
from meterlake.llm.frames import apply_text_kernel, bounded_sample
from meterlake.llm.html_blocks import MARKUP_FLAGS, Block, parse_blocks
from meterlake.llm.html_examples import (
    Example,
    SyntheticPageGenerator,
    label_from_markup,
)
from meterlake.llm.lstm import BidirectionalLstm
from meterlake.llm.sequences import (
    TokenizedTexts,
    lengths_to_offsets,
    lengths_to_sequence_ids,
)

WORD_BUCKETS = 32

_MAX_TRAINING_PAGE_LENGTH = 300
_BATCH_SIZE = 32
_SLICE_BYTES = 1 << 20


def fit_block_labeller(
    pages: DataFrame,
    max_sample_pages: int = 250,
    max_page_bytes: int = 100_000,
    layouts: int = 1500,
    epochs: int = 8,
    id_column: str = "page_id",
    html_column: str = "html",
) -> BidirectionalLstm:
    """Train a block labeller on sampled and synthetic pages.

    Uses at most `max_sample_pages` pages of up to `max_page_bytes` each, plus `layouts` synthetic pages generated
    from their words. See `html_examples` for how labels are derived. If the table is empty, the labeller is trained
    on synthetic pages only.
    """
    sample = bounded_sample(pages, id_column, max_sample_pages).filter(
        octet_length(html_column) <= max_page_bytes
    )
    parsed = [
        parse_blocks(html)
        for (html,) in sorted(
            set(sample.select(make_valid_utf8(html_column)).collect())
        )
    ]
    generator = SyntheticPageGenerator(
        [word for blocks in parsed for block in blocks for word in block.text.split()]
    )
    examples = [
        label_from_markup(blocks)
        for blocks in parsed
        if len(blocks) <= _MAX_TRAINING_PAGE_LENGTH
    ]
    return train_labeller(
        [*filter(None, examples), *(generator.example() for _ in range(layouts))],
        epochs,
    )


def train_labeller(examples: Sequence[Example], epochs: int) -> BidirectionalLstm:
    rng = np.random.default_rng(0)
    lengths = np.array([len(blocks) for blocks, _ in examples])
    features = build_block_features(
        [block for blocks, _ in examples for block in blocks]
    )
    labels = np.concatenate([labels for _, labels in examples], dtype=np.float32)
    rows_by_page = np.split(np.arange(len(labels)), lengths_to_offsets(lengths)[1:-1])

    labeller = BidirectionalLstm(features.shape[1], rng)
    optimizer = Adam(labeller.weights, rate=0.015)
    for _ in range(epochs):
        for batch in np.array_split(
            rng.permutation(len(examples)), max(1, len(examples) // _BATCH_SIZE)
        ):
            rows = np.concatenate([rows_by_page[page] for page in batch])
            optimizer.step(
                labeller.gradients(features[rows], lengths[batch], labels[rows])
            )
        optimizer.rate *= 0.75
    return labeller


def extract_main_text(
    pages: DataFrame, labeller: BidirectionalLstm, html_column: str = "html"
) -> DataFrame:
    """Add `text` (the full page's main content blocks in order, one per line) and `n_chars` (its code point count).

    Null pages and pages with no main content produce an empty string.
    """
    extracted = apply_text_kernel(
        pages,
        html_column,
        "text string",
        lambda batch: [extract_main_text_batch(batch, labeller)],
        _SLICE_BYTES,
    )
    return extracted.withColumn("n_chars", length("text").cast("bigint"))


def extract_main_text_batch(
    pages: pa.StringArray, labeller: BidirectionalLstm
) -> list[str]:
    blocks_by_page = [parse_blocks(html) for html in pages.to_pylist()]
    lengths = np.fromiter(map(len, blocks_by_page), np.int64)
    is_main = (
        labeller.probabilities(
            build_block_features(list(chain.from_iterable(blocks_by_page))), lengths
        )
        >= 0.5
    )
    masks_by_page = np.split(is_main, lengths_to_offsets(lengths)[1:-1])
    return [
        "\n".join(block.text for block in compress(blocks, mask))
        for blocks, mask in zip(blocks_by_page, masks_by_page)
    ]


def build_block_features(blocks: Sequence[Block]) -> np.ndarray:
    """Encode each block's path and leaf markup flags, hashed term frequencies, size, link density and DOM position."""
    markup_flags = np.array(
        [(block.path, block.leaf) for block in blocks], np.int64
    ).reshape(-1, 2, 1)
    tag_features = (markup_flags >> np.arange(len(MARKUP_FLAGS)) & 1).reshape(
        -1, 2 * len(MARKUP_FLAGS)
    )

    words = TokenizedTexts.of(pa.array([block.text for block in blocks], pa.string()))
    flat_indices = lengths_to_sequence_ids(words.lengths) * WORD_BUCKETS + (
        words.hashes() % np.uint64(WORD_BUCKETS)
    ).astype(np.int64)
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)

    depth, levels_ascended, link_density = (
        np.array([block[-3:] for block in blocks], float).reshape(-1, 3).T
    )
    position_features = [
        np.log1p(depth) / 2,
        levels_ascended > 1,
        levels_ascended > 2,
        levels_ascended > 3,
    ]
    size = np.minimum(np.log1p(words.lengths), 5) / 3
    return np.column_stack(
        [
            tag_features,
            bucket_counts / words.lengths[:, None],
            size,
            link_density,
            *position_features,
        ]
    ).astype(np.float32)
