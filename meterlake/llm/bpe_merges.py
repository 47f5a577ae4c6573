"""Vectorized BPE merging for batches of words."""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from functools import cached_property

import numpy as np
import pandas as pd

from meterlake.llm.sequences import lengths_to_offsets, lengths_to_positions

SHORT_WORD_BYTES = 96

_NO_MERGE = np.iinfo(np.int32).max


class Merges:
    """A tokenizer's merge rules as (left id, right id, merged id), highest priority first."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._pairs = left << 32 | right
        self._merged = merged.astype(np.int32)

    def apply(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge a flat array of `symbols`, split into words by `lengths`; return the tokens and new word lengths."""
        symbols = symbols.copy()
        starts = lengths_to_offsets(lengths)[:-1]
        merged_lengths = lengths.copy()
        self._merge_short_words(symbols, starts, merged_lengths)
        for word_index in np.flatnonzero(lengths > SHORT_WORD_BYTES):
            start = starts[word_index]
            tokens = self._merge_long_word(
                symbols[start : start + lengths[word_index]].tolist()
            )
            symbols[start : start + len(tokens)], merged_lengths[word_index] = (
                tokens,
                len(tokens),
            )
        return (
            symbols[lengths_to_positions(lengths) < np.repeat(merged_lengths, lengths)],
            merged_lengths,
        )

    def _merge_short_words(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge short words in place, writing each result at the word's start in `tokens` and updating `lengths`.

        Each word has a row in `symbols` and a row in `ranks`, which holds the merge rank of each symbol paired with
        the next. Every iteration merges the lowest-ranked pair in each row and recomputes the two adjacent ranks.
        This shortens the rows by one, and words whose original length equals the new width are added to the batch.
        """
        max_width = int(lengths[lengths <= SHORT_WORD_BYTES].max(initial=0))
        active_words = np.empty(0, np.int64)
        symbols = ranks = np.empty((0, max_width), np.int32)
        for width in range(max_width, 0, -1):
            columns = np.arange(width)
            new_words = np.flatnonzero(lengths == width)
            new_symbols = tokens[starts[new_words, None] + columns]
            new_ranks = np.full_like(new_symbols, _NO_MERGE)
            new_ranks[:, :-1] = self._ranks(new_symbols[:, :-1], new_symbols[:, 1:])
            active_words = np.append(active_words, new_words)
            symbols, ranks = np.vstack([symbols, new_symbols]), np.vstack(
                [ranks, new_ranks]
            )

            merge_pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(active_words)), merge_pos]
            done = min_ranks == _NO_MERGE
            (
                tokens[starts[active_words[done], None] + columns],
                lengths[active_words[done]],
            ) = (symbols[done], width)

            keep_mask = (columns != merge_pos[:, None]) & ~done[:, None]
            active_words, merge_pos = active_words[~done], merge_pos[~done]
            symbols, ranks = (
                values[keep_mask].reshape(len(active_words), width - 1)
                for values in (symbols, ranks)
            )
            symbols[np.arange(len(active_words)), merge_pos] = self._merged[
                min_ranks[~done]
            ]
            for pair_pos in (merge_pos - 1, merge_pos):
                rows = np.flatnonzero((pair_pos >= 0) & (pair_pos < width - 2))
                ranks[rows, pair_pos[rows]] = self._ranks(
                    symbols[rows, pair_pos[rows]], symbols[rows, pair_pos[rows] + 1]
                )

    def _merge_long_word(self, symbols: list[int]) -> list[int]:
        """Merge one long word using a min-heap, because repeated scanning is quadratic in the word's length."""
        end, tombstone = len(symbols), -1
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))

        def get_pair_rank(pos: int) -> int:
            if pos < 0 or symbols[pos] == tombstone or next_pos[pos] == end:
                return _NO_MERGE
            return self._rank_of_pair.get(
                symbols[pos] << 32 | symbols[next_pos[pos]], _NO_MERGE
            )

        heap = sorted((get_pair_rank(pos), pos) for pos in range(end))
        while heap[0][0] != _NO_MERGE:
            rank, pos = heapq.heappop(heap)
            if rank == get_pair_rank(pos):
                symbols[pos], symbols[next_pos[pos]] = (
                    int(self._merged[rank]),
                    tombstone,
                )
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for pair_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_pair_rank(pair_pos), pair_pos))
        return [symbol for symbol in symbols if symbol != tombstone]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, ranks = self._rank_index
        return ranks[
            pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        ].reshape(left.shape)

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    @cached_property
    def _rank_index(self) -> tuple[pd.Index, np.ndarray]:
        """The pair index and its ranks. Unknown pairs map to index -1, which holds the `_NO_MERGE` sentinel."""
        ranks = np.array([*self._rank_of_pair.values(), _NO_MERGE], np.int32)
        return pd.Index(list(self._rank_of_pair), dtype="int64"), ranks
