"""Utilities for storing variable-length sequences in flat arrays, so a task can vectorize operations across them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_sequence_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each item belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def lengths_to_positions(lengths: np.ndarray) -> np.ndarray:
    """Return the position of each item within its sequence."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split on ASCII whitespace and dictionary-encoded, so each word in `vocabulary` is processed only once."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.StringArray) -> TokenizedTexts:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        is_non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = (
            words if is_non_empty.all() else words.filter(is_non_empty)
        ).dictionary_encode()
        lengths = np.diff(
            lengths_to_offsets(is_non_empty)[word_lists.offsets.to_numpy()]
        )
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    def hashes(self) -> np.ndarray:
        """Return a case-insensitive 64-bit hash of each word, in text order."""
        lowercase_words = (
            pc.utf8_lower(self.vocabulary)
            .cast(pa.binary())
            .to_numpy(zero_copy_only=False)
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercase_words),
            np.uint64,
            len(lowercase_words),
        )[self.codes]


class PackedSequenceOrder:
    """Time-major packed layout for running a bidirectional RNN over a batch of sequences.

    Items are ordered by time step, then by descending sequence length, so the sequences active at each step are a
    prefix of those active at the previous step.
    """

    def __init__(self, lengths: np.ndarray) -> None:
        self._widths = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        self._starts = lengths_to_offsets(self._widths)
        batch_indices = np.repeat(
            np.argsort(np.argsort(-lengths, kind="stable")), lengths
        )
        steps = lengths_to_positions(lengths)
        self._forward = self._starts[steps] + batch_indices
        self._backward = (
            self._starts[np.repeat(lengths, lengths) - 1 - steps] + batch_indices
        )

    def steps(self) -> Iterator[tuple[slice, int]]:
        """Yield the packed array slice and batch size for each time step."""
        for start, batch_size in zip(self._starts.tolist(), self._widths.tolist()):
            yield slice(start, start + batch_size), batch_size

    def arrange(self, forward: np.ndarray, backward: np.ndarray) -> np.ndarray:
        """Stack the forward and backward inputs, each in the packed order for its direction."""
        packed = np.empty((2, *forward.shape), forward.dtype)
        packed[0][self._forward], packed[1][self._backward] = forward, backward
        return packed

    def restore(self, packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Unpack the forward and backward results into the original item order."""
        return packed[0].take(self._forward, axis=0), packed[1].take(
            self._backward, axis=0
        )
