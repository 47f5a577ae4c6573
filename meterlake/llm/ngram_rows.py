"""Packed n-gram tables that store many n-grams per row.

A corpus has about two distinct n-grams per word. With one row per n-gram, Spark's per-row overhead would be several
times the size of the text. Instead, each row stores all n-grams for one n-gram order, document block and hash
partition. Each key takes five bytes and each count takes one, with the few large counts stored in an overflow array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from meterlake.llm.sequences import to_list_array, lengths_to_offsets

KEY_BITS = 40

KEYS_DDL = "key_heads binary, key_tails binary"
COUNTS_DDL = "counts binary, large_counts array<bigint>"

_LARGE_COUNT_THRESHOLD = 255


def pack_keys(keys: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    """Pack the low `KEY_BITS` bits of each key into rows that start at `offsets`.

    The high bytes of sorted keys form long runs, so storing them separately lets them compress well in a shuffle.
    """
    return {
        "key_heads": _to_binary_array(
            (keys >> np.uint64(32)).astype(np.uint8), offsets
        ),
        "key_tails": _to_binary_array(keys.astype("<u4"), 4 * offsets),
    }


def unpack_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the keys of all rows as a flat array, along with the row offsets."""
    high_bytes, offsets = _from_binary_array(table["key_heads"])
    return (
        high_bytes.astype(np.int64) << 32
        | _from_binary_array(table["key_tails"])[0].view("<u4"),
        offsets,
    )


def pack_counts(counts: np.ndarray, offsets: np.ndarray) -> dict[str, pa.Array]:
    overflow_indices = np.flatnonzero(counts >= _LARGE_COUNT_THRESHOLD)
    return {
        "counts": _to_binary_array(
            np.minimum(counts, _LARGE_COUNT_THRESHOLD).astype(np.uint8), offsets
        ),
        "large_counts": to_list_array(
            counts[overflow_indices], np.searchsorted(overflow_indices, offsets)
        ),
    }


def unpack_counts(table: pa.Table) -> np.ndarray:
    counts = _from_binary_array(table["counts"])[0].astype(np.int64)
    counts[counts == _LARGE_COUNT_THRESHOLD] = (
        table["large_counts"].combine_chunks().flatten().to_numpy()
    )
    return counts


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _from_binary_array(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    values = column.to_numpy()
    return np.frombuffer(b"".join(values), np.uint8), lengths_to_offsets(
        np.fromiter(map(len, values), np.int64)
    )
