"""Encoding and decoding with byte-level BPE tokenizers in the JSON format of the `tokenizers` library.

Neither requires a shuffle. Tasks process text in batches of a few megabytes and apply the merges once per distinct
word in a batch (see `bpe_merges`).
"""

from __future__ import annotations

import json
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, arrow_udf, col, sha2, size

from meterlake.llm.bpe_merges import Merges
from meterlake.llm.bpe_words import PreTokenizer, added_word, bytes_to_unicode
from meterlake.llm.frames import apply_text_kernel
from meterlake.llm.sequences import to_list_array, lengths_to_offsets


class Tokenizer:
    """A byte-level BPE tokenizer defined by a vocabulary and merges. Does not add special tokens, truncate or pad."""

    def __init__(self, spec: dict) -> None:
        model = spec["model"]
        decoder_type = (spec["decoder"] or {}).get("type")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or decoder_type not in (None, "ByteLevel")
        ):
            raise ValueError("only plain byte-level BPE is supported")
        vocab = model["vocab"]
        word_suffix = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}

        self._splitter = PreTokenizer(spec)
        self._merges = Merges(
            [(vocab[left], vocab[right], vocab[left + right]) for left, right in pairs]
        )
        self._byte_ids = np.array(
            [vocab[char] for char in bytes_to_unicode()], np.int32
        )
        self._last_byte_ids = np.array(
            [vocab[char + word_suffix] for char in bytes_to_unicode()], np.int32
        )
        self._added_words = pa.array(map(added_word, added_tokens), pa.binary())
        self._added_ids = pa.array(
            [[token_id] for token_id in added_tokens.values()], pa.list_(pa.int32())
        )
        self._separator = b"" if decoder_type else b" "
        self._decoded = _build_decode_table(
            vocab, added_tokens, as_bytes=bool(decoder_type)
        )

    @classmethod
    def from_file(cls, path: str) -> Tokenizer:
        """Load a tokenizer from a file on the driver. The vocabulary is sent to executors in the task closure."""
        return cls(json.loads(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        words_per_text = [self._splitter.split(text) for text in texts.to_pylist()]
        words = pa.array(
            list(chain.from_iterable(words_per_text)), pa.binary()
        ).dictionary_encode()
        ids_per_word = self._encode_words(words.dictionary).take(words.indices)
        text_offsets = lengths_to_offsets(
            np.fromiter(map(len, words_per_text), np.int64)
        )
        return to_list_array(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[text_offsets]
        )

    def decode(self, token_ids: pa.ListArray) -> pa.StringArray:
        """Decode token ids to text.

        Null lists decode to empty strings. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        ids = token_ids.flatten().fill_null(-1).to_numpy()
        token_bytes = self._decoded.take(
            np.where(
                (ids >= 0) & (ids < len(self._decoded)), ids, len(self._decoded) - 1
            )
        )
        offsets = lengths_to_offsets(token_ids.value_lengths().fill_null(0).to_numpy())
        if token_bytes.null_count:
            offsets = lengths_to_offsets(
                token_bytes.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
        joined = pc.binary_join(
            to_list_array(token_bytes.drop_null(), offsets), self._separator
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        lengths = pc.binary_length(words).to_numpy()
        word_bytes = np.frombuffer(
            b"".join(words.to_numpy(zero_copy_only=False)), np.uint8
        )
        symbols = self._byte_ids[word_bytes]
        last_byte_indices = np.cumsum(lengths) - 1
        symbols[last_byte_indices] = self._last_byte_ids[word_bytes[last_byte_indices]]
        tokens, lengths = self._merges.apply(symbols, lengths)
        added_indices = pc.index_in(words, self._added_words).fill_null(-1).to_numpy()
        encodings = pa.concat_arrays(
            [to_list_array(tokens, lengths_to_offsets(lengths)), self._added_ids]
        )
        return encodings.take(
            np.where(
                added_indices < 0, np.arange(len(words)), len(words) + added_indices
            )
        )


def encode(
    documents: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Add a `token_ids` column that encodes each text in full. Null text produces no tokens."""
    return apply_text_kernel(
        documents,
        text_column,
        "token_ids array<int>",
        lambda texts: [tokenizer.encode(texts)],
    )


def decode(
    encoded_df: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a `decoded` column, keeping special tokens. If the tokenizer has no decoder, tokens are joined by spaces."""

    @arrow_udf("string")
    def decode_ids(token_ids: pa.Array) -> pa.Array:
        return tokenizer.decode(token_ids)

    return encoded_df.withColumn("decoded", decode_ids(ids_column))


def round_trip(
    documents: DataFrame, tokenizer: Tokenizer, text_column: str = "text"
) -> DataFrame:
    """Encode and decode in a single pass, adding `n_tokens` and checksums for comparing runs.

    `ids_sha256` hashes the space-separated decimal token ids, and `decoded_sha256` hashes `decoded`.
    """

    def encode_and_decode(texts: pa.StringArray) -> list[pa.Array]:
        token_ids = tokenizer.encode(texts)
        return [token_ids, tokenizer.decode(token_ids)]

    round_trip_df = apply_text_kernel(
        documents,
        text_column,
        "token_ids array<int>, decoded string",
        encode_and_decode,
    )
    return round_trip_df.withColumns(
        {
            "n_tokens": size("token_ids").cast("bigint"),
            "ids_sha256": sha2(
                array_join(col("token_ids").cast("array<string>"), " "), 256
            ),
            "decoded_sha256": sha2("decoded", 256),
        }
    )


def _build_decode_table(
    vocab: dict[str, int], added_tokens: dict[str, int], as_bytes: bool
) -> pa.BinaryArray:
    """Build a lookup table from token id to decoded bytes, with nulls for unused ids and a trailing null sentinel."""
    char_to_byte = {char: byte for byte, char in enumerate(bytes_to_unicode())}
    id_to_bytes = {token_id: token.encode() for token, token_id in added_tokens.items()}
    for token, token_id in vocab.items():
        if token_id not in id_to_bytes:
            id_to_bytes[token_id] = (
                bytes(map(char_to_byte.get, token)) if as_bytes else token.encode()
            )
    return pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary())
