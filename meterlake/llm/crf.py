"""A linear-chain conditional random field (CRF) that labels each word of a text with its language."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from meterlake.llm.sequences import (
    PackedSequenceOrder,
    TokenizedTexts,
    lengths_to_offsets,
    lengths_to_sequence_ids,
)

FEATURE_BITS = 16
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PREFIX = np.uint32(0x110001)
_SUFFIX = np.uint32(0x110002)


def normalize_words(vocabulary: pa.StringArray) -> pa.StringArray:
    """Lowercase each word and strip non-letter characters."""
    return pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"\PL+", "")


class WordCrf:
    """Word-level CRF with affix, character n-gram and lexicon features. `lexicons` holds one lexicon per label.

    A word without letters has no features, so its label is inferred from its neighbours.
    """

    def __init__(self, lexicons: Sequence[Sequence[str]]) -> None:
        num_labels = len(lexicons)
        self.lexicons = [pa.array(words, pa.string()) for words in lexicons]
        self.weights = {
            "features": np.zeros(
                (num_labels, (1 << FEATURE_BITS) + num_labels), np.float32
            ),
            "transitions": np.zeros((num_labels, num_labels), np.float32),
        }

    def marginals(
        self, tokens: TokenizedTexts, normalized_vocab: pa.StringArray
    ) -> np.ndarray:
        """Return each token's marginal label probabilities, conditioned on its full text.

        `normalized_vocab` is the result of `normalize_words(tokens.vocabulary)`.
        """
        potentials, alpha, beta = self._forward_backward(tokens, normalized_vocab)
        return _normalize_rows(alpha * potentials * beta)

    def gradients(
        self, tokens: TokenizedTexts, labels: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Return the negative log-likelihood gradients: expected minus observed feature and transition counts."""
        normalized_vocab = normalize_words(tokens.vocabulary)
        potentials, alpha, beta = self._forward_backward(tokens, normalized_vocab)
        observed = np.eye(len(self.lexicons), dtype=np.float32)[labels]
        residuals = _normalize_rows(alpha * potentials * beta) - observed
        residuals_by_word = [
            np.bincount(tokens.codes, column, len(normalized_vocab))
            for column in residuals.T
        ]
        feature_grads = np.zeros_like(self.weights["features"])
        for word_ids, feature_ids in self._features(normalized_vocab):
            for gradient, word_residuals in zip(feature_grads, residuals_by_word):
                gradient += np.bincount(
                    feature_ids, word_residuals[word_ids], len(gradient)
                )

        transitions = np.exp(self.weights["transitions"])
        pair_starts = np.flatnonzero(
            np.diff(lengths_to_sequence_ids(tokens.lengths)) == 0
        )
        left = (alpha * potentials)[pair_starts]
        right = (potentials * beta)[pair_starts + 1]
        normalizers = ((left @ transitions) * right).sum(axis=1, keepdims=True)
        expected = transitions * ((left / normalizers).T @ right)
        return {
            "features": feature_grads,
            "transitions": expected
            - observed[pair_starts].T @ observed[pair_starts + 1],
        }

    def _forward_backward(
        self, tokens: TokenizedTexts, normalized_vocab: pa.StringArray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return unary potentials and forward and backward messages per token and label, up to a per-token scale."""
        scores = np.zeros(
            (len(self.lexicons), len(normalized_vocab)), self.weights["features"].dtype
        )
        for word_ids, feature_ids in self._features(normalized_vocab):
            for score, weights in zip(scores, self.weights["features"]):
                score += np.bincount(
                    word_ids, weights.take(feature_ids), len(normalized_vocab)
                )
        potentials = np.exp(scores - scores.max(axis=0)).T.take(tokens.codes, axis=0)

        order = PackedSequenceOrder(tokens.lengths)
        forward = np.exp(self.weights["transitions"])
        transitions = np.stack([forward, forward.T])
        ones = np.ones_like(forward)
        packed_potentials = order.arrange(potentials, potentials)
        incoming_messages = np.empty_like(packed_potentials)
        messages = np.ones((2, len(tokens.lengths), len(forward)), forward.dtype)
        for positions, num_active in order.steps():
            incoming_messages[:, positions] = messages = messages[:, :num_active]
            messages = (messages * packed_potentials[:, positions]) @ transitions
            messages /= messages @ ones
        return potentials, *order.restore(incoming_messages)

    def _features(
        self, normalized_vocab: pa.StringArray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield parallel arrays of vocabulary indices and feature indices for each feature template."""
        lengths = pc.utf8_length(normalized_vocab).to_numpy()
        offsets = lengths_to_offsets(lengths)
        char_word_ids = lengths_to_sequence_ids(lengths)
        code_points = np.frombuffer(
            "".join(normalized_vocab.to_numpy(zero_copy_only=False)).encode(
                "utf-32-le"
            ),
            "<u4",
        )
        remaining_chars = offsets[1:][char_word_ids] - np.arange(len(code_points))
        ngrams = np.ones(len(code_points), np.uint32)
        for n in range(1, max(MAX_NGRAM_LENGTH, MAX_AFFIX_LENGTH) + 1):
            ngrams = _mix_hashes(ngrams + np.roll(code_points, 1 - n))
            if n <= MAX_NGRAM_LENGTH:
                yield char_word_ids[remaining_chars >= n], _hash_to_feature_index(
                    ngrams[remaining_chars >= n]
                )
            if n <= MAX_AFFIX_LENGTH:
                word_ids = np.flatnonzero(lengths >= n)
                yield word_ids, _hash_to_feature_index(
                    _mix_hashes(ngrams[offsets[word_ids]] + _PREFIX)
                )
                yield word_ids, _hash_to_feature_index(
                    _mix_hashes(ngrams[offsets[word_ids + 1] - n] + _SUFFIX)
                )
        for label, lexicon in enumerate(self.lexicons):
            word_ids = np.flatnonzero(pc.is_in(normalized_vocab, lexicon))
            yield word_ids, np.full_like(word_ids, (1 << FEATURE_BITS) + label)


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes ^ (hashes >> np.uint32(15))) * _HASH_MULTIPLIER


def _hash_to_feature_index(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint32(32 - FEATURE_BITS)).astype(np.intp)


def _normalize_rows(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=1, keepdims=True)
