"""A generative weak-supervision model that estimates latent label probabilities from labelling function (LF) votes.

Within each class, an LF depends on at most one other. The dependencies form a maximum spanning forest over that
class's absolute correlations, so redundant LFs are not double-counted. Weak correlations get no edge; otherwise the
dependencies could explain away the agreement that accuracies are learned from. Expectation maximisation (EM) fits the
dependency structure and firing rates to the vote pattern counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from meterlake.llm.adam import sigmoid

_SMOOTHING = 0.01
_INITIAL_VOTE_WEIGHT = 3.0
_CORRELATION_THRESHOLD = 0.3
_NO_PARENT = -1

# Cap the total weight of unlabelled rows at this fraction of the labelled rows, or at this many labelled rows,
# whichever is larger. Otherwise the classes drift towards whatever best explains the votes, such as language.
_HIDDEN_SHARE = 0.1
_HIDDEN_ROWS = 100


@dataclass(frozen=True)
class LabelModel:
    """Label model in which `joint[y, i, j, a, b]` is P(label = y, LF i = a, LF j = b), with 1 meaning the LF fired."""

    polarities: np.ndarray
    joint: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        known_labels: np.ndarray,
        polarities: np.ndarray,
        iterations: int = 50,
    ) -> LabelModel:
        """Fit to vote patterns, one per row of `votes`, given their `counts` and `known_labels` (NaN if unlabelled).

        `polarities` is 1 for an LF that votes for label 1, and -1 for one that votes for label 0. It initializes
        the latent labels, which determines class identity when no labels are known.
        """
        unlabelled = np.isnan(known_labels)
        states = np.stack([~votes, votes], axis=2).astype(float)
        labelled_weight = max(
            1,
            counts[unlabelled].sum()
            / max(_HIDDEN_ROWS, _HIDDEN_SHARE * counts[~unlabelled].sum()),
        )
        counts = np.where(unlabelled, counts, labelled_weight * counts)
        soft_labels = sigmoid(_INITIAL_VOTE_WEIGHT * (votes @ polarities - 0.5))
        for _ in range(iterations):
            soft_labels = np.where(unlabelled, soft_labels, known_labels)
            weights = np.stack([1 - soft_labels, soft_labels]) * counts
            joint = (
                np.einsum("yp,pia,pjb->yijab", weights, states, states, optimize=True)
                + _SMOOTHING
            )
            model = cls(polarities, joint / joint[:, 0, 0].sum())
            soft_labels = model.posterior(votes)
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of `votes`."""
        log_prob_0, log_prob_1 = (
            _log_likelihood(
                votes.astype(int), class_joint, _find_tree_parents(correlations)
            )
            for class_joint, correlations in zip(self.joint, self.correlations())
        )
        return sigmoid(log_prob_1 - log_prob_0)

    def accuracies(self) -> np.ndarray:
        """Return the probability that each LF is correct when it fires."""
        firing_probs = self.joint[:, :, 0, 1].sum(axis=2)
        return np.where(
            self.polarities > 0, firing_probs[1], firing_probs[0]
        ) / firing_probs.sum(axis=0)

    def correlations(self) -> np.ndarray:
        """Return the correlation matrix of LF votes for each class."""
        variances = self.joint.sum(axis=3).prod(axis=3) * self.joint.sum(axis=4).prod(
            axis=3
        )
        return np.linalg.det(self.joint) / np.sqrt(variances)


def _log_likelihood(
    votes: np.ndarray, joint: np.ndarray, parents: np.ndarray
) -> np.ndarray:
    """Return log P(votes, class) for each row, where `joint` holds that class's pairwise joint probabilities."""
    prior = joint[0, 0].sum()
    log_prob = np.full(len(votes), np.log(prior))
    for lf, parent in enumerate(parents):
        if parent == _NO_PARENT:
            log_prob += np.log(joint[lf, lf].sum(axis=1) / prior)[votes[:, lf]]
        else:
            log_prob += np.log(joint[lf, parent] / joint[lf, parent].sum(axis=0))[
                votes[:, lf], votes[:, parent]
            ]
    return log_prob


def _find_tree_parents(correlations: np.ndarray) -> np.ndarray:
    """Find each LF's parent in the maximum spanning forest using Prim's algorithm. Roots get `_NO_PARENT`."""
    parents = np.full(len(correlations), _NO_PARENT)
    visited = np.arange(len(correlations)) == 0
    while not visited.all():
        frontier_weights = np.where(
            visited[:, None] & ~visited, np.abs(correlations), -1
        )
        parent, child = np.unravel_index(
            frontier_weights.argmax(), frontier_weights.shape
        )
        visited[child] = True
        if frontier_weights[parent, child] >= _CORRELATION_THRESHOLD:
            parents[child] = parent
    return parents
