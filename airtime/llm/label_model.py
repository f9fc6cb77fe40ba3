"""A generative model of votes from noisy labeling functions (LFs), given a latent binary label.

LFs that use the same evidence are correlated, and treating them as independent would count that
evidence several times. Each LF may therefore depend on one parent LF as well as the label, in a
forest of the strongest dependencies (Chow and Liu, 1968). Expectation maximisation learns the
forest and its probabilities from vote pattern counts, anchored by any known labels.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

_MAX_ITERATIONS = 200
_CONVERGENCE_TOLERANCE = 1e-4
# Fraction of an LF's entropy, given the label, that another LF must explain to be its parent.
_MIN_DEPENDENCE = 0.25
# Pseudocounts worth one document per label, indexed by label and vote: LFs rarely fire on label 0.
_PRIOR_VOTES = np.array([[0.99, 0.01], [0.5, 0.5]])


def _count_vote_pairs(votes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return weighted co-occurrence counts, indexed by (label, LF i, LF j, vote i, vote j)."""
    num_rows, num_lfs = votes.shape
    one_hot = np.stack((1.0 - votes, votes), axis=2).reshape(num_rows, 2 * num_lfs)
    products = np.stack([(one_hot.T * weight) @ one_hot for weight in weights])
    return products.reshape(2, num_lfs, 2, num_lfs, 2).transpose(0, 1, 3, 2, 4)


def _maximum_spanning_forest(pair_counts: np.ndarray) -> np.ndarray:
    """Return each LF's parent, maximising conditional mutual information. A root is its own parent."""
    joint = pair_counts + 1e-9
    marginal_product = joint.sum(4, keepdims=True) * joint.sum(3, keepdims=True)
    mutual_info = (
        joint * np.log(joint * joint.sum((3, 4), keepdims=True) / marginal_product)
    ).sum((0, 3, 4))
    entropy = np.maximum(mutual_info.diagonal(), 1.0)
    parents = np.arange(len(mutual_info))
    visited = parents == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, mutual_info, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        visited[child] = True
        if mutual_info[parent, child] >= _MIN_DEPENDENCE * min(
            entropy[parent], entropy[child]
        ):
            parents[child] = parent
    return parents


@dataclass(frozen=True)
class LabelModel:
    """A label model derived from ``pairs``, the expected counts from ``_count_vote_pairs``."""

    pairs: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> Self:
        """Fit to patterns of binary ``votes``, their counts, and their labels (NaN if unknown)."""
        is_labeled = ~np.isnan(labels)
        # Give labeled rows at least half the weight, or a large unlabeled corpus would dominate.
        scale = max(counts[~is_labeled].sum() / max(counts[is_labeled].sum(), 1), 1)
        counts = np.where(is_labeled, counts * scale, counts)
        probs = np.where(is_labeled, labels, np.minimum(votes.sum(axis=1) / 2, 1))
        for _ in range(_MAX_ITERATIONS):
            pair_counts = _count_vote_pairs(
                votes, np.stack((1 - probs, probs)) * counts
            )
            model = cls(pair_counts, _maximum_spanning_forest(pair_counts))
            prev_probs = probs
            probs = np.where(is_labeled, labels, model.posterior(votes))
            if np.abs(probs - prev_probs).max(initial=0) < _CONVERGENCE_TOLERANCE:
                break
        return model

    def _vote_counts(self) -> np.ndarray:
        """Return smoothed counts, indexed by (label, LF, vote)."""
        return self.pairs[:, 0].sum(axis=2) + _PRIOR_VOTES[:, None, :]

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row of votes."""
        lf_ids = np.arange(len(self.parents))
        joint_counts = (
            self.pairs[:, self.parents, lf_ids] + _PRIOR_VOTES[:, None, None, :]
        )
        likelihoods = joint_counts / joint_counts.sum(axis=3, keepdims=True)
        vote_counts = self._vote_counts()
        is_root = self.parents == lf_ids
        class_counts = vote_counts[:, 0].sum(axis=1)
        likelihoods[:, is_root] = (vote_counts / class_counts[:, None, None])[
            :, is_root, None, :
        ]
        log_ratios = np.log(likelihoods[1] / likelihoods[0])[
            lf_ids, votes[:, self.parents], votes
        ]
        return logistic(
            np.log(class_counts[1] / class_counts[0]) + log_ratios.sum(axis=1)
        )

    @property
    def accuracies(self) -> np.ndarray:
        """The precision of each LF: the probability of label 1 when it fires."""
        positive_votes = self._vote_counts()[:, :, 1]
        return positive_votes[1] / positive_votes.sum(axis=0)

    @property
    def correlations(self) -> np.ndarray:
        """The pairwise partial correlations of LF votes, controlling for the label."""
        positive_votes = self.pairs[:, 0, :, :, 1].sum(axis=2)
        class_counts = np.maximum(self.pairs[:, 0, 0].sum(axis=(1, 2)), 1e-9)
        expected = (
            positive_votes[:, :, None]
            * positive_votes[:, None, :]
            / class_counts[:, None, None]
        )
        covariance = (self.pairs[..., 1, 1] - expected).sum(axis=0)
        std = np.sqrt(np.maximum(covariance.diagonal(), 1e-9))
        return covariance / np.outer(std, std)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities with a numerically stable sigmoid."""
    return np.exp(-np.logaddexp(0, -log_odds))
