"""A generative label model of voters (labeling functions), given a mostly unobserved class.

Majority voting would overweight correlated voters, so each voter is conditioned on the class and
at most one other voter. Dependencies follow the maximum spanning tree of conditional mutual
information (Chow and Liu, 1968), and are fitted jointly with the rates by expectation-maximization,
in the spirit of data programming (Ratner et al., 2016).
"""

from dataclasses import dataclass

import numpy as np

_MAX_ITERATIONS = 300
_TOLERANCE = 1e-5

# Prune weaker dependencies, which would explain away agreement that comes from the class.
_MIN_CORRELATION = 0.25

# Prior for each voter: its firing rate in each class, and the strength of that prior as a
# pseudo-count of rows.
_PRIOR_RATES = np.array([0.005, 0.3])
_PRIOR_ROWS = 1.0


@dataclass(frozen=True)
class LabelModel:
    """A tree-augmented naive Bayes model over binary votes.

    ``rates[y, v, u]`` is the probability that voter ``v`` fires given class ``y`` and parent vote
    ``u``. ``parents`` holds each voter's parent, or -1. ``recalls`` and ``precisions`` are
    per-voter estimates, and ``correlations`` are vote correlations after controlling for the class.
    """

    prior: float
    parents: np.ndarray
    rates: np.ndarray
    recalls: np.ndarray
    precisions: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls, votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> "LabelModel":
        """Fit to distinct vote patterns, given their counts and labels (NaN if unlabeled)."""
        probs = 1 - 0.3 ** votes.sum(axis=1)
        for _ in range(_MAX_ITERATIONS):
            soft_labels = np.where(np.isnan(labels), probs, labels)
            model = cls._most_likely(
                votes, counts * np.stack([1 - soft_labels, soft_labels])
            )
            previous_probs = probs
            probs = model.posterior(votes)
            if np.abs(probs - previous_probs).max(initial=0) < _TOLERANCE:
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each row of votes."""
        parent_votes = np.where(self.parents >= 0, votes[:, self.parents], 0)
        vote_probs = self.rates[:, np.arange(votes.shape[1]), parent_votes]
        clean_loglik, toxic_loglik = np.log(
            np.where(votes, vote_probs, 1 - vote_probs)
        ).sum(axis=2)
        return np.exp(
            -np.logaddexp(
                0, clean_loglik - toxic_loglik + np.log((1 - self.prior) / self.prior)
            )
        )

    @classmethod
    def _most_likely(cls, votes: np.ndarray, weights: np.ndarray) -> "LabelModel":
        """Run the M-step: estimate the model with rows weighted by ``weights[y]`` in class ``y``."""
        n_voters = votes.shape[1]
        one_hot = (
            np.stack([~votes, votes], axis=2)
            .reshape(len(votes), 2 * n_voters)
            .astype(float)
        )
        cooccurrences = np.stack(
            [(one_hot.T * row_weights) @ one_hot for row_weights in weights]
        )
        joint = cooccurrences.reshape(2, n_voters, 2, n_voters, 2).transpose(
            0, 1, 3, 2, 4
        )
        class_sizes = weights.sum(axis=1, keepdims=True)
        vote_counts = weights @ votes

        expected = joint.sum(4, keepdims=True) * joint.sum(3, keepdims=True)
        lift = (joint * class_sizes[:, :, None, None, None] + 1e-12) / (
            expected + 1e-12
        )
        parents = _maximum_spanning_tree((joint * np.log(lift)).sum(axis=(0, 3, 4)))

        scatter = (
            joint[..., 1, 1].sum(axis=0)
            - (vote_counts / np.maximum(class_sizes, 1e-12)).T @ vote_counts
        )
        scale = np.sqrt(np.maximum(np.diag(scatter), 1e-12))
        correlations = scatter / np.outer(scale, scale)
        parents[
            np.abs(correlations[parents, np.arange(n_voters)]) < _MIN_CORRELATION
        ] = -1

        contingency = joint[:, parents, np.arange(n_voters)]
        contingency[:, parents < 0] = contingency[:, parents < 0].sum(
            axis=2, keepdims=True
        )
        marginal_rates = (vote_counts + _PRIOR_ROWS * _PRIOR_RATES[:, None]) / (
            class_sizes + _PRIOR_ROWS
        )
        rates = (contingency[..., 1] + _PRIOR_ROWS * marginal_rates[..., None]) / (
            contingency.sum(3) + _PRIOR_ROWS
        )

        return cls(
            prior=float((class_sizes[1, 0] + 0.1) / (class_sizes.sum() + 1)),
            parents=parents,
            rates=rates,
            recalls=marginal_rates[1],
            precisions=(vote_counts[1] + 0.5) / (vote_counts.sum(axis=0) + 1),
            correlations=correlations,
        )


def _maximum_spanning_tree(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree, using Prim's algorithm."""
    parents = np.full(len(edge_weights), -1)
    in_tree = np.arange(len(edge_weights)) == 0
    while not in_tree.all():
        frontier_weights = np.where(np.outer(in_tree, ~in_tree), edge_weights, -np.inf)
        parent, node = np.unravel_index(
            frontier_weights.argmax(), frontier_weights.shape
        )
        parents[node], in_tree[node] = parent, True
    return parents
