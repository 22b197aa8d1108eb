"""Label models that infer a latent binary label from the votes of noisy labeling functions.

Spark aggregates the corpus to one count per vote pattern. The size of that table is bounded by the number of labeling
functions, regardless of corpus size, so expectation-maximisation (EM) runs on it without rescanning the documents.
"""

from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 500
TOLERANCE = 1e-7


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(log_odds / 2))


@dataclass(frozen=True)
class AccuracyModel:
    """Label model for conditionally independent rules that vote 1 or -1, or abstain with 0 (Dawid and Skene, 1979).

    Attributes:
        prior: Prior probability of the positive class.
        accuracy_on_yes, accuracy_on_no: Per-rule accuracy on positive and negative documents, excluding abstentions.
    """

    prior: float
    accuracy_on_yes: np.ndarray
    accuracy_on_no: np.ndarray

    def weights(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds and per-rule weights for votes 1 and -1, clipped at 0 so no vote is inverted."""
        pos_weights = np.log(self.accuracy_on_yes / (1 - self.accuracy_on_no))
        neg_weights = np.log((1 - self.accuracy_on_yes) / self.accuracy_on_no)
        return (
            np.log(self.prior / (1 - self.prior)),
            np.maximum(pos_weights, 0),
            np.minimum(neg_weights, 0),
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of votes. Abstentions are ignored."""
        prior_log_odds, pos_weights, neg_weights = self.weights()
        return _sigmoid(
            prior_log_odds + (votes > 0) @ pos_weights + (votes < 0) @ neg_weights
        )


def fit_accuracies(
    votes: np.ndarray,
    counts: np.ndarray,
    prior_accuracy: float = 0.8,
    prior_strength: float = 5,
) -> AccuracyModel:
    """Fit an :class:`AccuracyModel` to unlabelled vote patterns and their counts.

    Each accuracy is smoothed towards ``prior_accuracy`` with ``prior_strength`` pseudo-counts. This prevents a
    tiny or uniform corpus, which has no evidence against a rule, from overriding it.
    """
    pos_votes = votes > 0
    neg_votes = votes < 0
    has_vote = votes != 0
    posterior = 0.5 ** neg_votes.sum(axis=1)
    for _ in range(MAX_ITERATIONS):
        pos_counts = counts * posterior
        neg_counts = counts * (1 - posterior)
        model = AccuracyModel(
            (pos_counts.sum() + 1) / (counts.sum() + 2),
            (pos_counts @ pos_votes + prior_accuracy * prior_strength)
            / (pos_counts @ has_vote + prior_strength),
            (neg_counts @ neg_votes + prior_accuracy * prior_strength)
            / (neg_counts @ has_vote + prior_strength),
        )
        prev_posterior = posterior
        posterior = model.posterior(votes)
        if np.allclose(prev_posterior, posterior, rtol=0, atol=TOLERANCE):
            break
    return model


@dataclass(frozen=True)
class DependencyModel:
    """Label model in which each labeling function fires (1) or not (0) given the label and at most one other function.

    The dependencies form a tree (Chow and Liu, 1968), so correlated functions are not double-counted.

    Attributes:
        prior: Prior probability of the positive class.
        parents: Index of each function's parent, or -1 if it has none.
        fire_rates: Probability of firing, indexed by label, function and parent vote.
        accuracies: Precision of each function: the positive fraction of the documents it fires on.
        correlations: Pairwise correlations between functions, conditioned on the label.
    """

    prior: float
    parents: np.ndarray
    fire_rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of votes."""
        rates = self.fire_rates[
            :, np.arange(len(self.parents)), _parent_votes(votes, self.parents)
        ]
        log_lik_neg, log_lik_pos = np.log(np.where(votes, rates, 1 - rates)).sum(axis=2)
        return _sigmoid(
            np.log(self.prior / (1 - self.prior)) + log_lik_pos - log_lik_neg
        )


def _parent_votes(votes: np.ndarray, parents: np.ndarray) -> np.ndarray:
    return votes[:, parents] * (parents >= 0)


def _residual_correlations(votes: np.ndarray, class_counts: np.ndarray) -> np.ndarray:
    covariance = 0
    for weights in class_counts:
        centred = votes - weights @ votes / max(weights.sum(), TOLERANCE)
        covariance = covariance + (centred.T * weights) @ centred
    # Add a pseudo-count of 1 to the diagonal to avoid spurious correlations between functions that rarely fire.
    scale = np.sqrt(np.diag(covariance) + 1)
    return covariance / np.outer(scale, scale)


def _max_spanning_forest(edge_weights: np.ndarray, min_weight: float) -> np.ndarray:
    """Return the parent indices of a maximum spanning tree (Prim's algorithm), dropping edges below ``min_weight``."""
    parents = np.full(len(edge_weights), -1)
    visited = np.arange(len(edge_weights)) == 0
    while not visited.all():
        cut_weights = np.where(np.outer(visited, ~visited), edge_weights, -1)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child] = parent if edge_weights[parent, child] >= min_weight else -1
        visited[child] = True
    return parents


def fit_dependencies(
    votes: np.ndarray,
    counts: np.ndarray,
    labels: np.ndarray,
    min_correlation: float = 0.3,
) -> DependencyModel:
    """Fit a :class:`DependencyModel`, including its tree structure, to vote patterns and their counts.

    ``labels`` holds the label of each pattern's documents, or NaN if unlabelled. A tree cannot capture every real
    dependency, and without supervision the latent label drifts to absorb the rest. Labelled patterns are therefore
    upweighted (Nigam et al., 2000), towards 75% of the total weight as more labels become available.
    """
    n_labelled = counts[~np.isnan(labels)].sum()
    n_unlabelled = counts[np.isnan(labels)].sum()
    counts = counts * np.where(
        np.isnan(labels),
        1,
        max(1, min(3 * n_unlabelled / max(n_labelled, 1), n_labelled)),
    )
    posterior = np.where(
        np.isnan(labels), 1 - 0.5 ** np.maximum(votes.sum(axis=1) - 1, 0), labels
    )
    # Smooth each rate with half a pseudo-observation, so that firing favours the positive class a priori.
    fire_pseudo_counts = np.array([[0.01], [0.25]])
    for _ in range(MAX_ITERATIONS):
        class_counts = np.stack([counts * (1 - posterior), counts * posterior])
        correlations = _residual_correlations(votes, class_counts)
        parents = _max_spanning_forest(np.abs(correlations), min_correlation)
        parent_masks = [_parent_votes(votes, parents) == vote for vote in (0, 1)]
        rates = [
            (class_counts @ (votes * mask) + fire_pseudo_counts)
            / (class_counts @ mask + 0.5)
            for mask in parent_masks
        ]
        model = DependencyModel(
            (class_counts[1].sum() + 1) / (counts.sum() + 2),
            parents,
            np.stack(rates, axis=2),
            (class_counts[1] @ votes + 0.5) / (counts @ votes + 1),
            correlations,
        )
        prev_posterior = posterior
        posterior = np.where(np.isnan(labels), model.posterior(votes), labels)
        if np.allclose(prev_posterior, posterior, rtol=0, atol=TOLERANCE):
            break
    return model
