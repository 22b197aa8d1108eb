"""Tests that both label models recover the parameters used to generate their votes."""

import numpy as np
import pytest

from metersift.llm.label_model import fit_accuracies, fit_dependencies

N = 200_000


def test_recovers_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.55])
    y_true = np.where(rng.random((N, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((N, 5)) < accuracies, y_true, -y_true) * (
        rng.random((N, 5)) < 0.6
    )
    model = fit_accuracies(*np.unique(votes, axis=0, return_counts=True))
    assert model.prior == pytest.approx(0.7, abs=0.01)
    assert model.accuracy_on_yes == pytest.approx(accuracies, abs=0.02)
    assert model.accuracy_on_no == pytest.approx(accuracies, abs=0.02)
    one_strong_vs_two_weak, all_abstain = model.posterior(
        np.array([[-1, 0, 0, 1, 1], [0, 0, 0, 0, 0]])
    )
    assert one_strong_vs_two_weak < 0.5 and all_abstain == pytest.approx(model.prior)


@pytest.mark.parametrize("labelled_share", [0, 0.1])
def test_correlated_voters_are_not_double_counted(labelled_share):
    rng = np.random.default_rng(1)
    y_true = rng.random((N, 1)) < 0.2
    votes = rng.random((N, 5)) < np.where(
        y_true, [0.8, 0.7, 0.6, 0.7, 0.5], [0.05, 0.1, 0.05, 0.03, 0.1]
    )
    correlated_votes = votes[:, 4:] ^ (rng.random((N, 1)) < 0.02)
    observed_labels = np.where(rng.random((N, 1)) < labelled_share, y_true, -1)
    patterns, counts = np.unique(
        np.hstack([votes, correlated_votes, observed_labels]),
        axis=0,
        return_counts=True,
    )

    model = fit_dependencies(
        patterns[:, :6], counts, np.where(patterns[:, 6] < 0, np.nan, patterns[:, 6])
    )
    assert [
        {voter, parent} for voter, parent in enumerate(model.parents) if parent >= 0
    ] == [{4, 5}]
    assert model.correlations[4, 5] > 0.85 and model.prior == pytest.approx(
        0.2, abs=0.01
    )
    assert model.accuracies[:5] == pytest.approx(
        (votes & y_true).sum(axis=0) / votes.sum(axis=0), abs=0.02
    )
    without_correlated_vote, with_correlated_vote = model.posterior(
        np.array([[1, 0, 0, 0, 1, 0], [1, 0, 0, 0, 1, 1]])
    )
    assert with_correlated_vote == pytest.approx(without_correlated_vote, abs=0.1)
