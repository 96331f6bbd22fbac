"""Learn from labeler votes without ground truth. Inputs are distinct patterns with counts, not individual examples."""

import numpy as np

PRIOR_ODDS = 0.5
PRIOR_RELIABILITY = 0.8
_PRIOR_PSEUDOCOUNT = 20
_RELIABILITY_RANGE = (0.55, 0.99)
_ITERATIONS = 500


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(logits / 2))


def compute_vote_weights(reliabilities: np.ndarray) -> np.ndarray:
    return np.log(reliabilities / (1 - reliabilities))


def compute_posteriors(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability of a positive label for each row of votes, assuming independent labeler errors."""
    return sigmoid(np.log(PRIOR_ODDS) + votes @ compute_vote_weights(reliabilities))


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using expectation-maximization.

    Only agreement between labelers is informative, so rows with a single vote are excluded. Pseudocounts keep a
    labeler with little overlap close to `PRIOR_RELIABILITY`, and every labeler is assumed to be better than chance.
    """
    has_vote = votes != 0
    weights = np.where(has_vote.sum(axis=1) > 1, counts, 0)
    reliabilities = np.full(votes.shape[1], PRIOR_RELIABILITY)
    for _ in range(_ITERATIONS):
        posteriors = compute_posteriors(votes, reliabilities)[:, None]
        expected_correct = weights @ (
            np.where(votes > 0, posteriors, 1 - posteriors) * has_vote
        )
        estimate = (expected_correct + _PRIOR_PSEUDOCOUNT * PRIOR_RELIABILITY) / (
            weights @ has_vote + _PRIOR_PSEUDOCOUNT
        )
        reliabilities, previous = np.clip(estimate, *_RELIABILITY_RANGE), reliabilities
        if np.allclose(reliabilities, previous, rtol=0, atol=1e-9):
            break
    return reliabilities


def fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    weights: np.ndarray,
    prior_mean: np.ndarray,
) -> np.ndarray:
    """Fit a weighted logistic regression with a unit-variance Gaussian prior centered on `prior_mean`.

    Updates use a fixed upper bound on the Hessian, so each one decreases the loss.
    """
    inverse_hessian = np.linalg.inv(
        features.T @ (features * weights[:, None]) / 4 + np.eye(len(prior_mean))
    )
    coefficients = prior_mean
    for _ in range(_ITERATIONS):
        errors = weights * (sigmoid(features @ coefficients) - targets)
        coefficients = coefficients - inverse_hessian @ (
            features.T @ errors + coefficients - prior_mean
        )
    return coefficients
