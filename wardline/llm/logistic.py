"""Logistic regression for score calibration, fitted on a bounded sample with few features."""

import numpy as np

L2_PENALTY = 0.1
TRAINING_ITERATIONS = 3000


def fit(
    design_matrix: np.ndarray,
    positives: np.ndarray,
    totals: np.ndarray,
    prior: np.ndarray,
) -> np.ndarray:
    """Fit weights that map `design_matrix` rows to log odds. Each row aggregates `totals` examples.

    L2 regularization shrinks the weights towards `prior`, keeping them finite on separable or
    missing data.
    """
    # This matrix is an upper bound on the Hessian of the loss, so updates never overshoot.
    inv_hessian_bound = np.linalg.inv(
        design_matrix.T @ (design_matrix * totals[:, None] / 4)
        + L2_PENALTY * np.eye(len(prior))
    )
    weights = prior.astype(float)
    for _ in range(TRAINING_ITERATIONS):
        residuals = positives - totals * sigmoid(design_matrix @ weights)
        weights += inv_hessian_bound @ (
            design_matrix.T @ residuals - L2_PENALTY * (weights - prior)
        )
    return weights


def sigmoid(logit: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2


def log_odds(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
