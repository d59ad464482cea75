"""A binary linear-chain conditional random field (CRF), vectorized over batches of sequences."""

from dataclasses import dataclass

import numpy as np

from wardline.llm.ragged import Ragged

TRAINING_ITERATIONS = 150
# Larger scores have no meaningful effect on double-precision probabilities, but could overflow.
_SCORE_LIMIT = 200.0
_CONVERGENCE_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearChainCrf:
    """CRF parameters. A token's score for tag 1 is `bias` plus the `weights` of its features.

    `transitions[a, b]` is the score of a transition from tag `a` to tag `b`.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Score each token from its row of weight indices in `features`; -1 means no feature."""
        return self.bias + np.append(self.weights, 0)[features].sum(axis=1)


def compute_marginals(scores: Ragged, transitions: np.ndarray) -> np.ndarray:
    """Return each token's marginal probability of tag 1 over all taggings of its sequence."""
    odds, forward, backward = _forward_backward(scores, transitions)
    odds = forward * odds * backward
    return odds / (1 + odds)


def fit(
    features: np.ndarray,
    tags: Ragged,
    sample_weights: np.ndarray,
    size: int,
    l2_penalty: float = 0.1,
) -> LinearChainCrf:
    """Fit a CRF with `size` feature weights to the tagged sequences by maximum likelihood.

    Sequence `i` is weighted by `sample_weights[i]`. The L2-regularized log-likelihood is maximized
    with resilient backpropagation (Rprop), whose step sizes need no tuning for the dataset size.
    """
    token_weights = np.repeat(sample_weights, tags.sizes).astype(float)
    non_initial = np.flatnonzero(~tags.firsts())
    observed_pairs = np.bincount(
        2 * tags.values[non_initial - 1] + tags.values[non_initial],
        token_weights[non_initial],
        4,
    )

    def build_model(params: np.ndarray) -> LinearChainCrf:
        return LinearChainCrf(params[5:], params[4], params[:4].reshape(2, 2))

    def compute_gradient(model: LinearChainCrf) -> np.ndarray:
        scores = Ragged(model.scores(features), tags.bounds)
        odds, forward, backward = _forward_backward(scores, model.transitions)
        errors = token_weights * (tags.values - 1 + 1 / (1 + forward * odds * backward))
        left = (forward * odds)[non_initial - 1]
        right = (odds * backward)[non_initial]
        pair_odds = np.stack(
            [np.ones(len(non_initial)), right, left, left * right], axis=1
        )
        pair_odds *= np.exp(model.transitions).ravel()
        expected_pairs = token_weights[non_initial] @ (
            pair_odds / pair_odds.sum(axis=1, keepdims=True)
        )
        feature_errors = np.repeat(errors, features.shape[1])
        weight_gradient = np.bincount(features.ravel() + 1, feature_errors, size + 1)[
            1:
        ]
        return np.concatenate(
            [observed_pairs - expected_pairs, [errors.sum()], weight_gradient]
        )

    params, step_sizes, prev_direction = (
        np.zeros(size + 5),
        np.full(size + 5, 0.1),
        np.zeros(size + 5),
    )
    for _ in range(TRAINING_ITERATIONS):
        direction = np.sign(compute_gradient(build_model(params)) - l2_penalty * params)
        agreement = direction * prev_direction
        step_sizes = np.minimum(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
        )
        prev_direction = np.where(agreement < 0, 0, direction)
        params += prev_direction * step_sizes
    return build_model(params)


def _forward_backward(scores: Ragged, transitions: np.ndarray) -> list[np.ndarray]:
    """Return each token's emission odds, forward message and backward message for tag 1."""
    odds = np.exp(scores.values.clip(-_SCORE_LIMIT, _SCORE_LIMIT))
    potentials = np.exp(transitions)
    is_start = scores.firsts()
    backward = _compute_forward_messages(
        odds[::-1], np.roll(is_start, -1)[::-1], potentials.T
    )[::-1]
    return [odds, _compute_forward_messages(odds, is_start, potentials), backward]


def _compute_forward_messages(
    odds: np.ndarray, is_start: np.ndarray, potentials: np.ndarray
) -> np.ndarray:
    """Run the forward recursion on all tokens at once, recomputing those whose input changed.

    A token's influence decays quickly, so this takes a few iterations, not one step per token.
    """

    def propagate(belief: np.ndarray) -> np.ndarray:
        return (potentials[0, 1] + potentials[1, 1] * belief) / (
            potentials[0, 0] + potentials[1, 0] * belief
        )

    # Most tokens are in long runs of the minimum odds, so their fixed point is a good initial value.
    fixed_point, min_odds = 1.0, odds.min(initial=1)
    for _ in range(20):
        fixed_point = propagate(min_odds * fixed_point)
    messages = np.where(is_start, 1.0, fixed_point)
    has_previous = np.append(~is_start, False)
    pending = np.flatnonzero(has_previous)
    while len(pending):
        updated = propagate(odds[pending - 1] * messages[pending - 1])
        changed = pending[
            np.abs(updated - messages[pending]) > _CONVERGENCE_TOLERANCE * updated
        ]
        messages[pending] = updated
        pending = changed[has_previous[changed + 1]] + 1
    return messages
