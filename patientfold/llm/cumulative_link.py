"""Ordinal regression with a cumulative link model: P(level >= k) = sigmoid(weights . features - threshold k)."""

from collections import deque
from collections.abc import Callable, Sequence

import numpy as np

from patientfold.llm.hashed_features import SparseRows

# Additive smoothing: added to a feature's count on both sides of a threshold.
_SMOOTHING_PSEUDOCOUNT = 40

_MIN_FEATURE_SCALE = 0.1

_Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -values))


def fit_cumulative_link(
    blocks: Sequence[SparseRows],
    levels: np.ndarray,
    n_features: int,
    l2_penalty: float,
    max_iter: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and ascending thresholds by L2-regularized maximum likelihood.

    `levels` must start at 0 and have no gaps. Thresholds are parameterized as the first threshold plus
    log increments, which keeps them ordered. Features that separate low from high levels well on their
    own are regularized less.
    """
    n_thresholds = levels.max()
    block_splits = np.cumsum([len(block.offsets) - 1 for block in blocks])[:-1]
    is_active = np.zeros(n_features, bool)
    for block in blocks:
        is_active[block.columns] = True
    active = np.flatnonzero(is_active)
    scales = _compute_feature_scales(
        blocks, np.split(levels, block_splits), n_features, n_thresholds
    )[active]

    def unpack(parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        steps = np.concatenate(
            [parameters[:1], np.exp(parameters[1:n_thresholds].clip(-20, 20))]
        )
        weights = np.zeros(n_features)
        weights[active] = parameters[n_thresholds:] * scales
        return weights, steps.cumsum()

    def objective(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack(parameters)
        scores = np.concatenate([block.times(weights) for block in blocks])
        loss, score_grad, threshold_grad = negative_log_likelihood(
            scores, levels, thresholds
        )
        weight_grad = np.zeros(n_features)
        for block, block_grad in zip(
            blocks, np.split(score_grad, block_splits), strict=True
        ):
            block.add_rows_to(weight_grad, block_grad)
        step_grad = threshold_grad[::-1].cumsum()[::-1] * np.concatenate(
            [[1], np.diff(thresholds)]
        )
        coef = parameters[n_thresholds:]
        return loss + l2_penalty * (coef @ coef) / 2, np.concatenate(
            [step_grad, weight_grad[active] * scales + l2_penalty * coef]
        )

    return unpack(
        _minimize_lbfgs(objective, np.zeros(n_thresholds + len(active)), max_iter)
    )


def negative_log_likelihood(
    scores: np.ndarray, levels: np.ndarray, thresholds: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total loss and its gradients with respect to the scores and the thresholds."""
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower = edges[levels] - scores
    upper = edges[levels + 1] - scores
    width = -np.expm1(-np.diff(edges))[levels]
    loss = (np.logaddexp(0, lower) + np.logaddexp(0, -upper) - np.log(width)).sum()
    lower_grad = sigmoid(lower) + (1 / width - 1)
    upper_grad = -sigmoid(-upper) - (1 / width - 1)
    edge_grad = np.bincount(levels, lower_grad, len(edges)) + np.bincount(
        levels + 1, upper_grad, len(edges)
    )
    return loss, -lower_grad - upper_grad, edge_grad[1:-1]


def _compute_feature_scales(
    blocks: Sequence[SparseRows],
    levels: Sequence[np.ndarray],
    n_features: int,
    n_thresholds: int,
) -> np.ndarray:
    """Compute each feature's scale from its largest absolute log-count ratio across thresholds.

    Counts on each side of a threshold are normalized by that side's share of all counts, then smoothed.
    """
    log_ratios = []
    for threshold in range(1, n_thresholds + 1):
        counts = np.zeros((2, n_features))
        for block, block_levels in zip(blocks, levels, strict=True):
            is_high = np.repeat(block_levels >= threshold, np.diff(block.offsets))
            np.add.at(counts.ravel(), is_high * n_features + block.columns, 1.0)
        low, high = (
            counts / (counts.sum(axis=1, keepdims=True) / counts.sum())
            + _SMOOTHING_PSEUDOCOUNT
        )
        log_ratios.append(np.abs(np.log(low / high)))
    return _MIN_FEATURE_SCALE + np.max(log_ratios, axis=0)


def _minimize_lbfgs(
    objective: _Objective, point: np.ndarray, max_iter: int, history_size: int = 5
) -> np.ndarray:
    """Minimize `objective` using limited-memory BFGS with a backtracking line search."""
    history = deque(maxlen=history_size)
    loss, gradient = objective(point)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(40):
            next_loss, next_gradient = objective(point + step)
            if next_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        if not next_loss < loss * (1 - 1e-7):
            break
        if step @ (grad_diff := next_gradient - gradient) > 0:
            history.append((step, grad_diff))
        point = point + step
        loss = next_loss
        gradient = next_gradient
    return point


def _apply_inverse_hessian(
    gradient: np.ndarray, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
