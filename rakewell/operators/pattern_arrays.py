"""Fit a logistic regression to one sample's feature patterns within a single task.

MLlib runs dozens of jobs per model, which is too expensive for one model per wave. The inputs are
``x``, a pattern-by-feature matrix, and ``counts`` and ``weights``, each with a row of positives and
a row of negatives. Unlabelled patterns are scored but do not affect the fit.
"""

import numpy as np

from rakewell.operators.model_settings import ModelSettings


def medians(x: np.ndarray, row_counts: np.ndarray) -> np.ndarray:
    """Return each feature's median over its non-NaN training values, or 0 if there are none."""
    result = np.zeros(x.shape[1])
    for j, column in enumerate(x.T):
        order = np.argsort(column)
        cum_counts = np.cumsum(np.where(np.isnan(column), 0, row_counts)[order])
        if cum_counts[-1]:
            middle = np.searchsorted(
                cum_counts,
                [(cum_counts[-1] - 1) // 2, cum_counts[-1] // 2],
                side="right",
            )
            result[j] = column[order[middle]].mean()
    return result


def fit_logistic_newton(
    x: np.ndarray, counts: np.ndarray, weights: np.ndarray, settings: ModelSettings
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit an L2-regularized logistic regression using the damped Newton method.

    Return the probabilities, the standardized coefficients, and the intercept and slopes on the scale of ``x``.
    """
    row_counts = counts.sum(axis=0)
    mean = np.average(x, axis=0, weights=row_counts)
    has_variance = np.ptp(x[row_counts > 0], axis=0) > 0
    centred = x - mean
    std = np.sqrt(np.average(centred**2, axis=0, weights=row_counts))
    scaled = np.divide(centred, std, out=np.zeros_like(x), where=has_variance)
    design = np.column_stack([np.ones(len(x)), scaled])
    penalty = np.append(0, np.full(x.shape[1], 1 / settings.inverse_penalty))
    pos_weight = weights[0]
    total_weight = weights.sum(axis=0)

    def loss(beta: np.ndarray) -> float:
        log_odds = design @ beta
        return (
            total_weight @ np.logaddexp(0, log_odds)
            - pos_weight @ log_odds
            + penalty @ beta**2 / 2
        )

    def predict(beta: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(design @ beta)))

    beta = np.zeros(design.shape[1])
    for _ in range(settings.max_iterations):
        p = predict(beta)
        hessian = (design.T * (total_weight * p * (1 - p))) @ design + np.diag(
            penalty + 1e-12
        )
        step = np.linalg.solve(
            hessian, design.T @ (total_weight * p - pos_weight) + penalty * beta
        )
        max_loss = loss(beta) + 1e-12 * total_weight.sum()
        while loss(beta - step) > max_loss:
            step /= 2
        beta -= step
        if np.abs(step).max() < 1e-8:
            break
    slopes = np.divide(beta[1:], std, out=np.zeros_like(std), where=has_variance)
    # Avoid a matrix product: its rounding depends on row position, which would break ties between identical rows.
    log_odds = (design * beta).sum(axis=1)
    return (
        np.exp(-np.logaddexp(0, -log_odds)),
        beta[1:],
        np.append(beta[0] - slopes @ mean, slopes),
    )
