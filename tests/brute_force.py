"""Naive row-level reference implementations of what the library computes on aggregates."""

import math

import numpy as np
import pandas as pd

Shares = dict[str, dict[str, float]]


def rake(
    df: pd.DataFrame, shares: Shares, initial_weights: pd.Series | float = 1.0
) -> pd.Series:
    weights = pd.Series(initial_weights, index=df.index).to_numpy()
    category_codes = [
        pd.factorize(df[name], use_na_sentinel=False)[0] for name in shares
    ]
    targets = [
        df[name].map(category_shares).to_numpy(float) * len(df)
        for name, category_shares in shares.items()
    ]
    for _ in range(100):
        previous_weights = weights
        for codes, target in zip(category_codes, targets):
            weights = weights * np.nan_to_num(
                target / np.bincount(codes, weights)[codes], nan=1.0
            )
        if np.abs(weights - previous_weights).max() < 1e-8:
            break
    return pd.Series(weights, index=df.index)


def trim(weights: pd.Series) -> pd.Series:
    clipped = weights.clip(*weights.quantile([0.05, 0.95]))
    return clipped / clipped.mean()


def compute_wave_weights(df: pd.DataFrame, shares: Shares) -> pd.Series:
    return pd.concat(
        [trim(rake(wave_df, shares)) for _, wave_df in df.groupby("wave_id")]
    ).loc[df.index]


def max_margin_error(df: pd.DataFrame, weights: pd.Series, shares: Shares) -> float:
    return max(
        abs(weights[df[name] == category].sum() / weights.sum() - share)
        for name, category_shares in shares.items()
        for category, share in category_shares.items()
    )


def auc(labels: pd.Series, scores: pd.Series) -> float | None:
    """Compute ROC AUC by counting the negatives scored below each positive, with ties counting as half."""
    positives = np.asarray(scores[labels == 1])
    negatives = np.sort(scores[labels == 0])
    if not (len(positives) and len(negatives)):
        return None
    n_below, n_at_or_below = (
        np.searchsorted(negatives, positives, side) for side in ("left", "right")
    )
    return (n_below + n_at_or_below).sum() / 2 / len(positives) / len(negatives)


def t_test(r: float, n: int) -> tuple[float | None, float | None]:
    """Return a correlation's t statistic and p-value, using the finite series for integer degrees of freedom."""
    if math.isnan(r) or n < 3:
        return None, None
    if 1 - r * r < 1e-12:
        return None, 0.0
    dof, cosine = n - 2, math.sqrt(1 - r * r)
    term, series = cosine ** (dof % 2), 0.0
    for power in range(dof % 2, dof - 1, 2):
        series += term
        term *= cosine**2 * (power + 1) / (power + 2)
    central_prob = (
        (math.asin(abs(r)) + abs(r) * series) * 2 / math.pi
        if dof % 2
        else abs(r) * series
    )
    return r * math.sqrt(dof) / cosine, 1 - central_prob


class ReferenceLogisticRegression:
    """L2-regularized logistic regression, fitted on individual rows by iteratively reweighted least squares."""

    def __init__(
        self,
        features: pd.DataFrame,
        labels: pd.Series,
        weights: pd.Series | float = 1.0,
    ) -> None:
        is_labeled = labels.isin([0, 1])
        self.median = features[is_labeled].median()
        imputed = features[is_labeled].fillna(self.median)
        self.mean = imputed.mean()
        self.std = imputed.std(ddof=0).where(imputed.nunique() > 1)
        x = self._design(features[is_labeled])
        y = labels[is_labeled].to_numpy(float)
        w = pd.Series(weights, index=labels.index)[is_labeled].to_numpy()
        ridge = np.diag([0.0] + [1.0] * features.shape[1])
        self.beta = np.zeros(x.shape[1])
        for _ in range(40):
            p = 1 / (1 + np.exp(-x @ self.beta))
            self.beta += np.linalg.solve(
                x.T * (w * p * (1 - p)) @ x + ridge,
                x.T @ (w * (y - p)) - ridge @ self.beta,
            )
        self.coefs = pd.DataFrame({"feature": features.columns, "coef": self.beta[1:]})

    def predict(self, features: pd.DataFrame) -> pd.Series:
        return pd.Series(
            1 / (1 + np.exp(-self._design(features) @ self.beta)), index=features.index
        )

    def _design(self, features: pd.DataFrame) -> np.ndarray:
        scaled = ((features.fillna(self.median) - self.mean) / self.std).fillna(0.0)
        return np.column_stack([np.ones(len(scaled)), scaled])
