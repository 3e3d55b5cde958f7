"""Hyperparameters shared by the pooled and per-sample models."""

from dataclasses import dataclass

from rakewell.functions.randomness import DEFAULT_SEED


@dataclass(frozen=True)
class ModelSettings:
    """Hyperparameters for the logistic regression and random forest models.

    ``inverse_penalty`` is the inverse L2 regularization strength (C). ``min_leaf`` is an unweighted row count.

    If there are more than ``max_training_rows`` labelled rows, the forest is trained on a seeded sample of
    about that size; 0 disables sampling. Logistic regression, medians, scoring and metrics always use all rows.
    """

    inverse_penalty: float = 1.0
    max_iterations: int = 500
    trees: int = 200
    depth: int = 5
    min_leaf: int = 25
    max_training_rows: int = 50_000
    folds: int = 5
    seed: int = DEFAULT_SEED


DEFAULT_SETTINGS = ModelSettings()
