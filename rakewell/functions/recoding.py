"""Recode continuous scores as ordinal labels and ratings."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import get, when

from rakewell.functions.nested import nested_literal
from rakewell.functions.scalars import ColumnOrName, clamp, nan_to_null, round_even


def ordinal_level(score: ColumnOrName, cut_points: Sequence[float]) -> Column:
    """Count the cut points strictly below the score, so a score on a boundary falls in the lower bin."""
    score = nan_to_null(score)
    return sum(
        ((score > cut_point).cast("int") for cut_point in cut_points),
        when(score.isNotNull(), 0),
    )


def ordinal_bin(
    score: ColumnOrName, cut_points: Sequence[float], labels: Sequence[str]
) -> Column:
    """Return the label of the score's bin, or null if the score is missing."""
    if len(labels) != len(cut_points) + 1:
        raise ValueError("There must be one more label than there are cuts")
    return get(
        nested_literal(list(labels), "array<string>"), ordinal_level(score, cut_points)
    )


def rating_scale(
    score: ColumnOrName, slope: float, offset: float, low: int = 1, high: int = 5
) -> Column:
    """Linearly rescale a score to an integer rating clamped to ``[low, high]``."""
    return round_even(clamp(nan_to_null(score) * slope + offset, low, high)).cast("int")
