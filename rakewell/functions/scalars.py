"""Arithmetic, missing-value and formatting expressions."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    ceil,
    col,
    exp,
    format_string,
    lit,
    nanvl,
    nvl2,
    when,
)

ColumnOrName = Column | str
REPORT_PLACES = 4


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def sigmoid(log_odds: ColumnOrName) -> Column:
    return 1 / (1 + exp(-as_column(log_odds)))


def clamp(
    value: ColumnOrName,
    low: Column | float = -math.inf,
    high: Column | float = math.inf,
) -> Column:
    """Clamp a value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = as_column(value)
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_even(value: ColumnOrName, decimals: int = 0) -> Column:
    """Round half to even (banker's rounding) to avoid upward bias."""
    return bround(value, decimals)


def round_up(value: ColumnOrName) -> Column:
    """Round up to an integer, ignoring floating-point error (e.g. 100 * 0.28 gives 28, not 29)."""
    return ceil(round_even(value, 6))


def reported(name: str) -> Column:
    """Round a column to the reporting precision, preserving its name."""
    return round_even(name, REPORT_PLACES).alias(name)


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark treats NaN as larger than every number."""
    return nanvl(value, lit(None))


def is_finite(value: ColumnOrName) -> Column:
    return F.abs(value) < math.inf


def is_usable_weight(weight: ColumnOrName) -> Column:
    """Check whether a weight is finite and positive."""
    weight = as_column(weight)
    return (weight > 0) & (weight < math.inf)


def null_if_out_of_range(value: ColumnOrName, low: float, high: float) -> Column:
    """Replace values outside ``[low, high]`` with null."""
    value = as_column(value)
    return when(value.between(low, high), value)


# Scale factor and printf pattern for each display style.
_STYLES = {
    "percent": (100.0, "%.1f%%"),
    "points": (100.0, "%+.1fpp"),
    "thousands": (1.0, "%,.0f"),
    "decimal": (1.0, "%.3f"),
    "scientific": (1.0, "%.1e"),
}


def format_value(value: ColumnOrName, style: str) -> Column:
    """Format a number as a string in the given style: percent, points, thousands, decimal or scientific."""
    factor, pattern = _STYLES[style]
    value = as_column(value)
    return nvl2(value, format_string(pattern, value * factor), lit("undefined"))
