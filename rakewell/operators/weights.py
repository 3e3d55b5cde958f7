"""Normalise, trim and summarise weights from any source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    stddev_pop,
    try_divide,
    when,
)

from rakewell.functions.scalars import ColumnOrName, as_column, clamp, is_usable_weight
from rakewell.functions.statistics import effective_n
from rakewell.operators.joins import join_lookup
from rakewell.operators.quantiles import distribution
from rakewell.session import materialize

# Floating-point tolerance for comparing a weight with its trim bounds.
TRIM_SLACK = 1e-9


def valid_weight(weight: ColumnOrName) -> Column:
    """Return the weight if it is finite and positive, otherwise null."""
    return when(is_usable_weight(weight), as_column(weight))


def is_trimmed(normalized: Column) -> Column:
    """Check whether a normalised weight is outside the bounds in the ``trim_lo`` and ``trim_hi`` columns."""
    return (normalized < col("trim_lo") - TRIM_SLACK) | (
        normalized > col("trim_hi") + TRIM_SLACK
    )


def normalize_weights(df: DataFrame, weight: str, by: Sequence[str] = ()) -> DataFrame:
    """Rescale the column ``weight`` to a mean of 1 in each sample."""
    means = materialize(
        df.groupBy(*by).agg(avg(weight).alias("_mean"), count("*").alias("n"))
    )
    with_mean = join_lookup(df, means.drop("n"), by, key_sizes=means)
    return with_mean.withColumn(weight, try_divide(weight, "_mean")).drop("_mean")


def trim_weights(
    df: DataFrame,
    weight: ColumnOrName,
    by: Sequence[str] = (),
    lower_quantile: float = 0.05,
    upper_quantile: float = 0.95,
    frequency: str | None = None,
) -> DataFrame:
    """Normalise, clamp to each sample's exact percentiles, and normalise again.

    Adds ``normalized``, its bounds ``trim_lo`` and ``trim_hi``, the flag ``trimmed`` and the final
    ``weight``, which the second rescaling may push outside the bounds. Null weights stay null.
    Clamping commutes with scaling, so the bounds are computed on the unnormalised weights.
    """
    weight = as_column(weight)
    clamped = clamp(weight, col("_low"), col("_high"))
    stats = materialize(
        distribution(
            df, weight, {"_low": lower_quantile, "_high": upper_quantile}, by, frequency
        ).selectExpr(
            *by,
            "_low",
            "_high",
            "mean AS _mean",
            "clamped_mean AS _clamped_mean",
            "n + n_missing AS n",
        )
    )
    output_cols = {
        "normalized": try_divide(weight, "_mean"),
        "trim_lo": try_divide("_low", "_mean"),
        "trim_hi": try_divide("_high", "_mean"),
        "weight": try_divide(clamped, "_clamped_mean"),
    }
    scaled = join_lookup(df, stats.drop("n"), by, key_sizes=stats).withColumns(
        output_cols
    )
    return scaled.withColumn("trimmed", is_trimmed(col("normalized"))).drop(
        "_low", "_high", "_mean", "_clamped_mean"
    )


def design_effect(
    df: DataFrame, weight: ColumnOrName, by: Sequence[str] = ()
) -> DataFrame:
    """Compute weight statistics, Kish ``deff``, ``eff_n`` and ``efficiency`` per sample. ``n_unusable`` counts nulls."""
    weight = as_column(weight)
    stats = df.groupBy(*by).agg(
        count(weight).alias("n"),
        count_if(weight.isNull()).alias("n_unusable"),
        F.min(weight).alias("weight_min"),
        F.max(weight).alias("weight_max"),
        avg(weight).alias("weight_mean"),
        stddev_pop(weight).alias("weight_std"),
    )
    return _with_design_effect(stats)


def describe_weights(
    df: DataFrame,
    weight: ColumnOrName,
    probabilities: dict[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``design_effect`` and exact weight percentiles in the two passes the percentiles require."""
    renames = {"n_missing": "n_unusable"} | {
        name: f"weight_{name}" for name in ("min", "max", "mean", "std")
    }
    stats = distribution(df, weight, probabilities, by).drop("clamped_mean")
    return _with_design_effect(stats.withColumnsRenamed(renames))


def _with_design_effect(stats: DataFrame) -> DataFrame:
    deff = 1 + try_divide("weight_std", "weight_mean") ** 2
    eff_n = effective_n("n", deff)
    return stats.withColumns(
        {"deff": deff, "eff_n": eff_n, "efficiency": try_divide(eff_n, "n")}
    )
