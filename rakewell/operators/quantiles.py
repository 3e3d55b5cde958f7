"""Exact and approximate percentiles by group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    ceil,
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    isnotnull,
    isnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    log2,
    percentile,
    sqrt,
    try_divide,
    var_pop,
    when,
    zeroifnull,
)

from rakewell.functions.nested import nested_literal
from rakewell.functions.scalars import ColumnOrName, as_column, clamp, nan_to_null
from rakewell.functions.statistics import row_frequency, sketch_shard, weighted_mean
from rakewell.operators.joins import join_lookup
from rakewell.operators.ranking import running_totals
from rakewell.session import largest_group_size, materialize, max_group_rows

# A KLL sketch is exact up to this many values; beyond that, its rank error is about 0.014%.
_SKETCH_SIZE = 8192
# The full range of doubles spans under 270,000 bands, so a group's histogram always fits in a task.
_BANDS_PER_DOUBLING = 64
_SMALLEST_EXPONENT = -1075


def percentiles(
    df: DataFrame,
    value: ColumnOrName,
    probabilities: dict[str, float],
    by: Sequence[str] = (),
    frequency: str | None = None,
) -> DataFrame:
    """Compute exact, linearly interpolated percentiles, with one column per entry of ``probabilities``."""
    summary = distribution(df, value, probabilities, by, frequency)
    return summary.filter(col("n") > 0 if by else lit(True)).select(*by, *probabilities)


def percentiles_from_counts(
    counts: DataFrame, probabilities: dict[str, float], by: Sequence[str]
) -> DataFrame:
    """Compute ``percentiles`` from a materialized table of counts ``n`` per group and distinct ``value``.

    Spark's ``percentile`` holds a group's distinct values in one buffer, so cardinality is checked first.
    """
    if largest_group_size(counts, by) > max_group_rows(counts.sparkSession):
        return percentiles(counts, "value", probabilities, by, "n")
    valid_counts = counts.withColumn(
        "value", nan_to_null(col("value").cast("double"))
    ).dropna(subset="value")
    quantiles = percentile(
        "value", nested_literal(list(probabilities.values()), "array<double>"), col("n")
    )
    return valid_counts.groupBy(*by).agg(
        *[quantiles[index].alias(name) for index, name in enumerate(probabilities)]
    )


def distribution(
    df: DataFrame,
    value: ColumnOrName,
    probabilities: dict[str, float],
    by: Sequence[str] = (),
    frequency: str | None = None,
) -> DataFrame:
    """Compute each group's exact percentiles, ``n``, ``n_missing``, ``min``, ``max``, ``mean`` and ``clamped_mean``.

    ``clamped_mean`` is the mean winsorized at the outermost percentiles. Without a ``frequency``, the
    population ``std`` is also returned. The rows are scanned twice and never shuffled: once to build a
    histogram of narrow bands, and once to count each value in the few bands containing the target ranks.
    """
    numeric = nan_to_null(as_column(value).cast("double"))
    values = df.select(
        *by,
        numeric.alias("_value"),
        _band(numeric).alias("_band"),
        row_frequency(frequency).alias("_n"),
    )
    key = [*by, "_band"]
    window = Window.partitionBy(*by)
    histogram = values.groupBy(*key).agg(
        F.sum("_n").alias("n"),
        F.min("_value").alias("_min"),
        F.max("_value").alias("_max"),
        clamp(weighted_mean("_value", "_n"), F.min("_value"), F.max("_value")).alias(
            "_value"
        ),
        (var_pop("_value") * count("_value")).alias("_scatter"),
    )
    counts = histogram.withColumn("_n", when(isnotnull("_band"), col("n")).otherwise(0))
    is_target = array_contains(
        array(*map(_contains_percentile, probabilities.values())), True
    ) & (col("_n") > 0)
    mean = try_divide(F.sum(expr("_n * _value")).over(window), "total")
    bands = materialize(
        _window_running_totals(counts, "_band", by).withColumns(
            {"_wanted": is_target, "_centre": mean}
        )
    )

    target_bands = bands.filter("_wanted")
    value_counts = (
        join_lookup(
            values,
            target_bands.select(*key, "_centre"),
            key,
            "inner",
            key_sizes=target_bands,
        )
        .groupBy(*by, "_value")
        .agg(F.sum("_n").alias("_n"), F.max("_centre").alias("_centre"))
    )
    # The remaining bands contain no requested percentile, so each can be represented by its mean.
    combined = value_counts.unionByName(
        bands.filter("NOT _wanted").drop("before", "total"), allowMissingColumns=True
    )
    if target_bands.filter(
        col("n") * 2 * len(probabilities) > max_group_rows(df.sparkSession)
    ).isEmpty():
        ranked = _window_running_totals(combined, "_value", by)
    else:
        ranked = running_totals(combined, "_n", ["_value"], by)

    sum_of_squares = F.sum(expr("_n * pow(_value - _centre, 2) + zeroifnull(_scatter)"))
    return ranked.groupBy(*by).agg(
        zeroifnull(F.sum("_n")).alias("n"),
        zeroifnull(F.sum(when(isnull("_value"), col("n")))).alias("n_missing"),
        F.min(coalesce("_min", "_value")).alias("min"),
        F.max(coalesce("_max", "_value")).alias("max"),
        F.max("_centre").alias("mean"),
        *(
            []
            if frequency
            else [sqrt(try_divide(sum_of_squares, F.sum("_n"))).alias("std")]
        ),
        *[
            _percentile(probability).alias(name)
            for name, probability in probabilities.items()
        ],
        _clamped_mean(min(probabilities.values()), max(probabilities.values())).alias(
            "clamped_mean"
        ),
    )


def approx_percentiles(
    df: DataFrame, value: ColumnOrName, probabilities: dict[str, float], by: str
) -> DataFrame:
    """Estimate percentiles within 0.1% rank error in one pass, per group and overall (under a null key).

    Each task reduces its rows to sketches of bounded size, so a skewed group costs no more than any other.
    """
    sketch = kll_sketch_agg_double(as_column(value).cast("double"), _SKETCH_SIZE)
    shards = df.groupBy(by, sketch_shard().alias("_shard")).agg(
        count(value).alias("n"), sketch.alias("sketch")
    )
    merged = [
        F.sum("n").alias("n"),
        kll_merge_agg_double("sketch", _SKETCH_SIZE).alias("sketch"),
    ]
    groups = (
        shards.groupingSets([[by], ["_shard"]], by, "_shard")
        .agg(*merged)
        .groupBy(by)
        .agg(*merged)
        .filter("n > 0")
    )
    quantiles = kll_sketch_get_quantile_double(
        "sketch", nested_literal(list(probabilities.values()), "array<double>")
    )
    return groups.select(
        by,
        "n",
        *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
    )


def _window_running_totals(
    counts: DataFrame, order_col: str, by: Sequence[str]
) -> DataFrame:
    """Compute ``running_totals`` of ``_n`` with a window function, for groups of bounded size."""
    window = Window.partitionBy(*by)
    before = F.sum("_n").over(window.orderBy(order_col)) - col("_n")
    return counts.withColumns({"before": before, "total": F.sum("_n").over(window)})


def _percentile(probability: float) -> Column:
    neighbours = when(_contains_percentile(probability), col("_value"))
    lower = F.min(neighbours)
    upper = F.max(neighbours)
    fraction = F.max(_position(probability)) % 1
    return when(lower == upper, lower).otherwise(lower + fraction * (upper - lower))


def _clamped_mean(low: float, high: float) -> Column:
    """Compute the winsorized mean, clamping values to the ``low`` and ``high`` percentiles."""
    start = ceil(_position(low))
    end = floor(_position(high)) + 1
    before = col("before")
    overlap = greatest(least(before + col("_n"), end) - greatest(before, start), lit(0))
    tail_sum = F.max(start) * _percentile(low) + F.max(
        col("total") - end
    ) * _percentile(high)
    return try_divide(
        F.sum(when(overlap > 0, overlap * col("_value")).otherwise(0)) + tail_sum,
        F.max("total"),
    )


def _position(probability: float) -> Column:
    return (col("total") - 1) * float(probability)


def _contains_percentile(probability: float) -> Column:
    position = _position(probability)
    before = col("before")
    return (before <= ceil(position)) & (floor(position) < before + col("_n"))


def _band(value: Column) -> Column:
    """Map a value to an order-preserving logarithmic band, about 1% wide at any scale."""
    magnitude = floor((log2(F.abs(value)) - _SMALLEST_EXPONENT) * _BANDS_PER_DOUBLING)
    return when(value > 0, magnitude).when(value < 0, -magnitude).when(value == 0, 0)
