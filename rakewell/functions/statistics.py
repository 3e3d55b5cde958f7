"""Column expressions for survey statistics. Aggregate expressions are documented as such."""

from numpy.polynomial.legendre import leggauss
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    aggregate,
    asin,
    col,
    cos,
    exp,
    greatest,
    lit,
    log1p,
    spark_partition_id,
    sqrt,
    tan,
    try_divide,
    when,
)

from rakewell.functions.nested import nested_literal
from rakewell.functions.scalars import ColumnOrName, as_column, round_even, round_up

Z_95 = 1.96
_SKETCH_SHARDS = 512
_QUADRATURE_NODES = 48


def row_frequency(frequency_col: str | None) -> Column:
    """Return a row's frequency weight: ``frequency_col`` for pre-aggregated data, otherwise 1."""
    return col(frequency_col) if frequency_col else lit(1)


def sketch_shard() -> Column:
    """Return a shard key for partial sketch merges, so no single task merges sketches from every map task."""
    return spark_partition_id() % _SKETCH_SHARDS


def weighted_mean(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate to the weighted mean, sum(w * x) / sum(w). Rows with a null value are excluded from both sums."""
    value = as_column(value)
    weight = as_column(weight)
    return try_divide(F.sum(weight * value), F.sum(when(value.isNotNull(), weight)))


def kish_deff(n: Column, sum_weights: Column, sum_squares: Column) -> Column:
    """Compute Kish's design effect, 1 + CV^2 of the weights, from totals that are additive across groups."""
    return try_divide(n * sum_squares, sum_weights * sum_weights)


def effective_n(n: ColumnOrName, deff: ColumnOrName) -> Column:
    """Compute the effective sample size, rounded to the published precision of one decimal place."""
    return round_even(try_divide(n, deff), 1)


def standard_error(proportion: ColumnOrName, n: ColumnOrName) -> Column:
    proportion = as_column(proportion)
    return sqrt(try_divide(proportion * (1 - proportion), n))


def margin_of_error(
    proportion: ColumnOrName, n: ColumnOrName, z: float = Z_95
) -> Column:
    return z * standard_error(proportion, n)


def subgroup_margin(
    proportion: ColumnOrName, n: ColumnOrName, deff: ColumnOrName, z: float = Z_95
) -> Column:
    """Compute a subgroup's margin of error using the full-sample design effect, with effective n floored at 1."""
    return margin_of_error(proportion, greatest(try_divide(n, deff), lit(1.0)), z)


def required_sample_size(
    proportion: ColumnOrName, deff: ColumnOrName, target_moe: float, z: float = Z_95
) -> Column:
    """Compute the minimum sample size to estimate a proportion within ``target_moe``, given a design effect."""
    proportion = as_column(proportion)
    return round_up(
        as_column(deff) * proportion * (1 - proportion) * (z / target_moe) ** 2
    )


def correlation_p_value(r: ColumnOrName, degrees_of_freedom: ColumnOrName) -> Column:
    """Compute the two-sided p-value of a correlation under Student's t-distribution, for ``|r| < 1``.

    Under the null hypothesis, the angle asin(r) has a density proportional to cos^(degrees_of_freedom - 1).
    The p-value is the tail area from the observed angle divided by the tail area from zero. Each is
    integrated by Gauss-Legendre quadrature, truncated where the density has decayed by a factor of e^40.
    The cost is independent of sample size.
    """
    degrees_of_freedom = as_column(degrees_of_freedom)
    quadrature_rule = [
        {"at": (node + 1) / 2, "mass": weight}
        for node, weight in zip(*leggauss(_QUADRATURE_NODES))
    ]
    nodes = nested_literal(quadrature_rule, "array<struct<at:double,mass:double>>")

    def integrate_tail(start: Column) -> Column:
        width = acos(cos(start) * exp(-40 / degrees_of_freedom)) - start

        def add_node(acc: Column, node: Column) -> Column:
            log_secant = log1p(tan(start + width * node["at"]) ** 2) / 2
            return acc + node["mass"] * exp((1 - degrees_of_freedom) * log_secant)

        return width * aggregate(nodes, lit(0.0), add_node)

    return integrate_tail(asin(F.abs(r))) / integrate_tail(lit(0.0))
