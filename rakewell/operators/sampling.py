"""Deterministic random sampling from a sampling frame.

Every draw is a hash of the row's ``key``, which must be unique, the seed and an operator-specific
salt. Results do not depend on row order, and different operators are independent.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    floor,
    greatest,
    least,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from rakewell.functions.nested import map_lookup
from rakewell.functions.randomness import DEFAULT_SEED, deterministic_uniform
from rakewell.functions.recoding import ordinal_bin
from rakewell.functions.scalars import ColumnOrName, as_column, clamp
from rakewell.operators.joins import join_lookup
from rakewell.operators.ranking import add_row_numbers_by_draw
from rakewell.session import materialize, max_group_rows


def inclusion_probability(
    base_rate: float,
    multipliers: Mapping[str, Mapping[str, float]],
    bounds: tuple[float, float] = (0.001, 0.99),
) -> Column:
    """Scale the base rate by one multiplier per variable (1 for unlisted values) and clamp to ``bounds``."""
    probability = lit(base_rate)
    for variable, category_multipliers in multipliers.items():
        probability *= map_lookup(category_multipliers, variable, 1.0)
    return clamp(probability, *bounds)


def poisson_sample(
    df: DataFrame,
    probability: ColumnOrName,
    key: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``selected``, the result of an independent Bernoulli trial with each row's probability."""
    return df.withColumn(
        "selected",
        deterministic_uniform("poisson_sample", key, seed) < as_column(probability),
    )


class QuotaSampler:
    """Stratified sampler that selects an exact number of rows per stratum, taking the smallest random draws.

    The frame is never sorted or shuffled. The first pass builds a histogram of the draws, which also
    gives the stratum sizes. The second ranks only the bin containing each stratum's cutoff, and the
    third flags every row by comparing it with that cutoff.
    """

    _BINS = 1024

    def __init__(
        self,
        df: DataFrame,
        key: Sequence[str],
        strata: Sequence[str] = (),
        seed: int = DEFAULT_SEED,
    ):
        draw = deterministic_uniform(",".join(["fill_quotas", *strata]), key, seed)
        sort_key = struct(draw.alias("_draw"), *key)
        self._strata = list(strata) or ["_whole"]
        self._drawn = df.withColumns(
            {"_whole": lit(0), "_ticket": sort_key, "_bin": floor(draw * self._BINS)}
        )
        self._histogram = materialize(
            self._drawn.groupBy(*self._strata, "_bin").agg(count("*").alias("n"))
        )

    def supply(self) -> DataFrame:
        """Return the number of rows ``available`` in each non-empty stratum."""
        return self._histogram.groupBy(*self._strata).agg(F.sum("n").alias("available"))

    def frame_rows(self) -> int:
        return self._histogram.agg(F.sum("n")).first()[0] or 0

    def fill(self, quota: Column) -> DataFrame:
        """Flag exactly ``quota`` rows per stratum as ``selected``, or all rows if fewer are ``available``.

        ``quota`` may depend only on the strata columns. A null quota selects no rows.
        """
        strata = self._strata
        stratum_window = Window.partitionBy(*self._strata)
        bin_key = [*self._strata, "_bin"]
        running_count = F.sum("n").over(stratum_window.orderBy("_bin"))
        bin_counts = self._histogram.withColumns(
            {
                "_before": running_count - col("n"),
                "available": F.sum("n").over(stratum_window),
            }
        )
        sample_size = least(zeroifnull(quota), col("available"))
        is_cutoff_bin = greatest(sample_size, lit(1)).between(
            expr("_before + 1"), expr("_before + n")
        )
        quota_cols = {
            "quota": quota.cast("long"),
            "_places": sample_size - col("_before"),
        }
        cutoff_bins = materialize(
            bin_counts.filter(is_cutoff_bin).withColumns(quota_cols)
        )

        candidates = join_lookup(
            self._drawn.select(*bin_key, "_ticket"),
            cutoff_bins,
            bin_key,
            "inner",
            key_sizes=cutoff_bins,
        )
        rank_in_bin = row_number().over(Window.partitionBy(*bin_key).orderBy("_ticket"))
        cutoffs = materialize(
            candidates.withColumn(
                "_winning", when(rank_in_bin <= col("_places"), col("_ticket"))
            )
            .groupBy(*bin_key, "quota", "available")
            .agg(F.max("_winning").alias("_cut_off"))
        )
        stratum_sizes = cutoffs.withColumnRenamed("available", "n")
        with_cutoffs = join_lookup(
            self._drawn, cutoffs.drop("_bin"), strata, key_sizes=stratum_sizes
        )
        is_selected = coalesce(col("_ticket") <= col("_cut_off"), lit(False))
        return with_cutoffs.withColumn("selected", is_selected).drop(
            "_whole", "_ticket", "_bin", "_cut_off"
        )


def sample_exact(
    df: DataFrame, size: int, key: Sequence[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``size`` rows uniformly without replacement, or return all rows if there are fewer."""
    if size <= max_group_rows(df.sparkSession):
        with_draw = df.withColumn(
            "_draw", deterministic_uniform("fill_quotas", key, seed)
        )
        return with_draw.orderBy("_draw", *key).limit(size).drop("_draw")
    return (
        QuotaSampler(df, key, seed=seed)
        .fill(lit(size))
        .filter("selected")
        .select(*df.columns)
    )


def assign_category(
    df: DataFrame,
    output_col: str,
    shares: Mapping[str, float],
    key: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``output_col``, a label sampled independently for each row with the probabilities in ``shares``."""
    if min(shares.values()) < 0 or not math.isclose(sum(shares.values()), 1):
        raise ValueError("Shares must be non-negative and sum to 1")
    bin_edges = list(accumulate(shares.values()))[:-1]
    return df.withColumn(
        output_col,
        ordinal_bin(
            deterministic_uniform(f"assign_category,{output_col}", key, seed),
            bin_edges,
            list(shares),
        ),
    )


def mask_values(
    df: DataFrame,
    column: str,
    rate: float,
    key: Sequence[str],
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag a random fraction of non-null values as ``masked``, and add ``masked_<column>`` with them set to null."""
    is_masked = col(column).isNotNull() & (
        deterministic_uniform(f"mask_values,{column}", key, seed) < rate
    )
    return df.withColumns(
        {"masked": is_masked, f"masked_{column}": when(~is_masked, col(column))}
    )


def stratified_folds(
    df: DataFrame,
    label_col: str,
    key: Sequence[str],
    num_folds: int = 5,
    seed: int = DEFAULT_SEED,
    by: Sequence[str] = (),
    distinct: bool = False,
) -> DataFrame:
    """Add a zero-based ``fold``. Within each sample and integer label, fold sizes differ by at most 1.

    Rows are randomly ordered within their class and assigned round-robin. Row numbers run across all classes,
    and even the majority class is distributed over all tasks. With ``distinct``, rows are deduplicated first.
    """
    # Combine the class and draw into one numeric key, which Spark sorts much faster than two columns.
    sort_key = 2 * col(label_col) + deterministic_uniform("stratified_folds", key, seed)
    numbered = add_row_numbers_by_draw(df, sort_key, key, by, "fold", distinct)
    return numbered.withColumn("fold", (col("fold") % num_folds).cast("int"))
