"""Raking (iterative proportional fitting) of many samples at once.

All rows in a cell have the same weight, so Spark first aggregates each sample to cell counts. The
margins bound the number of cells (300 for the four usual demographics), regardless of row count.
Samples are then distributed across tasks and raked in memory, with no job or shuffle per sweep,
and the cell weights are joined back to the rows. If a sample has too many non-empty cells, raking
falls back to ``raking_by_shuffle``.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rakewell.functions.randomness import DEFAULT_SEED
from rakewell.functions.scalars import clamp
from rakewell.functions.statistics import row_frequency
from rakewell.operators import cell_arrays
from rakewell.operators.cell_arrays import CellBatch, RakingRule, Shares
from rakewell.operators.joins import join_lookup, null_safe_join, size_in_bytes
from rakewell.operators.margins import Margins
from rakewell.operators.raking_by_shuffle import (
    rake_cells_by_shuffle,
    sweep_changes_by_shuffle,
)
from rakewell.session import (
    largest_group_size,
    materialize,
    max_broadcast_bytes,
    repartition_for_compute,
)

MAX_CELLS_PER_TASK = 250_000
DEFAULT_RULE = RakingRule()

_SAMPLE_STAT_TYPES = {
    "iters": "int",
    "converged": "boolean",
    "raked_mean": "double",
    "trim_lo": "double",
    "trim_hi": "double",
    "cycles": "int",
    "first_gap": "double",
    "max_gap": "double",
}
_NUMPY_TYPES = {"int": np.int32, "boolean": np.bool_, "double": np.float64}


def rake(
    df: DataFrame,
    margins: Margins,
    by: Sequence[str] = (),
    rule: RakingRule = DEFAULT_RULE,
) -> DataFrame:
    """Add a ``weight`` column, raked to the margins, trimmed, and normalized to mean 1 in each sample."""
    cells = rake_cells(
        count_cells(df, margins, by), margins, by, rule, with_factors=True
    )
    return apply_weights(
        df,
        materialize(cells.select(*by, "cell", "n", "weight", "factors")),
        margins,
        by,
    )


def rake_counts(
    counts: DataFrame,
    margins: Margins,
    by: Sequence[str] = (),
    rule: RakingRule = DEFAULT_RULE,
    sum_cols: Sequence[str] = (),
    columns: Sequence[str] = ("weight",),
) -> DataFrame:
    """Add ``columns`` from ``rake_cells`` to pre-aggregated data with a count ``n`` and totals in ``sum_cols``.

    Aggregation has already removed key skew, so the weights are joined back without salting. Both sides of
    the join use the same totals, which lets Spark reuse one shuffle of the counts instead of scanning twice.
    """
    key = [*by, "cell"]
    sums = {name: F.sum(name) for name in sum_cols}
    cells = rake_cells(count_cells(counts, margins, by, "n", **sums), margins, by, rule)
    return null_safe_join(
        margins.locate(counts), cells.select(*key, *columns), key
    ).drop("cell")


def count_cells(
    df: DataFrame,
    margins: Margins,
    by: Sequence[str] = (),
    frequency: str | None = None,
    **extra_aggs: Column,
) -> DataFrame:
    """Aggregate to one row per sample and non-empty ``cell``, with its row count ``n`` and any ``extra_aggs``."""
    agg_cols = [agg.alias(name) for name, agg in extra_aggs.items()]
    return (
        margins.locate(df)
        .groupBy(*by, "cell")
        .agg(F.sum(row_frequency(frequency)).alias("n"), *agg_cols)
    )


def rake_cells(
    cells: DataFrame,
    margins: Margins,
    by: Sequence[str] = (),
    rule: RakingRule = DEFAULT_RULE,
    with_factors: bool = False,
) -> DataFrame:
    """Compute raking weights for the output of ``count_cells``.

    Each sweep processes the variables in order, scaling each category to its target share of the sample's
    rows. Null values, unknown values and empty categories are skipped, so a sample can converge
    without being calibrated. A sample that does not converge keeps the weights from its last sweep.

    Adds each cell's labels, ``raked`` weight and final ``weight``, along with per-sample statistics:
    ``iters``, ``converged``, ``raked_mean``, ``trim_lo`` and ``trim_hi`` (all from the last cycle),
    ``cycles``, and the largest calibration gap after the first and last cycle (``first_gap``, ``max_gap``).

    ``with_factors`` adds a ``factors`` column for ``apply_weights``. It holds the output of
    ``cell_arrays.pack_weight_factors`` in a sample's first cell and an empty array in the rest,
    or null in every cell if the sample has no factors.
    """
    cells, fits_in_task = _check_cells_fit_task(cells, margins, by)
    if not fits_in_task:
        raked = rake_cells_by_shuffle(cells, margins, by, rule)
        return (
            raked.withColumn("factors", lit(None).cast("array<double>"))
            if with_factors
            else raked
        )
    shares = _shares(margins)
    stats_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in _SAMPLE_STAT_TYPES.items()
    )

    @arrow_udf(
        f"raked array<double>, weight array<double>, {stats_schema}, factors array<double>"
    )
    def calibrate(cell: pa.Array, n: pa.Array) -> pa.Array:
        return _calibrate(CellBatch.from_arrow(cell, n), shares, rule, with_factors)

    fitted = (
        _pack_cells(cells, by)
        .withColumn("fit", calibrate("cells.cell", "cells.n"))
        .select(*by, "cells", "fit.*")
    )
    fitted = fitted.withColumn("_first", get("cells", 0)["cell"])
    per_cell = inline(arrays_zip("cells", "raked", "weight"))
    unpacked = fitted.select(*by, per_cell, *_SAMPLE_STAT_TYPES, "factors", "_first")
    factors = (
        [expr("if(cells.cell = _first, factors, slice(factors, 1, 0)) AS factors")]
        if with_factors
        else []
    )
    return unpacked.select(
        *by, "cells.*", "raked", "weight", *_SAMPLE_STAT_TYPES, *factors
    ).withColumns(margins.labels())


def apply_weights(
    df: DataFrame, cells: DataFrame, margins: Margins, by: Sequence[str] = ()
) -> DataFrame:
    """Add each row's cell ``weight`` from the materialized output of ``rake_cells``.

    If the cells are too large to broadcast, weights are computed from each sample's ``factors``, which are
    much smaller and so avoid shuffling the rows. Only the cells of samples without factors are then joined.
    """
    key = [*by, "cell"]
    rows = margins.locate(df.drop("weight"))
    weights = cells.select(*key, "weight")
    if not by or "factors" not in cells.columns:
        return join_lookup(rows, weights, key, key_sizes=cells).drop("cell")
    if size_in_bytes(weights) <= max_broadcast_bytes(df.sparkSession):
        return null_safe_join(rows, broadcast(weights), key).drop("cell")
    rows = join_lookup(
        rows,
        cells.where("factors IS NULL").select(*key, "weight"),
        key,
        key_sizes=cells,
    )
    rows = join_lookup(
        rows,
        cells.where("array_size(factors) > 0").select(
            *by, col("factors").alias("_factors")
        ),
        by,
    )
    return rows.withColumn(
        "weight", coalesce("weight", _weight_from_factors(margins))
    ).drop("cell", "_factors")


def rake_trace(
    cells: DataFrame,
    margins: Margins,
    by: Sequence[str] = (),
    rule: RakingRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the largest weight change ``delta`` per sample and ``sweep``, reported as 0 once ``converged``."""
    cells, fits_in_task = _check_cells_fit_task(cells, margins, by)
    shares = _shares(margins)

    @arrow_udf("array<double>")
    def sweep_changes(cell: pa.Array, n: pa.Array) -> pa.Array:
        batch = CellBatch.from_arrow(cell, n)
        _, changes = cell_arrays.rake(batch, np.ones(len(batch.n)), shares, rule)
        executed = ~np.isnan(changes)
        return pa.ListArray.from_arrays(
            np.append(0, np.cumsum(executed.sum(axis=1))), changes[executed]
        )

    if fits_in_task:
        changes = posexplode(sweep_changes("cells.cell", "cells.n")).alias(
            "at", "change"
        )
        sweeps = (
            _pack_cells(cells, by)
            .select(*by, changes)
            .withColumn("sweep", col("at") + 1)
        )
    else:
        sweeps = sweep_changes_by_shuffle(cells, margins, by, rule)
    converged = col("change") < rule.tolerance
    delta = when(converged, 0.0).otherwise(col("change"))
    return sweeps.select(
        *by, "sweep", delta.alias("delta"), converged.alias("converged")
    )


def bootstrap_raked_rate(
    cells: DataFrame,
    margins: Margins,
    by: Sequence[str] = (),
    min_answered: int = 1,
    replicates: int = 200,
    seed: int = DEFAULT_SEED,
    rule: RakingRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the weighted ``rate`` per sample and bootstrap replicate, re-raking each resample.

    ``cells`` must be materialized and include the counts ``n_answered`` and ``n_positive``. Samples with
    fewer than ``min_answered`` answers are skipped. Sampling rows with replacement is equivalent to a
    multinomial draw over cell and answer, so no row is copied or shuffled.
    """
    cells, fits_in_task = _check_cells_fit_task(cells, margins, by)
    if not fits_in_task:
        raise ValueError(
            f"The bootstrap needs samples that occupy at most {MAX_CELLS_PER_TASK:,} cells"
        )
    shares = _shares(margins)

    @arrow_udf("array<double>")
    def resampled_rates(packed: pa.Array, sample_seed: pa.Array) -> pa.Array:
        generators = (
            np.random.default_rng(value % 2**64) for value in sample_seed.to_pylist()
        )
        rates = [
            _resample(sample.values, rng, replicates, shares, rule)
            for sample, rng in zip(packed, generators)
        ]
        return pa.array(rates, pa.list_(pa.float64()), from_pandas=True)

    samples = _pack_cells(
        repartition_for_compute(
            cells.select(*by, "cell", "n", "n_answered", "n_positive"), by
        ),
        by,
    )
    samples = samples.where(
        expr("aggregate(cells.n_answered, 0L, (total, n) -> total + n)") >= min_answered
    )
    return samples.select(
        *by, explode(resampled_rates("cells", xxhash64(*by, lit(seed)))).alias("rate")
    )


def _check_cells_fit_task(
    cells: DataFrame, margins: Margins, by: Sequence[str]
) -> tuple[DataFrame, bool]:
    """Return the cells and whether every sample fits in a task, counting only if the grid exceeds the limit."""
    if margins.grid_size <= MAX_CELLS_PER_TASK:
        return cells, True
    cells = materialize(cells)
    return cells, largest_group_size(cells, by) <= MAX_CELLS_PER_TASK


def _shares(margins: Margins) -> Shares:
    return [list(shares.values()) for shares in margins.shares.values()]


def _pack_cells(cells: DataFrame, by: Sequence[str]) -> DataFrame:
    """Collect each sample's cells into a sorted array. Check its size with ``_check_cells_fit_task`` first."""
    value_cols = [name for name in cells.columns if name not in (*by, "cell")]
    packed = cells.groupBy(*by).agg(
        sort_array(collect_list(struct("cell", *value_cols))).alias("cells")
    )
    return packed.where("size(cells) > 0")


def _weight_from_factors(margins: Margins) -> Column:
    """Compute the weight of ``cell`` from ``_factors``, as packed by ``cell_arrays.pack_weight_factors``."""
    factors, stride, offset = col("_factors"), margins.grid_size, 3
    weight, low, high = (get(factors, index) for index in range(offset))
    for radix in margins.grid_shape:
        stride //= radix
        index = get(
            lit([-1, *range(offset, offset + radix - 1)]),
            expr(f"int(cell DIV {stride} % {radix})"),
        )
        weight *= coalesce(get(factors, index), lit(1.0))
        offset += radix - 1
    return least(greatest(weight, low), high)


def _calibrate(
    batch: CellBatch, shares: Shares, rule: RakingRule, with_factors: bool = False
) -> pa.StructArray:
    """Run rake-and-trim cycles, repeating only for samples whose calibration gap is not yet within tolerance."""
    raked, weights = np.ones((2, len(batch.n)))
    stats = {
        name: np.zeros(len(batch.sizes), _NUMPY_TYPES[dtype])
        for name, dtype in _SAMPLE_STAT_TYPES.items()
    }
    pending = np.ones(len(batch.sizes), bool)
    factors = (
        [np.ones((len(batch.sizes), len(targets) + 1)) for targets in shares]
        if with_factors
        else None
    )
    for cycle in range(1, rule.max_cycles + 1):
        if not pending.any():
            break
        subset = batch.keep(pending)
        mask = pending[batch.sample]
        raked[mask], changes = cell_arrays.rake(
            subset, weights[mask], shares, rule, factors if cycle == 1 else None
        )
        weights[mask], low, high = cell_arrays.trim(subset, raked[mask], rule.trim)
        gap = cell_arrays.max_margin_gap(subset, weights[mask], shares)
        cycle_stats = {
            "iters": np.count_nonzero(~np.isnan(changes), axis=1),
            "converged": (changes < rule.tolerance).any(axis=1),
            "raked_mean": subset.mean(raked[mask]),
            "trim_lo": low,
            "trim_hi": high,
            "cycles": cycle,
            "first_gap": gap if cycle == 1 else stats["first_gap"][pending],
            "max_gap": gap,
        }
        for name, values in cycle_stats.items():
            stats[name][pending] = values
        pending = stats["max_gap"] >= rule.gap_tolerance
    columns = {
        "raked": batch.to_arrow(raked),
        "weight": batch.to_arrow(weights),
        **stats,
    }
    if factors:
        columns["factors"] = cell_arrays.pack_weight_factors(
            batch, factors, weights, rule.trim
        )
    else:
        columns["factors"] = pa.nulls(len(batch.sizes), pa.list_(pa.float64()))
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _resample(
    cells: pa.StructArray,
    rng: np.random.Generator,
    replicates: int,
    shares: Shares,
    rule: RakingRule,
) -> np.ndarray:
    cell, n, n_answered, n_positive = (column.to_numpy() for column in cells.flatten())
    outcomes = np.stack([n_positive, n_answered - n_positive, n - n_answered])
    draws = rng.multinomial(
        n.sum(), outcomes.ravel() / n.sum(), size=replicates
    ).reshape(replicates, *outcomes.shape)
    cell_counts = draws.sum(axis=1)
    nonempty = cell_counts > 0
    batch = CellBatch(
        nonempty.sum(axis=1),
        np.broadcast_to(cell, cell_counts.shape)[nonempty],
        cell_counts[nonempty],
    )
    weights = _calibrate(batch, shares, rule).field("weight").flatten().to_numpy()
    positive, negative = (
        batch.total(weights * draws[:, outcome][nonempty]) for outcome in (0, 1)
    )
    return np.divide(
        positive,
        positive + negative,
        out=np.full(replicates, np.nan),
        where=positive + negative > 0,
    )
