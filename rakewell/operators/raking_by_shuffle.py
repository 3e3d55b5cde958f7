"""Distributed raking for samples with too many cells to fit in one task.

The cells stay distributed. Each step aggregates by one variable's categories and joins the adjustment
factors back, and lineage is truncated after every sweep. Converged samples keep a factor of 1.
"""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, expr, lit

from rakewell.functions.statistics import weighted_mean
from rakewell.operators.cell_arrays import RakingRule
from rakewell.operators.joins import join_lookup
from rakewell.operators.margins import Margins
from rakewell.operators.tabulate import target_shares
from rakewell.operators.weights import trim_weights
from rakewell.session import materialize, new_scratch_path
from rakewell.sources.tables import write_table


def rake_cells_by_shuffle(
    cells: DataFrame, margins: Margins, by: Sequence[str], rule: RakingRule
) -> DataFrame:
    """Compute the same result as ``raking.rake_cells`` using only aggregations and joins."""
    state_cols = [*cells.columns, *margins.variables, "weight", "first_gap"]
    pending = cells.withColumns(
        {**margins.labels(), "weight": lit(1.0), "first_gap": lit(None).cast("double")}
    )
    finished = None
    for cycle in range(1, rule.max_cycles + 1):
        cycle_input = pending.select(*state_cols).withColumnRenamed("weight", "raked")
        raked, _ = _sweep_until_stable(cycle_input, margins, by, rule)
        means = materialize(
            raked.groupBy(*by).agg(weighted_mean("raked", "n").alias("raked_mean"))
        )
        trimmed = trim_weights(
            join_lookup(raked, means, by), "raked", by, rule.trim, 1 - rule.trim, "n"
        )
        trimmed = materialize(trimmed.drop("normalized", "trimmed"))
        max_gap = F.max(F.abs(col("weighted_share") - col("pop_share"))).alias(
            "max_gap"
        )
        gaps = (
            target_shares(trimmed, margins, by, "weight", "n").groupBy(*by).agg(max_gap)
        )
        with_gaps = join_lookup(trimmed, materialize(gaps), by).withColumns(
            {"cycles": lit(cycle), "first_gap": coalesce("first_gap", "max_gap")}
        )
        is_done = (col("max_gap") < rule.gap_tolerance) | lit(cycle == rule.max_cycles)
        finished = (
            with_gaps.filter(is_done)
            if finished is None
            else finished.unionByName(with_gaps.filter(is_done))
        )
        pending = with_gaps.filter(~is_done)
        if pending.isEmpty():
            break
    return finished


def sweep_changes_by_shuffle(
    cells: DataFrame, margins: Margins, by: Sequence[str], rule: RakingRule
) -> DataFrame:
    """Return each sample's maximum absolute weight ``change`` for every ``sweep`` it ran."""
    _, changes = _sweep_until_stable(
        cells.withColumns({**margins.labels(), "raked": lit(1.0)}), margins, by, rule
    )
    return reduce(DataFrame.unionByName, changes)


def _sweep_until_stable(
    cells: DataFrame, margins: Margins, by: Sequence[str], rule: RakingRule
) -> tuple[DataFrame, list[DataFrame]]:
    """Rake until convergence or ``rule.max_sweeps``, and return the cells and per-sweep weight changes.

    Every step truncates lineage by writing a table, and sweeps alternate between two cell tables.
    A checkpoint would propagate its size estimate, which every join multiplies until planning stalls.
    """
    scratch_dir = new_scratch_path(cells.sparkSession, "raking")
    cells = write_table(
        cells.withColumns({"iters": lit(0), "converged": lit(False)}),
        scratch_dir,
        "cells-0",
    )
    sizes = materialize(cells.groupBy(*by).agg(F.sum("n").alias("_size")))
    is_active, history = ~col("converged"), []
    for sweep in range(1, rule.max_sweeps + 1):
        if cells.filter(is_active).isEmpty():
            break
        adjusted = cells.withColumn("_start", col("raked"))
        for step, (variable, shares) in enumerate(margins.shares.items()):
            factors = write_table(
                _factors(adjusted.filter(is_active), sizes, variable, shares, by),
                scratch_dir,
                f"factors-{step}",
            )
            scaled = col("raked") * coalesce("_factor", lit(1.0))
            adjusted = (
                join_lookup(adjusted, factors, [*by, variable])
                .withColumn("raked", scaled)
                .drop("_factor")
            )
        max_change = F.max(F.abs(col("raked") - col("_start"))).alias("_change")
        changes = materialize(adjusted.groupBy(*by, "converged").agg(max_change))
        history.append(
            changes.filter(is_active).select(
                *by, lit(sweep).alias("sweep"), col("_change").alias("change")
            )
        )
        status_cols = {
            "iters": col("iters") + is_active.cast("int"),
            "converged": col("_change") < rule.tolerance,
        }
        with_status = join_lookup(adjusted, changes.drop("converged"), by).withColumns(
            status_cols
        )
        cells = write_table(
            with_status.drop("_start", "_change"), scratch_dir, f"cells-{sweep % 2}"
        )
    return cells, history


def _factors(
    cells: DataFrame,
    sizes: DataFrame,
    variable: str,
    shares: dict[str, float],
    by: Sequence[str],
) -> DataFrame:
    """Compute per-sample adjustment factors that scale each category of ``variable`` to its target."""
    targets = cells.sparkSession.createDataFrame(
        pa.table({variable: list(shares), "_share": list(shares.values())})
    )
    totals = (
        cells.groupBy(*by, variable)
        .agg(F.sum(col("n") * col("raked")).alias("_total"))
        .filter("_total > 0")
    )
    joined = join_lookup(totals.join(broadcast(targets), variable), sizes, by)
    return joined.select(*by, variable, expr("_share * _size / _total AS _factor"))
