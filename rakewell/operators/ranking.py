"""Skew-resistant ranking and window computations.

A window partitioned by group sends a skewed group to a single task. These operators instead
range-partition the table into slices, which are contiguous ranges of its sort order. Windows run
within a slice, and only per-slice aggregates cross slice boundaries. The sort key must be unique
within each group; aggregate ties first.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    count,
    desc,
    first,
    floor,
    format_string,
    lag,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    zeroifnull,
)

from rakewell.functions.scalars import ColumnOrName
from rakewell.operators.joins import join_lookup, null_safe_join, compute_salt_counts
from rakewell.session import materialize, task_count, tasks_for_rows

_SLICE = "_slice"
_GROUP = "_group"
# Bands are hash-partitioned, so the load is balanced only if each task gets several.
_BANDS_PER_TASK = 8


def count_ordered_pairs(
    df: DataFrame,
    higher_col: str,
    lower_col: str,
    order_by: str,
    by: Sequence[str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute ``pairs`` per group: the sum of ``higher_col`` times the preceding ``lower_col`` total plus half the row's own.

    This is the basis of rank statistics. Pair counts are aggregated within each slice and then across
    slices, without enumerating the pairs. ``higher_col``, ``lower_col`` and ``sum_cols`` are also summed.
    """
    with_ties = count_tied_pairs(
        _repartition_by_slice(_assign_slices(df, by, [order_by])), higher_col, lower_col
    )
    slice_counts = merge_pair_counts(
        with_ties, higher_col, lower_col, order_by, [*by, _SLICE], sum_cols
    )
    return merge_pair_counts(slice_counts, higher_col, lower_col, _SLICE, by, sum_cols)


def count_tied_pairs(df: DataFrame, higher_col: str, lower_col: str) -> DataFrame:
    """Add ``pairs``, the number of tied pairs within each row, weighted by 0.5."""
    return df.withColumn("pairs", 0.5 * col(higher_col) * col(lower_col))


def merge_pair_counts(
    partials: DataFrame,
    higher_col: str,
    lower_col: str,
    order_by: str,
    by: Sequence[str],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Merge partial ``pairs`` counts as in ``count_ordered_pairs``. Rows per group must be bounded."""
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    cross_pairs = col(higher_col) * zeroifnull(
        F.sum(lower_col).over(preceding_window)
    ).cast("double")
    totals = [
        F.sum(name).alias(name) for name in (higher_col, lower_col, "pairs", *sum_cols)
    ]
    return (
        partials.withColumn("pairs", col("pairs") + cross_pairs)
        .groupBy(*by)
        .agg(*totals)
    )


def running_totals(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[ColumnOrName],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``, the sum of ``value_col`` over the group's preceding rows, and the group ``total``."""
    sliced = _assign_slices(df, by, order_by)
    slice_window = Window.partitionBy(_SLICE, _GROUP)
    preceding_window = slice_window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    sums = {
        "before": F.sum(value_col).over(preceding_window),
        "total": F.sum(value_col).over(slice_window),
    }
    with_slice_sums = _repartition_by_slice(sliced).withColumns(sums)
    offsets = _slice_offsets(
        sliced.groupBy(_SLICE, _GROUP).agg(F.sum(value_col).alias("_amount"))
    )
    return with_slice_sums.join(offsets, [_SLICE, _GROUP], "left").select(
        *df.columns,
        (zeroifnull("before") + zeroifnull("_earlier")).alias("before"),
        (col("total") + zeroifnull("_elsewhere")).alias("total"),
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[ColumnOrName], output_col: str = "ordinal"
) -> DataFrame:
    """Add consecutive zero-based row numbers using a single shuffle."""
    ordered = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The low 33 bits of this id are the row's position within its partition.
    position = monotonically_increasing_id().bitwiseAND(2**33 - 1)
    sliced = _materialize_slices(
        ordered.withColumns({_SLICE: spark_partition_id(), "_position": position}), ()
    )
    offsets = _slice_offsets(
        sliced.groupBy(_SLICE, _GROUP).agg(count("*").alias("_amount"))
    )
    ordinal = col("_position") + zeroifnull("_earlier")
    return sliced.join(offsets, [_SLICE, _GROUP], "left").select(
        *df.columns, ordinal.alias(output_col)
    )


def add_row_numbers_by_draw(
    df: DataFrame,
    draw: Column,
    key: Sequence[str],
    by: Sequence[str],
    output_col: str,
    distinct: bool = False,
) -> DataFrame:
    """Like ``add_row_numbers``, ordered by ``by``, ``draw`` and ``key``. ``draw`` must be uniform between integers.

    Uniform draws can be bucketed into even bands without sampling range boundaries, so the same shuffle
    can also deduplicate rows when ``distinct`` is set. A group that fits in one task uses a single band.
    """
    num_tasks = tasks_for_rows(df)
    band_key = [*by, "_band"]
    with_salts = (
        null_safe_join(df, broadcast(compute_salt_counts(df, by)), by)
        if by
        else df.withColumn("_salts", lit(num_tasks))
    )
    banded = with_salts.withColumn(
        "_band", floor(draw * col("_salts") * _BANDS_PER_TASK)
    ).drop("_salts")
    partitioned = banded.repartition(num_tasks, *band_key)
    position = row_number().over(Window.partitionBy(*band_key).orderBy(draw, *key)) - 1
    numbered = materialize(
        (partitioned.distinct() if distinct else partitioned).withColumn(
            "_position", position
        )
    )
    band_sizes = numbered.groupBy(*band_key).agg(count("*").alias("n"))
    offsets = materialize(
        running_totals(band_sizes, "n", band_key).withColumnRenamed(
            "before", "_earlier"
        )
    )
    with_offsets = join_lookup(
        numbered, offsets.select(*band_key, "_earlier"), band_key, key_sizes=offsets
    )
    return with_offsets.select(
        *df.columns, (col("_position") + col("_earlier")).alias(output_col)
    )


def assign_ids(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    output_col: str,
    prefix: str = "R",
    width: int = 4,
) -> DataFrame:
    """Add ``ordinal`` and an id such as R0042, zero-padded to ``width`` digits and never truncated."""
    digits = format_string(f"%0{width}d", "ordinal")
    return add_row_numbers(df, order_by).withColumn(
        output_col, concat(lit(prefix), digits)
    )


def with_previous(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``previous``, a struct of ``columns`` from the group's preceding row, or null for the first row."""
    sliced = _assign_slices(df, by, order_by)
    values = struct(*columns)
    # At most one group crosses each slice boundary, which bounds the broadcast size.
    boundary_values = (
        sliced.groupBy(_SLICE, _GROUP)
        .agg(max_by(values, struct(*order_by)).alias("_last"))
        .select(
            _SLICE,
            _GROUP,
            lag("_last")
            .over(Window.partitionBy(_GROUP).orderBy(_SLICE))
            .alias("_carried"),
        )
        .dropna(subset="_carried")
    )
    lagged_values = lag(values).over(
        Window.partitionBy(_SLICE, _GROUP).orderBy(*order_by)
    )
    with_lag = _repartition_by_slice(sliced).withColumn("previous", lagged_values)
    joined = with_lag.join(broadcast(boundary_values), [_SLICE, _GROUP], "left")
    return joined.select(
        *df.columns, coalesce("previous", "_carried").alias("previous")
    )


def top_k(
    df: DataFrame, value_col: str, tie_breaker: str, k: int, by: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows per group by ``value_col``, with a one-based ``rank`` and ``relative_to_top``.

    Spark applies the rank filter in every map task before the shuffle, so a skewed group is reduced
    before it reaches the window.
    """
    rank_window = Window.partitionBy(*by).orderBy(desc(value_col), tie_breaker)
    top_rows = df.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return top_rows.withColumn(
        "relative_to_top", try_divide(value_col, first(value_col).over(rank_window))
    )


def get_latest_rows(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order_by``, with nulls sorted first. Map-side aggregation reduces hot keys."""
    value_cols = [name for name in df.columns if name not in key]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    return df.groupBy(*key).agg(latest).select(*key, "_latest.*").select(*df.columns)


def _assign_slices(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition by group and sort key, and record each row's partition id as its slice."""
    return _materialize_slices(
        df.repartitionByRange(*by, *order_by).withColumn(_SLICE, spark_partition_id()),
        by,
    )


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Put each slice in its own partition. A window's hash partitioning would send several to the same task."""
    return sliced.repartitionById(task_count(sliced), _SLICE)


def _materialize_slices(sliced: DataFrame, by: Sequence[str]) -> DataFrame:
    """Materialize the slices, because range boundaries are sampled and every consumer must see the same ones."""
    return materialize(sliced.withColumn(_GROUP, struct(*by) if by else lit(0)))


def _slice_offsets(slice_totals: DataFrame) -> DataFrame:
    """For groups that span slices, return the totals over preceding slices and over all other slices.

    Only a slice's first and last groups can span slices, so at most two rows per slice are broadcast.
    """
    group_window = Window.partitionBy(_GROUP)
    amount = col("_amount")
    offsets = slice_totals.select(
        _SLICE,
        _GROUP,
        (F.sum(amount).over(group_window.orderBy(_SLICE)) - amount).alias("_earlier"),
        (F.sum(amount).over(group_window) - amount).alias("_elsewhere"),
        count("*").over(group_window).alias("_slices"),
    )
    return broadcast(offsets.filter("_slices > 1").drop("_slices"))
