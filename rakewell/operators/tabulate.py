"""Counts, shares and means by category."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrays_zip,
    col,
    collect_list,
    count,
    count_if,
    expr,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
)

from rakewell.functions.nested import explode_structs, nested_literal, make_struct
from rakewell.functions.scalars import ColumnOrName, as_column
from rakewell.functions.statistics import row_frequency, sketch_shard
from rakewell.operators.joins import join_lookup
from rakewell.operators.margins import Margins
from rakewell.operators.ranking import top_k
from rakewell.session import materialize

# HyperLogLog with 2^14 registers has a standard error of 0.8%.
_SKETCH_BITS = 14


def melt(
    df: DataFrame,
    variables: Sequence[str],
    id_cols: Sequence[ColumnOrName],
    output_cols: tuple[str, str] = ("var_name", "category"),
) -> DataFrame:
    """Unpivot ``variables`` to long format, casting values to strings and keeping nulls."""
    string_cols = [
        col(variable).cast("string").alias(variable) for variable in variables
    ]
    return df.unpivot(list(id_cols), string_cols, *output_cols)


def count_rate(df: DataFrame, condition: Column, by: Sequence[str] = ()) -> DataFrame:
    """Count rows where ``condition`` is non-null (``n``) and true (``hits``), and compute the hit ``rate``."""
    n = count(condition)
    hits = count_if(condition)
    return df.groupBy(*by).agg(
        n.alias("n"), hits.alias("hits"), try_divide(hits, n).alias("rate")
    )


def category_totals(
    df: DataFrame,
    variables: Sequence[str],
    by: Sequence[str] = (),
    weight: ColumnOrName | None = None,
    frequency: str | None = None,
) -> DataFrame:
    """Return the row count ``n`` and total weight ``mass`` per variable and ``category``, including null."""
    row_count = row_frequency(frequency)
    weighted_count = row_count if weight is None else row_count * as_column(weight)
    unpivoted = melt(
        df, variables, [*by, row_count.alias("_n"), weighted_count.alias("_mass")]
    )
    return unpivoted.groupBy(*by, "var_name", "category").agg(
        expr("sum(_n) AS n"), expr("sum(_mass) AS mass")
    )


def levels(
    df: DataFrame,
    variables: Sequence[str],
    by: Sequence[str] = (),
    frequency: str | None = None,
) -> DataFrame:
    """Return every observed non-null ``category`` of each variable, with its row count ``n``."""
    return (
        category_totals(df, variables, by, frequency=frequency)
        .dropna(subset="category")
        .drop("mass")
    )


def frequencies(
    df: DataFrame, variables: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return ``levels`` with each category's ``share`` of the non-null values.

    Free text can have as many categories as rows, so totals are joined back instead of computed in a window.
    """
    join_key = [*by, "var_name"]
    counts = materialize(levels(df, variables, by))
    totals = materialize(counts.groupBy(*join_key).agg(F.sum("n").alias("_total")))
    return join_lookup(counts, totals, join_key).select(
        *counts.columns, try_divide("n", "_total").alias("share")
    )


def top_answers(
    df: DataFrame,
    answer_col: str,
    k: int,
    by: Sequence[str],
    frequency: str | None = None,
) -> DataFrame:
    """Return each group's ``k`` most frequent answers, with ``rank``, ``n``, ``share`` and ``relative_to_top``."""
    counts = (
        df.dropna(subset=answer_col)
        .groupingSets([[*by, answer_col], list(by)], *by, answer_col)
        .agg(F.sum(row_frequency(frequency)).alias("n"))
    )
    # The group's total row has a null answer and ranks first, so shares can be computed without a join.
    with_total = top_k(counts, "n", answer_col, k + 1, by).withColumnRenamed(
        "relative_to_top", "share"
    )
    return top_k(with_total.filter("rank > 1"), "n", answer_col, k, by)


def target_shares(
    df: DataFrame,
    margins: Margins,
    by: Sequence[str] = (),
    weight: ColumnOrName | None = None,
    frequency: str | None = None,
) -> DataFrame:
    """Return ``n``, ``raw_share``, ``weighted_share`` and ``pop_share`` for each sample and target."""
    return join_targets(
        category_totals(df, margins.variables, by, weight, frequency), margins, by
    )


def join_targets(
    totals: DataFrame, margins: Margins, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``target_shares`` from the output of ``category_totals``.

    Targets absent from a sample get zeros. Null and unlisted categories count toward the denominators but
    are not collected, so the number of targets bounds the aggregation state per sample.
    """
    target_keys = [
        {"var_name": name, "category": category}
        for name in margins.shares
        for category in margins.shares[name]
    ]
    key = struct("var_name", "category")
    is_target = array_contains(
        nested_literal(target_keys, "array<struct<var_name:string,category:string>>"),
        key,
    )
    is_first_variable = col("var_name") == margins.variables[0]
    sample_totals = totals.groupBy(*by).agg(
        map_from_entries(
            collect_list(when(is_target, struct(key, struct("n", "mass"))))
        ).alias("observed"),
        F.sum(when(is_first_variable, col("n"))).alias("all_n"),
        F.sum(when(is_first_variable, col("mass"))).alias("all_mass"),
    )
    with_targets = sample_totals.select("*", inline(margins.targets()))
    return with_targets.withColumn("found", try_element_at("observed", key)).select(
        *by,
        "var_name",
        "category",
        "var_pos",
        "cat_pos",
        expr("zeroifnull(found.n) AS n"),
        expr("try_divide(zeroifnull(found.n), all_n) AS raw_share"),
        expr("try_divide(zeroifnull(found.mass), all_mass) AS weighted_share"),
        "pop_share",
    )


def cell_grid(
    df: DataFrame,
    row_var: str,
    column_var: str,
    column_levels: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Cross-tabulate observed ``row_var`` values against listed ``column_var`` values as ``n``, including zeros."""
    counts = array(*[count_if(col(column_var) == level) for level in column_levels])
    aggregated = df.dropna(subset=row_var).groupBy(*by, row_var).agg(counts.alias("n"))
    with_levels = aggregated.withColumn(
        column_var, nested_literal(list(column_levels), "array<string>")
    )
    return with_levels.select(*by, row_var, inline(arrays_zip(column_var, "n")))


def item_means(
    df: DataFrame,
    items: Mapping[str, Column],
    weight: ColumnOrName,
    segment_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute unweighted and weighted item means per value of ``segment_col`` and overall (``is_total``).

    A null excludes a row for that item only. Totals are rolled up from the group aggregates, not the input rows.
    """
    weight = as_column(weight)
    item_sums = [
        make_struct(
            item=name,
            n=count(x),
            x=F.sum(x),
            w=F.sum(when(x.isNotNull(), weight)),
            wx=F.sum(weight * x),
        )
        for name, x in items.items()
    ]
    group_sums = (
        df.groupBy(*by, segment_col).agg(explode_structs(item_sums)).filter("n > 0")
    )
    return group_sums.groupingSets(
        [[*by, "item", segment_col], [*by, "item"]], *by, "item", segment_col
    ).agg(
        (grouping(segment_col) == 1).alias("is_total"),
        expr("sum(n) AS n"),
        expr("sum(x) / sum(n) AS raw_mean"),
        expr("try_divide(sum(wx), sum(w)) AS weighted_mean"),
    )


def approx_reach(df: DataFrame, person_col: str, variables: Sequence[str]) -> DataFrame:
    """Return exact ``n_rows`` and approximate distinct ``n_people`` for each category of each variable."""
    shard = sketch_shard().alias("_shard")
    sketches = (
        melt(df.dropna(subset=person_col), variables, [person_col, shard])
        .dropna(subset="category")
        .groupBy("var_name", "category", "_shard")
        .agg(
            count("*").alias("n"),
            hll_sketch_agg(person_col, _SKETCH_BITS).alias("sketch"),
        )
    )
    n_people = least(hll_sketch_estimate(hll_union_agg("sketch")), F.sum("n"))
    return sketches.groupBy("var_name", "category").agg(
        F.sum("n").alias("n_rows"), n_people.alias("n_people")
    )
