"""Unweighted evaluation metrics for probability scores against binary labels.

The metrics work on *score counts*: one row per group and distinct ``score``, with its positive and
negative label counts, ``n_pos`` and ``n_neg``. Tied scores are thus pre-aggregated before any shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, floor, ln, stddev_pop

from rakewell.functions.scalars import ColumnOrName, as_column, clamp
from rakewell.operators.joins import join_lookup
from rakewell.operators.ranking import merge_pair_counts, count_tied_pairs
from rakewell.session import materialize

_AUC = "try_divide(pairs, double(n_pos) * n_neg) AS auc"
_BANDS_PER_LOGIT = 1024
_MIN_SCORE = 1e-15


def ensemble_mean(*scores: ColumnOrName) -> Column:
    first, *others = map(as_column, scores)
    return sum(others, first) / len(scores)


def label_counts(df: DataFrame, label: ColumnOrName) -> DataFrame:
    """Filter to rows labelled 0 or 1 and add the indicator columns ``n_pos`` and ``n_neg``."""
    label = as_column(label)
    return df.filter(label.isin(0, 1)).withColumns(
        {"n_pos": label.cast("long"), "n_neg": (1 - label).cast("long")}
    )


def score_counts(
    df: DataFrame,
    scores: Mapping[str, ColumnOrName],
    by: Sequence[str] = (),
    num_partitions: int | None = None,
) -> DataFrame:
    """Compute score counts per ``model_name`` from rows with ``n_pos``, ``n_neg`` and each model's score.

    For groups of bounded size, such as a sample's feature patterns, set ``num_partitions`` to repartition
    by group. ``score_accuracy`` then reuses that partitioning without another shuffle.
    """
    score_cols = [as_column(score).alias(name) for name, score in scores.items()]
    long_df = df.filter("n_pos + n_neg > 0").unpivot(
        [*by, "n_pos", "n_neg"], score_cols, "model_name", "score"
    )
    if num_partitions:
        long_df = long_df.repartition(num_partitions, *by)
    return _sum_by_group(
        long_df.dropna(subset="score"), [*by, "model_name", "score"], ["n_pos", "n_neg"]
    )


def score_accuracy(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's exact ``auc`` (ties count half), ``brier`` score, ``mean_score`` and ``observed`` rate.

    Scores are first ranked within fixed log-odds bands, which distributes a group of any size across all
    tasks in one shuffle. The band totals are then ranked. The AUC is null if either class is absent.
    """
    sums = {
        "_scores": expr("(n_pos + n_neg) * score"),
        "_errors": expr("n_pos * (1 - score) * (1 - score) + n_neg * score * score"),
    }
    clamped = clamp("score", _MIN_SCORE, 1 - _MIN_SCORE)
    banded = counts.withColumns(
        {**sums, "_band": floor(_BANDS_PER_LOGIT * ln(clamped / (1 - clamped)))}
    )
    bands = merge_pair_counts(
        count_tied_pairs(banded, "n_pos", "n_neg"),
        "n_pos",
        "n_neg",
        "score",
        [*by, "_band"],
        list(sums),
    )
    groups = merge_pair_counts(bands, "n_pos", "n_neg", "_band", by, list(sums))
    return groups.selectExpr(
        *by,
        "n_pos + n_neg AS n",
        "n_pos",
        "n_neg",
        "n_pos / n AS observed",
        "_scores / n AS mean_score",
        "_errors / n AS brier",
        _AUC,
    )


def approx_auc(
    df: DataFrame, by: Sequence[str], bins: int = 4096, tolerance: float = 0.002
) -> DataFrame:
    """Estimate each group's ``auc`` in one pass from a histogram of the probability column ``score``.

    Only pairs in the same bin with unequal scores can be misranked, so their count bounds the error.
    Groups whose error bound exceeds ``tolerance`` fall back to exact ranking.
    """
    histogram = df.groupBy(*by, floor(col("score") * bins).alias("_bin")).agg(
        F.sum("n_pos").alias("n_pos"),
        F.sum("n_neg").alias("n_neg"),
        expr("0.5D * sum(n_pos) * sum(n_neg) AS pairs"),
        expr(
            "if(min(score) < max(score), 0.5D * sum(n_pos) * sum(n_neg), 0) AS _doubt"
        ),
    )
    groups = materialize(
        merge_pair_counts(histogram, "n_pos", "n_neg", "_bin", by, ["_doubt"])
    )
    exceeds_tolerance = col("_doubt") > tolerance * col("n_pos") * col("n_neg")
    estimates = groups.filter(~exceeds_tolerance).selectExpr(
        *by, "n_pos", "n_neg", _AUC
    )
    fallback_keys = groups.filter(exceeds_tolerance).select(*by)
    if fallback_keys.isEmpty():
        return estimates
    counts = _sum_by_group(
        join_lookup(df, fallback_keys, by, "inner"), [*by, "score"], ["n_pos", "n_neg"]
    )
    return estimates.unionByName(score_accuracy(counts, by).select(*estimates.columns))


def summarize_folds(fold_scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add the mean and population standard deviation of each model's ``auc`` over its folds."""
    window = Window.partitionBy(*by)
    return fold_scores.withColumns(
        {"mean_auc": avg("auc").over(window), "std_auc": stddev_pop("auc").over(window)}
    )


def _sum_by_group(
    df: DataFrame, by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    return df.groupBy(*by).agg(*[F.sum(name).alias(name) for name in columns])
