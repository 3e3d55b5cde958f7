"""Fit a separate logistic regression model for each sample.

Spark aggregates each sample to its distinct feature patterns and distributes the samples across tasks, which
fit them in parallel. Indicators and low-cardinality scales bound a sample's pattern count regardless of its
row count. Other features may not, so the limit is checked.

A small sample has nearly as many patterns as rows, so patterns are packed before shuffling, and rows are
scored from their sample's coefficients rather than joined to its patterns.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, concat, exp

from rakewell.functions.scalars import sigmoid
from rakewell.operators import pattern_arrays
from rakewell.operators.features import Feature, indicator_codebook
from rakewell.operators.joins import join_lookup
from rakewell.operators.model_settings import DEFAULT_SETTINGS, ModelSettings
from rakewell.session import largest_group_size, repartition_for_compute

MIN_TRAINING_ROWS = 50
MAX_PATTERNS_PER_GROUP = 1_000_000

_EFFECTS = "array<struct<feature:string,coef:double>>"
_ARROW_EFFECTS = pa.list_(pa.struct({"feature": pa.string(), "coef": pa.float64()}))


def repartition_patterns(
    patterns: DataFrame,
    features: Sequence[Feature],
    by: Sequence[str],
    n_partitions: int,
) -> DataFrame:
    """Repartition patterns by sample so that later groupings within a sample need no further shuffle."""
    codebook = indicator_codebook(features)
    return codebook.unpack(
        codebook.pack(patterns).repartition(n_partitions, *by)
    ).select(*patterns.columns)


def logistic_per_group(
    patterns: DataFrame,
    feature_names: Sequence[str],
    by: Sequence[str],
    min_rows: int = MIN_TRAINING_ROWS,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit a model per sample and return each feature's ``coef`` and ``odds_ratio``.

    ``patterns`` is the materialized output of ``feature_patterns``. Samples with fewer than ``min_rows``
    labelled rows, or with only one class, are skipped.
    """

    def fit(sample: pa.Table) -> pa.Table:
        x, counts, weights, _ = _to_training_arrays(sample, feature_names)
        _, coefs, _ = pattern_arrays.fit_logistic_newton(x, counts, weights, settings)
        keys = sample.select(by).take([0] * len(feature_names))
        return _with_columns(
            keys,
            feature=feature_names,
            n=[counts.sum()] * len(feature_names),
            coef=coefs,
        )

    schema = (
        f"{patterns.select(*by).schema.toDDL()}, feature string, n bigint, coef double"
    )
    return _fit_groups(
        _repartition_by_group(patterns, by), by, min_rows, fit, schema
    ).withColumn("odds_ratio", exp("coef"))


def score_per_group(
    patterns: DataFrame,
    feature_names: Sequence[str],
    by: Sequence[str],
    min_rows: int = MIN_TRAINING_ROWS,
    settings: ModelSettings = DEFAULT_SETTINGS,
    gathered: bool = False,
) -> DataFrame:
    """Fit a model per sample and add its predicted probability, ``prob_logit``, to the sample's patterns.

    ``patterns`` must be materialized or, if ``gathered`` is set, partitioned by ``repartition_patterns``. One row
    per sample also stores the model: ``effects`` (each feature's ``coef``), ``terms`` (the intercept and
    unstandardized slopes) and the feature ``medians``. Samples with fewer than ``min_rows`` labelled rows,
    or with only one class, are skipped.
    """

    def fit(sample: pa.Table) -> pa.Table:
        x, counts, weights, medians = _to_training_arrays(sample, feature_names)
        probabilities, coefs, terms = pattern_arrays.fit_logistic_newton(
            x, counts, weights, settings
        )
        null_padding = [None] * (len(sample) - 1)
        model = {
            "effects": pa.array(
                [list(zip(feature_names, coefs)), *null_padding], _ARROW_EFFECTS
            ),
            "terms": pa.array([terms, *null_padding], pa.list_(pa.float64())),
            "medians": pa.array([medians, *null_padding], pa.list_(pa.float64())),
        }
        return _with_columns(sample, prob_logit=probabilities, **model)

    model_schema = f"prob_logit double, effects {_EFFECTS}, terms array<double>, medians array<double>"
    partitioned_df = patterns if gathered else _repartition_by_group(patterns, by)
    return _fit_groups(
        partitioned_df, by, min_rows, fit, f"{patterns.schema.toDDL()}, {model_schema}"
    )


def predict_per_group(
    df: DataFrame, scored_df: DataFrame, features: Sequence[Feature], by: Sequence[str]
) -> DataFrame:
    """Add ``prob_logit`` using the models in a materialized ``score_per_group`` result; null if a sample has none."""
    nullable_indices = [
        index for index, feature in enumerate(features) if feature.nullable
    ]
    model_params = concat(
        "terms", array(*[col("medians")[index] for index in nullable_indices])
    )
    models = scored_df.dropna(subset="terms").select(*by, model_params.alias("_model"))
    model = col("_model")
    values = [feature.value() for feature in features]
    for param_index, index in enumerate(nullable_indices, 1 + len(features)):
        values[index] = coalesce(values[index], model[param_index])
    log_odds = sum(
        (value * model[param_index] for param_index, value in enumerate(values, 1)),
        model[0],
    )
    joined_df = join_lookup(df, models, by).withColumn("_log_odds", log_odds)
    return joined_df.withColumn("prob_logit", sigmoid(col("_log_odds"))).drop(
        "_model", "_log_odds"
    )


def _repartition_by_group(patterns: DataFrame, by: Sequence[str]) -> DataFrame:
    _check_pattern_count(largest_group_size(patterns, by))
    return repartition_for_compute(patterns, by)


def _check_pattern_count(n_patterns: int) -> None:
    if n_patterns > MAX_PATTERNS_PER_GROUP:
        raise ValueError(
            f"A sample has over {MAX_PATTERNS_PER_GROUP:,} patterns; fit it with models.fit_logistic"
        )


def _fit_groups(
    patterns: DataFrame,
    by: Sequence[str],
    min_rows: int,
    fit: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    def fit_if_trainable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_batches = []
        for batch in batches:
            buffered_batches.append(batch)
            _check_pattern_count(sum(map(len, buffered_batches)))
        sample = pa.Table.from_batches(buffered_batches)
        n_pos = np.sum(sample["n_pos"])
        n_neg = np.sum(sample["n_neg"])
        if n_pos and n_neg and n_pos + n_neg >= min_rows:
            yield from fit(sample).combine_chunks().to_batches()

    return patterns.groupBy(*by).applyInArrow(fit_if_trainable, schema)


def _to_training_arrays(
    sample: pa.Table, feature_names: Sequence[str]
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the imputed feature matrix, the counts, the weights and the medians used for imputation."""

    def stack(*columns: str) -> np.ndarray:
        return np.stack([sample[name].to_numpy() for name in columns])

    x = stack(*feature_names).T
    counts = stack("n_pos", "n_neg")
    medians = pattern_arrays.medians(x, counts.sum(axis=0))
    return np.where(np.isnan(x), medians, x), counts, stack("w_pos", "w_neg"), medians


def _with_columns(table: pa.Table, **columns: Sequence) -> pa.Table:
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)
