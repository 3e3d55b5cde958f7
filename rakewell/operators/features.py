"""Model features: encoding, median imputation, scaling, and scoring with known coefficients."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from rakewell.functions.nested import make_struct
from rakewell.functions.scalars import nan_to_null, sigmoid
from rakewell.functions.statistics import row_frequency
from rakewell.operators.codebook import Codebook
from rakewell.operators.joins import join_lookup
from rakewell.operators.quantiles import percentiles_from_counts
from rakewell.session import collect_bounded, materialize

MAX_TERMS = 10_000


@dataclass(frozen=True)
class Feature:
    """An indicator for one ``level`` of a column, or the column's numeric value if no level is given.

    Indicators encode null as 0, like any non-matching level, unless ``keep_null`` preserves it for imputation.
    """

    name: str
    column: str
    level: str | None = None
    keep_null: bool = False

    @property
    def nullable(self) -> bool:
        return self.level is None or self.keep_null

    def value(self) -> Column:
        source = col(self.column)
        if self.level is None:
            return nan_to_null(source.cast("double"))
        return (
            source == self.level if self.keep_null else source.eqNullSafe(self.level)
        ).cast("double")


@dataclass(frozen=True)
class FeatureStats:
    """Training set statistics for a feature. ``std`` is 0 if the feature was constant or entirely null."""

    median: float = 0.0
    mean: float = 0.0
    std: float = 0.0

    def filled_sql(self, name: str) -> str:
        return f"coalesce(`{name}`, {self.median!r}D)"

    def standardized_sql(self, name: str) -> str:
        return (
            f"({self.filled_sql(name)} - {self.mean!r}D) / {self.std!r}D"
            if self.std
            else "0D"
        )


@dataclass(frozen=True)
class LinearScore:
    """A logistic model defined by an intercept and a log-odds coefficient per feature."""

    intercept: float
    terms: Mapping[Feature, float]

    def log_odds(self) -> Column:
        return sum(
            (feature.value() * coef for feature, coef in self.terms.items()),
            lit(float(self.intercept)),
        )

    def probability(self) -> Column:
        return sigmoid(self.log_odds())


def feature_names(features: Iterable[Feature]) -> list[str]:
    return [feature.name for feature in features]


def indicator_codebook(features: Iterable[Feature]) -> Codebook:
    """Build a codebook that packs the encoded indicator features."""
    return Codebook(
        {feature.name: (0.0, 1.0) for feature in features if feature.level is not None}
    )


def feature_sources(features: Iterable[Feature]) -> list[Column]:
    """Return the features' source columns, replacing values that no feature uses with an empty string.

    They encode to the same values as the originals and keep free text out of shuffles.
    """

    def mask_unused_levels(name: str, levels: list[str | None]) -> Column:
        column = col(name)
        return (
            when(~column.isin(levels), "").otherwise(column) if all(levels) else column
        )

    return [
        mask_unused_levels(name, levels).alias(name)
        for name, levels in _levels_by_column(features).items()
    ]


def source_codebook(features: Iterable[Feature]) -> Codebook:
    """Build a codebook that packs the ``feature_sources`` columns whose unused values are masked."""
    return Codebook(
        {
            name: ["", *levels]
            for name, levels in _levels_by_column(features).items()
            if all(levels)
        }
    )


def encode(
    df: DataFrame, features: Sequence[Feature], intercept: bool = False
) -> DataFrame:
    """Add one double column per feature."""
    intercept_column = {"intercept": lit(1.0)} if intercept else {}
    return df.withColumns(
        intercept_column | {feature.name: feature.value() for feature in features}
    )


def load_linear_scores(
    coefs: DataFrame, variables: Sequence[str]
) -> dict[str, LinearScore]:
    """Load models, keyed by name, from rows of model_name, feature, var_name, category and coef.

    Non-intercept terms are ignored if their category is null or their variable is not in ``variables``.
    """
    terms_df = coefs.select("model_name", "feature", "var_name", "category", "coef")
    rows = sorted(
        collect_bounded(terms_df, MAX_TERMS, "coefficients"), key=lambda row: row[:2]
    )
    intercepts = {
        row.model_name: row.coef for row in rows if row.feature == "intercept"
    }
    terms: dict[str, dict[Feature, float]] = {row.model_name: {} for row in rows}
    for row in rows:
        if (
            row.feature != "intercept"
            and row.var_name in variables
            and row.category is not None
        ):
            terms[row.model_name][
                Feature(row.feature, row.var_name, row.category)
            ] = row.coef
    return {name: LinearScore(intercepts.get(name, 0.0), terms[name]) for name in terms}


def logistic_scores(df: DataFrame, models: Mapping[str, LinearScore]) -> DataFrame:
    """Return one row per input row and ``model_name``, with ``log_odds`` and ``probability``. Requires no shuffle."""
    scores = array(
        *[
            make_struct(model_name=name, log_odds=model.log_odds())
            for name, model in models.items()
        ]
    )
    exploded_scores = inline(
        scores.cast("array<struct<model_name:string,log_odds:double>>")
    )
    return df.select("*", exploded_scores).withColumn(
        "probability", sigmoid("log_odds")
    )


def impute_median(
    df: DataFrame,
    names: Sequence[str],
    by: Sequence[str] = (),
    train_df: DataFrame | None = None,
) -> DataFrame:
    """Impute each column's nulls with the exact per-sample median from ``train_df``, which defaults to ``df``.

    Nulls remain where a sample has no values for a column. ``n_filled`` counts the imputed values in each row.
    """
    medians = _medians(
        _value_counts(df if train_df is None else train_df, names, by), by
    )
    median_columns = [
        F.max(when(col("feature") == name, col("median"))).alias(f"_median_{name}")
        for name in names
    ]
    joined_df = join_lookup(
        df, materialize(medians.groupBy(*by).agg(*median_columns)), by
    )
    imputed_columns = {name: coalesce(name, f"_median_{name}") for name in names}
    n_filled = sum(
        (isnull(name) & isnotnull(value)).cast("int")
        for name, value in imputed_columns.items()
    )
    return joined_df.withColumns({**imputed_columns, "n_filled": n_filled}).select(
        *df.columns, "n_filled"
    )


def fit_feature_stats(
    train_df: DataFrame, names: Sequence[str], frequency: str | None = None
) -> dict[str, FeatureStats]:
    """Compute each feature's exact median, and its mean and population standard deviation after median imputation."""
    counts = _value_counts(train_df, names, (), frequency)
    # Centre on the median so that imputed values, and the variance of a constant feature, are exactly 0.
    centred_df = counts.join(_medians(counts, ()), "feature").withColumn(
        "d", expr("zeroifnull(value - median)")
    )
    stats_df = centred_df.groupBy("feature", "median").agg(
        expr("median + sum(n * d) / sum(n) AS mean"),
        expr("sqrt(sum(n * d * d) / sum(n) - pow(sum(n * d) / sum(n), 2)) AS std"),
    )
    feature_stats = {
        row.feature: FeatureStats(row.median, row.mean, row.std)
        for row in stats_df.collect()
    }
    return {name: feature_stats.get(name, FeatureStats()) for name in names}


def standardize(df: DataFrame, feature_stats: Mapping[str, FeatureStats]) -> DataFrame:
    """Impute, centre and scale feature columns. Features with zero variance in training become 0."""
    return df.withColumns(
        {
            name: expr(stats.standardized_sql(name))
            for name, stats in feature_stats.items()
        }
    )


def _value_counts(
    df: DataFrame, names: Sequence[str], by: Sequence[str], frequency: str | None = None
) -> DataFrame:
    long_df = df.unpivot(
        [*by, row_frequency(frequency).alias("_n")], list(names), "feature", "value"
    )
    return materialize(
        long_df.groupBy(*by, "feature", "value")
        .agg(F.sum("_n").alias("n"))
        .filter("n > 0")
    )


def _medians(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    return percentiles_from_counts(counts, {"median": 0.5}, [*by, "feature"])


def _levels_by_column(features: Iterable[Feature]) -> dict[str, list[str | None]]:
    levels: dict[str, list[str | None]] = {}
    for feature in features:
        levels.setdefault(feature.column, []).append(feature.level)
    return levels
