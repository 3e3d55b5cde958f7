"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

Lexicons are learned from the labels, so they match the languages in the corpus. A term's weight is
a lower confidence bound (Wilson, 1927) on the toxic fraction of the texts containing it, relative to
the base rate. Training features are computed out of fold: each text uses the lexicon fitted on the
other folds, so the trees see the same feature distribution as on unseen text. One fold is held out
for calibration (Zadrozny and Elkan, 2002). Scoring requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrow_udf,
    broadcast,
    col,
    lit,
    pmod,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from rakewell.llm.documents import limit_arrow_batch_size, unpack_rows, valid_utf8_text
from rakewell.llm.staging import work_tables
from rakewell.llm.toxicity_features import (
    FEATURE_NAMES,
    TIER_THRESHOLDS,
    Lexicon,
    extract_distinct_terms,
    extract_features,
)

_NUM_FOLDS = 5
_CONFIDENCE_Z = 2.0


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings. ``max_training_rows`` caps the number of labelled ids, which are sampled by a seeded hash."""

    max_training_rows: int = 20_000
    max_terms: int = 50_000
    trees: int = 25
    depth: int = 3
    learning_rate: float = 0.25
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. If the training data lacks either class, ``trees`` is None and every text scores ``base_rate``."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a toxicity model on the documents listed in ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Null ids and other label values are ignored. Texts are deduplicated and count as toxic if any copy
    is labelled toxic. If several texts share an id, the first in sort order is used.
    """
    limit_arrow_batch_size(docs.sparkSession)
    with work_tables(docs.sparkSession, "toxicity") as materialize:
        examples = materialize(_build_training_examples(docs, labels, settings))
        class_counts = np.zeros((_NUM_FOLDS, 2))
        for fold, label, count in examples.groupBy("fold", "label").count().collect():
            class_counts[fold, label] = count
        base_rate = float(class_counts[:, 1].sum() / max(1, class_counts.sum()))
        if not 0 < base_rate < 1:
            return ToxicityModel(base_rate)

        lexicon = _fit_lexicon(examples, base_rate, settings.max_terms)
        features_df = materialize(
            examples.select("label", "fold", _feature_vector(lexicon, col("fold")))
        )
        can_hold_out_fold = class_counts[0].all() and class_counts[1:].sum(axis=0).all()
        train_df = features_df.filter("fold > 0") if can_hold_out_fold else features_df
        calibration_df = (
            features_df.filter("fold = 0") if can_hold_out_fold else features_df
        )
        classifier = GBTClassifier(
            maxIter=settings.trees,
            maxDepth=settings.depth,
            stepSize=settings.learning_rate,
            seed=settings.seed,
        )
        # Boosting runs one job per tree level, so use few partitions to limit task overhead.
        gbt_model = classifier.fit(
            train_df.repartition(1 + int(class_counts.sum()) // 10_000)
        )
        calibrator = IsotonicRegression(featuresCol="margin", predictionCol="score")
        calibration_model = calibrator.fit(_with_margin(calibration_df, gbt_model))
    return ToxicityModel(
        base_rate,
        Lexicon(lexicon.terms, lexicon.weights[:, _NUM_FOLDS:]),
        gbt_model,
        calibration_model,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score`` (the probability that the whole text is toxic) and ``predicted`` (1 if ``score >= threshold``).

    Existing columns with these names are replaced. Only ``text`` is read, so duplicate rows get the
    same score. Null or empty text is scored as a text with no words.
    """
    row = struct("*").alias("row")
    if model.trees is None:
        scored_df = docs.select(row, lit(model.base_rate).alias("score"))
    else:
        limit_arrow_batch_size(docs.sparkSession)
        features_df = docs.select(row, _feature_vector(model.lexicon, lit(0)))
        scored_df = model.calibration.transform(_with_margin(features_df, model.trees))
    return unpack_rows(
        scored_df,
        {"score": col("score"), "predicted": (col("score") >= threshold).cast("int")},
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings
) -> DataFrame:
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).filter(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("label"))
        .orderBy(xxhash64(lit(settings.seed), "doc_id"), "doc_id")
        .limit(settings.max_training_rows)
    )
    return (
        docs.select("doc_id", valid_utf8_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
        .withColumn(
            "fold",
            pmod(xxhash64(lit(settings.seed), "text"), lit(_NUM_FOLDS)).cast("int"),
        )
    )


def _fit_lexicon(examples: DataFrame, base_rate: float, max_terms: int) -> Lexicon:
    """Return the top terms by weight, with one weight column per held-out fold and a final one fitted on all folds."""

    def sum_out_of_fold(fold: int, value: Column) -> Column:
        return F.sum(when(col("fold") != fold, value).otherwise(0))

    def compute_weight(fold: int) -> Column:
        n_toxic = sum_out_of_fold(fold, col("n") * col("label"))
        n_total = sum_out_of_fold(fold, col("n"))
        adjusted_stddev = sqrt(
            try_divide(n_toxic * (n_total - n_toxic), n_total) + _CONFIDENCE_Z**2 / 4
        )
        lower_bound = (
            n_toxic + _CONFIDENCE_Z**2 / 2 - _CONFIDENCE_Z * adjusted_stddev
        ) / (n_total + _CONFIDENCE_Z**2)
        return when(n_toxic > 1, (lower_bound - base_rate) / (1 - base_rate)).otherwise(
            0.0
        )

    term_counts = examples.mapInArrow(
        _count_terms, "term string, fold long, label long, n long"
    ).filter("term != ''")
    top_terms = (
        term_counts.groupBy("term")
        .agg(array(*map(compute_weight, range(_NUM_FOLDS + 1))).alias("weights"))
        .filter(array_max("weights") >= TIER_THRESHOLDS["weak"])
        .orderBy(array_max("weights").desc(), "term")
        .limit(max_terms)
        .collect()
    )
    weights = np.reshape(
        [row.weights for row in top_terms], (len(top_terms), _NUM_FOLDS + 1)
    )
    return Lexicon(
        [row.term for row in top_terms],
        np.where(weights >= TIER_THRESHOLDS["weak"], weights, 0),
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fold_label_keys = 2 * batch["fold"].to_numpy() + batch["label"].to_numpy()
        for rows, terms in extract_distinct_terms(batch["text"]):
            codes = terms.indices.to_numpy().astype(np.int64)
            group_keys, counts = np.unique(
                codes * 2 * _NUM_FOLDS + fold_label_keys[rows], return_counts=True
            )
            term, fold_label_key = np.divmod(group_keys, 2 * _NUM_FOLDS)
            fold, label = np.divmod(fold_label_key, 2)
            yield pa.record_batch(
                {
                    "term": terms.dictionary.take(term),
                    "fold": fold,
                    "label": label,
                    "n": counts,
                }
            )


def _feature_vector(lexicon: Lexicon, variant: Column) -> Column:
    @arrow_udf("array<double>")
    def featurize(texts: pa.Array, variants: pa.Array) -> pa.Array:
        feature_matrix = extract_features(texts, lexicon, variants.to_numpy())
        return pa.ListArray.from_arrays(
            np.arange(len(feature_matrix) + 1, dtype=np.int32) * len(FEATURE_NAMES),
            feature_matrix.ravel(),
        )

    return array_to_vector(featurize(valid_utf8_text(), variant)).alias("features")


def _with_margin(
    features_df: DataFrame, gbt_model: GBTClassificationModel
) -> DataFrame:
    return gbt_model.transform(features_df).withColumn(
        "margin", vector_to_array(col("rawPrediction"))[1]
    )
