"""Language identification with unigram models, marginalising over segmentations.

All languages share a fixed vocabulary of byte pieces, with per-language probabilities learned by
expectation maximisation (EM). The forward algorithm sums a text's likelihood over all segmentations.
Text is lowercased, ASCII digits and punctuation act as word separators, and pieces do not span words,
so the likelihood factorises over words and each distinct word is scored once per batch.
Prediction requires no shuffle.

The posterior only compares the trained languages with each other. A goodness-of-fit test checks the top
language against two background models with no word knowledge: a uniform distribution over pieces, which
better fits foreign words and scripts, and the language's byte unigram model, which better fits gibberish.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)

from rakewell.llm.arrays import (
    EncodedWords,
    flatten,
    offsets_to_row_indices,
    reduce_rows,
    slices,
    split_words,
    unflatten,
)
from rakewell.llm.documents import (
    limit_arrow_batch_size,
    valid_utf8_text,
    with_derived_columns,
)
from rakewell.llm.expressions import create_broadcast_df
from rakewell.llm.piece_lattice import (
    MIN_PROBABILITY,
    Vocabulary,
    expected_counts,
    log_likelihoods,
)
from rakewell.llm.staging import work_tables
from rakewell.llm.worker_memory import release_memory, with_memory_release
from rakewell.session import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Probability mass that each language spreads uniformly to cover unseen pieces.
_SMOOTHING = 1e-3
# Log-likelihood slack per text, so that a single unusual name or key does not get a short text rejected.
_FIT_TOLERANCE = 100.0
# Word scores for all languages are held in memory at once, so more languages require smaller chunks of text.
_MAX_SCORING_BYTES = 1 << 26
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or bytes([byte]).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``probabilities`` has shape (pieces, languages), and ``priors`` (languages,)."""

    vocabulary: Vocabulary
    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray


def fit_language_model(
    labelled: DataFrame,
    vocabulary: Vocabulary,
    max_rows_per_language: int | None = 2_000,
    iterations: int = 3,
) -> LanguageModel:
    """Train a model on the ``text`` and ``lang`` columns, ignoring rows with no label or no letters.

    Each language is downsampled by text hash to at most roughly ``max_rows_per_language`` rows; None disables
    sampling. Priors are computed before sampling. If there are no usable rows, the model has no languages.
    """
    limit_arrow_batch_size(labelled.sparkSession)
    docs = labelled.select(
        col("lang").cast("string").alias("lang"),
        _text_with_leading_space().alias("text"),
    )
    docs = docs.filter(col("lang").isNotNull() & has_letter())
    lang_counts = sorted(
        collect_bounded(docs.groupBy("lang").count(), MAX_LANGUAGES, "languages")
    )
    fractions = [
        (lang, index, (max_rows_per_language or n) / n)
        for index, (lang, n) in enumerate(lang_counts)
    ]
    sample = (
        docs.join(
            create_broadcast_df(
                docs.sparkSession, fractions, "lang string, language int, share double"
            ),
            "lang",
        )
        .filter(shiftrightunsigned(xxhash64("text"), 11) / 2**53 < col("share"))
        .select("language", "text")
    )
    probabilities = np.full(
        (len(vocabulary.pieces), len(lang_counts)), 1 / len(vocabulary.pieces)
    )
    with work_tables(docs.sparkSession, "language-words") as materialize:
        partial_counts = sample.mapInArrow(
            with_memory_release(_count_words), "language long, word binary, n long"
        )
        word_counts = materialize(
            partial_counts.groupBy("language", "word").agg(F.sum("n").alias("n"))
        )
        for _ in range(iterations):
            probabilities = _run_em_step(word_counts, vocabulary, probabilities)
    counts = np.array([n for _, n in lang_counts])
    return LanguageModel(
        vocabulary,
        [lang for lang, _ in lang_counts],
        counts / max(1, counts.sum()),
        probabilities,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_fit: float | None = None
) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the whole text, and ``score``, its posterior probability.

    Only ``text`` is read, so duplicate rows get the same prediction. Existing output columns are overwritten.
    Ties go to the language that sorts first. The result is ``und`` with score 0 if the text is null or has no
    letters, if the model has no languages, or if ``min_fit`` is set and the top language's goodness of fit is
    below it. A fit of 0 is no better than the background models, and 1 is typical for the language.
    The fit test includes a tolerance so that texts of a sentence or two are not rejected on little evidence.
    """

    @arrow_udf("struct<language: string, score: double>")
    def classify(texts: pa.Array) -> pa.Array:
        chunks = slices(flatten(texts)[1], _MAX_SCORING_BYTES // len(model.languages))
        predictions = pa.concat_arrays(
            [_classify(model, texts[rows], fit_test) for rows in chunks]
        )
        release_memory()
        return predictions

    def build_columns(prediction: Column) -> dict[str, Column]:
        return {
            "lang_pred": when(has_letter(), prediction["language"]).otherwise(
                UNDETERMINED
            ),
            "score": when(has_letter(), prediction["score"]).otherwise(0.0),
        }

    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})
    fit_test = None if min_fit is None else _GoodnessOfFitTest(model, min_fit)
    limit_arrow_batch_size(docs.sparkSession)
    # Stop Spark from inlining the UDF into filters on its result, which would run it twice per task, in two workers.
    classify_once = classify.asNondeterministic()
    return with_derived_columns(
        docs, classify_once(_text_with_leading_space()), build_columns
    )


def has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _text_with_leading_space() -> Column:
    """Prepend a space so that the first word can match word-initial pieces, which start with a space."""
    return concat(lit(" "), valid_utf8_text())


def _words(texts: pa.Array) -> EncodedWords:
    """Tokenize texts into lowercase words with one leading space each. Extra separators become empty words."""
    data, offsets = flatten(pc.utf8_lower(texts))
    letters = np.frombuffer(data.tobytes().translate(_LETTERS_ONLY), np.uint8)
    words = split_words(unflatten(letters, offsets), _word_start_mask)
    return words._replace(
        distinct=pc.if_else(pc.ends_with(words.distinct, " "), b"", words.distinct)
    )


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    is_space = data == ord(" ")
    return is_space & ~(np.roll(is_space, 1) & np.roll(is_space, -1))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = _words(batch["text"])
        for rows, codes, offsets in words.slices(1 << 20):
            languages = batch["language"][rows].to_numpy()[
                offsets_to_row_indices(offsets)
            ]
            pairs, counts = np.unique(
                codes.astype(np.int64) * MAX_LANGUAGES + languages, return_counts=True
            )
            code, language = np.divmod(pairs, MAX_LANGUAGES)
            yield pa.record_batch(
                {"language": language, "word": words.distinct.take(code), "n": counts}
            )


def _run_em_step(
    word_counts: DataFrame, vocabulary: Vocabulary, probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration, collecting at most one sum per piece and language to the driver."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(probabilities.size)
        for batch in batches:
            languages = batch["language"].to_numpy()
            weights = batch["n"].to_numpy()
            total += expected_counts(
                vocabulary, probabilities, batch["word"], languages, weights
            ).ravel()
        nonzero = np.flatnonzero(total)
        yield pa.record_batch({"cell": nonzero, "uses": total[nonzero]})

    partial_counts = word_counts.mapInArrow(
        with_memory_release(run_e_step), "cell long, uses double"
    )
    sums = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    piece_counts = np.zeros_like(probabilities)
    piece_counts.flat[sums["cell"].to_numpy()] = sums["uses"].to_numpy()
    floor = max(_SMOOTHING / len(piece_counts), 2 * MIN_PROBABILITY)
    smoothed = piece_counts / np.maximum(piece_counts.sum(axis=0), 1) + floor
    return smoothed / smoothed.sum(axis=0)


class _GoodnessOfFitTest:
    """Tests a text's per-byte log-likelihood gain over the best background against the language's expected gain."""

    def __init__(self, model: LanguageModel, min_fit: float):
        self.vocabulary = model.vocabulary
        probabilities = model.probabilities
        data, offsets = flatten(pa.array(self.vocabulary.pieces, pa.binary()))
        byte_counts = np.array(
            [
                np.bincount(data, probs[offsets_to_row_indices(offsets)], 256)
                for probs in probabilities.T
            ]
        )
        mean_piece_length = byte_counts.sum(axis=1)
        self.byte_scores = np.log(byte_counts / mean_piece_length[:, None])
        background = np.maximum(
            -np.log(len(probabilities)), (byte_counts * self.byte_scores).sum(axis=1)
        )
        expected_gain = (
            (probabilities * np.log(probabilities)).sum(axis=0) - background
        ) / mean_piece_length
        self.min_gain = min_fit * expected_gain

    def passes(self, words: EncodedWords, likelihoods: np.ndarray) -> np.ndarray:
        """Return a boolean matrix indicating whether each text passes the test for each language."""
        data, offsets = flatten(words.distinct)
        word_indices = offsets_to_row_indices(offsets)
        n_pieces = len(self.vocabulary.pieces)
        uniform_scores = log_likelihoods(
            self.vocabulary, np.full((n_pieces, 1), 1 / n_pieces), words.distinct
        )
        byte_model_scores = [
            np.bincount(word_indices, scores[data], len(words.distinct))
            for scores in self.byte_scores
        ]
        sums = _sum_by_text(
            words,
            np.column_stack([np.diff(offsets), uniform_scores, *byte_model_scores]),
        )
        n_bytes, uniform_baseline, byte_baseline = np.hsplit(sums, [1, 2])
        return (
            likelihoods - np.maximum(uniform_baseline, byte_baseline) + _FIT_TOLERANCE
            >= n_bytes * self.min_gain
        )


def _sum_by_text(words: EncodedWords, values: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            reduce_rows(values.take(codes, axis=0), offsets)
            for _, codes, offsets in words.slices()
        ]
    )


def _classify(
    model: LanguageModel, texts: pa.Array, fit_test: _GoodnessOfFitTest | None
) -> pa.StructArray:
    words = _words(texts)
    likelihoods = _sum_by_text(
        words, log_likelihoods(model.vocabulary, model.probabilities, words.distinct)
    )
    log_joint = likelihoods + np.log(model.priors)
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    labels = pa.array(model.languages).take(log_joint.argmax(axis=1))
    if fit_test is not None:
        passes_fit = fit_test.passes(words, likelihoods)[
            np.arange(len(texts)), log_joint.argmax(axis=1)
        ]
        labels = pc.if_else(passes_fit, labels, UNDETERMINED)
        posterior = np.where(passes_fit, posterior, 0.0)
    return pa.StructArray.from_arrays([labels, posterior], ["language", "score"])
