import math
import random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rakewell.llm.language_id import fit_language_model, identify_languages
from rakewell.llm.piece_lattice import (
    MIN_PROBABILITY,
    Vocabulary,
    expected_counts,
    log_likelihoods,
)
from rakewell.llm.queries import LANGUAGE_VOCABULARY, document_languages
from rakewell.llm.tokens import get_vocabulary_path
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    get_physical_plan,
    generate_language_text,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, lang string"
TINY_VOCABULARY = Vocabulary([b"ab", b"ba", b"aab", b"abab", b"bbb"])
PROBABILITIES = (
    np.random.default_rng(0).dirichlet(np.ones(len(TINY_VOCABULARY.pieces)), 2).T
)


def enumerate_segmentations(word: bytes) -> list[list[int]]:
    if not word:
        return [[]]
    prefixes = [
        (piece_id, piece)
        for piece_id, piece in enumerate(TINY_VOCABULARY.pieces)
        if word.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefixes
        for rest in enumerate_segmentations(word[len(piece) :])
    ]


@settings(deadline=None, max_examples=50)
@given(st.lists(st.text("ab", max_size=9).map(str.encode), max_size=5))
def test_forward_backward_matches_brute_force(words):
    likelihoods = np.zeros((len(words), 2))
    counts = np.zeros_like(PROBABILITIES)
    for i, word in enumerate(words):
        segmentations = [
            (piece_ids, PROBABILITIES[piece_ids].prod(axis=0))
            for piece_ids in enumerate_segmentations(word)
        ]
        likelihoods[i] = sum(probability for _, probability in segmentations)
        for piece_ids, probability in segmentations:
            np.add.at(
                counts[:, i % 2],
                piece_ids,
                (i + 1) * (probability / likelihoods[i])[i % 2],
            )
    batch = pa.array(words, pa.binary())
    indices = np.arange(len(words))
    np.testing.assert_allclose(
        log_likelihoods(TINY_VOCABULARY, PROBABILITIES, batch),
        np.log(likelihoods),
        atol=1e-9,
    )
    np.testing.assert_allclose(
        expected_counts(
            TINY_VOCABULARY, PROBABILITIES, batch, indices % 2, indices + 1
        ),
        counts,
        atol=1e-9,
    )


def test_very_long_word_does_not_overflow_or_underflow():
    extreme_probabilities = np.tile(
        [MIN_PROBABILITY, 1.0], (len(TINY_VOCABULARY.pieces), 1)
    )
    scores = log_likelihoods(
        TINY_VOCABULARY, extreme_probabilities, pa.array([b"z" * 100_000])
    )
    np.testing.assert_allclose(
        scores, [[100_000 * math.log(MIN_PROBABILITY), 0]], atol=1e-6
    )


def test_edge_case_rows(spark):
    rng = random.Random(0)
    train_rows = [
        (n, generate_language_text(rng, 30, lang), lang)
        for n, lang in enumerate(["aa"] * 200 + ["bb", "cc"] * 20)
    ]
    train_rows += [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, generate_language_text(rng, 30, "bb"), None),
        train_rows[0],
    ]
    vocabulary = Vocabulary.from_rank_file(get_vocabulary_path(LANGUAGE_VOCABULARY))
    model = fit_language_model(
        with_conflicting_columns(table(spark, train_rows, SCHEMA), "language"),
        vocabulary,
        50,
        2,
    )
    assert model.languages == ["aa", "bb", "cc"]

    # The third column is the expected label. The long text would be misclassified if only its start were scored.
    rows = [
        (n, generate_language_text(rng, 8, lang).upper() + "!", lang)
        for n, lang in enumerate(["aa", "bb", "cc"] * 10)
    ]
    rows += [
        (
            None,
            generate_language_text(rng, 30_000, "aa")
            + generate_language_text(rng, 150_000, "cc"),
            "cc",
        ),
        rows[0],
    ]
    rows += [
        (1, "schöung" * 9_000, "bb"),
        (2, None, "und"),
        (3, "", "und"),
        (4, "12 + 3 … €", "und"),
    ]
    result = identify_languages(
        with_conflicting_columns(table(spark, rows, SCHEMA), "score"), model
    ).collect()
    assert len(result) == len(rows)
    assert all(row.lang_pred == row.lang for row in result)
    assert all(
        row.score == 0 if row.lang == "und" else 0.9 < row.score <= 1 for row in result
    )
    assert_conflicting_columns_preserved(result)
    assert identify_languages(table(spark, []), model).collect() == []


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_model(table(spark, [], SCHEMA), TINY_VOCABULARY)
    assert identify_languages(table(spark, [(1, "text")]), model).first()[2:] == (
        "und",
        0.0,
    )


def test_query_is_accurate_on_holdout_documents(spark, medium):
    predictions = document_languages(spark, medium.folder)
    assert "Exchange" not in get_physical_plan(predictions)
    rows = (
        predictions.join(spark.read.parquet(medium.path("documents")), "doc_id")
        .filter("held_out")
        .collect()
    )
    assert len(rows) > 200 and sum(
        row.lang_pred == row.lang for row in rows
    ) >= 0.98 * len(rows)
