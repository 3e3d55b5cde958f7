import random

import numpy as np
import pyarrow as pa
import pytest

from rakewell.llm.queries import toxicity_scores
from rakewell.llm.toxicity import ToxicitySettings, fit_toxicity, score_toxicity
from rakewell.llm.toxicity_features import FEATURE_NAMES, Lexicon, extract_features
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    get_physical_plan,
    generate_language_text,
    table,
    with_conflicting_columns,
)

# Synthetic insults used only in these tests.
INSULTS = ["blorgish", "snarfle", "grimwald"]
LABELS_SCHEMA = "doc_id long, toxic int"


def test_features_match_hand_computed_values():
    lexicon = Lexicon(["snarfle", "blor-"], np.array([[0.95, 0.0], [0.6, 0.0]]))
    texts = [
        "You SN4RFLE!! one two three four five blorgish",
        "ends with you",
        "snarfle",
        "snarfle",
        "",
    ]
    rows = [
        dict(zip(FEATURE_NAMES, row))
        for row in extract_features(pa.array(texts), lexicon, np.array([0, 0, 0, 1, 0]))
    ]
    expected = {
        "n_words": 8,
        "word_certain_density": 1 / 8,
        "stem_medium_hits": 1,
        "stem_strong_hits": 0,
        "second_person_density": 1 / 8,
        "hits_near_second_person": 1 / 2,
        "capital_share": 7 / 37,
        "shouted_word_rate": 1 / 8,
        "punctuation_rate": 2 / 8,
        "exclamation_rate": 2 / 8,
        "obfuscated_hit_rate": 1 / 8,
    }
    assert {name: rows[0][name] for name in expected} == pytest.approx(expected)
    assert (
        rows[2]["word_top_weight"],
        rows[2]["hits_near_second_person"],
        rows[3]["word_top_weight"],
    ) == (0.95, 0, 0)
    assert not any(rows[4].values())
    assert not extract_features(pa.array(["", ""]), lexicon, np.array([0, 0])).any()


def test_fit_and_score_handle_edge_cases(spark):
    rng = random.Random(0)

    def make_text(toxic: int) -> str:
        return " ".join(
            [
                generate_language_text(rng, rng.randint(5, 60), "aa"),
                *rng.choices(INSULTS, k=2 * toxic),
            ]
        )

    labels = [(n, int(n % 4 == 0)) for n in range(400)]
    train_rows = [(n, make_text(toxic)) for n, toxic in labels] + [
        (None, "no id"),
        (400, None),
        (401, "unlabelled"),
    ]
    labels += [(None, 1), (400, 0), (401, None), (0, 1), (999, 1)]
    train_docs = with_conflicting_columns(
        table(spark, train_rows + train_rows[:9]), "label", "toxic"
    )
    model = fit_toxicity(
        train_docs,
        table(spark, labels, LABELS_SCHEMA),
        ToxicitySettings(max_training_rows=300, trees=3),
    )
    assert set(INSULTS) <= set(model.lexicon.terms)
    assert (np.diff(model.calibration.predictions) >= 0).all()

    # The third column is the expected label.
    test_rows = [(n, make_text(n % 2), n % 2) for n in range(40)] + [
        (None, None, 0),
        (1, "", 0),
        (1, "", 0),
    ]
    test_rows += [
        (2, "kata BL0RGISH, sn@rfle!", 1),
        (
            3,
            generate_language_text(rng, 200_000, "aa") + " snarfle grimwald" * 9_000,
            1,
        ),
    ]
    test_docs = with_conflicting_columns(
        table(spark, test_rows, "doc_id long, text string, toxic int"), "score"
    )
    result = score_toxicity(test_docs, model).collect()
    assert len(result) == len(test_rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) == row.toxic
        for row in result
    )
    assert_conflicting_columns_preserved(result)
    assert score_toxicity(table(spark, []), model).collect() == []


@pytest.mark.parametrize(("labels", "score"), [([], 0.0), ([(1, 1)], 1.0)])
def test_falls_back_to_base_rate_with_fewer_than_two_classes(spark, labels, score):
    docs = table(spark, [(1, "text")])
    assert (
        score_toxicity(docs, fit_toxicity(docs, table(spark, labels, LABELS_SCHEMA)))
        .first()
        .score
        == score
    )


def test_fits_on_two_examples(spark):
    docs = table(spark, [(1, "SNARFLE!"), (2, "kata")])
    model = fit_toxicity(
        docs, table(spark, [(1, 1), (2, 0)], LABELS_SCHEMA), ToxicitySettings(trees=1)
    )
    assert [row.predicted for row in sorted(score_toxicity(docs, model).collect())] == [
        1,
        0,
    ]


def test_query_meets_f1_threshold_on_holdout_set(spark, medium):
    scored = toxicity_scores(spark, medium.folder)
    assert "Exchange" not in get_physical_plan(scored)
    rows = (
        scored.join(spark.read.parquet(medium.path("labels")), "doc_id")
        .filter("held_out")
        .collect()
    )
    true_positives = sum(row.predicted and row.toxic for row in rows)
    assert 2 * true_positives / sum(row.predicted + row.toxic for row in rows) > 0.7
