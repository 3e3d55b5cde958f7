"""Per-wave models keep shuffle volume low and score each row the same as its feature pattern."""

import numpy as np
import pytest

from rakewell.jobs import modelling
from rakewell.operators import pattern_arrays
from rakewell.operators.codebook import Codebook
from rakewell.operators.model_settings import DEFAULT_SETTINGS
from rakewell.plans import inputs
from rakewell.session import materialize
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def weighted(spark, awkward):
    return materialize(inputs.raked_responses(spark, awkward.folder))


def test_patterns_are_not_reshuffled_per_fold(weighted, shuffles):
    columns_per_shuffle = shuffles(modelling.cross_validate_per_wave(weighted))
    assert not any(
        {"test_pos", "gender_man"} & columns for columns in columns_per_shuffle
    )
    assert sum("score" in columns for columns in columns_per_shuffle) == 1


@pytest.mark.parametrize("n", range(101, 109))
def test_identical_patterns_get_equal_scores_regardless_of_position(n):
    rng = np.random.default_rng(n)
    x = np.tile(rng.normal(size=(n, 15)), (3, 1))
    counts = rng.integers(1, 4, (2, 3 * n))
    probabilities = pattern_arrays.fit_logistic_newton(
        x, counts, counts, DEFAULT_SETTINGS
    )[0].reshape(3, n)
    assert (probabilities == probabilities[0]).all()


def test_codebook_round_trip_preserves_nulls_and_overflow_columns(spark):
    columns = [f"x{index}" for index in range(45)]
    df = spark.range(60).selectExpr(
        "id", *[f"double(nullif(pmod(hash(id, '{x}'), 3), 2)) AS {x}" for x in columns]
    )
    codebook = Codebook(dict.fromkeys(columns, (0.0, 1.0)))
    packed = materialize(codebook.pack(df))
    assert len(packed.columns) == 8
    assert_same_rows(codebook.unpack(packed).select(*df.columns), df)
