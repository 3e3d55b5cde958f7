"""Fold assignment shuffles only the required columns, once, and matches a global window in seeded random order."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, row_number

from rakewell.functions.randomness import DEFAULT_SEED, deterministic_uniform
from rakewell.jobs import modelling
from rakewell.operators.features import feature_sources
from rakewell.plans import inputs
from rakewell.questionnaire import FEATURES, INTERVIEW_KEY, SUPPORT, WAVE_KEY
from rakewell.session import MAX_GROUP_ROWS, configured
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("by", [(), WAVE_KEY])
def test_deduplicates_and_assigns_folds_in_one_column_pruned_shuffle(
    spark, awkward, shuffles, by
):
    responses = inputs.responses(spark, awkward.folder)
    with configured(spark, {MAX_GROUP_ROWS: "500"}):
        folds_df = modelling.assign_interview_folds(
            responses.union(responses), FEATURES, by=by
        )
    (shuffled_columns,) = [
        columns for columns in shuffles(folds_df) if "respondent_id" in columns
    ]
    assert "region" not in shuffled_columns

    answered = responses.filter(col(SUPPORT).isin(0, 1)).select(
        *INTERVIEW_KEY, SUPPORT, *feature_sources(FEATURES)
    )
    window = Window.orderBy(
        *by,
        SUPPORT,
        deterministic_uniform("stratified_folds", INTERVIEW_KEY, DEFAULT_SEED)
    )
    assert_same_rows(
        folds_df,
        answered.distinct().withColumn("fold", (row_number().over(window) - 1) % 5),
    )
