"""Cell weights are applied to rows without a shuffle, even when the cell table is too large to broadcast."""

import pytest

from rakewell.jobs import weighting
from rakewell.operators import raking
from rakewell.operators.cell_arrays import RakingRule
from rakewell.plans import inputs
from rakewell.questionnaire import INTERVIEW_KEY, WAVE_KEY
from rakewell.session import MAX_BROADCAST_BYTES, configured
from tests.comparing import assert_same_rows


def test_interviews_are_weighted_without_shuffle_when_cells_exceed_broadcast_limit(
    spark, awkward, shuffles
):
    responses = inputs.responses(spark, awkward.folder)
    margins = inputs.read_raking_margins(spark, awkward.folder)
    with configured(
        spark,
        {MAX_BROADCAST_BYTES: str(200 * awkward.frame("responses").wave_id.nunique())},
    ):
        weighted_df = weighting.weight_survey(responses, margins).interviews
    assert weighted_df.columns == [*responses.columns, "weight"]
    assert not any("respondent_id" in columns for columns in shuffles(weighted_df))
    assert_same_rows(
        weighted_df.select(*INTERVIEW_KEY, "weight"), awkward.expected("weight_survey")
    )


@pytest.mark.parametrize("rule", [RakingRule(trim=0), RakingRule(max_cycles=3)])
def test_weights_are_identical_with_and_without_broadcast(spark, awkward, rule):
    responses = inputs.responses(spark, awkward.folder)
    margins = inputs.read_raking_margins(spark, awkward.folder)
    expected = raking.rake(responses, margins, WAVE_KEY, rule).select(
        *INTERVIEW_KEY, "weight"
    )
    with configured(spark, {MAX_BROADCAST_BYTES: "0"}):
        actual = raking.rake(responses, margins, WAVE_KEY, rule).select(
            *INTERVIEW_KEY, "weight"
        )
    assert_same_rows(actual, expected, tolerance=0)
