import numpy as np
import pandas as pd

from rakewell.jobs.corrections import InterviewStore
from rakewell.plans import exchange
from rakewell.questionnaire import RAKING_VARIABLES, SUPPORT
from rakewell.sources.tables import read_table
from tests import awkward_tables, brute_force
from tests.comparing import assert_same_rows


def test_merge_handles_out_of_order_batches_and_duplicate_changes(
    spark, awkward, tmp_path
):
    store = InterviewStore(spark, str(tmp_path))
    changes = read_table(spark, awkward.folder, "response_changes")
    store.initialize(read_table(spark, awkward.folder, "responses"))
    for batch_filter in ("change_id % 2 = 1", "change_id % 2 = 0", "change_id % 3 = 0"):
        store.merge(changes.where(batch_filter))
    assert_same_rows(store.current(), awkward.expected("merge_response_changes"))


def test_reweights_only_changed_waves_and_is_idempotent(spark, awkward, tmp_path):
    changed_waves = set(awkward.frame("response_changes").wave_id)
    original = awkward.frame("responses")
    merged = awkward.frame("merge_response_changes")
    responses = pd.concat(
        [
            original[~original.wave_id.isin(changed_waves)],
            merged[merged.wave_id.isin(changed_waves)],
        ],
        ignore_index=True,
    )
    responses["weight"] = brute_force.compute_wave_weights(
        responses, awkward.shares(*RAKING_VARIABLES)
    )

    def summarize_wave(wave_id, wave):
        answered = wave[wave[SUPPORT].isin([0, 1])]
        support = (
            np.average(answered[SUPPORT], weights=answered.weight)
            if len(answered)
            else None
        )
        return (
            wave_id,
            wave_id in changed_waves,
            len(wave),
            1 + wave.weight.var(ddof=0),
            wave.weight.max(),
            support,
        )

    expected = [summarize_wave(*wave) for wave in responses.groupby("wave_id")]
    assert changed_waves - set(responses.wave_id) == {awkward_tables.WITHDRAWN}
    for _ in range(2):
        actual = exchange.reweight_changed_waves(spark, awkward.folder, str(tmp_path))
        assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))
    assert (
        set(pd.read_parquet(tmp_path / "weighted_interviews" / "update-1").wave_id)
        == changed_waves
    )
