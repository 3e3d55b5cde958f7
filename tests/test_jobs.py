"""End-to-end tests that run the jobs and verify their output files."""

import json
import shutil

import numpy as np
import pandas as pd
import pytest

from rakewell import cli
from rakewell.jobs import modelling
from rakewell.operators.model_settings import ModelSettings
from rakewell.plans import exchange, models
from rakewell.questionnaire import RAKING_VARIABLES, SUPPORT
from rakewell.sources.tables import SCHEMAS
from tests import awkward_tables, brute_force
from tests.comparing import assert_same_rows, read_csv_files, read_json_files

FAST_MODEL_SETTINGS = ModelSettings(trees=10, folds=2)
KEY = ["wave_id", "respondent_id"]


@pytest.fixture
def run_command(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_missing_input_is_named_in_error(run_command, tmp_path):
    with pytest.raises(SystemExit, match="weighted_survey does not exist"):
        run_command("model", "--weighted", tmp_path, "--output", tmp_path)


def test_ingestion_and_quarantine_are_idempotent(run_command, awkward, tmp_path):
    for _ in range(2):
        run_command(
            "query",
            "ingest_deliveries",
            "--data-dir",
            awkward.folder,
            "--output",
            tmp_path,
        )
    assert_same_rows(
        pd.read_parquet(tmp_path / "result"), awkward.expected("ingest_deliveries")
    )
    columns = ["delivery_id", "line_no", "raw_line", "reason"]
    rejected = awkward.frame("judged_lines").query(
        "outcome in ('shape', 'id', 'number')"
    )
    assert_same_rows(
        pd.read_parquet(tmp_path / "quarantine")[columns],
        rejected.assign(reason=rejected.outcome)[columns],
    )


def test_unreadable_target_files_are_quarantined(spark, awkward, tmp_path):
    exchange.read_target_files(spark, awkward.folder, str(tmp_path))
    unreadable = awkward.frame("target_files").merge(
        awkward.frame("check_target_files").query("not readable")
    )
    assert_same_rows(
        pd.read_parquet(tmp_path / "unreadable_target_files"),
        unreadable[["file_id", "body"]],
    )


def test_weight_deliveries_uses_latest_record_per_interview(spark, small):
    pdf = small.frame("stream_delivery_upsert")
    weights = brute_force.compute_wave_weights(
        pdf, small.shares(*RAKING_VARIABLES)
    ).groupby(pdf.wave_id)
    expected = (
        pd.DataFrame({"n": weights.size(), "deff": 1 + weights.var(ddof=0)})
        .round(4)
        .reset_index()
    )
    assert_same_rows(
        exchange.weight_deliveries(spark, small.folder).select("wave_id", "n", "deff"),
        expected,
    )


def test_modelling_writes_three_tables_and_overwrites_on_rerun(
    spark, small, awkward, tmp_path
):
    models.model_survey(spark, awkward.folder, str(tmp_path), FAST_MODEL_SETTINGS)
    actual = models.model_survey(
        spark, small.folder, str(tmp_path), FAST_MODEL_SETTINGS
    )
    predictions = read_csv_files(tmp_path / "modelling" / "predictions")
    assert len(predictions) == len(small.frame("responses"))
    assert_same_rows(actual, predictions[actual.columns])

    answered = predictions[predictions[SUPPORT].isin([0, 1])]
    (results,) = read_json_files(tmp_path / "modelling" / "model_results")
    for name in ("logit", "rf", "ensemble"):
        auc = brute_force.auc(answered[SUPPORT], answered[f"prob_{name}"])
        assert results["metrics"][name]["auc"] == pytest.approx(auc, abs=1e-4)
    cells = answered.groupby(["wave_id", "region", "income"])
    for row in read_csv_files(tmp_path / "modelling" / "region_estimates").itertuples():
        cell = cells.get_group((row.wave_id, row.region, row.income))
        assert row.predicted == pytest.approx(
            np.average(cell.prob_ensemble, weights=cell.weight), abs=1e-4
        )


def test_fits_one_model_per_eligible_wave(spark, awkward, tmp_path):
    actual = models.wave_model_accuracy(spark, awkward.folder, str(tmp_path)).toPandas()
    predictions = read_csv_files(tmp_path / "modelling" / "predictions")
    assert len(predictions) == len(awkward.frame("responses"))
    answered = predictions[predictions[SUPPORT].isin([0, 1])].groupby("wave_id")
    eligible_waves = {
        wave_id
        for wave_id, wave in answered
        if len(wave) >= 50 and wave[SUPPORT].nunique() == 2
    }
    assert predictions.prob_logit.notna().equals(
        predictions.wave_id.isin(eligible_waves)
    )
    assert {
        report["wave_id"]
        for report in read_json_files(tmp_path / "modelling" / "model_results")
    } == eligible_waves

    assert len(actual) == len(eligible_waves)
    for row in actual.itertuples():
        wave = answered.get_group(row.wave_id)
        assert row.auc == pytest.approx(
            brute_force.auc(wave[SUPPORT], wave.prob_logit), abs=1e-4
        )
    largest_wave = actual[actual.wave_id == awkward_tables.HOT]
    assert largest_wave.cv_mean_auc.between(0.55, largest_wave.auc).all()
