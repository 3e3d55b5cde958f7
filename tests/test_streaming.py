"""Stream results do not depend on arrival order, batch boundaries or restarts."""

import os
import random
import shutil
import time
from pathlib import Path

import pandas as pd
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from rakewell.plans import inputs, streams
from rakewell.sources import files
from rakewell.sources.stored_table import StoredTable
from rakewell.streaming.fieldwork import WaveWeights
from tests import awkward_tables
from tests.comparing import assert_same_rows

SOURCES = {
    "stream_delivery_qa": "delivery_lines",
    "stream_delivery_upsert": "delivery_lines",
    "stream_wave_weighting": "responses",
    "stream_daily_support": "responses",
    "stream_quota_monitor": "responses",
    "stream_score_interviews": "responses",
}


def copy_tables_with_empty_source(tables, source: str, folder: Path) -> Path:
    """Copy the tables, replacing the source table with an empty directory, and return that directory."""
    shutil.copytree(
        tables.folder, folder, ignore=shutil.ignore_patterns(f"{source}.parquet")
    )
    source_dir = folder / f"{source}.parquet"
    source_dir.mkdir()
    return source_dir


def test_batch_rewrites_weights_only_for_affected_waves(spark, awkward, tmp_path):
    source_dir = copy_tables_with_empty_source(
        awkward, "responses", tmp_path / "tables"
    )
    rows = pq.read_table(awkward.path("responses"))
    is_late = (pc.field("wave_id") == awkward_tables.DIRTY) & (
        pc.field("respondent_id") < "R0100"
    )
    for batch_id, batch_filter in enumerate((~is_late, is_late)):
        pq.write_table(rows.filter(batch_filter), source_dir / f"{batch_id}.parquet")
        streams.stream_wave_weighting(spark, str(source_dir.parent), str(tmp_path))
    assert set(pd.read_parquet(tmp_path / "weighted_cells" / "update-2").wave_id) == {
        awkward_tables.DIRTY
    }
    stored_df = WaveWeights(
        spark, str(tmp_path), inputs.read_raking_margins(spark, awkward.folder)
    ).weighted_interviews()
    assert_same_rows(
        stored_df.select("wave_id", "respondent_id", "weight"),
        awkward.expected("weight_survey"),
    )


@pytest.mark.parametrize(
    "name", ["stream_wave_weighting", "stream_daily_support", "stream_score_interviews"]
)
def test_single_row_update_to_large_wave_has_bounded_io(
    spark, awkward, tmp_path, monkeypatch, name
):
    source_dir = copy_tables_with_empty_source(
        awkward, "responses", tmp_path / "tables"
    )
    output_dir = tmp_path / "output"
    wave = (
        pq.read_table(awkward.path("responses"))
        .filter(pc.field("wave_id") == awkward_tables.HOT)
        .drop_null()
    )
    rows = wave.take([i % len(wave) for i in range(20_001)])
    rows = rows.set_column(
        0,
        "respondent_id",
        [[f"R{(i + 9_123) % len(rows):05}" for i in range(len(rows))]],
    )
    pq.write_table(rows[1:], source_dir / "0.parquet")
    getattr(streams, name)(spark, str(source_dir.parent), str(output_dir))
    records_read = []
    original_newest = StoredTable._newest

    def count_records(table, parts, where=None, schema=None):
        scan = spark.read.parquet(*[f"{table.path}/{part.name}" for part in parts])
        scan = scan if where is None else scan.where(where)
        scan.collect()
        leaf = scan._jdf.queryExecution().executedPlan().collectLeaves().head()
        records_read.append(leaf.metrics().apply("numOutputRows").value())
        return original_newest(table, parts, where, schema)

    monkeypatch.setattr(StoredTable, "_newest", count_records)
    pq.write_table(rows[:1], source_dir / "1.parquet")
    getattr(streams, name)(spark, str(source_dir.parent), str(output_dir))
    *lookup_counts, _full_result_count = records_read
    assert 0 < sum(lookup_counts) <= 2_000
    assert all(
        len(pd.read_parquet(update_dir)) <= 300
        for update_dir in output_dir.glob("*/update-2")
    )


def test_quotas_are_listed_when_source_is_empty(spark, awkward, tmp_path):
    source_dir = copy_tables_with_empty_source(
        awkward, "responses", tmp_path / "tables"
    )
    unfilled_projection = "wave_id, var_name, category, quota, 0 AS n, quota AS shortfall, NULL::TIMESTAMPTZ AS filled_at"
    assert_same_rows(
        streams.stream_quota_monitor(spark, str(source_dir.parent)),
        awkward.expected("stream_quota_monitor", unfilled_projection),
    )
