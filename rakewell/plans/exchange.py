"""Queries that ingest data from other teams and export data to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from rakewell.functions.statistics import weighted_mean
from rakewell.jobs import ingestion, intake, targets, weighting
from rakewell.jobs.corrections import InterviewStore, WeightStore
from rakewell.plans import inputs
from rakewell.questionnaire import INTERVIEW_KEY, SUPPORT, WAVE_KEY, valid_answer
from rakewell.session import new_scratch_path
from rakewell.sources.csv_files import write_csv
from rakewell.sources.deliveries import (
    get_accepted_records,
    validate_lines,
    get_latest_records,
)
from rakewell.sources.documents import parse_weight_reports, write_targets
from rakewell.sources.tables import RECORD_SCHEMA, read_margins, read_table, table_path


def ingest_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the valid records from suppliers' CSV deliveries, and quarantine invalid lines."""
    lines = read_table(spark, data_dir, "delivery_lines")
    return ingestion.ingest(lines, output or new_scratch_path(spark, "ingestion")).drop(
        "received_at"
    )


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the accepted and rejected lines of every delivery, with rejection reasons."""
    return ingestion.audit(read_table(spark, data_dir, "delivery_lines"))


def weight_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Weight the delivered interviews and return each wave's statistics, read back from its report.

    The weighting job reads each interview's latest record as CSV and the margins as JSON, so the
    ``handover`` directory contains everything a supplier needs to reproduce the weights.
    """
    output = output or new_scratch_path(spark, "delivery-weights")
    handover_dir = f"{output}/handover"
    records = get_accepted_records(
        validate_lines(read_table(spark, data_dir, "delivery_lines"))
    )
    write_csv(
        get_latest_records(records).select(*WAVE_KEY, *RECORD_SCHEMA),
        handover_dir,
        "interviews",
    )
    write_targets(
        read_table(spark, data_dir, "pop_targets"),
        handover_dir,
        "targets",
        exclude=["income"],
    )
    weighting.run(
        spark, f"{handover_dir}/interviews", f"{handover_dir}/targets", output
    )
    return weighting.read_stats_reports(spark, output).select(
        *WAVE_KEY, "n", "iters", "deff", "eff_n", "support.*"
    )


def consolidate_waves(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge stored interviews, deliveries and corrections, then weight and validate each wave."""
    table_names = ("responses", "delivery_lines", "response_changes", "pop_targets")
    input_paths = [table_path(data_dir, name) for name in table_names]
    waves = intake.consolidate(
        spark, *input_paths, output or new_scratch_path(spark, "consolidation")
    )
    count_cols = ("n", "n_changed", "n_delivered", "n_stored")
    return waves.select(
        *WAVE_KEY,
        *count_cols,
        "deff",
        "weighted",
        "moe_95",
        "n_warnings",
        "n_errors",
        "status",
    )


def screen_interviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Flag invalid, inconsistent and repeat interviews, then weight and validate each wave without them."""
    input_paths = [table_path(data_dir, name) for name in ("responses", "pop_targets")]
    screened = intake.screen(
        spark, *input_paths, output or new_scratch_path(spark, "screening")
    )
    return screened.select(
        *INTERVIEW_KEY, *intake.FLAG_COLUMNS, "kept", "weight", "wave_status"
    )


def export_responses_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the interviews as CSV with a header row, and return the written records."""
    records = inputs.responses(spark, data_dir).select(*WAVE_KEY, *RECORD_SCHEMA)
    return write_csv(records, output or new_scratch_path(spark, "export"), "responses")


def read_target_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load other teams' margin documents into a long-format table in raking order, quarantining malformed ones."""
    return targets.load_files(
        read_table(spark, data_dir, "target_files"),
        output or new_scratch_path(spark, "targets"),
    )


def check_target_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each margin document before it is used for raking."""
    return targets.check_files(read_table(spark, data_dir, "target_files"))


def write_area_targets(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each area's margins as target documents, with and without income, and return the written targets."""
    population = read_table(spark, data_dir, "population_cells")
    margins = read_margins(spark, data_dir)
    area_targets = targets.write_area_documents(
        population, margins, output or new_scratch_path(spark, "area-targets")
    )
    return area_targets.select(
        "area_id", "doc_name", "var_name", "category", "var_pos", "cat_pos", "pop_share"
    )


def read_archived_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the archived nested JSON weight statistics into a flat, typed table."""
    return parse_weight_reports(
        read_table(spark, data_dir, "archived_reports"), ["report_id"]
    )


def merge_response_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the interviews, merge corrections and withdrawals into them, and return the stored table."""
    store = InterviewStore(spark, output or new_scratch_path(spark, "corrections"))
    store.initialize(inputs.responses(spark, data_dir))
    store.merge(read_table(spark, data_dir, "response_changes"))
    return store.current()


def reweight_changed_waves(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Re-rake only the corrected waves in the stored weighted table, and return statistics for all waves."""
    store = WeightStore(
        spark,
        output or new_scratch_path(spark, "reweighting"),
        inputs.read_raking_margins(spark, data_dir),
    )
    store.initialize(inputs.responses(spark, data_dir))
    store.refresh(read_table(spark, data_dir, "response_changes"))
    waves = store.current().groupBy(*WAVE_KEY, "reweighted")
    return waves.agg(
        expr("count(*) AS n"),
        expr("1 + var_pop(weight) AS deff"),
        expr("max(weight) AS weight_max"),
        weighted_mean(valid_answer(SUPPORT), "weight").alias("support"),
    )
