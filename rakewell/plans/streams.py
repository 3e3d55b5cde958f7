"""Queries that run a streaming job on all available data and return its output table.

Pass the ``output`` directory of a previous run to process only the files added since that run.
"""

from pyspark.sql import DataFrame, SparkSession

from rakewell.operators.features import LinearScore, load_linear_scores
from rakewell.plans import inputs
from rakewell.questionnaire import DEMOGRAPHICS, WAVE_KEY
from rakewell.session import new_scratch_path
from rakewell.sources.deliveries import LINE_KEY
from rakewell.sources.tables import RECORD_SCHEMA, read_table, table_path
from rakewell.streaming.deliveries import DeliveryChecks, DeliveryUpserts
from rakewell.streaming.fieldwork import (
    DailySupport,
    InterviewScores,
    QuotaMonitor,
    WaveWeights,
)
from rakewell.streaming.job import StreamJob

CURRENT_MODEL = "current"


def stream_delivery_qa(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the current QA status (PASS or FAIL) of each supplier delivery."""
    qa_results = _run_available_now(
        DeliveryChecks(spark, output or new_scratch_path(spark, "delivery-checks")),
        data_dir,
    )
    count_cols = (
        "n_accepted",
        "n_rejected",
        "n_critical",
        "n_elevated",
        "n_out_of_range",
    )
    return qa_results.select("delivery_id", *count_cols, "status")


def stream_delivery_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert delivered interviews and return the latest record for each, with its source line key."""
    interviews = _run_available_now(
        DeliveryUpserts(spark, output or new_scratch_path(spark, "delivery-upserts")),
        data_dir,
    )
    return interviews.select(*WAVE_KEY, *RECORD_SCHEMA, *LINE_KEY)


def stream_wave_weighting(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each wave's current weighting statistics and QA status."""
    job = WaveWeights(
        spark,
        output or new_scratch_path(spark, "wave-weights"),
        inputs.read_raking_margins(spark, data_dir),
    )
    wave_stats = _run_available_now(job, data_dir)
    return wave_stats.select(
        *WAVE_KEY,
        "n",
        "iters",
        "deff",
        "weighted",
        "moe_95",
        "n_warnings",
        "n_errors",
        "status"
    )


def stream_daily_support(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return daily counts and supplier-weighted support over deduplicated interviews."""
    daily_stats = _run_available_now(
        DailySupport(spark, output or new_scratch_path(spark, "daily-support")),
        data_dir,
    )
    return daily_stats.select(
        *WAVE_KEY, "field_day", "n", "n_late", "n_used", "support", "moe"
    )


def stream_quota_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each planned wave's demographic quotas with their progress and completion times."""
    waves = read_table(spark, data_dir, "waves")
    margins = inputs.read_raking_margins(spark, data_dir)
    return _run_available_now(
        QuotaMonitor(
            spark, output or new_scratch_path(spark, "quota-monitor"), waves, margins
        ),
        data_dir,
    )


def stream_score_interviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score each interview once with the current pretrained logistic model."""
    models = load_linear_scores(
        read_table(spark, data_dir, "score_coefs"), DEMOGRAPHICS
    )
    model = models.get(CURRENT_MODEL, LinearScore(intercept=0.0, terms={}))
    return _run_available_now(
        InterviewScores(
            spark, output or new_scratch_path(spark, "interview-scores"), model
        ),
        data_dir,
    )


def _run_available_now(job: StreamJob, data_dir: str) -> DataFrame:
    return job.catch_up(table_path(data_dir, job.source_table))
