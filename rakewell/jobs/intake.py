"""Intake jobs: consolidate wave sources or screen out invalid interviews, then run weighting and quality checks."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    broadcast,
    coalesce,
    col,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from rakewell.jobs import quality, weighting
from rakewell.jobs.corrections import VALUE_COLUMNS, get_latest_changes
from rakewell.jobs.ingestion import QUARANTINE
from rakewell.operators.cell_arrays import RakingRule
from rakewell.operators.joins import join_lookup, null_safe_join, compute_salt_counts
from rakewell.operators.quality import DEFAULT_THRESHOLDS, Thresholds, out_of_range
from rakewell.operators.raking import DEFAULT_RULE
from rakewell.operators.ranking import get_latest_rows
from rakewell.questionnaire import (
    INTERVIEW_KEY,
    LIKERT,
    LIKERT_LABELS,
    MEMBER_KEY,
    RANGES,
    SUPPORT,
    WAVE_KEY,
)
from rakewell.session import run_concurrently, materialize, tasks_for_rows
from rakewell.sources import deliveries, tables

# Interview data sources in increasing order of precedence.
SOURCES = ("stored", "delivered", "changed")
FLAG_COLUMNS = ("out_of_range", "contradictory", "repeat_person")


def consolidate(
    spark: SparkSession,
    responses: str,
    delivery_lines: str,
    changes: str,
    targets: str,
    output: str,
    rule: RakingRule = DEFAULT_RULE,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Merge stored interviews, supplier deliveries and corrections, then weight and quality-check each wave.

    A delivered record replaces a stored one. An interview's latest correction overrides both, even if
    the delivery is newer. Writes the rejected lines, the interviews with their ``source`` and ``weight``,
    and each wave's statistics and quality report, overwriting existing output. Returns the reports with
    interview counts by source.
    """
    validated = materialize(
        deliveries.validate_lines(
            tables.read_parquet(spark, delivery_lines, "delivery_lines")
        )
    )

    def merge_sources() -> DataFrame:
        record_cols = [*INTERVIEW_KEY, *VALUE_COLUMNS]
        source_dfs = [
            weighting.read_interviews(spark, responses).select(
                *record_cols, "support_prob"
            ),
            deliveries.get_latest_records(
                deliveries.get_accepted_records(validated)
            ).select(*record_cols, "support_prob"),
            get_latest_changes(
                tables.read_parquet(spark, changes, "response_changes")
            ).select(*record_cols, "change_kind"),
        ]
        stored, delivered, changed = (
            df.withColumn("_rank", lit(rank)) for rank, df in enumerate(source_dfs)
        )
        combined = stored.unionByName(delivered).unionByName(
            changed, allowMissingColumns=True
        )
        active_rows = get_latest_rows(combined, INTERVIEW_KEY, ["_rank"]).filter(
            "change_kind IS DISTINCT FROM 'withdraw'"
        )
        return materialize(
            active_rows.select(
                *record_cols,
                "support_prob",
                get(lit([*SOURCES]), "_rank").alias("source"),
            )
        )

    write_quarantine = partial(
        tables.write_table,
        deliveries.get_rejected_lines(validated).distinct(),
        output,
        QUARANTINE,
    )
    interviews, _ = run_concurrently(spark, merge_sources, write_quarantine)
    weighted, reports = _weight_and_check(interviews, targets, output, rule, limits)
    source_counts = [
        count_if(col("source") == source).alias(f"n_{source}") for source in SOURCES
    ]
    return reports.join(weighted.groupBy(*WAVE_KEY).agg(*source_counts), list(WAVE_KEY))


def screen(
    spark: SparkSession,
    responses: str,
    targets: str,
    output: str,
    rule: RakingRule = DEFAULT_RULE,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Quarantine interviews flagged by ``flag_interviews``, then weight and quality-check the rest.

    Writes the flagged interviews with their ``reasons``, the valid ones with their ``weight``, and each
    wave's statistics and quality report, overwriting existing output. Returns every interview with its
    flags, ``kept``, ``weight`` and ``wave_status``, which is null if the wave has no valid interviews.
    """
    flagged = materialize(
        flag_interviews(tables.read_parquet(spark, responses, "responses"))
    )
    rejected = flagged.filter("NOT kept")
    reasons = array_compact(array(*[when(col(flag), flag) for flag in FLAG_COLUMNS]))
    (weighted, reports), _ = run_concurrently(
        spark,
        partial(
            _weight_and_check, flagged.filter("kept"), targets, output, rule, limits
        ),
        partial(
            tables.write_table,
            rejected.drop("kept").withColumn("reasons", reasons),
            output,
            QUARANTINE,
        ),
    )
    statuses = reports.select(*WAVE_KEY, col("status").alias("wave_status"))
    return join_lookup(
        weighted.unionByName(rejected, allowMissingColumns=True),
        statuses,
        WAVE_KEY,
        key_sizes=reports,
    )


def flag_interviews(responses: DataFrame) -> DataFrame:
    """Deduplicate interviews and add the three independent ``FLAG_COLUMNS`` and ``kept`` (true if none is set).

    An interview is out of range if it has an invalid code, and contradictory if it strongly supports or
    opposes the policy but gives the opposite yes/no answer. Null answers trigger neither flag. It is a
    repeat if the same member completed an earlier interview in the wave, with null timestamps sorted last.
    """

    def any_of(*conditions: Column) -> Column:
        return coalesce(array_contains(array(*conditions), True), lit(False))

    opposes, supports = (
        col(LIKERT) == label for label in (LIKERT_LABELS[0], LIKERT_LABELS[-1])
    )
    flags = {
        "out_of_range": any_of(*out_of_range(RANGES).values()),
        "contradictory": any_of(
            opposes & (col(SUPPORT) == 1), supports & (col(SUPPORT) == 0)
        ),
        "repeat_person": any_of(col("_first") != col("respondent_id")),
    }
    flagged = _deduplicate_with_first_interview_id(responses).withColumns(flags)
    return flagged.withColumn("kept", ~any_of(*map(col, FLAG_COLUMNS))).drop("_first")


def _deduplicate_with_first_interview_id(responses: DataFrame) -> DataFrame:
    """Deduplicate rows and add ``_first``: the member's first interview id in the wave, or null for a null member key.

    Deduplication and the window share one shuffle. Rows are partitioned by wave, and waves too large for
    one task are salted by member. Rows with a null or skewed member key are also salted by respondent id,
    so the first interview of each skewed member is precomputed.
    """
    wave_member_key = [*WAVE_KEY, *MEMBER_KEY]
    sort_key = struct(
        isnull("completed_at").alias("undated"), "completed_at", "respondent_id"
    )
    has_member_key = isnotnull(*MEMBER_KEY)
    skewed_rows = null_safe_join(
        responses,
        broadcast(
            compute_salt_counts(responses.filter(has_member_key), wave_member_key)
        ),
        wave_member_key,
        "inner",
    )
    skewed_first_interviews = materialize(
        skewed_rows.groupBy(*wave_member_key).agg(F.min(sort_key).alias("_found"))
    )
    joined = null_safe_join(
        responses, broadcast(skewed_first_interviews), wave_member_key
    )
    joined = null_safe_join(
        joined, broadcast(compute_salt_counts(responses, WAVE_KEY)), WAVE_KEY
    )
    salt_hash = xxhash64(
        *MEMBER_KEY, when(~has_member_key | isnotnull("_found"), col("respondent_id"))
    )
    salted = joined.withColumn("_part", pmod(salt_hash, "_salts")).drop("_salts")
    deduplicated = salted.repartition(
        tasks_for_rows(responses), *WAVE_KEY, "_part"
    ).distinct()
    first_interview = coalesce(
        "_found", F.min(sort_key).over(Window.partitionBy(*wave_member_key, "_part"))
    )
    return deduplicated.select(
        *responses.columns,
        when(has_member_key, first_interview["respondent_id"]).alias("_first"),
    )


def _weight_and_check(
    interviews: DataFrame,
    targets: str,
    output: str,
    rule: RakingRule,
    limits: Thresholds,
) -> tuple[DataFrame, DataFrame]:
    """Run the weighting and quality jobs on materialized interviews; return the stored rows and the reports."""
    spark = interviews.sparkSession
    weighting.write(
        weighting.weight_survey(
            interviews, weighting.read_raking_margins(spark, targets), rule
        ),
        output,
        "parquet",
    )
    return weighting.load(spark, output).interviews, quality.run(
        spark, output, targets, output, limits
    )
