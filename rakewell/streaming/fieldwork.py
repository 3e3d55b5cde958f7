"""Streaming jobs that process incoming interviews during fieldwork."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    inline,
    try_divide,
    unix_micros,
    when,
)

from rakewell.functions.scalars import is_usable_weight, round_up
from rakewell.functions.statistics import margin_of_error
from rakewell.jobs import quality, weighting
from rakewell.operators.features import LinearScore
from rakewell.operators.joins import join_lookup
from rakewell.operators.margins import Margins
from rakewell.operators.raking import apply_weights, rake_cells
from rakewell.operators.ranking import running_totals
from rakewell.operators.tabulate import category_totals, levels
from rakewell.questionnaire import (
    DEMOGRAPHICS,
    INTERVIEW_KEY,
    RANGES,
    SUPPORT,
    WAVE_KEY,
    valid_answer,
)
from rakewell.session import run_concurrently, materialize
from rakewell.sources.stored_table import StoredTable, build_pushdown_filter
from rakewell.streaming.job import StreamJob, add_to_totals, deduplicate_arrivals

LATE_AFTER_HOURS = 48
_MICROS_PER_HOUR = 3_600_000_000


class WaveWeights(StreamJob):
    """Maintain the weights, statistics and quality status of each wave.

    A new row changes every weight in its wave, but the weights depend only on a few hundred additive
    counts. Interviews are therefore appended once and never rescanned: each batch increments the counts
    of the affected waves and recomputes their cell weights.
    """

    source_table = "responses"

    def __init__(self, spark: SparkSession, folder: str, margins: Margins) -> None:
        super().__init__(spark, folder)
        self.margins = margins
        self.interviews = self.table("interviews", order=WAVE_KEY)
        self.cells = self.table("weighted_cells", WAVE_KEY)
        self.categories = self.table("category_counts", WAVE_KEY)
        self.answers = self.table("answer_counts", WAVE_KEY)
        self.result = self.table("waves", WAVE_KEY)

    def process(self, batch: DataFrame, version: int) -> None:
        def update_weights() -> DataFrame:
            totals = add_to_totals(
                weighting.compute_cell_totals(batch, self.margins),
                self.cells,
                version,
                ["cell"],
            )
            return commit(self.cells, rake_cells(totals, self.margins, WAVE_KEY))

        def update_counts(
            table: StoredTable, counts: DataFrame, subgroup_cols: Sequence[str]
        ) -> DataFrame:
            return commit(table, add_to_totals(counts, table, version, subgroup_cols))

        def commit(table: StoredTable, df: DataFrame) -> DataFrame:
            df = materialize(df)
            table.update(df, version)
            return df

        categories, answers, cells = run_concurrently(
            self.spark,
            partial(
                update_counts,
                self.categories,
                category_totals(batch, DEMOGRAPHICS, WAVE_KEY),
                ["var_name", "category"],
            ),
            partial(
                update_counts, self.answers, quality.count_answers(batch), list(RANGES)
            ),
            update_weights,
        )

        def update_quality_status() -> None:
            stats = materialize(weighting.compute_weight_statistics(cells))
            findings = quality.run_checks_from_counts(
                categories, answers, cells, stats, self.margins
            )
            self.result.update(quality.summarize(findings, stats), version)

        run_concurrently(
            self.spark,
            update_quality_status,
            partial(self.interviews.update, batch, version),
        )

    def weighted_interviews(self) -> DataFrame:
        """Return all interviews with their current ``weight``. A batch's weights are committed before its rows."""
        version = self.interviews.next_version()
        cells = self.cells.read(before=version)
        return apply_weights(
            self.interviews.read(before=version), cells, self.margins, WAVE_KEY
        )


class DailySupport(StreamJob):
    """Aggregate interview counts and weighted support by wave and UTC completion date, including late rows."""

    source_table = "responses"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.seen = self.table("seen_interviews", order=INTERVIEW_KEY)
        self.result = self.table("days", [*WAVE_KEY, "field_day"])

    def process(self, batch: DataFrame, version: int) -> None:
        completed_micros = unix_micros("completed_at")
        is_usable = is_usable_weight("base_weight") & valid_answer(SUPPORT).isNotNull()
        interviews = batch.dropna(subset="completed_at").select(
            *INTERVIEW_KEY,
            date_from_unix_date(
                floor(completed_micros / (24 * _MICROS_PER_HOUR)).cast("int")
            ).alias("field_day"),
            (
                unix_micros("received_at") - completed_micros
                > LATE_AFTER_HOURS * _MICROS_PER_HOUR
            ).alias("late"),
            when(is_usable, col("base_weight")).alias("w"),
            col(SUPPORT).alias("y"),
        )
        new_interviews = materialize(
            deduplicate_arrivals(interviews, self.seen, INTERVIEW_KEY, version)
        )
        run_concurrently(
            self.spark,
            lambda: self.seen.update(new_interviews.select(*INTERVIEW_KEY), version),
            lambda: self._revise_days(new_interviews, version),
        )

    def _revise_days(self, new_interviews: DataFrame, version: int) -> None:
        increments = new_interviews.groupBy(*self.result.key).agg(
            expr("count(*) AS n"),
            expr("count_if(late) AS n_late"),
            expr("count(w) AS n_used"),
            expr("sum(w) AS sum_w"),
            expr("sum(w * w) AS sum_ww"),
            expr("sum(w * y) AS sum_wy"),
        )
        support = try_divide("sum_wy", "sum_w")
        estimates = {
            "support": support,
            "moe": margin_of_error(support, expr("try_divide(sum_w * sum_w, sum_ww)")),
        }
        self.result.update(
            add_to_totals(increments, self.result, version).withColumns(estimates),
            version,
        )


class QuotaMonitor(StreamJob):
    """Track progress toward each planned wave's demographic quotas and when each quota was filled.

    A late row can move ``filled_at`` earlier, so affected waves are recomputed from their stored arrivals.
    Waves registered without a target have no quotas, and their arrivals are not stored.
    """

    source_table = "responses"

    def __init__(
        self, spark: SparkSession, folder: str, waves: DataFrame, margins: Margins
    ) -> None:
        super().__init__(spark, folder)
        self.planned = waves.filter("target_n > 0").select(*WAVE_KEY, "target_n")
        self.unplanned = waves.filter("target_n IS NULL OR target_n <= 0").select(
            *WAVE_KEY
        )
        self.margins = margins
        self.arrivals = self.table("arrivals", order=INTERVIEW_KEY)
        self.result = self.table("quotas", WAVE_KEY)
        self._lists_every_wave = False

    def process(self, batch: DataFrame, version: int) -> None:
        incoming = batch.select(*INTERVIEW_KEY, *self.margins.variables, "received_at")
        incoming = join_lookup(incoming, self.unplanned, WAVE_KEY, "left_anti")
        _, waves = run_concurrently(
            self.spark,
            lambda: self.arrivals.update(
                deduplicate_arrivals(incoming, self.arrivals, INTERVIEW_KEY, version),
                version,
            ),
            lambda: materialize(self._waves_to_revise(batch, version)),
        )
        arrivals = self.arrivals.read_matching(
            waves.select(*WAVE_KEY), before=version + 1, schema=incoming.schema
        )
        self.result.update(self._progress(waves, arrivals), version)
        self._lists_every_wave = True

    def _waves_to_revise(self, batch: DataFrame, version: int) -> DataFrame:
        """Return the planned waves in this batch. On startup, also include those missing from the result table."""
        if not self.result.exists(before=version):
            return self.planned
        batch_keys = materialize(batch.select(*WAVE_KEY).distinct())
        affected_waves = join_lookup(
            self.planned.filter(build_pushdown_filter(batch_keys, "wave_id")),
            batch_keys,
            WAVE_KEY,
            "inner",
        )
        if self._lists_every_wave:
            return affected_waves
        existing_keys = self.result.read(before=version, schema=batch_keys.schema)
        return affected_waves.union(
            self.planned.join(existing_keys, list(WAVE_KEY), "left_anti")
        ).distinct()

    def _progress(self, waves: DataFrame, arrivals: DataFrame) -> DataFrame:
        key = [*WAVE_KEY, "var_name", "category"]
        quota = round_up(expr("target_n * pop_share")).alias("quota")
        quotas = waves.select("*", inline(self.margins.targets())).select(*key, quota)
        counts_by_time = levels(
            arrivals, self.margins.variables, [*WAVE_KEY, "received_at"]
        )
        running_counts = join_lookup(
            running_totals(counts_by_time, "n", ["received_at"], key),
            quotas,
            key,
            "inner",
        )
        progress = running_counts.groupBy(*key).agg(
            expr("min(received_at) FILTER (WHERE before + n >= quota) AS filled_at"),
            expr("sum(n) AS n"),
        )
        return quotas.join(progress, key, "left").selectExpr(
            *key,
            "quota",
            "zeroifnull(n) AS n",
            "greatest(quota - zeroifnull(n), 0) AS shortfall",
            "filled_at",
        )


class InterviewScores(StreamJob):
    """Append the model's predicted support ``probability`` and its ``residual`` once per interview."""

    source_table = "responses"

    def __init__(self, spark: SparkSession, folder: str, model: LinearScore) -> None:
        super().__init__(spark, folder)
        self.model = model
        self.result = self.table("scores", order=INTERVIEW_KEY)

    def process(self, batch: DataFrame, version: int) -> None:
        probability = self.model.probability()
        residual = valid_answer(SUPPORT) - probability
        scores = batch.select(
            *INTERVIEW_KEY, probability.alias("probability"), residual.alias("residual")
        )
        self.result.update(
            deduplicate_arrivals(scores, self.result, INTERVIEW_KEY, version), version
        )
