"""Streaming jobs that process raw lines from supplier deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count_if,
    isnull,
    size,
    try_divide,
    when,
)

from rakewell.operators.quality import DEFAULT_THRESHOLDS, Thresholds, out_of_range
from rakewell.questionnaire import INTERVIEW_KEY, KEY_COLUMNS, RANGES
from rakewell.session import run_concurrently, materialize
from rakewell.sources.deliveries import (
    ACCEPTED,
    LINE_KEY,
    REJECTIONS,
    get_accepted_records,
    validate_lines,
    get_latest_records,
    get_rejected_lines,
)
from rakewell.streaming.job import StreamJob, add_to_totals, deduplicate_arrivals


class DeliveryChecks(StreamJob):
    """Maintain a PASS or FAIL status for each delivery and quarantine its rejected lines.

    The status is stored with its underlying counts, so new lines can update it incrementally.
    """

    source_table = "delivery_lines"

    def __init__(
        self, spark: SparkSession, folder: str, limits: Thresholds = DEFAULT_THRESHOLDS
    ) -> None:
        super().__init__(spark, folder)
        self.limits = limits
        self.seen = self.table("seen_lines", order=LINE_KEY)
        self.quarantine = self.table("quarantine", order=LINE_KEY)
        self.result = self.table("verdicts", ["delivery_id"])

    def process(self, batch: DataFrame, version: int) -> None:
        validated_lines = materialize(
            validate_lines(deduplicate_arrivals(batch, self.seen, LINE_KEY, version))
        )
        run_concurrently(
            self.spark,
            lambda: self.seen.update(validated_lines.select(*LINE_KEY), version),
            lambda: self.quarantine.update(
                get_rejected_lines(validated_lines), version
            ),
            lambda: self.result.update(
                self._grade(
                    add_to_totals(self._count(validated_lines), self.result, version)
                ),
                version,
            ),
        )

    @staticmethod
    def _count(validated_lines: DataFrame) -> DataFrame:
        is_accepted = col("outcome") == ACCEPTED
        is_out_of_range = array_contains(array(*out_of_range(RANGES).values()), True)
        return validated_lines.groupBy("delivery_id").agg(
            count_if(is_accepted).alias("n_accepted"),
            count_if(col("outcome").isin(*REJECTIONS)).alias("n_rejected"),
            count_if(is_accepted & is_out_of_range).alias("n_out_of_range"),
            *[
                count_if(is_accepted & isnull(name)).alias(f"missing_{name}")
                for name in KEY_COLUMNS
            ],
        )

    def _grade(self, counts: DataFrame) -> DataFrame:
        missing_rates = array(
            *[try_divide(f"missing_{name}", "n_accepted") for name in KEY_COLUMNS]
        )
        n_critical = size(
            F.filter(missing_rates, lambda rate: rate > self.limits.missing_error)
        )
        n_elevated = (
            size(
                F.filter(missing_rates, lambda rate: rate > self.limits.missing_warning)
            )
            - n_critical
        )
        status = when((n_critical > 0) | (col("n_out_of_range") > 0), "FAIL").otherwise(
            "PASS"
        )
        return counts.withColumns(
            {"n_critical": n_critical, "n_elevated": n_elevated, "status": status}
        )


class DeliveryUpserts(StreamJob):
    """Upsert delivered records, keeping the latest record for each interview.

    Records are ordered by received time, so a late-arriving older line never overwrites a newer one.
    """

    source_table = "delivery_lines"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.quarantine = self.table("quarantine", order=LINE_KEY)
        self.result = self.table("interviews", INTERVIEW_KEY)

    def process(self, batch: DataFrame, version: int) -> None:
        validated_lines = materialize(validate_lines(batch))
        rejected = deduplicate_arrivals(
            get_rejected_lines(validated_lines), self.quarantine, LINE_KEY, version
        )
        run_concurrently(
            self.spark,
            lambda: self.quarantine.update(rejected, version),
            lambda: self._upsert(get_accepted_records(validated_lines), version),
        )

    def _upsert(self, records: DataFrame, version: int) -> None:
        if self.result.exists(before=version):
            interview_keys = materialize(records.select(*INTERVIEW_KEY).distinct())
            records = records.unionByName(
                self.result.read_matching(
                    interview_keys, before=version, schema=records.schema
                )
            )
        self.result.update(get_latest_records(records), version)
