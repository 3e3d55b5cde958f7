"""Correction jobs: apply upserts and withdrawals to stored interviews and reweight the affected waves."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from rakewell.operators.joins import join_lookup
from rakewell.operators.margins import Margins
from rakewell.operators.raking import rake
from rakewell.operators.ranking import get_latest_rows
from rakewell.questionnaire import ANSWERS, DEMOGRAPHICS, INTERVIEW_KEY, WAVE_KEY
from rakewell.session import materialize
from rakewell.sources.stored_table import StoredTable

VALUE_COLUMNS = (*DEMOGRAPHICS, *ANSWERS)
_CHANGE_ORDER_COLUMNS = ("changed_at", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest upsert or withdrawal for each interview, by event time rather than arrival time."""
    valid_changes = changes.filter(col("change_kind").isin("upsert", "withdraw"))
    return get_latest_rows(
        valid_changes.select(
            *INTERVIEW_KEY, *VALUE_COLUMNS, "change_kind", *_CHANGE_ORDER_COLUMNS
        ),
        INTERVIEW_KEY,
        _CHANGE_ORDER_COLUMNS,
    )


class InterviewStore:
    """A table with one row per interview, including the latest change applied to it.

    Withdrawn interviews are retained as tombstones with their answers set to null. Merges are
    therefore idempotent and give the same result regardless of batching or order.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = StoredTable(spark, f"{folder}/interviews", INTERVIEW_KEY)

    def initialize(self, responses: DataFrame) -> None:
        """Store the original interviews, unless the table is already initialized."""
        initial_metadata = {
            "change_kind": lit(None).cast("string"),
            "changed_at": lit(None).cast("timestamp_ltz"),
            "change_id": lit(None).cast("long"),
            "collected": lit(True),
        }
        self.table.update(
            responses.select(*INTERVIEW_KEY, *VALUE_COLUMNS)
            .distinct()
            .withColumns(initial_metadata),
            version=0,
        )

    def merge(self, changes: DataFrame) -> None:
        """Atomically upsert only the interviews whose latest change is newer than any already applied."""
        latest_changes = materialize(get_latest_changes(changes))
        change_order = struct(*_CHANGE_ORDER_COLUMNS)
        stored = self.table.read_matching(latest_changes.select(*INTERVIEW_KEY))
        applied_changes = stored.select(
            *INTERVIEW_KEY, "collected", change_order.alias("applied")
        )
        is_new = isnull("applied") | (change_order > col("applied"))
        new_changes = latest_changes.join(
            applied_changes, list(INTERVIEW_KEY), "left"
        ).filter(is_new)
        value_exprs = {
            name: expr(f"if(change_kind = 'upsert', {name}, NULL)")
            for name in VALUE_COLUMNS
        }
        self.table.update(
            new_changes.withColumns(value_exprs)
            .fillna(False, "collected")
            .drop("applied")
        )

    def current(self) -> DataFrame:
        """Return the non-withdrawn interviews with their ``origin``: kept, updated or inserted."""
        origin = (
            when(isnull("change_kind"), "kept")
            .when(col("collected"), "updated")
            .otherwise("inserted")
        )
        active_rows = self.table.read().filter(
            "change_kind IS DISTINCT FROM 'withdraw'"
        )
        return active_rows.select(
            *INTERVIEW_KEY, *VALUE_COLUMNS, origin.alias("origin")
        )


class WeightStore:
    """A table of weighted interviews. Waves are overwritten in full so old and new weights never mix."""

    def __init__(self, spark: SparkSession, folder: str, margins: Margins) -> None:
        self.table = StoredTable(spark, f"{folder}/weighted_interviews", WAVE_KEY)
        self.margins = margins

    def initialize(self, responses: DataFrame) -> None:
        """Weight and store the original interviews, unless the table already exists."""
        if not self.table.exists():
            self.table.update(
                self._weighted(
                    responses.select(*INTERVIEW_KEY, *VALUE_COLUMNS), reweighted=False
                )
            )

    def refresh(self, changes: DataFrame) -> None:
        """Apply corrections and re-rake the affected waves. ``changes`` must contain their full change history.

        Other waves are not rewritten. A wave whose interviews are all withdrawn is removed.
        """
        affected_waves = materialize(changes.select(*WAVE_KEY).distinct())
        latest_changes = materialize(get_latest_changes(changes))
        stored = (
            self.table.read_matching(affected_waves)
            .select(*INTERVIEW_KEY, *VALUE_COLUMNS)
            .distinct()
        )
        upserted = latest_changes.filter("change_kind = 'upsert'").select(
            *stored.columns
        )
        corrected = join_lookup(
            stored, latest_changes.select(*INTERVIEW_KEY), INTERVIEW_KEY, "left_anti"
        ).unionByName(upserted)
        self.table.update(
            self._weighted(materialize(corrected), reweighted=True),
            removed=affected_waves,
        )

    def current(self) -> DataFrame:
        return self.table.read()

    def _weighted(self, interviews: DataFrame, reweighted: bool) -> DataFrame:
        return rake(interviews, self.margins, WAVE_KEY).withColumn(
            "reweighted", lit(reweighted)
        )
