"""Ingestion job: load valid records from supplier deliveries, quarantine invalid lines and audit the results."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, when

from rakewell.session import run_concurrently, materialize
from rakewell.sources import deliveries, tables

ACCEPTED_RECORDS = "interviews"
QUARANTINE = "quarantine"


def ingest(lines: DataFrame, output: str) -> DataFrame:
    """Write the accepted records and quarantined lines from all deliveries, and return the accepted records.

    Lines are deduplicated and reruns overwrite both tables, so no row is stored twice.
    """
    validated = materialize(deliveries.validate_lines(lines.distinct()))
    accepted, _ = run_concurrently(
        lines.sparkSession,
        partial(
            tables.write_table,
            deliveries.get_accepted_records(validated),
            output,
            ACCEPTED_RECORDS,
        ),
        partial(
            tables.write_table,
            deliveries.get_rejected_lines(validated),
            output,
            QUARANTINE,
        ),
    )
    return accepted


def audit(lines: DataFrame) -> DataFrame:
    """Report header validity, line counts by outcome and the duplicate respondent count for each delivery.

    Lines are validated before deduplication to avoid shuffling their raw text.
    """
    outcome = col("outcome")
    validation_results = deliveries.validate_lines(lines).select(
        *deliveries.LINE_KEY,
        outcome,
        when(outcome == deliveries.ACCEPTED, col("respondent_id")).alias(
            "respondent_id"
        ),
        deliveries.is_expected_header().alias("header_ok"),
    )
    return (
        validation_results.distinct()
        .groupBy("delivery_id")
        .agg(
            bool_or("header_ok").alias("header_ok"),
            count_if(outcome != deliveries.HEADER_LINE).alias("n_lines"),
            count("respondent_id").alias("n_accepted"),
            count_if(outcome == deliveries.BAD_SHAPE).alias("n_bad_shape"),
            count_if(outcome == deliveries.NO_ID).alias("n_no_id"),
            count_if(outcome == deliveries.BAD_NUMBER).alias("n_bad_number"),
            (count("respondent_id") - count_distinct("respondent_id")).alias(
                "n_repeated"
            ),
        )
    )
