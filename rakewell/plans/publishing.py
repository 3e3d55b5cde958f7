"""Queries that publish survey releases and dashboard tables."""

from pyspark.sql import DataFrame, SparkSession

from rakewell.jobs import dashboard, release
from rakewell.plans import inputs
from rakewell.session import new_scratch_path
from rakewell.sources.tables import read_margins, read_table, table_path


def release_survey(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Weight, model and validate all waves and publish those that pass. Reuse ``output`` to resume a run."""
    output = output or new_scratch_path(spark, "release")
    return release.run(
        spark,
        table_path(data_dir, "responses"),
        table_path(data_dir, "pop_targets"),
        output,
    )


def dashboard_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the tables for each wave's six dashboard panels and return the plotted values."""
    output = output or new_scratch_path(spark, "dashboard")
    waves = read_table(spark, data_dir, "waves")
    margins = read_margins(spark, data_dir)
    return dashboard.write_tables(
        inputs.responses(spark, data_dir), waves, margins, output
    )
