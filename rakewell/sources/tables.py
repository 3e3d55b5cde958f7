"""Schemas, readers and writers for the survey programme's Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from rakewell.operators.margins import Margins
from rakewell.sources import files

_DEMOGRAPHICS = {
    "age": "string",
    "gender": "string",
    "educ": "string",
    "region": "string",
    "income": "string",
}
_ANSWERS = {
    "q1_policy_likert": "string",
    "q1_support_binary": "int",
    "q2_worry": "string",
    "q3_financial_stress": "int",
    "q4_econ_confidence": "int",
}

# Schema of an interview record in supplier deliveries and client exports.
RECORD_SCHEMA = {
    "respondent_id": "string",
    **_DEMOGRAPHICS,
    **_ANSWERS,
    "support_prob": "double",
}

SCHEMAS = {
    "responses": {
        "respondent_id": "string",
        "wave_id": "bigint",
        "person_id": "bigint",
        "area_id": "bigint",
        **_DEMOGRAPHICS,
        **_ANSWERS,
        "support_prob": "double",
        "base_weight": "double",
        "completed_at": "timestamp_ltz",
        "received_at": "timestamp_ltz",
    },
    "waves": {
        "wave_id": "bigint",
        "study_id": "bigint",
        "wave_no": "int",
        "field_start": "date",
        "field_end": "date",
        "target_n": "int",
        "benchmark_rate": "double",
    },
    "panel_members": {"person_id": "bigint", "area_id": "bigint", **_DEMOGRAPHICS},
    "member_scores": {"person_id": "bigint", "score_a": "double", "score_b": "double"},
    "delivery_lines": {
        "delivery_id": "bigint",
        "line_no": "int",
        "wave_id": "bigint",
        "received_at": "timestamp_ltz",
        "raw_line": "string",
    },
    "response_changes": {
        "change_id": "bigint",
        "wave_id": "bigint",
        "respondent_id": "string",
        "change_kind": "string",
        **_DEMOGRAPHICS,
        **_ANSWERS,
        "changed_at": "timestamp_ltz",
        "received_at": "timestamp_ltz",
    },
    "target_files": {"file_id": "bigint", "body": "string"},
    "archived_reports": {"report_id": "bigint", "body": "string"},
    "pop_targets": {
        "var_name": "string",
        "category": "string",
        "var_pos": "int",
        "cat_pos": "int",
        "pop_share": "double",
    },
    "population_cells": {"area_id": "bigint", **_DEMOGRAPHICS, "persons": "bigint"},
    "score_coefs": {
        "model_name": "string",
        "feature": "string",
        "var_name": "string",
        "category": "string",
        "coef": "double",
    },
}


def to_ddl(column_types: dict[str, str]) -> str:
    return ", ".join(
        f"`{name}` {data_type}" for name, data_type in column_types.items()
    )


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the ``<name>.parquet`` file or directory in ``data_dir``."""
    return read_parquet(spark, table_path(data_dir, name), name)


def read_parquet(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read Parquet files using the schema of table ``name``."""
    return spark.read.schema(to_ddl(SCHEMAS[name])).parquet(path)


def read_stream(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read incoming Parquet files as a stream, using the schema of table ``name``."""
    # The default maxFileAge would skip files moved in with a timestamp more than a week old.
    reader = spark.readStream.schema(to_ddl(SCHEMAS[name])).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(files.stream_source_path(spark, path))


def read_margins(spark: SparkSession, data_dir: str) -> Margins:
    """Read the population margins for all five demographic variables."""
    return Margins.from_table(read_table(spark, data_dir, "pop_targets"))


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write ``df`` to ``folder/name`` as Parquet, overwriting any previous output, and read it back."""
    path = files.output_path(df.sparkSession, folder, name)
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
