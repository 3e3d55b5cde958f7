"""Helpers for reading documents, building document keys, and joining decisions back to documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    nullif,
    struct,
    xxhash64,
)

from rakewell.sources.tables import table_path

# Composite key that identifies and orders documents, even when ids are null or duplicated.
KEY_COLUMNS = ("id", "text_hash")
_NULL_ID_SENTINEL = 2**63 - 1
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

ResultColumns = Callable[[Column], dict[str, Column]]


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 4 MiB, unless a size is already configured.

    The executor and the worker each hold several copies of a batch. The setting is left on the session
    because Spark only reads it when a DataFrame is evaluated.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, "4m")


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def valid_utf8_text() -> Column:
    """Return the text with malformed UTF-8 replaced so that it can be decoded safely."""
    return make_valid_utf8(text_or_empty())


def id_sort_key(name: str = "doc_id") -> Column:
    """Return a sort key for an id column that orders nulls last."""
    return coalesce(col(name).cast("long"), lit(_NULL_ID_SENTINEL))


def id_from_sort_key(sort_key: Column) -> Column:
    return nullif(sort_key, lit(_NULL_ID_SENTINEL))


def key_exprs() -> list[Column]:
    return [id_sort_key(), xxhash64(text_or_empty())]


def key_columns() -> list[Column]:
    return [expr.alias(name) for name, expr in zip(KEY_COLUMNS, key_exprs())]


def held_out() -> Column:
    """Check whether the id hashes into the 25% holdout set excluded from training. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)


def with_derived_columns(
    docs: DataFrame, expr: Column, build_columns: ResultColumns
) -> DataFrame:
    """Evaluate ``expr`` once per row and add the columns that ``build_columns`` derives from it."""
    temp_name = unique_column_name(docs, "result")
    return (
        docs.withColumn(temp_name, expr)
        .withColumns(build_columns(col(temp_name)))
        .drop(temp_name)
    )


def join_decisions(
    docs: DataFrame, decisions: DataFrame, build_columns: ResultColumns
) -> DataFrame:
    """Left join ``decisions`` on the document key and add columns derived from the matching row (null if unmatched)."""
    temp_name = unique_column_name(docs, "decision")
    decision = col(temp_name)
    join_condition = [
        expr == decision[key] for key, expr in zip(KEY_COLUMNS, key_exprs())
    ]
    # Force a sort-merge join: decisions compress so well that their file size could wrongly trigger a broadcast.
    joined = docs.join(
        decisions.select(struct("*").alias(temp_name)).hint("merge"),
        join_condition,
        "left",
    )
    return joined.withColumns(build_columns(decision)).drop(temp_name)


def unpack_rows(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Expand the ``row`` struct into top-level columns, then add or replace ``columns``."""
    temp_name = unique_column_name(df.select("row.*"), "added")
    added = struct(*[expr.alias(name) for name, expr in columns.items()]).alias(
        temp_name
    )
    return (
        df.select("row.*", added)
        .withColumns({name: col(temp_name)[name] for name in columns})
        .drop(temp_name)
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name
