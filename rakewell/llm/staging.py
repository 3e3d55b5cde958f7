"""Materialize intermediate tables in shared scratch storage so they survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from rakewell.session import configured, new_scratch_path
from rakewell.sources.files import work_folder

Materializer = Callable[[DataFrame], DataFrame]

# Shuffle files are no longer needed once the table has been written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def keep(df: DataFrame, label: str) -> DataFrame:
    """Materialize a table that a returned DataFrame depends on. Its files remain in scratch storage."""
    return _materialize(df, new_scratch_path(df.sparkSession, label))


@contextmanager
def work_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that writes a temporary table and reads it back. The tables are deleted on exit."""
    with work_folder(spark, label) as temp_dir:
        yield lambda df: _materialize(df, f"{temp_dir}/{uuid.uuid4().hex}")


def _materialize(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)
