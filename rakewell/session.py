"""Spark session configuration, shared scratch storage and size thresholds for choosing execution strategies."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

T = TypeVar("T")

CHECKPOINT_DIR = "spark.checkpoint.dir"
MAX_GROUP_ROWS = "spark.rakewell.maxGroupRows"
MAX_BROADCAST_BYTES = "spark.rakewell.maxBroadcastBytes"
CSV_LINE_BREAKS = "spark.rakewell.csvLineBreaks"

_ROWS_PER_TASK = 250_000

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single job can exceed the default codegen cache size of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("rakewell").config(
        map=SESSION_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings`` without overriding config keys that are already set."""
    applied_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task. Larger groups are split across tasks."""
    return int(spark.conf.get(MAX_GROUP_ROWS, "250000"))


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the broadcast threshold in bytes. Tables whose measured size exceeds it use a shuffle join."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(32 * 1024 * 1024)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shared_root(spark: SparkSession) -> str:
    """Return the checkpoint root, which must be accessible to all executors and survive executor loss.

    It may be left unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="rakewell-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared root, for runs with no output directory."""
    return f"{shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small parameter table to the driver, raising ``ValueError`` if it exceeds ``limit`` rows."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit:,} rows of {description}")
    return rows


def largest_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the maximum row count per key in a materialized DataFrame."""
    return df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0


def task_count(df: DataFrame) -> int:
    """Return the task count for a materialized DataFrame: one per partition, and at least one per core."""
    return max(
        df.rdd.getNumPartitions(), df.sparkSession.sparkContext.defaultParallelism
    )


def tasks_for_rows(df: DataFrame) -> int:
    """Return the task count needed to sort a stored table's partitions in memory, with at least one per core."""
    return max(
        -(-df.count() // _ROWS_PER_TASK),
        df.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_for_compute(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition a materialized DataFrame by ``keys`` for compute-intensive work.

    Adaptive query execution sizes partitions by bytes and would otherwise coalesce this work into a few tasks.
    """
    return df.repartition(task_count(df), *keys) if keys else df


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
