"""Base class and helpers for exactly-once updates of stored tables from a file stream.

Rows are accepted however late they arrive, so watermarks cannot be used to expire streaming state.
State is stored in Parquet tables instead, and each batch reads only the pages containing its keys.
Batch ``b`` reads the versions before ``b + 1`` and commits version ``b + 1``. When replayed after an
interruption, it sees the same input and completes any missing commits.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rakewell.session import materialize
from rakewell.sources import tables
from rakewell.sources.stored_table import StoredTable

# Maximum number of files per micro-batch when processing a backlog.
FILES_PER_BATCH = 1_000


class StreamJob(ABC):
    """Base class for streaming jobs that maintain a ``result`` table under ``folder``.

    ``source_table`` names the input schema. Compaction is tiered: every ``compact_every`` updates are
    merged into one part, every ``compact_every`` of those are merged again, and so on. Read and write
    amplification therefore grow only logarithmically with the number of batches. Directories superseded
    by one compaction are deleted at the next, giving in-flight readers time to finish.
    """

    source_table: str
    result: StoredTable
    compact_every = 16

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark, self.folder = spark, folder
        self._tables: list[StoredTable] = []

    @abstractmethod
    def process(self, batch: DataFrame, version: int) -> None:
        """Compute and commit ``version`` of every table from ``batch`` and the previous versions."""

    def start(
        self,
        source_path: str,
        files_per_batch: int = FILES_PER_BATCH,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start processing new files at ``source_path``, every ``trigger_interval`` or just once if it is unset."""
        return (
            tables.read_stream(
                self.spark, source_path, self.source_table, files_per_batch
            )
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def catch_up(
        self, source_path: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process all available files and return the current result."""
        self.start(source_path, files_per_batch).awaitTermination()
        if not self.result.exists():
            self.process(
                self.spark.createDataFrame(
                    [], tables.to_ddl(tables.SCHEMAS[self.source_table])
                ),
                0,
            )
        return self.result.read()

    def table(
        self, name: str, key: Sequence[str] = (), order: Sequence[str] = ()
    ) -> StoredTable:
        self._tables.append(
            StoredTable(self.spark, f"{self.folder}/{name}", key, order)
        )
        return self._tables[-1]

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        self.process(batch, version)
        compaction_span = 1
        while version % (compaction_span * self.compact_every) == 0:
            compaction_span *= self.compact_every
        if compaction_span > 1:
            for table in self._tables:
                table.expire(before=version)
                table.compact(since=version - compaction_span + 1)


def deduplicate_arrivals(
    df: DataFrame, state_table: StoredTable, key: Sequence[str], version: int
) -> DataFrame:
    """Return the distinct rows whose ``key`` is not in any earlier version of ``state_table``.

    The state is filtered to the batch's keys first, so a small batch never shuffles a large wave's history.
    """
    if not state_table.exists(before=version):
        return df.distinct()
    incoming = materialize(df.distinct())
    keys = incoming.select(*key)
    return incoming.join(
        state_table.read_matching(keys, before=version, schema=keys.schema),
        list(key),
        "left_anti",
    )


def add_to_totals(
    increments: DataFrame,
    totals: StoredTable,
    version: int,
    subgroup_cols: Sequence[str] = (),
) -> DataFrame:
    """Return updated totals for the keys in ``increments`` by adding each value column to its stored total.

    A key may have one row per ``subgroup_cols`` group. Groups without an increment keep their stored totals.
    """
    if not totals.exists(before=version):
        return increments
    increments, group_cols = materialize(increments), [*totals.key, *subgroup_cols]
    keys = (
        materialize(increments.select(*totals.key).distinct())
        if subgroup_cols
        else increments.select(*totals.key)
    )
    previous_totals = totals.read_matching(
        keys, before=version, schema=increments.schema
    )
    sums = [
        F.sum(name).alias(name) for name in increments.columns if name not in group_cols
    ]
    return increments.unionByName(previous_totals).groupBy(*group_cols).agg(*sums)
