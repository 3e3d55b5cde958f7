"""Streaming exact deduplication, with on-disk keyed state that never expires.

Documents arrive as Parquet files, which must not be moved or deleted afterwards. For each digest of a
normalised text, RocksDB stores the first-seen document's id and *locator* (file path and row index).
Texts are never stored in the state. When digests match, both texts are fetched by locator and compared
in full, so a hash collision cannot merge different texts. Implemented entirely in Spark SQL.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    current_timestamp,
    explode,
    lit,
    regexp_replace,
    sha2,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from rakewell.llm.documents import id_from_sort_key, id_sort_key, text_or_empty
from rakewell.llm.staging import Materializer, keep, work_tables
from rakewell.operators.joins import join_lookup, salted_join
from rakewell.session import configured
from rakewell.sources import files

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise every partition preallocates megabytes of disk space, regardless of its state size.
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
}
_DOCUMENT_SCHEMA = "struct<id: long, file: string, row: long>"
_DECISION_SCHEMA = f"document {_DOCUMENT_SCHEMA}, digest string, holder {_DOCUMENT_SCHEMA}, colliding_text string"
# Maximum number of paths in a file filter. Above this, a fetch falls back to a full scan of the source.
_MAX_EXPLICIT_PATHS = 10_000


def normalized_text() -> Column:
    """Collapse each run of ASCII whitespace to one space. The pattern skips runs that are already a single space."""
    return regexp_replace(text_or_empty(), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def sha256(text: Column) -> Column:
    return sha2(text, 256)


class StreamingDeduplicator:
    """Deduplicates the Parquet file or directory ``source``, storing state and decisions under ``folder``.

    When restarted with the same folder, it reads only new files. Each batch's decisions are committed
    with a single rename, so an interruption or executor failure never drops or double-counts a row.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        folder: str,
        digest: Callable[[Column], Column] = sha256,
    ):
        self._spark = spark
        self._source = source
        self._folder = folder
        self._digest = digest

    def start(
        self, trigger_interval: str | None = None, max_bytes_per_batch: int = 1 << 40
    ) -> StreamingQuery:
        """Process the available files and stop, or keep running if ``trigger_interval`` (e.g. "5 minutes") is set."""
        reader = self._spark.readStream.schema(
            self._spark.read.parquet(self._source).schema
        )
        reader = reader.options(
            maxFileAge="36500d", maxBytesPerTrigger=max_bytes_per_batch
        )
        stream = reader.parquet(files.stream_source_path(self._spark, self._source))
        docs = stream.select(
            _document_locator(stream), self._digest(normalized_text()).alias("digest")
        )
        # current_timestamp() is constant within a micro-batch, so each digest keeps its first-seen document.
        stamped = docs.withColumn(
            "claim", struct(current_timestamp().alias("since"), "document")
        )
        state = stamped.groupBy("digest").agg(
            F.min("claim")["document"].alias("holder"), count("*").alias("n_seen")
        )
        writer = (
            docs.unionByName(state, allowMissingColumns=True)
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self._folder}/checkpoint")
            .foreachBatch(self._publish_verdicts)
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
        )
        with configured(self._spark, _STATE_STORE_CONF):
            return writer.start()

    def catch_up(self, max_bytes_per_batch: int = 1 << 40) -> DataFrame:
        """Process the available files and return the ``decisions`` for all rows processed so far."""
        self.start(max_bytes_per_batch=max_bytes_per_batch).awaitTermination()
        return self.decisions()

    def decisions(self) -> DataFrame:
        """Return the deduplication decision for every row processed so far.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``first_seen_id``.

        Among duplicates, the row with the smallest id is kept regardless of arrival order. ``first_seen_id``
        is the id in the state store and never changes. Null text is treated as empty, and null ids sort
        last. Identical rows are all counted, and ties on id are broken by file path and row index. Other
        source columns are not read, and an empty source produces an empty result.
        """
        path = f"{self._folder}/verdicts"
        if files.exists(self._spark, path):
            decisions = (
                self._spark.read.schema(_DECISION_SCHEMA)
                .option("recursiveFileLookup", True)
                .parquet(path)
            )
        else:
            decisions = self._spark.createDataFrame([], _DECISION_SCHEMA)
        group_keys = ["holder", "colliding_text"]
        groups = decisions.groupBy(*group_keys).agg(
            F.min("document").alias("stays"), count("*").alias("group_size")
        )
        canonical_doc = coalesce("stays", "document")
        return join_lookup(
            decisions, keep(groups.filter("group_size > 1"), "copies"), group_keys
        ).select(
            id_from_sort_key(col("document.id")).alias("doc_id"),
            id_from_sort_key(canonical_doc["id"]).alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (canonical_doc == col("document")).alias("kept"),
            "digest",
            id_from_sort_key(col("holder.id")).alias("first_seen_id"),
        )

    def _publish_verdicts(self, batch: DataFrame, batch_id: int) -> None:
        """Write each new row with its digest's first-seen document, plus its own text if it is a hash collision."""
        spark = batch.sparkSession
        output_path = f"{self._folder}/verdicts/{batch_id}"
        with work_tables(spark, "arrivals") as materialize:
            # Evaluate even a replayed batch, because evaluation is what commits the state.
            batch = materialize(batch)
            if files.exists(spark, output_path):
                return
            hits = batch.filter("n_seen > 1").select("digest", "holder")
            docs = materialize(
                join_lookup(
                    batch.filter("n_seen IS NULL").select("document", "digest"),
                    hits,
                    ["digest"],
                )
            )
            collisions = self._collisions(
                docs.filter("holder != document"), materialize
            )
            decisions = docs.join(collisions, "document", "left")
            staging_path = f"{self._folder}/verdicts/_draft-{uuid.uuid4().hex}"
            decisions.withColumn(
                "holder", coalesce("holder", "document")
            ).write.parquet(staging_path)
            files.publish(spark, staging_path, output_path)

    def _collisions(self, hits: DataFrame, materialize: Materializer) -> DataFrame:
        """Return the documents in ``hits`` whose text differs from the first-seen document with the same digest."""
        locators = materialize(
            hits.select(
                explode(array("document", "holder")).alias("document")
            ).distinct()
        )
        texts = materialize(self._fetch(locators))
        if n_missing := locators.count() - texts.count():
            raise FileNotFoundError(
                f"{n_missing:,} texts are no longer where they arrived in {self._source}"
            )
        first_seen_texts = texts.select(
            col("document").alias("holder"), col("text").alias("held_text")
        )
        hit_counts = hits.groupBy("holder").agg(count("*").alias("n"))
        text_pairs = salted_join(
            hits.join(texts, "document"),
            first_seen_texts,
            ["holder"],
            key_sizes=hit_counts,
        )
        return text_pairs.filter("text != held_text").select(
            "document", col("text").alias("colliding_text")
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Fetch the normalised texts at ``locators``, pruning the scan to the referenced files where possible."""
        source = locators.sparkSession.read.parquet(self._source)
        paths = [
            row.file
            for row in locators.select("document.file")
            .distinct()
            .limit(_MAX_EXPLICIT_PATHS + 1)
            .collect()
        ]
        if len(paths) <= _MAX_EXPLICIT_PATHS:
            source = source.filter(
                source.metadataColumn("_metadata")["file_path"].isin(paths)
            )
        matched = join_lookup(
            source.select(_document_locator(source), "text"),
            locators,
            ["document"],
            "inner",
        )
        return matched.select("document", normalized_text().alias("text"))


def _document_locator(source: DataFrame) -> Column:
    """Build the (id, file, row) struct whose sort order determines which duplicate is kept."""
    metadata = source.metadataColumn("_metadata")
    locator = metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    return struct(id_sort_key().alias("id"), *locator).alias("document")
