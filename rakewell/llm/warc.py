"""Write web pages to WARC archives with payload deduplication, and read them back.

Each task streams whole archives through Arrow file systems. Every task attempt generates its own file
names, and Spark commits the list of files written by successful attempts. This *manifest* defines the
collection, so orphaned files from a lost executor are never read.
"""

import itertools
import uuid
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_format,
    lit,
    make_valid_utf8,
    nullif,
    sha2,
    struct,
    timestamp_add,
    unix_seconds,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rakewell.llm.arrays import SLICE_BYTES, text_slices
from rakewell.llm.documents import id_sort_key, text_or_empty
from rakewell.llm.staging import work_tables
from rakewell.llm.warc_records import (
    Capture,
    decode_record,
    encode_record,
    iter_gzip_members,
)
from rakewell.operators.joins import join_lookup
from rakewell.session import shuffle_partitions
from rakewell.sources import files

_MANIFEST_SCHEMA = "archive string, n_records long, n_bytes long"
_CAPTURE_SCHEMA = (
    "archive string, offset long, length long, record_type string, page_id long, url string, date string, "
    "payload_bytes long, payload_digest string, refers_to long"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    time_column: str | None = None,
    min_revisit_bytes: int = 0,
    max_archive_bytes: int = 10**9,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new ``folder`` and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id becomes a
    response record and the others become revisit records. Null ids sort last, and ties are broken by
    URL, then time. Exact duplicate rows are written as identical records. Null html becomes an empty
    payload, a null URL becomes ``about:blank``, and records with no timestamp in ``time_column`` are
    dated 1970-01-01. Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists; archives are written to a new folder")
    epoch_seconds = (
        zeroifnull(unix_seconds(col(time_column).cast("timestamp")))
        if time_column
        else lit(0)
    )
    utc_timestamp = timestamp_add(
        "SECOND", epoch_seconds, lit("1970-01-01").cast("timestamp_ntz")
    )
    capture = struct(
        id_sort_key("page_id").alias("order"),
        col("page_id").cast("long").alias("page_id"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        date_format(utc_timestamp, "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
    )
    # Deduplicate on SHA-256: the archives store SHA-1 digests, but SHA-1 has known collisions.
    payload = text_or_empty("html").cast("binary")
    records = pages.select(
        capture.alias("capture"),
        payload.alias("payload"),
        sha2(payload, 256).alias("content"),
    )
    payload_groups = records.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    write_partition = partial(
        _write_records,
        folder=files.qualify_path(spark, folder),
        max_archive_bytes=max_archive_bytes,
    )
    with work_tables(spark, "payloads") as materialize:
        originals = materialize(
            payload_groups.agg(
                F.min("capture").alias("original"), count("*").alias("n")
            ).where("n > 1")
        )
        joined_records = join_lookup(
            records, originals.drop("n"), ["content"], key_sizes=originals
        )
        output_records = joined_records.select(
            "capture", "payload", nullif("original", "capture").alias("original")
        )
        output_records.mapInArrow(write_partition, _MANIFEST_SCHEMA).write.parquet(
            f"{folder}/manifest"
        )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per archive in a collection, with ``archive`` (its URI), ``n_records`` and ``n_bytes``."""
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_archives(manifest: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read the response and revisit records from the ``.warc.gz`` files listed in the ``archive`` column.

    Each row includes its ``archive``, ``offset`` and stored ``length``. ``payload_bytes`` and
    ``payload_digest`` describe the full payload. For a revisit, ``payload`` is null and ``refers_to`` is
    the page id of the original response. A corrupt archive fails the job instead of dropping records.
    """
    schema = StructType.fromDDL(
        _CAPTURE_SCHEMA + (", payload binary" if with_payload else "")
    )
    archives = manifest.select("archive").repartition(
        shuffle_partitions(manifest.sparkSession)
    )
    return archives.mapInArrow(
        partial(_read_records, schema=to_arrow_schema(schema)), schema
    )


def _open_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _encode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    def to_capture(fields: dict | None) -> Capture | None:
        return fields and Capture(fields["page_id"], fields["url"], fields["date"])

    for batch in batches:
        for rows in text_slices(batch["payload"]):
            for row in batch[rows].to_pylist():
                yield encode_record(
                    to_capture(row["capture"]),
                    row["payload"],
                    to_capture(row["original"]),
                )


def _write_records(
    batches: Iterator[pa.RecordBatch], folder: str, max_archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    file_system, path = _open_file_system(folder)
    records = _encode_records(batches)
    for first_record in records:
        file_name = f"{uuid.uuid4().hex}.warc.gz"
        n_records = 0
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{file_name}", compression=None, buffer_size=SLICE_BYTES
        ) as archive:
            for record in itertools.chain([first_record], records):
                archive.write(record)
                n_records += 1
                if archive.tell() >= max_archive_bytes:
                    break
            n_bytes = archive.tell()
        yield pa.record_batch(
            {
                "archive": [f"{folder}/{file_name}"],
                "n_records": [n_records],
                "n_bytes": [n_bytes],
            }
        )


def _decode_archive(uri: str) -> Iterator[tuple[dict, int]]:
    file_system, path = _open_file_system(uri)
    with file_system.open_input_stream(
        path, compression=None, buffer_size=SLICE_BYTES
    ) as archive:
        for offset, length, record in iter_gzip_members(archive):
            try:
                fields = decode_record(record)
            except ValueError as error:
                raise ValueError(f"{uri} at offset {offset}: {error}") from error
            if fields:
                yield {
                    "archive": uri,
                    "offset": offset,
                    "length": length,
                    **fields,
                }, len(record)


def _read_records(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for batch in batches:
        for row, size in itertools.chain.from_iterable(
            map(_decode_archive, batch["archive"].to_pylist())
        ):
            rows.append(row)
            n_bytes += size
            if n_bytes >= 8 * SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
