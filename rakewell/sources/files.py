"""File operations that Spark's writers do not provide, for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from rakewell.session import new_scratch_path

# Matches Spark output files: part files, the _SUCCESS marker and their checksums.
_SPARK_OUTPUT = re.compile(
    r"\.?(part-\d+-[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}\b.*|_SUCCESS(\.crc)?)"
)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isFile()
    )


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a small directory. Return an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return [
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    ]


def contains_parquet(spark: SparkSession, path: str) -> bool:
    """Check whether a file, or the first data file under a directory, has a Parquet extension."""
    name = path.rstrip("/")
    if not name.endswith((".parquet", ".csv", ".json")):
        name = next(_data_files(spark, path), "")
    return name.endswith(".parquet")


def output_path(spark: SparkSession, folder: str, name: str) -> str:
    """Return the output path for table ``name``, failing if overwriting it would delete non-Spark files."""
    path = f"{folder}/{name}"
    if exists(spark, path) and not all(
        map(_SPARK_OUTPUT.fullmatch, _file_names(spark, path))
    ):
        raise FileExistsError(
            f"{path} holds files that no earlier run wrote; choose another output folder"
        )
    return path


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, failing if another writer has already created it."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.create(hadoop_path, False).close()


def publish(spark: SparkSession, draft: str, final: str) -> None:
    """Rename this run's staging directory ``draft`` to ``final``, which must not already exist."""
    file_system, source = _resolve_path(spark, draft)
    _, target = _resolve_path(spark, final)
    if file_system.exists(target) or not file_system.rename(source, target):
        raise OSError(f"Could not publish {draft} as {final}")


def listing_digest(spark: SparkSession, path: str) -> int:
    """Hash the paths, sizes and modification times of the data files under ``path`` without opening them."""
    if not exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist")
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return listing.selectExpr(
        "zeroifnull(bit_xor(xxhash64(path, length, modificationTime)))"
    ).first()[0]


def delete_path(spark: SparkSession, path: str) -> None:
    """Recursively delete a file or directory. Use only on paths that the caller created in this run."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.delete(hadoop_path, True)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path, as resolved by Spark."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def stream_source_path(spark: SparkSession, path: str) -> str:
    """Return a path for the streaming file source: a directory unchanged, or a single file as a glob."""
    if not is_file(spark, path):
        return path
    folder, separator, file_name = path.rpartition("/")
    return f"{folder}{separator}{{{file_name}}}"


@contextmanager
def work_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a temporary directory in the shared scratch space and delete it on exit."""
    path = new_scratch_path(spark, label)
    file_system, hadoop_path = _resolve_path(spark, path)
    if file_system.exists(hadoop_path) or not file_system.mkdirs(hadoop_path):
        raise OSError(f"Could not make a new folder {path}")
    try:
        yield path
    finally:
        delete_path(spark, path)


def _data_files(spark: SparkSession, path: str) -> Iterator[str]:
    return _file_names(spark, path, skipped_prefixes=("_", "."))


def _file_names(
    spark: SparkSession, path: str, skipped_prefixes: tuple[str, ...] = ()
) -> Iterator[str]:
    """Lazily yield the file names under ``path``, recursing into subdirectories."""
    file_system, hadoop_path = _resolve_path(spark, path)
    if not file_system.exists(hadoop_path):
        raise FileNotFoundError(f"{path} does not exist")
    listing = file_system.listStatusIterator(hadoop_path)
    while listing.hasNext():
        entry = listing.next()
        name = entry.getPath().getName()
        if name.startswith(skipped_prefixes):
            continue
        if entry.isFile():
            yield name
        else:
            yield from _file_names(spark, entry.getPath().toString(), skipped_prefixes)


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
