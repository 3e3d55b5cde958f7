"""Release memory freed by a task back to the operating system.

Spark reuses Python workers across tasks, and their allocators retain freed memory. Without an explicit
release, each worker stays at its peak memory usage and competes with whatever the executor runs next.
"""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def release_memory() -> None:
    """Release unused memory from Arrow's memory pool and, on glibc, from the malloc heap that NumPy uses."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def with_memory_release(transform: BatchTransform) -> BatchTransform:
    """Wrap a ``mapInArrow`` function so that the worker releases unused memory after the last batch."""

    def transform_and_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        release_memory()

    return transform_and_release
