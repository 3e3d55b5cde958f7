"""Build a globally sorted capture index with an external merge sort.

Each archive's captures are sorted within their input partition and materialized as a sorted run. Sampled
splitters range-partition the key space into shards of bounded size, and each run into one segment per shard.
Each shard merges its segments with a loser tree (Knuth, The Art of Computer Programming, 5.4.1). Sort keys
end with the record's location, so a frequently captured URL is spread over several shards to avoid skew.
"""

import bisect
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    rpad,
    sort_array,
    split,
    when,
)
from pyspark.sql.types import ArrayType, StructType

from rakewell.llm.arrays import lengths_to_offsets, run_start_mask
from rakewell.llm.documents import id_sort_key
from rakewell.llm.staging import keep, work_tables
from rakewell.session import max_group_rows

T = TypeVar("T")

SORT_COLUMNS = ("url_key", "timestamp", "page_order", "archive", "offset")
_DETAIL_COLUMNS = (
    "page_id",
    "url",
    "record_type",
    "payload_bytes",
    "payload_digest",
    "refers_to",
    "length",
)
_SAMPLES_PER_SHARD = 32
# Capture groups: host, non-default port, path and query.
_URL_PATTERN = (
    r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#]*@)?(?:www\d*\.)?"
    r"([^/?#]*?)\.?(?::(?:80|443)|(:\d+))?(/[^?#]*)?(?:\?([^#]*))?(?:#|$)"
)


def url_key(url: Column) -> Column:
    """Canonicalize a URL into a sort key such as ``org,example)/a?x=1&y=2``, treating null as empty.

    Lowercases the URL, reverses the host labels, sorts the query parameters, and strips the scheme,
    user info, ``www``, default port and fragment.
    """
    lower_url = lower(coalesce(url, lit("")))
    host, port, path, query = (
        regexp_extract(lower_url, _URL_PATTERN, group) for group in range(1, 5)
    )
    return concat(
        array_join(reverse(split(host, r"\.")), ","),
        port,
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise(
            concat(lit("?"), array_join(sort_array(split(query, "&")), "&"))
        ),
    )


def index_captures(captures: DataFrame) -> DataFrame:
    """Index the output of ``read_archives`` by ``url_key`` and 14-digit ``timestamp``, excluding payloads.

    Adds the global ``position`` and the per-URL ``capture_no``, both zero-based. Ties are broken by
    page id (nulls last) and then by location, so duplicate records get distinct positions.
    """
    entries = captures.select(
        url_key(col("url")).alias("url_key"),
        rpad(regexp_replace(coalesce("date", lit("")), r"\D", ""), 14, "0").alias(
            "timestamp"
        ),
        id_sort_key("page_id").alias("page_order"),
        "archive",
        "offset",
        *_DETAIL_COLUMNS,
    )
    with work_tables(captures.sparkSession, "capture-runs") as materialize:
        runs = materialize(entries.sortWithinPartitions("archive", *SORT_COLUMNS))
        schema = StructType.fromDDL("shard long, size long, continued long").add(
            "entries", ArrayType(runs.schema)
        )
        segments = keep(
            runs.mapInArrow(
                partial(_partition_runs, splitters=_sample_shard_boundaries(runs)),
                schema,
            ),
            "capture-segments",
        )

    index_schema = StructType(
        [*runs.schema, *StructType.fromDDL("position long, capture_no long")]
    )
    shard_offsets = _compute_shard_offsets(segments)
    index = segments.groupBy("shard").applyInArrow(
        lambda shard: _merge_shard(shard, shard_offsets), index_schema
    )
    return index.drop("page_order")


def merge_runs(runs: Sequence[Iterable[T]]) -> Iterator[T]:
    """Merge ascending runs with a loser tree, using one comparison per item and level. Earlier runs win ties."""
    iterators = [iter(run) for run in runs]
    k = len(iterators)

    def next_entry(run: int) -> tuple:
        return next(((False, item, run) for item in iterators[run]), (True, None, run))

    # Node n has children 2n and 2n + 1, and run r is leaf k + r. Each internal node stores the loser of its comparison.
    winners = [None] * k + [next_entry(run) for run in range(k)]
    losers = [None] * k
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, item, run = winners[1] if k else (True, None, 0)
    while not exhausted:
        yield item
        candidate, node = next_entry(run), (k + run) // 2
        while node:
            if losers[node] < candidate:
                losers[node], candidate = candidate, losers[node]
            node //= 2
        exhausted, item, run = candidate


def _sample_shard_boundaries(runs: DataFrame) -> list[tuple]:
    """Return the lower bound of every shard after the first, sampling a fixed number of keys per shard."""
    spark = runs.sparkSession
    n_entries = runs.count()
    n_shards = max(
        spark.sparkContext.defaultParallelism,
        -(-2 * n_entries // max_group_rows(spark)),
    )
    fraction = min(1.0, _SAMPLES_PER_SHARD * n_shards / max(1, n_entries))
    sample = sorted(
        _get_sort_keys(runs.select(*SORT_COLUMNS).sample(fraction, seed=0).toArrow())
    )
    return sample[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]


def _get_sort_keys(entries: pa.Table | pa.RecordBatch) -> list[tuple]:
    return list(zip(*(entries[name].to_pylist() for name in SORT_COLUMNS)))


def _partition_runs(
    batches: Iterator[pa.RecordBatch], splitters: list[tuple]
) -> Iterator[pa.RecordBatch]:
    """Split runs by shard into one row per segment. ``continued`` counts captures of the next shard's first URL."""
    for batch in batches:
        keys = _get_sort_keys(batch)
        shards = np.array([bisect.bisect_right(splitters, key) for key in keys])
        continued = [
            shard < len(splitters) and key[0] == splitters[shard][0]
            for key, shard in zip(keys, shards)
        ]
        starts_new_run = np.array(
            [False, *(current < previous for previous, current in pairwise(keys))]
        )
        segment_starts = np.flatnonzero(run_start_mask(shards) | starts_new_run)
        offsets = np.append(segment_starts, len(batch))
        yield pa.record_batch(
            {
                "shard": shards[segment_starts],
                "size": np.diff(offsets),
                "continued": np.add.reduceat(
                    np.array(continued, np.int64), segment_starts
                ),
                "entries": pa.ListArray.from_arrays(
                    offsets.astype(np.int32), batch.to_struct_array()
                ),
            }
        )


def _compute_shard_offsets(segments: DataFrame) -> dict[int, tuple[int, int]]:
    """Map each shard to the position and capture number of its first entry."""
    shard_offsets, position, capture_no = {}, 0, 0
    for shard, size, continued in sorted(
        segments.groupBy("shard").sum("size", "continued").collect()
    ):
        shard_offsets[shard] = position, capture_no
        position += size
        capture_no = continued + (capture_no if continued == size else 0)
    return shard_offsets


def _merge_shard(
    segments: pa.Table, shard_offsets: dict[int, tuple[int, int]]
) -> pa.Table:
    runs = segments["entries"].combine_chunks()
    entries = pa.Table.from_struct_array(runs.flatten())
    keys = [(*key, row) for row, key in enumerate(_get_sort_keys(entries))]
    run_offsets = lengths_to_offsets(runs.value_lengths().to_numpy())
    entries = entries.take(
        [
            key[-1]
            for key in merge_runs(
                [keys[start:end] for start, end in pairwise(run_offsets)]
            )
        ]
    )

    first_position, first_capture_no = shard_offsets[segments["shard"][0].as_py()]
    row_index = np.arange(len(entries))
    url_start = np.maximum.accumulate(
        row_index * run_start_mask(entries["url_key"].to_numpy())
    )
    capture_no = row_index - url_start + first_capture_no * (url_start == 0)
    return entries.append_column(
        "position", [first_position + row_index]
    ).append_column("capture_no", [capture_no])
