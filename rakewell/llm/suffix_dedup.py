"""Exact substring deduplication (after Lee et al., 2022) using difference-cover suffix arrays.

A *window* is the first ``min_length`` bytes of a suffix. Only the order among suffixes with equal
windows matters, so the suffix array is partitioned by *anchor*: the window's minimizer, which is the
same for equal windows regardless of position. Consecutive windows usually share an anchor and are
shuffled together as one *piece* of text.

1. Count the pieces per anchor. If an anchor has a single piece, its windows have no duplicates.
2. Extract the remaining pieces and deduplicate them, keeping the first occurrence.
3. Repartition the pieces by anchor. Each task sorts the sampled triples, recurses on their ranks,
   merges in the remaining suffixes, and compares the windows of adjacent suffixes.
4. Remove every window that is not a first occurrence from the documents.

Hashes are only used for partitioning; windows are compared byte by byte. A skewed anchor with too much
text for one task is exploded into individual windows, which Spark sorts and compares instead.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    octet_length,
    sequence,
    shiftleft,
    sort_array,
    struct,
    substring,
)

from rakewell.llm.arrays import (
    SLICE_BYTES,
    lengths_to_offsets,
    run_start_mask,
    flatten,
    offsets_to_row_indices,
    ranges,
    slices,
    text_slices,
    unflatten,
)
from rakewell.llm.difference_cover import MAX_SYMBOLS, suffix_array
from rakewell.llm.documents import (
    KEY_COLUMNS,
    key_columns,
    text_or_empty,
    unique_column_name,
    join_decisions,
    with_derived_columns,
)
from rakewell.llm.minimizers import MAX_SPAN, Minimizers, find_minimizers
from rakewell.llm.staging import Materializer, keep, work_tables
from rakewell.operators.joins import join_lookup
from rakewell.session import shuffle_partitions

# Anchors must be long enough to be rare, but short enough that each piece spans many windows.
_ANCHOR_LENGTH_RATIO = 0.32
# Small anchor groups are sorted together, in blocks that fit in the CPU cache.
_BLOCK_BYTES = 1 << 15
# A run of consecutive windows is packed into one integer: start offset in the high bits, window count in the low bits.
_RUN_BITS = 32
_RUN_SCHEMA = "id long, text_hash long, run long"
_PIECE_SCHEMA = "anchor long, piece binary, id long, text_hash long, start long"


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 100, max_anchor_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` UTF-8 bytes that also occurs earlier.

    Occurrences are ordered by document id, then by offset. Matches are computed on the original input,
    and may overlap but never cross documents. Adds or replaces the columns ``n_bytes``, ``n_removed``,
    ``removed`` (the maximal spans, as ``start`` and ``end``) and ``kept`` (the remaining bytes).
    ``kept`` is binary because a span may end inside a multi-byte character.

    Null text is treated as empty, and text shorter than ``min_length`` is unchanged. Null ids sort last.
    Rows with the same id and text count as one document and are not deduplicated against each other.
    ``max_anchor_bytes`` limits how much text a task sorts at once and does not affect the result.
    """
    if not 1 <= min_length <= MAX_SPAN or max_anchor_bytes > MAX_SYMBOLS:
        raise ValueError(
            f"min_length must be from 1 to {MAX_SPAN:,}, and max_anchor_bytes at most {MAX_SYMBOLS:,}"
        )
    text = text_or_empty().cast("binary")
    texts = docs.select(*key_columns(), text.alias("text"))
    with work_tables(docs.sparkSession, "repeats") as materialize:
        singleton_runs = materialize(_find_singleton_anchor_runs(texts, min_length))
        pieces = materialize(
            _extract_distinct_pieces(
                texts.join(singleton_runs, list(KEY_COLUMNS), "left"), min_length
            )
        )
        first_occurrence_runs = _find_first_occurrence_runs(
            pieces, min_length, max_anchor_bytes, materialize
        )
        runs = singleton_runs.unionByName(
            first_occurrence_runs.select(*KEY_COLUMNS, array("run").alias("runs"))
        )
        retained_runs = keep(
            runs.groupBy(*KEY_COLUMNS).agg(
                F.flatten(collect_list("runs")).alias("runs")
            ),
            "original-windows",
        )

    @arrow_udf("struct<removed: array<struct<start: long, end: long>>, kept: binary>")
    def remove_spans(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _remove_duplicate_spans(texts[rows], runs[rows], min_length)
                for rows in text_slices(texts)
            ]
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        n_bytes = octet_length(text).cast("long")
        n_removed = n_bytes - octet_length(result["kept"])
        return {
            "n_bytes": n_bytes,
            "n_removed": n_removed,
            "removed": result["removed"],
            "kept": result["kept"],
        }

    runs_column = unique_column_name(docs, "runs")
    docs_with_runs = join_decisions(
        docs, retained_runs, lambda decision: {runs_column: decision["runs"]}
    )
    return with_derived_columns(
        docs_with_runs,
        remove_spans(text, sort_array(runs_column)),
        build_output_columns,
    ).drop(runs_column)


def _find_singleton_anchor_runs(texts: DataFrame, min_length: int) -> DataFrame:
    """Return each document's ``runs`` of windows whose anchor occurs in exactly one piece."""
    anchors = texts.mapInArrow(
        partial(_emit_anchors, min_length=min_length), f"anchor long, {_RUN_SCHEMA}"
    )
    anchor_counts = anchors.groupBy("anchor").agg(
        count("*").alias("n"), *[F.max(c).alias(c) for c in (*KEY_COLUMNS, "run")]
    )
    return (
        anchor_counts.filter("n = 1")
        .repartition(*KEY_COLUMNS)
        .groupBy(*KEY_COLUMNS)
        .agg(collect_list("run").alias("runs"))
    )


def _extract_distinct_pieces(
    texts_with_singleton_runs: DataFrame, min_length: int
) -> DataFrame:
    pieces = texts_with_singleton_runs.mapInArrow(
        partial(_emit_shared_pieces, min_length=min_length), _PIECE_SCHEMA
    )
    return _deduplicate_pieces(pieces, "anchor", "piece")


def _find_first_occurrence_runs(
    pieces: DataFrame, min_length: int, max_anchor_bytes: int, materialize: Materializer
) -> DataFrame:
    """Return the runs of windows in ``pieces`` that have no earlier duplicate."""
    anchor_sizes = pieces.groupBy("anchor").agg(
        F.sum(length("piece") + 1).alias("n_symbols")
    )
    skewed_anchors = materialize(
        anchor_sizes.filter(col("n_symbols") > max_anchor_bytes).select("anchor")
    )
    suffix_array_runs = (
        join_lookup(pieces, skewed_anchors, ["anchor"], "left_anti")
        .repartition(shuffle_partitions(pieces.sparkSession), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            lambda batches: (
                _find_first_occurrences_in_block(block, min_length)
                for block in _rebatch_by_anchor(batches)
            ),
            _RUN_SCHEMA,
        )
    )
    shift = col("shift")
    windows = (
        join_lookup(pieces, skewed_anchors, ["anchor"], "inner")
        .withColumn("shift", explode(sequence(lit(0), length("piece") - min_length)))
        .withColumns(
            {
                "piece": substring("piece", shift + 1, min_length),
                "start": col("start") + shift,
            }
        )
    )
    single_window_run = (shiftleft("start", _RUN_BITS) + 1).alias("run")
    return suffix_array_runs.unionByName(
        _deduplicate_pieces(windows, "piece").select(*KEY_COLUMNS, single_window_run)
    )


def _deduplicate_pieces(pieces: DataFrame, *dedup_keys: str) -> DataFrame:
    return (
        pieces.groupBy(*dedup_keys)
        .agg(F.min(struct(*KEY_COLUMNS, "start")).alias("earliest"))
        .select(*dedup_keys, "earliest.*")
    )


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, min_length: int
) -> Minimizers:
    anchor_length = max(1, round(_ANCHOR_LENGTH_RATIO * min_length))
    return find_minimizers(data, offsets, anchor_length, min_length - anchor_length + 1)


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[rows] for batch in batches for rows in text_slices(batch["text"]))


def _take_key_columns(batch: pa.RecordBatch, rows: np.ndarray) -> dict[str, pa.Array]:
    return {name: batch[name].take(rows) for name in KEY_COLUMNS}


def _unpack_runs(runs: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start offset and window count of each run."""
    return runs.value_parent_indices().to_numpy(), *np.divmod(
        runs.flatten().to_numpy(), 1 << _RUN_BITS
    )


def _emit_anchors(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        anchors = _find_anchor_runs(*flatten(batch["text"]), min_length)
        runs = anchors.first_window << _RUN_BITS | anchors.n_windows
        yield pa.record_batch(
            {
                "anchor": anchors.hash,
                **_take_key_columns(batch, anchors.text),
                "run": runs,
            }
        )


def _emit_shared_pieces(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in _split_batches(batches):
        data, offsets = flatten(batch["text"])
        anchors = _find_anchor_runs(data, offsets, min_length)
        singleton_rows, singleton_starts, _ = _unpack_runs(batch["runs"])
        positions = offsets[anchors.text] + anchors.first_window
        lengths = anchors.n_windows + min_length - 1
        shared_indices = np.flatnonzero(
            ~np.isin(
                positions, offsets[singleton_rows] + singleton_starts, kind="table"
            )
        )
        # Emit in chunks: pieces overlap, so for periodic text they can total many times the input size.
        for chunk in slices(lengths_to_offsets(lengths[shared_indices]), SLICE_BYTES):
            indices = shared_indices[chunk]
            pieces = unflatten(
                data[ranges(positions[indices], lengths[indices])],
                lengths_to_offsets(lengths[indices]),
            )
            source_columns = {
                **_take_key_columns(batch, anchors.text[indices]),
                "start": anchors.first_window[indices],
            }
            yield pa.record_batch(
                {"anchor": anchors.hash[indices], "piece": pieces, **source_columns}
            )


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup pieces sorted by anchor into blocks, never splitting an anchor across blocks."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        pieces = pa.concat_batches([*pending, batch])
        group_offsets = np.append(
            np.flatnonzero(run_start_mask(pieces["anchor"].to_numpy())), len(pieces)
        )
        anchor_chunks = slices(flatten(pieces["piece"])[1][group_offsets], _BLOCK_BYTES)
        blocks = [
            pieces[group_offsets[chunk.start] : group_offsets[chunk.stop]]
            for chunk in anchor_chunks
        ]
        yield from blocks[:-1]
        pending = blocks[-1:]
    yield from pending


def _find_first_occurrences_in_block(
    block: pa.RecordBatch, min_length: int
) -> pa.RecordBatch:
    """Build a suffix array over a block of pieces and return the first occurrence of each window, packed as runs."""
    data, offsets = flatten(block["piece"])
    n_pieces = len(block)
    # Terminate each piece with a unique sentinel so that comparisons never cross piece boundaries.
    symbols = np.insert(
        data.astype(np.int64) + n_pieces + 1, offsets[1:], np.arange(1, n_pieces + 1)
    )
    suffixes = suffix_array(symbols)
    piece_indices = offsets_to_row_indices(offsets + np.arange(n_pieces + 1))[suffixes]
    positions = suffixes - piece_indices
    full_window_indices = np.flatnonzero(
        positions + min_length <= offsets[1:][piece_indices]
    )
    piece_indices = piece_indices[full_window_indices]
    positions = positions[full_window_indices]

    windows = np.ndarray(
        len(data) - min_length + 1, f"S{min_length}", data, strides=(1,)
    )
    is_group_start = run_start_mask(windows[positions])
    doc_positions = (
        positions + (block["start"].to_numpy() - offsets[:-1])[piece_indices]
    )
    sort_keys = _rank_documents(block)[piece_indices] << _RUN_BITS | doc_positions
    first_positions = np.sort(
        positions[
            sort_keys
            == np.minimum.reduceat(sort_keys, np.flatnonzero(is_group_start))[
                np.cumsum(is_group_start) - 1
            ]
        ]
    )

    piece_indices = np.searchsorted(offsets, first_positions, "right") - 1
    run_offsets = np.flatnonzero(
        run_start_mask(
            first_positions + piece_indices - np.arange(len(first_positions))
        )
    )
    piece_indices = piece_indices[run_offsets]
    starts = (
        first_positions[run_offsets]
        - offsets[piece_indices]
        + block["start"].to_numpy()[piece_indices]
    )
    return pa.record_batch(
        {
            **_take_key_columns(block, piece_indices),
            "run": starts << _RUN_BITS
            | np.diff(run_offsets, append=len(first_positions)),
        }
    )


def _rank_documents(block: pa.RecordBatch) -> np.ndarray:
    ids, text_hashes = (block[name].to_numpy() for name in KEY_COLUMNS)
    order = np.lexsort((text_hashes, ids))
    ranks = np.empty(len(block), np.int64)
    ranks[order] = np.cumsum(
        run_start_mask(ids[order]) | run_start_mask(text_hashes[order])
    )
    return ranks


def _remove_duplicate_spans(
    texts: pa.Array, retained_runs: pa.ListArray, min_length: int
) -> pa.StructArray:
    """Return the spans covered by windows outside the sorted ``retained_runs``, and the remaining bytes."""
    data, offsets = flatten(texts)
    rows, starts, n_windows = _unpack_runs(retained_runs)
    run_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    # Duplicate windows are the gaps before, between and after a text's retained runs.
    gap_starts = np.insert(starts + n_windows, run_offsets[:-1], 0)
    gap_ends = np.insert(starts, run_offsets[1:], np.diff(offsets) - min_length + 1)
    is_gap = gap_starts < gap_ends
    rows = offsets_to_row_indices(run_offsets + np.arange(len(offsets)))[is_gap]
    starts = gap_starts[is_gap]
    ends = gap_ends[is_gap] + min_length - 1

    is_span_start = run_start_mask(rows)
    is_span_start[1:] |= starts[1:] > ends[:-1]
    rows = rows[is_span_start]
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    span_offsets = np.searchsorted(rows, np.arange(len(offsets)))
    spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])

    boundaries = np.concatenate(
        [[0], (offsets[rows] + [starts, ends]).T.ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    kept_bytes = unflatten(
        data[keep_mask], offsets - lengths_to_offsets(ends - starts)[span_offsets]
    )
    removed_spans = pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans)
    return pa.StructArray.from_arrays([removed_spans, kept_bytes], ["removed", "kept"])
