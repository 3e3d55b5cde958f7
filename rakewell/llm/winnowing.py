"""Document fingerprinting with the winnowing algorithm (Schleimer, Wilkerson and Aiken, 2003).

Every k-gram of ``gram_size`` bytes is hashed, and the minimum of each ``window_size`` consecutive hashes is
selected (the rightmost on a tie). Texts with a common substring of ``gram_size + window_size - 1`` bytes are
guaranteed to share a selected hash within it, and matches shorter than ``gram_size`` bytes are never detected.
No shuffle is required.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_join,
    array_union,
    arrow_udf,
    coalesce,
    concat_ws,
    get,
    lit,
    map_from_entries,
    map_values,
    map_zip_with,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from rakewell.llm.arrays import flatten, text_slices
from rakewell.llm.documents import text_or_empty
from rakewell.llm.expressions import let
from rakewell.llm.minimizers import MAX_SPAN, find_minimizers

GRAM_SIZE = 20
WINDOW_SIZE = 31


def with_fingerprints(
    docs: DataFrame, gram_size: int = GRAM_SIZE, window_size: int = WINDOW_SIZE
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, computed from each row's full text.

    IDs are ignored, so duplicate rows and identical texts get identical fingerprints.
    """
    return docs.withColumn(
        "fingerprint", fingerprint(text_or_empty(), gram_size, window_size)
    )


def fingerprint(
    text: Column, gram_size: int = GRAM_SIZE, window_size: int = WINDOW_SIZE
) -> Column:
    """Return the selected k-grams in text order, as structs of ``hash`` and byte ``position``.

    A text shorter than a window is treated as a single window, and one shorter than a k-gram as a single
    k-gram. A null or empty text has an empty fingerprint.
    """
    if min(gram_size, window_size) < 1 or gram_size + window_size > MAX_SPAN:
        raise ValueError(
            f"gram and window must be positive, and together at most {MAX_SPAN:,}"
        )

    @arrow_udf("array<struct<hash: long, position: int>>")
    def winnow(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _winnow(texts[rows], gram_size, window_size)
                for rows in text_slices(texts)
            ]
        )

    return winnow(coalesce(text, lit("")))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hash sets, or 1 if both are empty."""
    intersection_size = size(array_intersect(left["hash"], right["hash"]))
    return coalesce(
        try_divide(intersection_size, size(array_union(left["hash"], right["hash"]))),
        lit(1.0),
    )


def find_matching_hashes(left: Column, right: Column) -> Column:
    """Return the first ``left_position`` and ``right_position`` of each hash present in both fingerprints."""
    positions_by_hash = map_zip_with(
        _first_positions(left),
        _first_positions(right),
        lambda _, left_pos, right_pos: struct(
            left_pos.alias("left_position"), right_pos.alias("right_position")
        ),
    )
    matches = F.filter(
        map_values(positions_by_hash),
        lambda x: x.left_position.isNotNull() & x.right_position.isNotNull(),
    )
    return sort_array(matches)


def format_fingerprint(grams: Column) -> Column:
    """Format a fingerprint as space-separated ``hash@position`` entries, with hashes in hexadecimal."""
    return array_join(
        transform(
            grams, lambda gram: concat_ws("@", F.hex(gram["hash"]), gram["position"])
        ),
        " ",
    )


def _first_positions(grams: Column) -> Column:
    def deduplicate_by_hash(sorted_grams: Column) -> Column:
        return F.filter(
            sorted_grams,
            lambda gram, index: ~gram["hash"].eqNullSafe(
                get(sorted_grams, index - 1)["hash"]
            ),
        )

    return map_from_entries(let(sort_array(grams), deduplicate_by_hash))


def _winnow(texts: pa.Array, gram_size: int, window_size: int) -> pa.ListArray:
    data, offsets = flatten(texts)
    minimizers = find_minimizers(data, offsets, gram_size, window_size)
    parts = [(minimizers.text, minimizers.hash, minimizers.position)]
    lengths = np.diff(offsets)
    for row in np.flatnonzero((lengths > 0) & (lengths < gram_size + window_size - 1)):
        length = int(lengths[row])
        n_grams = max(1, length - gram_size + 1)
        row_minimizer = find_minimizers(
            data[offsets[row] : offsets[row + 1]],
            np.array([0, length]),
            min(gram_size, length),
            n_grams,
        )
        parts.append(
            (row_minimizer.text + row, row_minimizer.hash, row_minimizer.position)
        )
    entries = np.concatenate(parts, axis=1)
    rows, hashes, positions = entries[:, np.argsort(entries[0], kind="stable")]
    grams = pa.StructArray.from_arrays(
        [hashes, positions.astype(np.int32)], ["hash", "position"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows, np.arange(len(offsets))).astype(np.int32), grams
    )
