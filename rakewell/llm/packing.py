"""Best-fit bin packing of document pieces into training sequences.

Pieces of equal length are interchangeable, so packing is planned on the length histogram:
dominant sequences are fixed first, and the remainder is packed by best-fit decreasing. A single plan
covers the whole corpus, and its size is bounded by the capacity. Pieces are then ranked within each
length and joined to the plan to get their placement.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rakewell.llm.bin_patterns import best_fit_decreasing, reduce_by_dominance
from rakewell.llm.documents import unpack_rows
from rakewell.llm.expressions import create_broadcast_df, int_divide
from rakewell.llm.shuffled_ranks import assign_shuffled_ranks
from rakewell.llm.staging import keep

_PLACEMENT_SCHEMA = "group long, first_rank long, end_rank long, first_sequence long, copies long, begin long, dominant boolean"


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, key: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Add each piece's zero-based ``sequence_id``, its ``offset`` in that sequence, and the sequence's ``dominant`` flag.

    ``length`` must be between 1 and ``capacity``. Pieces of equal length are assigned by a hash of
    ``key``, which may be null or duplicated: every row still gets a unique placement. Other columns pass
    through unless they share a name with an output column. ``pieces`` is computed once.
    """
    pieces = keep(pieces, "pieces")
    length = col("length").cast("long")
    length_counts = np.zeros(capacity + 1, np.int64)
    for piece_length, count in (
        pieces.groupBy(when(length.between(1, capacity), length)).count().collect()
    ):
        if piece_length is None:
            raise ValueError(
                f"{count:,} pieces have no length between 1 and {capacity:,}"
            )
        length_counts[piece_length] = count

    placements = create_broadcast_df(
        pieces.sparkSession, _generate_placements(length_counts), _PLACEMENT_SCHEMA
    )
    index = col("rank") - col("first_rank")
    copies = col("copies")
    ranked = assign_shuffled_ranks(
        pieces, length, xxhash64(*key), dict(enumerate(length_counts.tolist()))
    )
    assigned = ranked.join(placements, "group").filter(
        (index >= 0) & (col("rank") < col("end_rank"))
    )
    output_columns = {
        "sequence_id": col("first_sequence") + int_divide(index, copies),
        "offset": col("begin") + index % copies * col("group"),
        "dominant": col("dominant"),
    }
    return unpack_rows(assigned, output_columns)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``length``, concatenated ``ids``, and its pieces' ``doc_ids`` and ``offsets``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), parts)
        .select(
            "sequence_id",
            "length",
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _generate_placements(length_counts: np.ndarray) -> Iterator[tuple]:
    """Yield one row per pattern and length, mapping a range of ranks to sequences and offsets.

    There are at most four patterns per length, each with at most ``sqrt(2 * capacity)`` lengths.
    """
    dominant_patterns, remaining_counts = reduce_by_dominance(length_counts)
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for pattern_index, pattern in enumerate(
        [*dominant_patterns, *best_fit_decreasing(remaining_counts)]
    ):
        offset = 0
        for length, copies in pattern.items:
            first_rank = assigned_counts[length]
            assigned_counts[length] += copies * pattern.n_bins
            yield length, first_rank, assigned_counts[
                length
            ], first_sequence, copies, offset, pattern_index < len(dominant_patterns)
            offset += copies * length
        first_sequence += pattern.n_bins
