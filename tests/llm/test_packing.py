import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rakewell.llm.bin_patterns import (
    BinPattern,
    best_fit_decreasing,
    reduce_by_dominance,
)
from rakewell.llm.packing import assemble_sequences, pack_pieces
from rakewell.llm.queries import TRAINING_TOKENIZER, packed_sequences
from rakewell.llm.tokens import tokenize_into_pieces, get_vocabulary_path
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)

CAPACITY = 20
PIECES_SCHEMA = "doc_id long, piece int, length long"


def min_bin_count(lengths, free_space=()):
    if not lengths:
        return len(free_space)
    first, *rest = lengths
    candidates = {
        tuple(sorted([*free_space[:i], free - first, *free_space[i + 1 :]]))
        for i, free in enumerate((*free_space, CAPACITY))
    }
    return min(
        min_bin_count(rest, candidate) for candidate in candidates if candidate[0] >= 0
    )


def expand_bin_patterns(patterns):
    return [
        list(Counter(dict(items)).elements())
        for items, n_bins in patterns
        for _ in range(n_bins)
    ]


def expected_pieces(rows, file, capacity):
    tokenizer = Tokenizer.from_file(get_vocabulary_path(file))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(range(len(ids), 0, -capacity)[::-1]):
            start = max(0, end - capacity)
            yield doc_id, piece, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def assert_gapless(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(1, CAPACITY) | st.integers(4, 10), max_size=8))
def test_reduction_preserves_optimal_bin_count(lengths):
    fixed, remaining_counts = reduce_by_dominance(
        np.bincount(np.array(lengths, int), minlength=CAPACITY + 1)
    )
    remaining_lengths = np.repeat(np.arange(CAPACITY + 1), remaining_counts).tolist()
    assert sorted(sum(expand_bin_patterns(fixed), remaining_lengths)) == sorted(lengths)
    assert all(sum(items) <= CAPACITY for items in expand_bin_patterns(fixed))
    assert len(expand_bin_patterns(fixed)) + min_bin_count(
        remaining_lengths
    ) == min_bin_count(lengths)


def test_reduction_fixes_single_items_pairs_and_triples():
    fixed, remaining_counts = reduce_by_dominance(
        np.bincount([19, 19, 15, 5, 8, 6, 6], minlength=CAPACITY + 1)
    )
    assert fixed == [
        BinPattern(((19, 1),), 2),
        BinPattern(((15, 1), (5, 1)), 1),
        BinPattern(((8, 1), (6, 2)), 1),
    ]
    assert not remaining_counts.any()


@given(st.lists(st.integers(1, CAPACITY), max_size=80))
def test_histogram_best_fit_matches_per_item_best_fit(lengths):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= CAPACITY), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    bins = expand_bin_patterns(
        best_fit_decreasing(np.bincount(np.array(lengths, int), minlength=CAPACITY + 1))
    )
    assert sorted(map(sum, bins)) == sorted(loads) and sorted(sum(bins, [])) == sorted(
        lengths
    )


@pytest.mark.parametrize("file", [TRAINING_TOKENIZER, "word_bpe_49k.json"])
def test_piece_token_ids_match_tokenizer(spark, file):
    rng = random.Random(0)
    parts = [
        *" \n\t\r.,'aZ1é語\xa0 \x85\x1c\0",
        "  ",
        "'s",
        "'ll",
        "🙂",
        "word",
        "<|endoftext|>",
    ]
    rows = [
        (n, "".join(rng.choices(parts, k=rng.randint(0, 60)))) for n in range(1_500)
    ]
    rows += [
        (None, "no id"),
        (1, None),
        (2, "same"),
        (2, "same"),
        (3, generate_text(rng, 60_000)),
    ]
    rows += [(4, " a" * 15), (5, " a" * 16)]
    pieces = tokenize_into_pieces(
        with_conflicting_columns(table(spark, rows), "ids"),
        get_vocabulary_path(file),
        capacity=16,
    )
    assert Counter(map(tuple, pieces.collect())) == Counter(
        expected_pieces(rows, file, 16)
    )


def test_packs_every_row_without_overlap(spark):
    rng = random.Random(0)
    rows = [(n, 0, rng.randint(1, CAPACITY)) for n in range(600)] + [(None, 0, 3)] * 300
    packed = pack_pieces(
        with_conflicting_columns(table(spark, rows, PIECES_SCHEMA), "offset"), CAPACITY
    ).collect()
    assert Counter(row[:3] for row in packed) == Counter(rows)
    assert (
        assert_gapless(packed, CAPACITY)
        <= 1.03 * sum(row[2] for row in rows) / CAPACITY
    )
    assert_conflicting_columns_preserved(packed)


def test_sequences_concatenate_pieces_in_offset_order(spark):
    docs = table(spark, [(n, "one two three " * n) for n in range(9)])
    packed = pack_pieces(
        tokenize_into_pieces(docs, get_vocabulary_path(TRAINING_TOKENIZER), 16), 16
    )
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset :].startswith(piece.ids)
            and len(sequence.ids) == 4 * sequence.length
        )
        assert sequence.doc_ids[sequence.offsets.index(piece.offset)] == piece.doc_id


def test_accepts_empty_table_and_rejects_invalid_lengths(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(
                table(spark, []), get_vocabulary_path(TRAINING_TOKENIZER)
            )
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            table(spark, [(1, 0, 21), (2, 0, None), (3, 0, 20)], PIECES_SCHEMA),
            CAPACITY,
        )


def test_query_packs_all_documents_near_optimally(spark, small):
    docs = pq.read_table(small.path("documents"))
    rows = zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist())
    expected = list(expected_pieces(rows, TRAINING_TOKENIZER, 2048))
    packed = packed_sequences(spark, small.folder).collect()
    assert sorted(row[:5] for row in packed) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    assert (
        assert_gapless(packed, 2048) <= 2 + sum(piece[3] for piece in expected) / 2048
    )
