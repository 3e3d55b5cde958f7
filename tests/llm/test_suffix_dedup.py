import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rakewell.llm.difference_cover import suffix_array
from rakewell.llm.queries import repeated_passages
from rakewell.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)


def brute_force_remove_duplicate_spans(rows, length):
    """Return the removed spans and remaining bytes for each distinct (doc_id, text)."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            window = data[start : start + length]
            if window in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = [
            run.span() for run in re.finditer(b"\1+", duplicate_mask)
        ], deduplicated
    return results


@given(st.lists(st.integers(1, 3), max_size=120))
def test_difference_cover_sorts_all_suffixes(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize(
    ("length", "max_anchor_bytes"),
    [(100, 1 << 20), (12, 1 << 20), (12, 60), (1, 1 << 20)],
)
def test_edge_cases_match_brute_force(spark, length, max_anchor_bytes):
    rng = random.Random(length)
    passage = generate_text(rng, 40)
    other_passage = generate_text(rng, 40)
    ascii_only = "".join(rng.choices("abcdefgh", k=100))
    rows = [
        (7, f"{generate_text(rng, 5)} {passage} {generate_text(rng, 5)}"),
        (3, passage),
        (3, passage),
        (None, other_passage + passage),
        (9, other_passage[:150]),
        (10, other_passage[150:]),
        (10, generate_text(rng, 30).upper().translate({32: "_"}) if length > 1 else ""),
        (-4, None),
        (5, ""),
        (11, f"<{ascii_only}>"),
        (12, f"[{ascii_only}]"),
        (13, f"({ascii_only[:99]})"),
        (14, "a" * 5_000 + "\0" * 300),
        (15, "é語" * 400),
        (16, generate_text(rng, 9_000) * 2),
        *(
            (100 + n, "".join(rng.choices("xy", k=rng.randint(0, 300))))
            for n in range(40)
        ),
    ]
    docs = with_conflicting_columns(table(spark, rows), "kept", "n_bytes")
    result = remove_duplicate_substrings(docs, length, max_anchor_bytes).collect()
    expected = brute_force_remove_duplicate_spans(rows, length)
    assert len(result) == len(rows)
    for row in result:
        assert ([tuple(span) for span in row.removed], row.kept) == expected[
            row.doc_id, row.text
        ], row.doc_id
        assert (
            row.n_bytes
            == len((row.text or "").encode())
            == row.n_removed + len(row.kept)
        )
    assert_conflicting_columns_preserved(result)


def test_long_periodic_texts_keep_only_first_occurrence(spark):
    half = generate_text(random.Random(0), 200_000) + "|"
    result = remove_duplicate_substrings(
        table(spark, [(1, half * 2), (2, "word " * 400_000)])
    ).select("doc_id", "kept")
    assert dict(result.collect()) == {1: half.encode(), 2: b"word "}


def test_empty_table(spark):
    result = remove_duplicate_substrings(table(spark, []))
    assert result.collect() == [] and "kept" in result.columns


def test_query_matches_brute_force(spark, small):
    docs = pq.read_table(small.path("documents"))
    expected = brute_force_remove_duplicate_spans(
        zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()), 100
    )
    assert sorted(map(tuple, repeated_passages(spark, small.folder).collect())) == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for (doc_id, text), (spans, deduplicated) in expected.items()
    ]
