import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rakewell.llm import winnowing
from rakewell.llm.arrays import lengths_to_offsets
from rakewell.llm.minimizers import find_minimizers
from rakewell.llm.queries import document_fingerprints
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    get_physical_plan,
    generate_text,
    table,
    with_conflicting_columns,
)


def hash_ngram(ngram: bytes) -> int:
    return find_minimizers(
        np.frombuffer(ngram, np.uint8), np.array([0, len(ngram)]), len(ngram), 1
    ).hash.item()


def brute_force_minimizers(
    data: bytes, ngram_size: int, window_size: int
) -> list[tuple[int, int]]:
    """Return the distinct (hash, position) window minimizers, taking the rightmost on ties."""
    ngrams = [
        data[start : start + ngram_size] for start in range(len(data) - ngram_size + 1)
    ]
    hashes = list(map({ngram: hash_ngram(ngram) for ngram in set(ngrams)}.get, ngrams))
    windows = (
        range(start, start + window_size)
        for start in range(len(ngrams) - window_size + 1)
    )
    return [
        (hashes[pos], pos)
        for pos in sorted(
            {min(reversed(positions), key=hashes.__getitem__) for positions in windows}
        )
    ]


@settings(deadline=None)
@given(
    st.lists(st.text("ab", max_size=30).map(str.encode), max_size=5),
    st.integers(1, 4),
    st.integers(1, 6),
)
def test_windows_select_rightmost_minimum_within_text_boundaries(
    texts, ngram_size, window_size
):
    data = np.frombuffer(b"".join(texts), np.uint8)
    actual = find_minimizers(
        data,
        lengths_to_offsets(np.array([len(text) for text in texts], int)),
        ngram_size,
        window_size,
    )
    expected = [
        (row, *entry)
        for row, text in enumerate(texts)
        for entry in brute_force_minimizers(text, ngram_size, window_size)
    ]
    assert list(zip(actual.text, actual.hash, actual.position)) == expected
    assert actual.n_windows.sum() == sum(
        max(0, len(text) - ngram_size - window_size + 2) for text in texts
    )


def test_fingerprinting_handles_edge_cases(spark):
    long_text = "".join(random.Random(0).choices("abé", k=100_000))
    rows = [
        (1, None),
        (None, ""),
        (2, "ab"),
        (3, "abcde"),
        (4, "aaaaaaaaaa"),
        (4, "aaaaaaaaaa"),
        (5, long_text),
    ]
    result = winnowing.with_fingerprints(
        with_conflicting_columns(table(spark, rows), "fingerprint"), 4, 5
    ).collect()
    expected = {
        None: [],
        "": [],
        "ab": [(hash_ngram(b"ab"), 0)],
        "abcde": brute_force_minimizers(b"abcde", 4, 2),
    }
    expected |= {"aaaaaaaaaa": [(hash_ngram(b"aaaa"), pos) for pos in (4, 5, 6)]}
    expected |= {long_text: brute_force_minimizers(long_text.encode(), 4, 5)}
    assert len(result) == len(rows)
    assert all(
        list(map(tuple, row.fingerprint)) == expected[row.text] for row in result
    )
    assert_conflicting_columns_preserved(result)
    assert winnowing.with_fingerprints(table(spark, [])).collect() == []


def test_detects_every_shared_passage_at_guarantee_threshold(spark):
    rng = random.Random(1)
    passages = [
        "".join(
            rng.choices("0123456789", k=winnowing.GRAM_SIZE + winnowing.WINDOW_SIZE - 1)
        )
        for _ in range(200)
    ]
    rows = [
        ("x" * n + passage + generate_text(rng, 9), "y" * (n + 7) + passage + "!")
        for n, passage in enumerate(passages)
    ]
    pairs = table(spark, rows, "a string, b string").select(
        *[winnowing.fingerprint(col(c)).alias(c) for c in "ab"]
    )
    for (matches,) in pairs.select(
        winnowing.find_matching_hashes(pairs.a, pairs.b)
    ).collect():
        assert matches and all(
            match.right_position - match.left_position == 7 for match in matches
        )


def test_jaccard_similarity_approximates_text_overlap(spark):
    first, second, third = (
        generate_text(random.Random(seed), 2_000) for seed in range(3)
    )
    rows = [
        (1.0, first, first),
        (1 / 3, first + second, first + third),
        (0.0, first, second),
    ]
    rows += [(1.0, None, ""), (0.0, "", "a")]
    pairs = table(spark, rows, "share double, a string, b string")
    similarity = winnowing.jaccard_similarity(
        winnowing.fingerprint(pairs.a), winnowing.fingerprint(pairs.b)
    )
    for expected, actual in pairs.select("share", similarity).collect():
        assert actual == pytest.approx(expected, abs=0.03)


def test_fingerprinting_does_not_shuffle(spark, small):
    assert "Exchange" not in get_physical_plan(
        document_fingerprints(spark, small.folder)
    )
