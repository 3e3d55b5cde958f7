import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings
from hypothesis import strategies as st

from rakewell.llm.components import connected_components
from rakewell.llm.near_dedup import cluster_near_duplicates
from rakewell.llm.order_minhash import (
    generate_permutations,
    hash_shingles,
    compute_sketch,
    split_text,
    label_occurrences,
    is_within_edit_distance,
)
from rakewell.llm.queries import near_duplicates
from rakewell.llm.staging import work_tables
from rakewell.session import MAX_GROUP_ROWS, configured
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
    generate_words,
)


def edit_distance(left, right) -> int:
    """Return the insertion/deletion edit distance using unbanded dynamic programming."""
    steps = np.arange(len(right) + 1)
    right = np.array(right)
    row = steps
    for item in left:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + 2 * (right != item))
        )
        row = np.minimum.accumulate(row - steps) + steps
    return row[-1]


def find_connected_components(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(roots[node] for node in edge)
        roots = {node: low if root == high else root for node, root in roots.items()}
    return roots


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    """Map each document ID to its near-duplicate cluster ID by comparing all pairs of texts."""
    tokens = {doc_id: split_text(text) for doc_id, text in texts.items()}
    shingles = {
        doc_id: [hash(tuple(row[i : i + 5])) for i in range(max(1, len(row) - 4))]
        for doc_id, row in tokens.items()
    }
    shingle_sets = {doc_id: set(row) for doc_id, row in shingles.items()}

    def is_similar(a, b):
        # Require four matches per edit. Each match consumes one shingle from each text.
        return shingle_sets[a] & shingle_sets[b] and 9 * edit_distance(
            shingles[a], shingles[b]
        ) <= len(shingles[a]) + len(shingles[b])

    return find_connected_components(
        texts, [pair for pair in combinations(texts, 2) if is_similar(*pair)]
    )


def apply_random_edits(
    rng: random.Random, original: list[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        pos = rng.randrange(len(edited))
        edited[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 2))
    return edited


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.integers(2, 4), max_size=25),
    st.lists(st.integers(2, 4), max_size=25),
    st.integers(-2, 30),
)
def test_banded_alignment_matches_full_edit_distance(left, right, slack):
    distance = edit_distance(left, right)
    limit = max(0, int(distance) + slack)
    assert is_within_edit_distance(
        np.array(left, np.uint64), np.array(right, np.uint64), limit
    ) == (distance <= limit)


def test_sketches_are_sensitive_to_order_and_repetition():
    multipliers = generate_permutations(1_000, seed=0)

    def sketch_similarity(left, right):
        sketches = [
            compute_sketch(
                label_occurrences(hash_shingles(np.uint32(tokens), 1)), multipliers, 2
            )
            for tokens in (left, right)
        ]
        return np.mean(sketches[0] == sketches[1])

    text = np.arange(20_000)
    assert (
        sketch_similarity(text, text) == 1 and sketch_similarity(text, text[::-1]) == 0
    )
    # Two sampled words keep their order only if they lie in the same half.
    assert 0.45 < sketch_similarity(text, np.roll(text, 10_000)) < 0.55
    # Both sampled occurrences must be among the first hundred.
    assert 0.2 < sketch_similarity([7] * 100, [7] * 200) < 0.3


def test_connected_components_handles_chains_and_high_degree_nodes(spark):
    rng = random.Random(0)
    chain = rng.sample(range(12), 12)
    edges = [
        *zip(chain, chain[1:]),
        *((299, leaf) for leaf in range(100, 299)),
        (5, 5),
        (500, 400),
        (400, 500),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    for limit in ("20", "1000"):
        with configured(spark, {MAX_GROUP_ROWS: limit}), work_tables(
            spark, "test"
        ) as store:
            actual = connected_components(
                table(spark, edges, "a long, b long"), store
            ).collect()
        assert sorted(map(tuple, actual)) == sorted(
            pair for pair in expected.items() if pair[0] != pair[1]
        )


def test_clusters_match_brute_force_for_edited_copies_and_shared_passage(spark):
    rng = random.Random(1)
    base = generate_words(rng, 120)
    passage = generate_words(rng, 100)
    chain = [generate_words(rng, 150)]
    for _ in range(8):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    texts = [
        apply_random_edits(rng, base, rng.randint(0, 5)) for _ in range(70)
    ] + chain
    texts += [passage + generate_words(rng, rng.randint(8, 40)) for _ in range(90)]
    texts += [base[60:] + base[:60], apply_random_edits(rng, texts[-1], 1)]
    texts = dict(zip(rng.sample(range(1_000), len(texts)), map(" ".join, texts)))
    result = cluster_near_duplicates(table(spark, texts.items())).collect()
    expected = brute_force_clusters(texts)
    assert {row.doc_id: row.class_id for row in result} == expected
    cluster_sizes = Counter(expected.values())
    assert all(
        row.kept == (row.doc_id == row.class_id)
        and row.class_size == cluster_sizes[row.class_id]
        for row in result
    )


def test_clustering_handles_edge_cases(spark, cluster_plans):
    rng = random.Random(2)
    long_text = generate_words(rng, 200_000)
    clusters = [
        [(1, None), (2, ""), (None, "")],
        [(3, "Two words"), (3, "Two words"), (4, "two, WORDS!")],
        [(3, "same id but other words")],
        [(None, "no id")],
        [(5, "???")],
        [
            (6, " ".join(long_text)),
            (7, " ".join(apply_random_edits(rng, long_text, 100))),
        ],
        [(8, "again " * 300_000), (9, "again " * 260_000)],
    ]
    docs = with_conflicting_columns(table(spark, sum(clusters, [])), "node", "kept")
    result = cluster_near_duplicates(docs).collect()
    expected = [
        (*row, rows[0][0], len(rows), index == 0)
        for rows in clusters
        for index, row in enumerate(rows)
    ]
    assert Counter(
        (*row[:2], row.class_id, row.class_size, row.kept) for row in result
    ) == Counter(expected)
    assert_conflicting_columns_preserved(result)


def test_empty_table(spark):
    assert cluster_near_duplicates(table(spark, [])).collect() == []


def test_query_matches_brute_force(spark, small):
    docs = pq.read_table(small.path("documents"))
    expected = brute_force_clusters(
        dict(zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist()))
    )
    assert {
        row.doc_id: row.class_id
        for row in near_duplicates(spark, small.folder).collect()
    } == expected
