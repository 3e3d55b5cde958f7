"""Near-duplicate clustering with Order MinHash, verified by banded alignment.

Each text is represented as a sequence of word shingles. Two texts are *candidates* if they share a bucket,
meaning that under some permutation they have the same smallest occurrence-labelled shingles in the same
order. They are *linked* if their *similarity*, matches / (matches + edits) in their best alignment, meets
the threshold. This equals the Jaccard similarity when the shared shingles are in the same order, and is
lower otherwise. Clusters are the connected components of these links.

Buckets are neither capped nor expanded into all pairs. Each bucket's members are first compared with its
most representative member, which resolves a group of copies. Texts in buckets that still span several
clusters are then re-bucketed by their rarest shingles (prefix filtering). Similar texts must share one of
those (Xiao, Wang, Lin and Yu, 2008), while texts that only quote a common passage do not. In these buckets,
increasingly many pivots from outside the largest cluster are compared with members of the other clusters,
until no pivots remain.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    arrays_overlap,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from rakewell.llm.arrays import text_slices
from rakewell.llm.components import connected_components
from rakewell.llm.documents import (
    KEY_COLUMNS,
    id_from_sort_key,
    key_columns,
    key_exprs,
    valid_utf8_text,
    join_decisions,
)
from rakewell.llm.order_minhash import (
    generate_permutations,
    hash_shingles,
    compute_sketch,
    split_text,
    label_occurrences,
    is_within_edit_distance,
    hash_words,
)
from rakewell.llm.staging import Materializer, keep, work_tables
from rakewell.llm.worker_memory import with_memory_release
from rakewell.operators.joins import join_lookup, salted_join

_PIVOT_GROWTH = 16
# Floating-point tolerance, so that a similarity exactly at the threshold is not rejected.
_EPSILON = 1e-9


@dataclass(frozen=True)
class NearDedupSettings:
    """Near-deduplication settings. By default, candidate generation misses 1 in 30 million pairs at the threshold."""

    shingle_words: int = 5
    threshold: float = 0.8
    n_permutations: int = 24
    n_minima: int = 3
    seed: int = 0

    def __post_init__(self):
        if (
            min(self.shingle_words, self.n_permutations, self.n_minima) < 1
            or not 0 < self.threshold <= 1
        ):
            raise ValueError("Sizes must be positive, and the threshold in (0, 1]")


def cluster_near_duplicates(
    docs: DataFrame, settings: NearDedupSettings = NearDedupSettings()
) -> DataFrame:
    """Cluster near duplicates, adding ``class_id`` (the cluster's smallest id), ``class_size`` (rows) and ``kept``.

    One row per cluster is kept: the one with the smallest id, nulls last. Ties between rows with the
    same id and text are broken arbitrarily. Case and ASCII punctuation are ignored. A text shorter than
    one shingle only matches texts with the same words, and null and empty texts form one cluster.
    Existing columns with the same names as the output columns are overwritten.
    """
    texts = docs.select(*key_columns(), valid_utf8_text().alias("text"))
    with work_tables(docs.sparkSession, "near-copies") as materialize:
        schema = (
            "id long, text_hash long, digest binary, length int, buckets array<long>"
        )
        sketches = materialize(
            texts.mapInArrow(
                with_memory_release(partial(_sketch_texts, settings=settings)), schema
            )
        )
        distinct_sketches = sketches.groupBy("digest").agg(
            F.min(struct(*KEY_COLUMNS)).alias("first"),
            count("*").alias("n_rows"),
            *[any_value(name).alias(name) for name in ("length", "buckets")],
        )
        nodes = materialize(
            distinct_sketches.withColumn("node", monotonically_increasing_id())
        )
        clustered = _with_component(
            nodes.drop("buckets"), _find_components(nodes, texts, settings, materialize)
        )
        clusters = clustered.groupBy("component").agg(
            F.min("first").alias("stays"), F.sum("n_rows").alias("size")
        )
        duplicate_nodes = join_lookup(
            clustered, materialize(clusters.filter("size > 1")), ["component"], "inner"
        )
        duplicate_docs = join_lookup(
            sketches,
            materialize(duplicate_nodes.select("digest", "stays", "size")),
            ["digest"],
            "inner",
        )
        decisions = keep(
            duplicate_docs.select(*KEY_COLUMNS, "stays", "size").distinct(),
            "near-copies",
        )

    def build_output_columns(decision: Column) -> dict[str, Column]:
        is_singleton = decision.isNull()
        canonical_key = decision["stays"]
        is_first_occurrence = (
            row_number().over(Window.partitionBy(*key_exprs()).orderBy(lit(0))) == 1
        )
        return {
            "class_id": when(is_singleton, col("doc_id").cast("long")).otherwise(
                id_from_sort_key(canonical_key["id"])
            ),
            "class_size": coalesce(decision["size"], lit(1)),
            "kept": is_singleton
            | ((canonical_key == struct(*key_columns())) & is_first_occurrence),
        }

    return join_decisions(docs, decisions, build_output_columns)


def _find_components(
    nodes: DataFrame,
    texts: DataFrame,
    settings: NearDedupSettings,
    materialize: Materializer,
) -> DataFrame:
    """Return the connected component of each node that has at least one link."""
    node_buckets = nodes.select("node", "length", explode("buckets").alias("bucket"))
    bucket_sizes = materialize(
        node_buckets.groupBy("bucket").agg(count("*").alias("n")).filter("n > 1")
    )
    members = materialize(
        join_lookup(
            node_buckets, bucket_sizes, ["bucket"], "inner", key_sizes=bucket_sizes
        )
    )
    word_hashes = materialize(
        _join_word_hashes(nodes.join(members, "node", "left_semi"), texts)
    )

    def merge_components(components: DataFrame, pairs: DataFrame) -> DataFrame:
        links = materialize(
            _verify_pairs(
                materialize(_filter_pairs_by_length(pairs, settings)),
                word_hashes,
                settings,
            )
        )
        return (
            components
            if links.isEmpty()
            else connected_components(components.union(links), materialize)
        )

    empty_components = members.select("node", col("node").alias("component")).limit(0)
    components = merge_components(
        empty_components, _with_representative_pivot(members, materialize)
    )
    unresolved, max_eligible_pivots = _filter_unresolved_buckets(
        _with_component(members, components), materialize
    )
    if max_eligible_pivots:
        members, max_eligible_pivots = _filter_unresolved_buckets(
            materialize(
                _bucket_by_rarest_shingles(
                    unresolved, word_hashes, settings, materialize
                )
            ),
            materialize,
        )
    n_pivots = _PIVOT_GROWTH
    while max_eligible_pivots:
        members = materialize(members)
        components = merge_components(
            components, _with_pivots(members, n_pivots, materialize)
        )
        if n_pivots >= max_eligible_pivots:
            break
        remaining = _with_component(members.filter(~_is_pivot(n_pivots)), components)
        members, max_eligible_pivots = _filter_unresolved_buckets(
            remaining, materialize
        )
        n_pivots *= _PIVOT_GROWTH
    return components


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_lookup(nodes.drop("component"), components, ["node"])
    return joined.withColumn("component", coalesce("component", "node"))


def _with_representative_pivot(
    members: DataFrame, materialize: Materializer
) -> DataFrame:
    """Add each bucket's ``pivot``: the member whose own buckets have the largest total size."""
    scored = members.withColumn("company", F.sum("n").over(Window.partitionBy("node")))
    pivots = materialize(
        scored.groupBy("bucket", "n").agg(
            F.max(struct("company", "node", "length")).alias("pivot")
        )
    )
    return join_lookup(members, pivots.drop("n"), ["bucket"], "inner", key_sizes=pivots)


def _filter_unresolved_buckets(
    members: DataFrame, materialize: Materializer
) -> tuple[DataFrame, int]:
    """Return the members of buckets that span multiple components, and the maximum ``n_outsiders``.

    Adds the bucket's size ``n``, its ``largest`` component, and ``n_outsiders``, the number of members
    outside that component. Only those members are eligible as pivots.
    """
    members = members.drop("n", "largest", "n_outsiders")
    agg_exprs = (
        "sum(count) AS n",
        "max_by(component, count) AS largest",
        "sum(count) - max(count) AS n_outsiders",
    )
    component_counts = members.groupBy("bucket", "component").count()
    buckets = materialize(
        component_counts.groupBy("bucket")
        .agg(*map(expr, agg_exprs))
        .filter("n_outsiders > 0")
    )
    max_eligible_pivots = buckets.agg(F.max("n_outsiders")).first()[0] or 0
    return (
        join_lookup(members, buckets, ["bucket"], "inner", key_sizes=buckets),
        max_eligible_pivots,
    )


def _bucket_by_rarest_shingles(
    members: DataFrame,
    word_hashes: DataFrame,
    settings: NearDedupSettings,
    materialize: Materializer,
) -> DataFrame:
    """Assign each node to a bucket for every shingle that could be the rarest one it shares with a linked node.

    Only shingles that also occur in another component can match. A shingle's rank among those, by
    descending frequency, bounds the number of matches and therefore ``longest_partner``, the maximum
    length of a linked node.
    """
    node_columns = ["node", "component", "length"]
    node_words = (
        members.select(*node_columns)
        .distinct()
        .join(word_hashes.drop("buckets"), "node")
    )
    schema = "node long, component long, length int, shingles array<long>"
    node_shingles = node_words.mapInArrow(
        with_memory_release(partial(_emit_shingles, settings=settings)), schema
    )
    node_shingles = node_shingles.select(
        *node_columns, explode("shingles").alias("bucket")
    )
    agg_exprs = (
        "min(component) != max(component) AS spans",
        "count(*) AS n",
        "min(length) AS shortest",
    )
    shared_shingles = materialize(
        node_shingles.groupBy("bucket")
        .agg(*map(expr, agg_exprs))
        .filter("spans")
        .drop("spans")
    )
    max_matches = row_number().over(
        Window.partitionBy("node").orderBy(desc("n"), "bucket")
    )
    threshold = settings.threshold - _EPSILON
    length = col("length")
    return (
        salted_join(
            node_shingles, shared_shingles, ["bucket"], key_sizes=shared_shingles
        )
        .withColumn(
            "longest_partner", floor(max_matches * (1 + 1 / threshold)) - length
        )
        .filter(col("longest_partner") >= greatest("shortest", threshold * length))
        .select("bucket", *node_columns, "longest_partner")
    )


def _is_pivot(n_pivots: int) -> Column:
    """Return a predicate that samples about ``n_pivots`` members outside each bucket's largest component.

    All such members are selected if there are at most ``n_pivots``.
    """
    uniform_hash = shiftrightunsigned(xxhash64("node"), 11) / 2**53
    return (col("component") != col("largest")) & (
        uniform_hash * col("n_outsiders") <= n_pivots
    )


def _with_pivots(
    members: DataFrame, n_pivots: int, materialize: Materializer
) -> DataFrame:
    """Pair each member with every ``pivot`` in its bucket that is in another component and has a compatible length."""

    def can_link(pivot: Column) -> Column:
        within_length_bounds = (pivot["length"] <= col("longest_partner")) & (
            col("length") <= pivot["longest_partner"]
        )
        return (pivot["component"] != col("component")) & within_length_bounds

    pivot_list = collect_list(
        struct("node", "component", "length", "longest_partner")
    ).alias("pivots")
    pivots = materialize(
        members.filter(_is_pivot(n_pivots)).groupBy("bucket", "n").agg(pivot_list)
    )
    joined = join_lookup(
        members, pivots.drop("n"), ["bucket"], "inner", key_sizes=pivots
    )
    return joined.select(
        "node", "length", explode(F.filter("pivots", can_link)).alias("pivot")
    )


def _filter_pairs_by_length(pairs: DataFrame, settings: NearDedupSettings) -> DataFrame:
    """Return the distinct node-pivot pairs that are close enough in length to meet the threshold."""
    shorter = least("length", "pivot.length")
    longer = greatest("length", "pivot.length")
    return (
        pairs.filter(
            (col("node") != col("pivot.node"))
            & (shorter >= (settings.threshold - _EPSILON) * longer)
        )
        .select(
            greatest("node", "pivot.node").alias("left"),
            least("node", "pivot.node").alias("right"),
        )
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, word_hashes: DataFrame, settings: NearDedupSettings
) -> DataFrame:
    """Return the pairs that share a sketch bucket and pass the alignment check."""
    joined = pairs
    for side in ("left", "right"):
        key_sizes = pairs.groupBy(side).agg(count("*").alias("n"))
        joined = salted_join(
            joined,
            word_hashes.toDF(side, f"{side}_buckets", f"{side}_words"),
            [side],
            key_sizes=key_sizes,
        )
    candidates = joined.filter(arrays_overlap("left_buckets", "right_buckets")).drop(
        "left_buckets", "right_buckets"
    )
    return candidates.mapInArrow(
        with_memory_release(partial(_align_pairs, settings=settings)),
        "left long, right long",
    )


def _join_word_hashes(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each node with its ``buckets`` and the hashed ``words`` of its first document."""

    @arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hash_words(split_text(text.as_py())).tobytes() for text in texts],
            pa.binary(),
        )

    node_texts = texts.join(
        nodes.select("first.*", "node", "buckets"), list(KEY_COLUMNS)
    ).dropDuplicates([*KEY_COLUMNS, "node"])
    return node_texts.select("node", "buckets", encode("text").alias("words"))


def _shingles_from_binary(
    word_hashes: pa.BinaryScalar, settings: NearDedupSettings
) -> np.ndarray:
    return hash_shingles(
        np.frombuffer(word_hashes.as_buffer(), "<u4"), settings.shingle_words
    )


def _sketch_texts(
    batches: Iterator[pa.RecordBatch], settings: NearDedupSettings
) -> Iterator[pa.RecordBatch]:
    multipliers = generate_permutations(settings.n_permutations, settings.seed)

    def sketch_text(text: str) -> tuple[bytes, int, np.ndarray]:
        words = split_text(text)
        labelled_shingles = label_occurrences(
            hash_shingles(hash_words(words), settings.shingle_words)
        )
        digest = hashlib.sha256(b" ".join(words)).digest()[:16]
        return (
            digest,
            len(labelled_shingles),
            compute_sketch(labelled_shingles, multipliers, settings.n_minima),
        )

    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            digests, lengths, buckets = zip(
                *map(sketch_text, batch["text"][row_slice].to_pylist())
            )
            keys = {name: batch[name][row_slice] for name in KEY_COLUMNS}
            yield pa.record_batch(
                {
                    **keys,
                    "digest": digests,
                    "length": np.int32(lengths),
                    "buckets": buckets,
                }
            )


def _emit_shingles(
    batches: Iterator[pa.RecordBatch], settings: NearDedupSettings
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in text_slices(batch["words"]):
            labelled_shingles = [
                label_occurrences(_shingles_from_binary(words, settings)).view(np.int64)
                for words in batch["words"][row_slice]
            ]
            yield batch[row_slice].drop_columns("words").append_column(
                "shingles", pa.array(labelled_shingles)
            )


def _align_pairs(
    batches: Iterator[pa.RecordBatch], settings: NearDedupSettings
) -> Iterator[pa.RecordBatch]:
    def is_similar(left_words: pa.BinaryScalar, right_words: pa.BinaryScalar) -> bool:
        left = _shingles_from_binary(left_words, settings)
        right = _shingles_from_binary(right_words, settings)
        total_length = len(left) + len(right)
        max_edits = int(
            total_length
            * ((1 - settings.threshold) / (1 + settings.threshold) + _EPSILON)
        )
        # Each unshared shingle costs one edit. This lower bound rejects most unrelated pairs before alignment.
        shared_shingles = np.intersect1d(
            label_occurrences(left), label_occurrences(right), assume_unique=True
        )
        return total_length - 2 * len(
            shared_shingles
        ) <= max_edits and is_within_edit_distance(left, right, max_edits)

    for batch in batches:
        is_linked = pa.array(
            map(is_similar, batch["left_words"], batch["right_words"]), pa.bool_()
        )
        yield batch.select(["left", "right"]).filter(is_linked)
