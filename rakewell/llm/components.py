"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from rakewell.llm.staging import Materializer
from rakewell.operators.joins import join_lookup
from rakewell.session import max_group_rows


def connected_components(
    input_edges: DataFrame, materialize: Materializer
) -> DataFrame:
    """Label each ``node`` with the smallest node id in its ``component``.

    ``input_edges`` must be a materialized table with two integer columns. The smallest node of each
    component is omitted from the result. Every step is an aggregation and a salted join, so nodes
    can have any degree. Once the edges fit in a single task, that task finishes the computation.
    """
    edges = _orient_edges(input_edges)
    while edges.count() > max_group_rows(input_edges.sparkSession):
        symmetric = edges.union(edges.select("component", "node"))
        minima = materialize(
            symmetric.groupBy("node").agg(
                F.min("component").alias("least"), count("*").alias("n")
            )
        )
        # Converged once every component is a star: a node with a smaller neighbour has degree 1.
        if minima.filter("least < node AND n > 1").isEmpty():
            return edges
        edges = _small_star(_large_star(edges, minima, materialize), materialize)
    return materialize(
        edges.repartition(1).mapInArrow(
            _compute_local_components, "node long, component long"
        )
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.toDF("a", "b").filter("a != b")
    return endpoints.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("component")
    )


def _large_star(
    edges: DataFrame, min_neighbours: DataFrame, materialize: Materializer
) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    centres = min_neighbours.withColumnRenamed("node", "component")
    joined = join_lookup(
        edges, centres.drop("n"), ["component"], "inner", key_sizes=centres
    )
    return materialize(
        joined.select("node", least("component", "least").alias("component")).distinct()
    )


def _small_star(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    minima = materialize(
        edges.groupBy("node").agg(
            F.min("component").alias("least"), count("*").alias("n")
        )
    )
    joined = join_lookup(
        edges, minima.drop("n"), ["node"], "inner", key_sizes=minima
    ).select("component", "least")
    return materialize(
        _orient_edges(joined.union(minima.select("node", "least"))).distinct()
    )


def _compute_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = np.hstack(
        [
            np.zeros((2, 0), np.int64),
            *([col.to_numpy() for col in batch.columns] for batch in batches),
        ]
    )
    nodes, edges = np.unique(edges, return_inverse=True)
    edges = edges.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[edges[0]] != root[edges[1]]).any():
        np.minimum.at(root, root[edges].max(axis=0), root[edges].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    non_root_mask = root != np.arange(len(nodes))
    yield pa.record_batch(
        {"node": nodes[non_root_mask], "component": nodes[root[non_root_mask]]}
    )
