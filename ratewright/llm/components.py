"""Distributed connected components for graphs too large for a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratewright.functions.sql import to_columns
from ratewright.operators.joins import salted_join
from ratewright.sources.scratch import discard, materialize

EDGES_PER_CHUNK = 1 << 19


def contract_edges(
    edges_df: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Contract edges between ``node`` and ``parent`` without a shuffle, preserving connectivity.

    Within each bounded chunk of a partition, every non-root node gets one edge to its smallest reachable node.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, n_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            n_edges += len(batch)
            if n_edges >= edges_per_chunk:
                yield _build_star_edges(pa.concat_batches(chunk))
                chunk, n_edges = [], 0
        if n_edges:
            yield _build_star_edges(pa.concat_batches(chunk))

    return edges_df.select("node", "parent").mapInArrow(
        contract_partition, "node bigint, parent bigint"
    )


def connected_components(
    edges_df: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Map each connected ``node`` to ``root``, the smallest node in its component. Roots have no row of their own.

    Two steps alternate until every component is a star: edges are redirected to their parent's smallest parent
    (pointer jumping), then repartitioned by node and contracted. Each iteration halves path lengths and is
    materialized to shared storage. To avoid skew, no step gathers all the edges of a root in one task.
    """
    edges_df = materialize(contract_edges(edges_df, edges_per_chunk))
    while not (
        unconverged_df := materialize(_find_unconverged_nodes(edges_df))
    ).isEmpty():
        redirected_df = salted_join(
            edges_df, unconverged_df, "parent", "node"
        ).selectExpr("node", "coalesce(lowest, parent) AS parent")
        partitioned_df = redirected_df.repartition("node").sortWithinPartitions("node")
        previous_df = edges_df
        edges_df = materialize(contract_edges(partitioned_df, edges_per_chunk))
        discard(previous_df)
    return edges_df.withColumnRenamed("parent", "root")


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return the nodes that have a parent and a degree above one, each with its smallest parent."""
    return (
        edges_df.selectExpr(
            "stack(2, node, parent, parent, bigint(NULL)) AS (parent, above)"
        )
        .groupBy("parent")
        .agg(*to_columns("min(above) AS lowest", "count(*) AS n_links"))
        .filter("lowest IS NOT NULL AND n_links > 1")
        .drop("n_links")
    )


def _build_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.stack([column.to_numpy() for column in edges.columns]), return_inverse=True
    )
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        endpoints = roots[endpoints]
    has_parent = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[has_parent], "parent": nodes[roots[has_parent]]}
    )
