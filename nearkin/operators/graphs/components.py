"""Connected components and forest roots, both computed in a logarithmic number of iterations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
)

from nearkin.operators.graphs.network import EDGE
from nearkin.plans.frames import as_side
from nearkin.plans.packs import TASK_ROWS, Batches, rebatch
from nearkin.plans.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its connected ``component``.

    Uses randomized contraction (Boegeholz, Brand and Todor, ICDE 2020). Nodes get numeric labels,
    which each iteration permutes with ``xxhash64`` (one-to-one on a ``bigint``). Each node adopts
    a low label from its neighbourhood, and the edges are contracted to the new labels.
    The graph shrinks by a constant factor per iteration, regardless of its diameter.

    To include an isolated node in the result, give it a self-loop.
    """
    edges = materialize(edges.select(*EDGE))
    nodes = edges.select(explode(array(*EDGE)).alias("node")).distinct()
    mappings = [materialize(nodes.withColumn("number", monotonically_increasing_id()))]
    edges = _contract_edges(edges, mappings[0])
    while len(mappings) == 1 or not edges.isEmpty():
        mappings.append(_min_neighbour_labels(edges))
        edges = materialize(_contract_edges(edges, mappings[-1]).distinct())
    return _resolve_component_labels(mappings)


def _resolve_component_labels(mappings: list[DataFrame]) -> DataFrame:
    """Compose the label mappings. A node's component is the last iteration it appears in and its label there."""
    resolved = None
    for index, labels in reversed(list(enumerate(mappings))):
        component = struct(lit(index).alias("pass"), "number")
        if resolved is not None:
            labels = labels.join(resolved.toDF("number", "later"), "number", "left")
            component = coalesce("later", component)
        resolved = labels.select("node", component.alias("component"))
    return resolved


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace endpoints with their labels, smaller label first, and drop self-loops."""
    labelled = edges.join(as_side(labels, 1), "node_1").join(
        as_side(labels, 2), "node_2"
    )
    endpoints = [
        "least(number_1, number_2) AS node_1",
        "greatest(number_1, number_2) AS node_2",
    ]
    return labelled.filter("number_1 <> number_2").selectExpr(*endpoints)


def _min_neighbour_labels(edges: DataFrame) -> DataFrame:
    """Return each node's new ``number``: its minimum neighbour hash, or that neighbour's own minimum if lower.

    A node's own hash is excluded from its minimum, so a hub and all its leaves contract in one iteration.
    """
    hashes = edges.selectExpr(
        "stack(2, node_1, xxhash64(node_2), node_2, xxhash64(node_1)) AS (node, offer)"
    )
    min_hashes = materialize(hashes.groupBy("node").agg(F.min("offer").alias("offer")))
    next_hop = min_hashes.selectExpr("offer AS next_offer", "xxhash64(node) AS offer")
    return min_hashes.join(next_hop, "offer").selectExpr(
        "node", "least(offer, next_offer) AS number"
    )


def spanning_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return a subset of edges that preserves connectivity between distinct nodes. Endpoints must not be null.

    Each task computes a spanning forest of its local edges, without a shuffle. The more of a
    component's edges are co-located, the fewer remain.
    """

    def build_spanning_forests(batches: Batches) -> Batches:
        for chunk in rebatch(batches, TASK_ROWS):
            nodes = pa.concat_arrays(
                [chunk[src_col], chunk[dst_col]]
            ).dictionary_encode()
            n_edges = len(chunk)
            endpoints = nodes.indices.to_numpy().astype(np.int64).reshape(2, n_edges)
            edge_idx = np.arange(n_edges)
            roots = np.arange(len(nodes.dictionary))
            while (roots_differ := endpoints[0] != endpoints[1]).any():
                endpoints = endpoints[:, roots_differ]
                edge_idx = edge_idx[roots_differ]
                # Link each root to its smallest neighbour, if that neighbour is smaller than the root.
                min_edges = np.full(len(roots), len(roots) * n_edges)
                np.minimum.at(
                    min_edges,
                    endpoints.max(axis=0),
                    endpoints.min(axis=0) * n_edges + edge_idx,
                )
                to_merge = np.flatnonzero(min_edges < len(roots) * n_edges)
                roots[to_merge], selected_idx = np.divmod(min_edges[to_merge], n_edges)
                yield chunk.take(selected_idx)
                while ((grandparents := roots[roots]) != roots).any():
                    roots = grandparents
                endpoints = roots[endpoints]

    return edges.mapInArrow(build_spanning_forests, edges.schema)


def forest_roots(parents: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` that has a ``parent``.

    Uses pointer jumping: each iteration replaces a node's ancestor with that ancestor's ancestor,
    doubling the distance covered. The input must be acyclic.
    """
    ancestors = materialize(parents.selectExpr("node", "parent AS root", "1 AS depth"))
    max_depth = 1
    while not ancestors.filter(col("depth") == max_depth).isEmpty():
        joined = ancestors.join(
            ancestors.toDF("root", "higher", "climb"), "root", "left"
        )
        ancestors = materialize(
            joined.selectExpr(
                "node",
                "coalesce(higher, root) AS root",
                "depth + coalesce(climb, 0) AS depth",
            )
        )
        max_depth *= 2
    return ancestors
