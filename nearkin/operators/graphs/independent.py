"""Greedy independent set: visit nodes in ascending order and keep each one that has no kept neighbour.

The decision for a node can depend on a chain of earlier decisions. Advancing every chain by one step per Spark
job would take as many jobs as the longest chain has nodes. Instead, each connected component is split into
ordered *slices* of bounded size, and a task resolves a whole slice in one scan. Only nodes that depend on an
earlier slice are deferred to the next iteration. One iteration is enough unless a component exceeds a slice.

Most nodes have no dependency chain: they precede all their neighbours, or are adjacent to a node that does.
These are resolved first with joins, and connected components are computed only for the remaining nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from nearkin.operators.graphs.components import connected_components
from nearkin.operators.graphs.network import EDGE
from nearkin.plans.frames import union_all
from nearkin.plans.ordering import with_row_number
from nearkin.plans.scratch import materialize

SLICE_NODES = 1_000_000
BATCH_ROWS = 10_000


def greedy_independent_set(
    edges: DataFrame, slice_size: int = SLICE_NODES
) -> DataFrame:
    """Return each kept ``node`` of an undirected graph with ``bigint`` nodes. ``slice_size`` only affects the plan."""
    edges = materialize(
        edges.selectExpr(
            "greatest(node_1, node_2) AS node", "least(node_1, node_2) AS earlier"
        )
    )
    minima = (
        edges.selectExpr("earlier AS node")
        .distinct()
        .join(edges.select("node").distinct(), "node", "left_anti")
    )
    kept_parts = [materialize(minima)]
    undecided = _undecided_nodes(edges.select("node").distinct(), edges, kept_parts[0])
    if undecided.isEmpty():
        return kept_parts[0]
    edges = _induced_edges(edges, undecided)
    components = connected_components(
        edges.union(undecided.select("node", "node")).toDF(*EDGE)
    )
    components = materialize(
        components.selectExpr("node", "xxhash64(component) AS component")
    )
    ranked = with_row_number(components, ["component"], ["node"], "place")
    undecided = materialize(
        ranked.selectExpr(
            "node", f"xxhash64(component, (place - 1) div {slice_size}) AS slice"
        )
    )
    while True:
        kept_parts.append(materialize(_sweep(undecided.join(edges, "node", "left"))))
        undecided = _undecided_nodes(undecided, edges, kept_parts[-1])
        if undecided.isEmpty():
            return union_all(kept_parts)
        edges = _induced_edges(edges, undecided)


def _undecided_nodes(nodes: DataFrame, edges: DataFrame, kept: DataFrame) -> DataFrame:
    """Materialize the nodes that are neither kept nor excluded by a kept neighbour."""
    excluded = edges.join(kept.toDF("earlier"), "earlier").select("node")
    return materialize(nodes.join(kept.union(excluded), "node", "left_anti"))


def _induced_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Materialize the edges that have both endpoints in ``nodes``."""
    edges = edges.join(nodes, "node", "left_semi")
    return materialize(
        edges.join(nodes.selectExpr("node AS earlier"), "earlier", "left_semi")
    )


def _sweep(steps: DataFrame) -> DataFrame:
    """Scan each slice in order and return the nodes that are certain to be kept.

    ``steps`` has one row per ``node`` and ``earlier`` neighbour, with a null ``earlier`` if there is none.
    Each task streams its rows and holds only the state of the current slice in memory.
    """

    def iter_kept_nodes(rows: Iterator[tuple]) -> Iterator[int]:
        for _, slice_rows in groupby(rows, itemgetter(0)):
            states = {None: "beaten"}
            for node, neighbours in groupby(slice_rows, itemgetter(1)):
                neighbour_states = {
                    states.get(earlier, "waiting") for _, _, earlier in neighbours
                }
                if "kept" in neighbour_states:
                    states[node] = "beaten"
                elif "waiting" not in neighbour_states:
                    states[node] = "kept"
                    yield node

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = iter_kept_nodes(
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        while chunk := list(islice(nodes, BATCH_ROWS)):
            yield pa.record_batch({"node": chunk})

    sorted_steps = (
        steps.select("slice", "node", "earlier")
        .repartition("slice")
        .sortWithinPartitions("slice", "node")
    )
    return sorted_steps.mapInArrow(scan_partition, "node bigint")
