"""Shortest distances to seed nodes and estimates of two-hop neighbourhood size."""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    col,
    collect_list,
    count,
    explode,
    explode_outer,
    expr,
    shiftrightunsigned,
    size,
    sort_array,
    xxhash64,
)

from nearkin.operators.graphs.network import Network, Pools, gather_neighbour_values
from nearkin.plans.frames import union_all
from nearkin.plans.scratch import materialize
from nearkin.plans.skew import join_aggregates

# Target sample size per neighbourhood, which keeps the standard error of a reach estimate below 2.3%.
REACH_SAMPLE = 512
MAX_ID = 2**63 - 1
# Target sizes: neighbours per adjacency list row, edges per block, and sampled nodes per sort batch.
LIST_LENGTH = 10_000
BLOCK_EDGES = 250_000
SORTED_AT_ONCE = 1_000_000


def hops_to_nearest_seed(
    edges: DataFrame, pools: Pools | None, seeds: DataFrame
) -> DataFrame:
    """Return the ``nearest`` seed and its distance in ``hops`` for each ``node`` of an undirected graph.

    Ties go to the smallest seed; both columns are null if no seed is reachable. Uses breadth-first
    search, where a level's neighbours can only be in the previous, current or next level.
    """
    endpoints = edges.selectExpr("node_1 AS node")
    nodes = materialize(
        (
            endpoints.union(pools.members.select("node")) if pools else endpoints
        ).distinct()
    )
    levels = [
        materialize(
            nodes.join(seeds, "node", "left_semi").withColumn("value", col("node"))
        )
    ]
    while not levels[-1].isEmpty():
        candidates = (
            gather_neighbour_values(edges, pools, levels[-1], F.min)
            .groupBy("node")
            .agg(F.min("value").alias("value"))
        )
        levels.append(
            materialize(candidates.join(union_all(levels[-2:]), "node", "left_anti"))
        )
    distances = union_all(
        level.selectExpr("node", f"{hops} AS hops", "value AS nearest")
        for hops, level in enumerate(levels)
    )
    return nodes.join(distances, "node", "left")


def two_step_reach(network: Network) -> DataFrame:
    """Return each node's exact ``degree`` and the estimated number of nodes within two hops, including itself.

    The network must be undirected. The largest neighbourhood adjacent to a node is counted exactly. Additional
    nodes from the others are estimated by sampling the lowest hashes, at the rate that retains ``REACH_SAMPLE``
    nodes of the largest. Nodes that share a hub are grouped into blocks, and each sample is downsampled to that
    rate and shuffled once per block that needs it. This avoids enumerating paths through a hub, and only an id
    is shuffled per edge.
    """
    nodes = materialize(
        network.degrees().withColumns({"id": _id("node"), "size": col("degree") + 1})
    )
    adjacency = _adjacency_lists(network.edges, nodes)
    parts = adjacency.select("id", "size", _thinned("others").alias("sample"))
    neighbours = adjacency.drop("size")
    if pools := network.pools():
        members = pools.members.select(
            _id("node").alias("id"), _pool_id("pool").alias("target")
        )
        links = pools.links.select(
            _pool_id("pool_2").alias("id"), _pool_id("pool_1").alias("target")
        )
        singletons = members.selectExpr(
            "id", "1L AS size", "1 AS n_sampled", "array(id) AS sample"
        )
        pool_samples = _merge_samples(
            links, _merge_samples(members, singletons, F.sum), F.sum
        ).selectExpr("id AS target", "sample")
        member_samples = members.join(nodes, "id").join(pool_samples, "target")
        samples = _concat_partial_samples(
            parts.union(member_samples.select("id", "size", _thinned("sample")))
        )
        samples = samples.unionByName(
            _merge_samples(links, _merge_samples(members, samples, F.max), F.max)
        )
        neighbours = neighbours.union(members.selectExpr("id", "array(target)"))
    else:
        samples = _concat_partial_samples(parts)

    hub_candidates = adjacency.selectExpr("explode(others) AS id", "size", "id AS hub")
    if pools:
        pool_sizes = members.join(samples.selectExpr("id AS target", "size"), "target")
        hub_candidates = hub_candidates.union(pool_sizes.select("id", "size", "target"))
    n_blocks = max(math.ceil(network.edges.count() / BLOCK_EDGES), 1)
    estimates = _estimate_union_sizes(
        neighbours.join(_blocks(hub_candidates, n_blocks), "id"), samples, n_blocks
    )
    return nodes.join(estimates, "id").selectExpr(
        "node", "degree", "estimate AS est_reach"
    )


def _id(node: str) -> Column:
    return shiftrightunsigned(xxhash64(node), 1)


def _pool_id(pool: str) -> Column:
    """Return a negative id to avoid collisions, since a pool may be named after one of its nodes."""
    return bitwise_not(_id(pool))


def _max_sampled_id() -> Column:
    """Return the highest id that can be sampled from a set of the row's ``size``."""
    return expr(
        f"if(size <= {REACH_SAMPLE}, {MAX_ID}L, ({MAX_ID}L div size) * {REACH_SAMPLE})"
    ).cast("double")


def _thinned(ids: str) -> Column:
    """Downsample ids as floats, which use half the bytes and still distinguish sampled ids at any sampling rate."""
    return F.filter(
        col(ids).cast("array<float>"), lambda node_id: node_id <= _max_sampled_id()
    )


def _adjacency_lists(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Materialize the ids of each node and its explicit neighbours as ``others``. Hubs span multiple rows."""
    pairs = edges.select(
        col("node_1").alias("node"), _id("node_2").alias("other")
    ).union(nodes.select("node", "id"))
    buckets = pairs.join(nodes, "node").groupBy(
        "node", "id", "size", expr(f"other % ceil(size / {LIST_LENGTH})")
    )
    return materialize(
        buckets.agg(collect_list("other").alias("others")).select(
            "id", "size", "others"
        )
    )


def _concat_partial_samples(parts: DataFrame) -> DataFrame:
    """Materialize one sorted, deduplicated ``sample`` of ``n_sampled`` ids per node."""
    sample = expr("sort_array(array_distinct(flatten(collect_list(sample)))) AS sample")
    return materialize(
        parts.groupBy("id", "size").agg(sample).withColumn("n_sampled", size("sample"))
    )


def _merge_samples(
    id_to_target: DataFrame, samples: DataFrame, agg_fn: Callable[[str], Column]
) -> DataFrame:
    """Union the samples mapped to each ``target``, downsampled according to their aggregated ``size``.

    ``n_sampled`` is taken from the largest input set.
    """
    n_sampled = expr("max(struct(size, n_sampled)).n_sampled AS n_sampled")
    sizes = (
        id_to_target.join(samples, "id")
        .groupBy("target")
        .agg(agg_fn("size").alias("size"), n_sampled)
    )
    candidates = join_aggregates(id_to_target, sizes, ["target"]).join(
        samples.select("id", "sample"), "id"
    )
    sampled = candidates.select(
        "target", "size", "n_sampled", explode_outer(_thinned("sample")).alias("other")
    )
    by_target = sampled.distinct().groupBy(
        col("target").alias("id"), "size", "n_sampled"
    )
    return materialize(by_target.agg(sort_array(collect_list("other")).alias("sample")))


def _blocks(hub_candidates: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each ``id`` a ``block`` and the ``size`` of its largest adjacent set, which belongs to its ``hub``.

    Nodes that share a hub tend to need the same samples, so they are co-located up to the block size. Random
    assignment would replicate each sample to more and more blocks as the graph grows.
    """
    hubs = hub_candidates.groupBy("id").agg(
        expr("max(struct(size, hub)) AS largest"), count("*").alias("n_sets")
    )
    nodes = materialize(hubs.select("id", "largest.*", "n_sets"))
    salt_counts = nodes.groupBy("hub").agg(
        ceil(F.sum("n_sets") / BLOCK_EDGES).alias("n_shares")
    )
    sampling_level = f"length(bin(size div {REACH_SAMPLE})) - 1"
    block = f"({sampling_level}) * {n_blocks}L + pmod(hash(hub) + id % n_shares, {n_blocks}) AS block"
    return join_aggregates(nodes, salt_counts, ["hub"]).selectExpr("id", "size", block)


def _estimate_union_sizes(
    neighbours: DataFrame, samples: DataFrame, n_blocks: int
) -> DataFrame:
    """Return, for each ``id``, a cardinality ``estimate`` for the union of the sets referenced by ``others``.

    ``size`` is the size of the largest of those sets. There are ``n_blocks`` blocks for each halving of the
    sampling rate.
    """

    def flatten_with_indices(lists: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        return (
            pc.list_parent_indices(lists).to_numpy(),
            pc.list_flatten(lists).to_numpy(),
        )

    def estimate_block(queries: pa.Table, sets: pa.Table) -> pa.Table:
        queries = queries.sort_by("id")
        sets = sets.sort_by("other")
        ids, first_rows, row_to_node = np.unique(
            queries["id"].to_numpy(), return_index=True, return_inverse=True
        )
        row_idx, set_ids = flatten_with_indices(queries["others"])
        node_idx = row_to_node[row_idx]
        set_idx = np.searchsorted(sets["other"].to_numpy(), set_ids)
        node_offsets = np.searchsorted(node_idx, np.arange(len(ids) + 1))

        parent_idx, sampled_ids = flatten_with_indices(sets["sample"])
        unique_sampled_ids, ranks = np.unique(sampled_ids, return_inverse=True)
        stride = len(unique_sampled_ids) + 1
        thresholds = queries["last"].to_numpy()[first_rows]
        starts = np.searchsorted(parent_idx, np.arange(len(sets)))[set_idx]
        cutoffs = np.searchsorted(unique_sampled_ids, thresholds, "right")
        lengths = (
            np.searchsorted(
                parent_idx * stride + ranks, set_idx * stride + cutoffs[node_idx]
            )
            - starts
        )
        offsets = np.cumsum(lengths) - lengths

        counts = np.zeros(len(ids), np.int64)
        _, batch_starts = np.unique(
            offsets[node_offsets[:-1]] // SORTED_AT_ONCE, return_index=True
        )
        for low, high in pairwise([*node_offsets[batch_starts], len(node_idx)]):
            shifts = np.repeat(
                starts[low:high] - offsets[low:high] + offsets[low], lengths[low:high]
            )
            keys = (
                np.repeat(node_idx[low:high] * stride, lengths[low:high])
                + ranks[shifts + np.arange(len(shifts))]
            )
            keys.sort()
            counts += np.bincount(
                keys[np.diff(keys, prepend=-1) > 0] // stride, minlength=len(ids)
            )

        sizes = sets["size"].to_numpy()
        n_sampled = sets["n_sampled"].to_numpy()
        by_size = np.lexsort((n_sampled, sizes))
        largest_idx = by_size[
            np.maximum.reduceat(np.argsort(by_size)[set_idx], node_offsets[:-1])
        ]
        n_additional = np.rint(
            (counts - n_sampled[largest_idx]) * (MAX_ID / thresholds)
        ).astype(np.int64)
        return pa.table({"id": ids, "estimate": sizes[largest_idx] + n_additional})

    queries = neighbours.select(
        "block", "id", "others", _max_sampled_id().alias("last")
    )
    requests = (
        queries.select("block", explode("others").alias("other"))
        .repartition("other")
        .distinct()
    )
    block_samples = requests.join(
        samples.withColumnRenamed("id", "other"), "other"
    ).selectExpr(
        "block AS to_block",
        "other",
        "size",
        "n_sampled",
        f"filter(sample, member -> member <= shiftright({MAX_ID}L, int(block div {n_blocks}))) AS sample",
    )
    return (
        queries.groupBy("block")
        .cogroup(block_samples.groupBy("to_block"))
        .applyInArrow(estimate_block, "id long, estimate long")
    )
