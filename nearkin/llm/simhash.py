"""Near-duplicate clustering by 64-bit SimHash (Charikar, 2002), using BK-trees over sharded fingerprints.

Fingerprints within Hamming distance r differ in at most r of their bit blocks. Each fingerprint is therefore assigned
to one *bucket* per combination of r omitted blocks, and only needs to be compared within those buckets. The same
technique applies recursively to a skewed bucket, using blocks that evenly distribute the bits in which its members
differ. Each bucket is then partitioned into one or more *shards*, and a task builds a BK-tree for each shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    expr,
    size,
    sort_array,
)

from nearkin.functions.hashes import band_masks
from nearkin.llm.arrays import sizes_to_bounds, ranges, xxhash64
from nearkin.llm.batches import TextBatch, WordSpans, with_batch_columns
from nearkin.llm.bk_tree import BITS, BkTree
from nearkin.llm.workspace import workspace
from nearkin.operators.graphs.components import connected_components
from nearkin.plans.frames import shuffle_partitions, union_all
from nearkin.plans.scratch import materialize
from nearkin.plans.skew import join_aggregates

NODE_BYTES = 16
# Limits memory use per search, since every probe may visit every node.
PROBES_AT_ONCE = 512
SHARD = ["bucket", "shard"]


@dataclass(frozen=True)
class SimHashRules:
    """Match criteria and search tuning options. The last three settings never change the result.

    Attributes:
        shingle_words: Number of words per shingle.
        radius: Maximum Hamming distance at which two fingerprints match.
        shard_size: Approximate maximum number of fingerprints per tree.
        broadcast_bytes: Broadcast threshold for the total size of the trees. Above it, each tree is sent only to
            the task that searches it, without passing through the driver.
        crowd_shards: Shard count at which a bucket is skewed. Splitting a smaller one costs more than it saves.
    """

    shingle_words: int = 3
    radius: int = 3
    shard_size: int = 2048
    broadcast_bytes: int = 10 << 20
    crowd_shards: int = 64

    def __post_init__(self) -> None:
        if not 0 <= self.radius <= 10 or min(self.shingle_words, self.shard_size) < 1:
            raise ValueError(
                "radius must be 0 to 10, and shingle_words and shard_size at least 1"
            )


def find_simhash_groups(
    documents: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Return each row's ``doc_id``, signed ``fingerprint`` and ``component_id`` (its component's minimum id).

    Null texts and texts without words get fingerprint 0, which is matched like any other. Repeated rows are treated
    as ordinary duplicates, and a null id is never the minimum. Other columns are not read. No match is missed.

    Fingerprints are deduplicated before the search, and each task emits only a spanning forest of its matches.
    Skewed buckets are split recursively as long as that halves their probe count. Only where fingerprints are too
    dense for that is every shard probed by every later shard, with the work spread over many tasks.
    """
    with workspace(documents.sparkSession) as persist_result:
        hashed = materialize(
            with_fingerprints(
                documents.select("doc_id", "text"), rules.shingle_words
            ).drop("text")
        )
        deduped = materialize(
            hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        components = connected_components(
            find_spanning_edges(deduped.select("fingerprint"), rules)
        )
        matched = materialize(
            deduped.join(
                components.withColumnRenamed("node", "fingerprint"), "fingerprint"
            )
        )
        min_ids = matched.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        labels = deduped.join(
            join_aggregates(matched.drop("first_id"), min_ids, ["component"]),
            "fingerprint",
            "left",
        )
        labels = labels.selectExpr(
            "fingerprint", "coalesce(component_id, first_id) AS component_id"
        )
        return persist_result(
            join_aggregates(hashed, labels, ["fingerprint"]).select(
                "doc_id", "fingerprint", "component_id"
            )
        )


def with_fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a ``fingerprint`` column: the bitwise majority vote of a text's shingle hashes, with ties resolved to 0.

    Texts are split on ASCII whitespace, with A to Z lowercased. A shingle is ``shingle_words`` words joined by spaces,
    or all words of a shorter text, and every occurrence counts. Shingles are hashed with Spark's ``xxhash64``.
    """
    return with_batch_columns(
        documents,
        lambda column: {"fingerprint": _compute_simhashes(column, shingle_words)},
        "fingerprint long",
    )


def _compute_simhashes(column: pa.Array, shingle_words: int) -> np.ndarray:
    words = WordSpans(TextBatch(column, lower=True))
    normalized = b" ".join(words.texts.data.split())
    offsets = sizes_to_bounds(words.ends - words.starts + 1)
    nonempty_rows = np.flatnonzero(words.counts())
    widths = np.minimum(words.counts()[nonempty_rows], shingle_words)
    shingle_counts = words.counts()[nonempty_rows] - widths + 1
    first_words = ranges(words.bounds[nonempty_rows], shingle_counts)
    starts = offsets[first_words]
    stops = offsets[first_words + np.repeat(widths, shingle_counts)] - 1
    hashes = xxhash64(
        normalized[start:stop]
        for start, stop in zip(starts.tolist(), stops.tolist(), strict=True)
    )

    fingerprints = np.zeros(len(column), np.int64)
    bounds = sizes_to_bounds(shingle_counts)
    for bit in range(BITS):
        n_set = np.add.reduceat(hashes >> bit & 1, bounds[:-1])
        fingerprints[nonempty_rows] |= (2 * n_set > shingle_counts).astype(
            np.int64
        ) << bit
    return fingerprints


def find_spanning_edges(
    fingerprints: DataFrame, rules: SimHashRules = SimHashRules()
) -> DataFrame:
    """Return edges with the same connected components as the full graph of fingerprint matches.

    The input must be materialized and distinct. Each shard probes its own tree and those of the earlier shards
    in its bucket.
    """
    n_fingerprints = fingerprints.count()
    masks = _key_masks(n_fingerprints, rules)
    n_buckets = 2 * n_fingerprints * len(masks) // rules.shard_size + 1
    bucket_exprs = ", ".join(
        f"pmod(xxhash64({mask}L, fingerprint & {mask}L), {n_buckets})" for mask in masks
    )
    bucketed = fingerprints.selectExpr(
        "fingerprint", f"explode(array_distinct(array({bucket_exprs}))) AS bucket"
    )
    sharded = _thinned(bucketed, rules).withColumn(
        "shard", expr("pmod(xxhash64(fingerprint), coalesce(n_shards, 1))")
    )
    shards = sharded.groupBy(*SHARD).agg(
        sort_array(collect_list("fingerprint")).alias("members")
    )
    tree_columns = {
        "tree": arrow_udf(_build_trees, "binary")("members"),
        "n_nodes": size("members"),
    }
    shards = materialize(shards.withColumns(tree_columns))

    trees = shards.select(*SHARD, "tree")
    n_nodes = shards.agg(F.sum("n_nodes")).first()[0] or 0
    trees = trees.hint(
        "broadcast" if n_nodes * NODE_BYTES <= rules.broadcast_bytes else "merge"
    )
    probes = shards.selectExpr(
        "bucket", "explode(sequence(0, shard)) AS shard", "members"
    )
    searches = (
        probes.repartition(shuffle_partitions(probes), *SHARD)
        .join(trees, SHARD)
        .select("members", "tree")
    )
    return searches.mapInArrow(
        partial(_search_trees, radius=rules.radius), "node_1 long, node_2 long"
    )


def _thinned(filed: DataFrame, rules: SimHashRules) -> DataFrame:
    """Split skewed buckets without losing matches, and set ``n_shards`` for buckets that need multiple shards.

    A skewed bucket is replaced by its sub-buckets if, by their actual sizes, they need under half as many probes.
    """
    n_blocks, finalized = rules.radius + 1, []
    n_shards = ceil(count("*") / rules.shard_size)
    agg_exprs = [
        n_shards.alias("n_shards"),
        (count("*") / 2 * (n_shards + 1)).alias("n_probes"),
    ]
    while True:
        stats = materialize(
            filed.groupBy("bucket").agg(*agg_exprs).filter("n_shards > 1")
        )
        with_stats = filed.join(stats, "bucket", "left")
        skewed = stats.filter(col("n_shards") >= rules.crowd_shards)
        if skewed.isEmpty():
            return union_all([*finalized, with_stats]).drop("n_probes")
        members = filed.join(skewed, "bucket")
        bucket_expr = f"xxhash64(bucket, pmod(xxhash64(mask, fingerprint & mask), {2 * n_blocks} * n_shards))"
        rebucketed = join_aggregates(
            members, _balanced_masks(members, n_blocks), ["bucket"]
        ).selectExpr(
            "fingerprint",
            "bucket",
            f"explode(array_distinct(transform(masks, mask -> {bucket_expr}))) AS inner_bucket",
        )
        rebucketed = materialize(rebucketed)
        costs = rebucketed.groupBy("bucket", "inner_bucket").agg(*agg_exprs)
        costs = costs.groupBy("bucket").agg(F.sum("n_probes").alias("n_probes_split"))
        to_split = materialize(
            skewed.join(costs, "bucket")
            .filter("2 * n_probes_split < n_probes")
            .select("bucket")
        )
        finalized.append(with_stats.join(to_split, "bucket", "left_anti"))
        filed = rebucketed.join(to_split, "bucket", "left_semi").selectExpr(
            "fingerprint", "inner_bucket AS bucket"
        )


def _balanced_masks(members: DataFrame, n_blocks: int) -> DataFrame:
    """Build each bucket's ``masks`` by assigning all bits round-robin, starting with the least biased bits."""
    biases = [
        f"named_struct('bias', abs(2 * sum(bit_get(fingerprint, {bit})) - count(*)), 'bit', shiftleft(1L, {bit}))"
        for bit in range(BITS)
    ]
    ranked = members.groupBy("bucket").agg(
        expr(f"sort_array(array({', '.join(biases)})).bit").alias("bits")
    )
    mask_expr = f"aggregate(filter(bits, (bit, place) -> place % {n_blocks} = block), 0L, (mask, bit) -> mask | bit)"
    return ranked.selectExpr(
        "bucket",
        f"transform(sequence(0, {n_blocks - 1}), block -> {mask_expr}) AS masks",
    )


def _key_masks(n_fingerprints: int, rules: SimHashRules) -> list[int]:
    """Return blocking key masks such that matching fingerprints agree under at least one.

    More blocks mean more masks, but fewer fingerprints per key.
    """

    def estimate_cost(n_blocks: int) -> float:
        fingerprints_per_key = n_fingerprints / 2 ** (
            BITS * (1 - rules.radius / n_blocks)
        )
        return math.comb(n_blocks, rules.radius) * max(
            fingerprints_per_key, rules.shard_size
        )

    n_blocks = min(range(rules.radius + 1, 2 * rules.radius + 2), key=estimate_cost)
    return [
        sum(blocks)
        for blocks in combinations(band_masks(n_blocks), n_blocks - rules.radius)
    ]


def _to_uint64(members: pa.ListScalar) -> np.ndarray:
    return members.values.to_numpy().view(np.uint64)


def _build_trees(shards: pa.Array) -> pa.Array:
    return pa.array(
        [BkTree.of(_to_uint64(members)).to_bytes() for members in shards], pa.binary()
    )


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for members, tree in zip(*batch.columns, strict=True):
            nodes, roots = _spanning_forest(
                _to_uint64(members), BkTree.from_bytes(tree.as_py()), radius
            )
            yield pa.record_batch(
                {"node_1": nodes.view(np.int64), "node_2": roots.view(np.int64)}
            )


def _spanning_forest(
    probes: np.ndarray, tree: BkTree, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run union-find over the probes' matches. Return each non-root fingerprint and its component's minimum."""
    fingerprints, inverse = np.unique(
        np.concatenate([probes, tree.fingerprints]), return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    for start in range(0, len(probes), PROBES_AT_ONCE):
        probe_indices, node_indices = tree.search(
            probes[start : start + PROBES_AT_ONCE], radius
        )
        endpoints = roots[
            inverse[np.stack([start + probe_indices, len(probes) + node_indices])]
        ]
        while (unmerged := endpoints[0] != endpoints[1]).any():
            endpoints = endpoints[:, unmerged]
            np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
            while (roots[roots] != roots).any():
                roots = roots[roots]
            endpoints = roots[endpoints]
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return fingerprints[non_roots], fingerprints[roots[non_roots]]
