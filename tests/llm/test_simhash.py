import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from nearkin.llm import bk_tree, queries, simhash
from nearkin.llm.bk_tree import BkTree
from nearkin.llm.simhash import (
    SimHashRules,
    find_simhash_groups,
    find_spanning_edges,
    with_fingerprints,
)
from tests.brute import shortest_path_lengths, neighbours, to_signed
from tests.helpers import assert_rows, get_final_plan, create_df
from tests.llm import brute
from tests.llm.samples import (
    collect_by_id,
    generate_corpus,
    documents,
    mutate_text,
    create_documents_from_texts,
    generate_text,
)
from tests.samples import flip_bits


def generate_fingerprint_clusters(rng, n_clusters, n_variants):
    """Return distinct unsigned fingerprints in clusters, each grown by flipping a few bits of an earlier member."""
    fingerprints = {0, 1, 2**63, 2**64 - 1}
    for _ in range(n_clusters):
        cluster = [rng.getrandbits(64)]
        for _ in range(n_variants):
            cluster.append(flip_bits(rng, rng.choice(cluster), rng.randint(1, 5)))
        fingerprints.update(cluster)
    return sorted(fingerprints)


@pytest.mark.parametrize("radius", [0, 3, 7, 64])
def test_bk_tree_radius_search_matches_brute_force(radius):
    fingerprints = np.array(
        generate_fingerprint_clusters(random.Random(radius), 20, 20), np.uint64
    )
    tree = BkTree.from_bytes(BkTree.of(fingerprints[::2].copy()).to_bytes())
    assert sorted(tree.fingerprints) == sorted(fingerprints[::2])
    expected = np.argwhere(
        np.bitwise_count(fingerprints[:, None] ^ tree.fingerprints) <= radius
    )
    assert (
        sorted(np.transpose(tree.search(fingerprints, radius)).tolist())
        == expected.tolist()
    )


def test_bk_tree_keys_children_by_distance_and_prunes_search(monkeypatch):
    tree = BkTree.of(np.array([0, 2**64 - 1, 0b111, 0b1, 0b1000], np.uint64))
    assert tree.fingerprints.tolist() == [0, 0b1, 0b111, 2**64 - 1, 0b1000]
    assert tree.edges.tolist() == [1 << 0 | 1 << 2 | 1 << 63, 1 << 1, 0, 0, 0]

    traversed_edge_counts = []
    original_ranges = bk_tree.ranges
    monkeypatch.setattr(
        bk_tree,
        "ranges",
        lambda starts, counts: traversed_edge_counts.append(counts.sum())
        or original_ranges(starts, counts),
    )
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 20_000, np.uint64)
    assert len(BkTree.of(fingerprints).search(fingerprints[:100], 3)[0]) == 100
    assert sum(traversed_edge_counts) < 0.1 * 100 * len(fingerprints)


@pytest.mark.parametrize(
    ("n_fingerprints", "n_masks"), [(10**5, 4), (10**10, 10), (10**12, 20)]
)
def test_key_masks_scale_with_corpus_and_tolerate_any_three_bit_flips(
    n_fingerprints, n_masks
):
    masks = simhash._key_masks(n_fingerprints, SimHashRules())
    assert len(masks) == n_masks
    assert all(
        any(not mask & sum(bits) for mask in masks)
        for bits in combinations([1 << n for n in range(64)], 3)
    )


@pytest.mark.parametrize(
    ("rules", "join"),
    [
        (SimHashRules(), "BroadcastHashJoin"),
        (SimHashRules(radius=4, shard_size=40, broadcast_bytes=0), "SortMergeJoin"),
        (SimHashRules(radius=0), "BroadcastHashJoin"),
    ],
)
def test_preserves_connectivity_across_shards_for_each_join_strategy(
    spark, rules, join
):
    fingerprints = sorted(
        {
            *generate_fingerprint_clusters(random.Random(1), 60, 5),
            *generate_fingerprint_clusters(random.Random(2), 1, 700),
        }
    )
    edges_df = find_spanning_edges(
        create_df(spark, [(to_signed(fp),) for fp in fingerprints], "fingerprint long"),
        rules,
    )
    graph = neighbours((src % 2**64, dst % 2**64) for src, dst in edges_df.collect())
    components = {
        fp: min(shortest_path_lengths(graph, fp)) if fp in graph else fp
        for fp in fingerprints
    }
    assert components == brute.hamming_components(
        {fp: fp for fp in fingerprints}, rules.radius
    )
    assert join in get_final_plan(edges_df)


def test_dense_cluster_produces_sparse_spanning_edges(spark):
    assert (
        find_spanning_edges(spark.range(2**10).toDF("fingerprint")).count() < 4 * 2**10
    )


def test_skewed_bucket_is_repartitioned_without_losing_connectivity(spark, monkeypatch):
    rng = random.Random(4)
    captured_dfs = []
    original_thinned = simhash._thinned
    monkeypatch.setattr(
        simhash,
        "_thinned",
        lambda *args: captured_dfs.append(original_thinned(*args)) or captured_dfs[0],
    )
    fingerprints = sorted(
        {rng.getrandbits(24) << 40 for _ in range(1500)}
        | {*generate_fingerprint_clusters(rng, 20, 5)}
    )
    fingerprints_df = create_df(
        spark, [(to_signed(fp),) for fp in fingerprints], "fingerprint long"
    )
    edges_df = find_spanning_edges(
        fingerprints_df, SimHashRules(shard_size=16, crowd_shards=16)
    )
    graph = neighbours((src % 2**64, dst % 2**64) for src, dst in edges_df.collect())
    components = {
        fp: min(shortest_path_lengths(graph, fp)) if fp in graph else fp
        for fp in fingerprints
    }
    assert components == brute.hamming_components({fp: fp for fp in fingerprints}, 3)
    assert 200 < len(graph) < 1000
    assert captured_dfs[0].agg(F.max("n_shards")).first()[0] < 16


def test_fingerprints_match_brute_force_and_spark_xxhash64(spark):
    rows = [*generate_corpus(), (-99, "two tied shingles here")]
    actual = collect_by_id(with_fingerprints(documents(spark, rows)), "fingerprint")
    assert actual == {doc_id: to_signed(brute.simhash(text)) for doc_id, text in rows}
    short_docs_df = with_fingerprints(
        create_documents_from_texts(spark, ["É", "one two", "one two three"])
    )
    assert short_docs_df.filter(col("fingerprint") == xxhash64("text")).count() == 3


def test_groups_match_brute_force(spark):
    rng = random.Random(3)
    base_text = generate_text(rng, 600)
    rows = generate_corpus() + [
        (9000 + n, mutate_text(rng, base_text, rng.randint(0, 14))) for n in range(200)
    ]
    expected = brute.hamming_components(
        {doc_id: brute.simhash(text) for doc_id, text in rows}, 3
    )
    assert (
        collect_by_id(
            find_simhash_groups(documents(spark, rows), SimHashRules(shard_size=30)),
            "component_id",
        )
        == expected
    )
    assert (
        100
        < sum(expected[doc_id] == expected[9000] for doc_id in range(9000, 9200))
        < 200
    )


def test_handles_duplicate_rows_null_ids_blank_texts_and_conflicting_columns(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (None, "A  b\nC"),
        (None, "alone"),
        (9, None),
        (8, ""),
        (7, " \n"),
    ]
    df = create_df(
        spark,
        [(*row, "x", 0) for row in rows],
        "doc_id long, text string, fingerprint string, shard int",
    )
    expected = [(5, 5), (5, 5), (None, 5), (None, None), (9, 7), (8, 7), (7, 7)]
    assert_rows(find_simhash_groups(df).drop("fingerprint"), expected)
    assert find_simhash_groups(df.limit(0)).isEmpty()


def test_report_matches_brute_force_on_generated_corpus(spark, data_dir):
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    fingerprints = {row["doc_id"]: brute.simhash(row["text"]) for row in rows}
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute.hamming_components(fingerprints, 3).items()
    ]
    assert_rows(queries.fingerprint_groups(spark, data_dir), expected)
