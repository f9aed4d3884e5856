import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from nearkin.llm import dual_tree, queries
from nearkin.llm.dual_tree import KdTree, assign_nearest
from nearkin.llm.vector_codes import CodebookSettings, encode_vectors, fit_codebooks
from tests.helpers import assert_rows, create_df
from tests.llm import brute

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@settings(deadline=None, max_examples=400, database=None)
@given(
    *(st.integers(1, high) for high in (300, 20, 4, 9)),
    st.sampled_from([1, 3, 1000, 2**28]),
    st.integers(0, 99),
)
def test_kd_tree_assignment_matches_brute_force(
    n_points, n_centroids, n_dims, leaf_size, spread, seed
):
    rng = np.random.default_rng(seed)
    points, centroids = (
        rng.integers(-spread, spread, (n, n_dims)) for n in (n_points, n_centroids)
    )
    result = assign_nearest(
        KdTree.from_bytes(KdTree.of(points, leaf_size).to_bytes()), centroids
    )
    nearest = np.square(points[:, None] - centroids).sum(axis=2).argmin(axis=1)
    assert result.nearest.tolist() == nearest.tolist()
    assert result.sums.tolist() == [
        [*points[nearest == n].sum(axis=0), sum(nearest == n)]
        for n in range(n_centroids)
    ]


def test_tree_traversal_prunes_most_leaves_on_clustered_data():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-2000, 2000, (16, 8))
    tree = KdTree.of(
        centroids[rng.integers(0, 16, 16_384)] + rng.integers(-50, 50, (16_384, 8))
    )
    (nodes, _), (leaves, _) = dual_tree._descend(tree, centroids)
    assert len(set(leaves)) < 0.1 * len(tree.rows) and len(nodes) < 0.3 * len(tree.rows)


def test_codes_match_brute_force_on_repartitioned_edge_case_rows(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    # Low-cardinality values produce many distance ties, and duplicate initial vectors leave some centroids unused.
    values = (
        np.random.default_rng(1).choice([-0.25, -1e-9, 0.0, 0.25], (200, 6)).tolist()
    )
    valid_rows = [
        (0, values[0]),
        *enumerate(values),
        (199, [9.0] * 6),
        (None, [-9.0] * 6),
    ]
    invalid_vectors = [
        None,
        [],
        [1.0] * 5,
        [1.0] * 3,
        *([0.0] * 5 + [x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    rows = [
        (*row, "x", "y")
        for row in [
            *reversed(valid_rows),
            *((-1, vector) for vector in invalid_vectors),
        ]
    ]
    df = create_df(
        spark, rows, f"{VECTOR_SCHEMA}, code string, part string"
    ).repartition(3)
    codebooks = fit_codebooks(df, CodebookSettings(parts=3, entries=7, rounds=3))
    centroids, codes = brute.product_codes(
        [vector for _, vector in valid_rows], 3, 7, 3
    )
    assert codebooks.entries.tolist() == centroids
    expected = [
        (vec_id, "y", *encoded)
        for (vec_id, _), encoded in zip(valid_rows, codes, strict=True)
    ]
    assert_rows(encode_vectors(df, codebooks).drop("embedding"), expected)


def test_high_dimensional_round_trip_is_exact_with_fewer_vectors_than_centroids(spark):
    vectors = np.random.default_rng(2).integers(-4096, 4096, (3, 4096)) / 4096
    df = create_df(spark, list(enumerate(vectors.tolist())), VECTOR_SCHEMA)
    codebooks = fit_codebooks(df, CodebookSettings(rounds=1))
    for vec_id, embedding, code, error in encode_vectors(df, codebooks).collect():
        assert (code, error, codebooks.decode(code).tolist()) == (
            bytes([vec_id] * 8),
            0,
            embedding,
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, [])]])
def test_returns_no_rows_without_valid_vectors(spark, rows):
    df = create_df(spark, rows, VECTOR_SCHEMA)
    assert encode_vectors(df, fit_codebooks(df)).collect() == []


def test_rejects_components_that_would_overflow(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        fit_codebooks(create_df(spark, [(1, [1e9] * 8)], VECTOR_SCHEMA))


def test_vector_codes_query_matches_brute_force_with_null_labels(
    spark, data_dir, tmp_path
):
    table = pq.read_table(f"{data_dir}/embeddings.parquet").sort_by("vec_id")
    rows = [
        row | {"label": None} if row["vec_id"] % 7 == 0 else row
        for row in table.to_pylist()
    ]
    pq.write_table(
        pa.Table.from_pylist([{"vec_id": -1}, *rows], table.schema),
        tmp_path / "embeddings.parquet",
    )
    centroids, codes = brute.product_codes([row["embedding"] for row in rows])
    digest = hashlib.sha256(
        ",".join(map(str, np.ravel(centroids))).encode()
    ).hexdigest()
    error_by_label = Counter()
    for row, (_, error) in zip(rows, codes, strict=True):
        error_by_label[row["label"]] += error
    expected = [
        (r["vec_id"], code.hex(), error, error_by_label[r["label"]], digest)
        for r, (code, error) in zip(rows, codes)
    ]
    assert_rows(queries.vector_codes(spark, str(tmp_path)), expected)
