"""Product quantization of embeddings to one byte per subvector (Jegou, Douze and Schmid, 2011).

Vectors are scaled to integers and split into equal-length subvectors. Each subspace has a codebook, fitted on all
vectors with k-means (Lloyd's algorithm). All arithmetic is exact, so results do not depend on partitioning.

A vector is *valid* if it is not null and all its components are finite numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, asc_nulls_last, col, desc, forall, size

from nearkin.llm.arrays import binary_array, struct_array
from nearkin.llm.dual_tree import KdTree, assign_nearest
from nearkin.llm.workspace import workspace
from nearkin.plans.scratch import materialize

TREE_POINTS = 16_384


@dataclass(frozen=True)
class CodebookSettings:
    """Codebook training settings.

    Attributes:
        parts: Number of subvectors per vector, which is also the code length in bytes.
        entries: Number of centroids per codebook.
        rounds: Number of k-means iterations.
        scale: Fixed-point scale factor: a component x becomes the integer ``floor(scale * x)``.
    """

    parts: int = 8
    entries: int = 16
    rounds: int = 6
    scale: int = 4096

    def __post_init__(self) -> None:
        if not 1 <= self.entries <= 256 or min(self.parts, self.scale) < 1:
            raise ValueError("entries must be 1 to 256, and parts and scale at least 1")


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (``entries``), indexed by subspace, centroid and component, and scaled by ``scale``."""

    entries: np.ndarray
    scale: int

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct the approximate vector from its code."""
        return self.entries[np.arange(len(code)), list(code)].ravel() / self.scale


def fit_codebooks(
    vectors: DataFrame, settings: CodebookSettings = CodebookSettings()
) -> Codebooks:
    """Fit codebooks on every valid ``embedding``, initializing the centroids from those with the smallest ``vec_id``.

    Each iteration sets a centroid to the floored mean of its subvectors; an empty cluster keeps its centroid.
    Duplicate rows all count. Ties on id are broken by vector, and null ids sort last. The number of centroids is capped
    at the number of vectors, so empty input gives empty codebooks. If lengths differ, the most common one divisible by
    ``parts`` is used, the shorter on a tie. Components large enough to overflow the distances raise an error.

    The k-d trees are built once and materialized. Each iteration reads them and shuffles only per-task partial sums.
    """
    valid_vectors = _filter_finite_vectors(vectors.select("vec_id", "embedding"))
    length = size("embedding").alias("length")
    length_counts = (
        valid_vectors.filter((length > 0) & (length % settings.parts == 0))
        .groupBy(length)
        .count()
    )
    most_common = length_counts.orderBy(desc("count"), "length").first()
    if most_common is None:
        return Codebooks(np.zeros((settings.parts, 0, 0), np.int64), settings.scale)
    valid_vectors = valid_vectors.filter(length == most_common.length)
    seed_rows = (
        valid_vectors.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(settings.entries)
        .collect()
    )
    centroids = _to_subvectors(
        pa.array([row.embedding for row in seed_rows]), settings.parts, settings.scale
    )

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for column in _blocks(batch["embedding"] for batch in batches):
            for subspace, points in enumerate(
                _to_subvectors(column, settings.parts, settings.scale)
            ):
                yield pa.record_batch(
                    {"part": [subspace], "tree": [KdTree.of(points).to_bytes()]}
                )

    with workspace(vectors.sparkSession):
        trees = materialize(
            valid_vectors.select("embedding").mapInArrow(
                build_trees, "part long, tree binary"
            )
        )
        for _ in range(settings.rounds):
            centroids = _update_centroids(centroids, trees)
    return Codebooks(centroids, settings.scale)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code``, each subvector's nearest centroid index as a byte, and ``error``, the sum of squared distances.

    Ties go to the lower index. Rows whose ``embedding`` is invalid or does not match the codebooks' length are dropped.
    Other rows keep their columns, except that any existing ``code`` or ``error`` is replaced. Requires no shuffle.
    """
    n_subspaces, _, subspace_dim = codebooks.entries.shape

    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in _blocks(columns):
            codes = np.zeros((len(column), n_subspaces), np.uint8)
            errors = np.zeros(len(column), np.int64)
            for subspace, points in enumerate(
                _to_subvectors(column, n_subspaces, codebooks.scale)
            ):
                codes[:, subspace] = assign_nearest(
                    KdTree.of(points), codebooks.entries[subspace]
                ).nearest
                errors += np.square(
                    points - codebooks.entries[subspace, codes[:, subspace]]
                ).sum(axis=1)
            packed = binary_array(
                codes.ravel(), np.arange(len(column) + 1) * n_subspaces
            )
            yield struct_array(code=packed.cast(pa.binary()), error=errors)

    valid_vectors = _filter_finite_vectors(vectors).filter(
        (size("embedding") == n_subspaces * subspace_dim) & (size("embedding") > 0)
    )
    encoded = valid_vectors.withColumn(
        "_coded", arrow_udf(encode, "code binary, error long")("embedding")
    )
    return encoded.drop("code", "error").select("*", "_coded.*").drop("_coded")


def _filter_finite_vectors(vectors: DataFrame) -> DataFrame:
    return vectors.filter(
        forall("embedding", lambda component: F.abs(component) < math.inf)
    )


def _blocks(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    return (
        column.slice(start, TREE_POINTS)
        for column in columns
        for start in range(0, len(column), TREE_POINTS)
    )


def _to_subvectors(column: pa.Array, n_subspaces: int, scale: int) -> np.ndarray:
    """Scale equal-length vectors to an integer array indexed by subspace, vector and component."""
    scaled = np.floor(column.flatten().to_numpy().astype(np.float64) * scale).reshape(
        len(column), -1
    )
    if np.abs(scaled).max() >= math.sqrt(2**60 / scaled.shape[1]):
        raise ValueError("squared distances would not fit 64 bits; use a smaller scale")
    return scaled.astype(np.int64).reshape(len(column), n_subspaces, -1).swapaxes(0, 1)


def _update_centroids(centroids: np.ndarray, trees: DataFrame) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    shape = (*centroids.shape[:2], centroids.shape[2] + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            for subspace, tree in zip(
                batch["part"].to_numpy(), batch["tree"], strict=True
            ):
                sums[subspace] += assign_nearest(
                    KdTree.from_bytes(tree.as_py()), centroids[subspace]
                ).sums
        yield pa.record_batch({"cell": np.arange(sums.size), "amount": sums.ravel()})

    cells = trees.mapInArrow(compute_partial_sums, "cell long, amount long").groupBy(
        "cell"
    )
    totals = sorted(cells.agg(F.sum(col("amount").cast("decimal(20, 0)"))).collect())
    sums, counts = np.split(
        np.array([int(total) for _, total in totals], object).reshape(shape),
        [-1],
        axis=2,
    )
    return np.where(counts > 0, sums // np.maximum(counts, 1), centroids).astype(
        np.int64
    )
