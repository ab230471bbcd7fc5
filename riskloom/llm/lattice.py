"""Near-duplicate embedding detection using multi-probe locality-sensitive hashing (LSH) on the E8 lattice.

Each hash table projects a unit vector onto several groups of eight random directions, adds a random offset and quantizes
each group to its nearest lattice point. Those points identify the vector's cell. For each group, the cell across the
nearest of its 240 faces is also probed. Vectors that share a cell in any table are verified by cosine similarity.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import SEED
from riskloom.llm.exchange import to_records
from riskloom.llm.linking import (
    cluster_duplicates,
    find_shared_keys,
    assign_exact_duplicates,
)
from riskloom.llm.tables import deduplicate_by_id
from riskloom.llm.texts import combine_hashes
from riskloom.llm.vectors import is_valid_vector, iter_matrix_batches

# Projections are scaled so that two vectors exactly at the threshold differ by this much per lattice coordinate.
_SPREAD_AT_THRESHOLD = 0.09
_ROWS_PER_BATCH = 4096
_ROUNDING_TOLERANCE = 1e-12


def e8_roots() -> np.ndarray:
    """Return the 240 shortest lattice vectors. Each is the offset from a cell to its neighbour across one face."""
    axes = np.eye(8)
    signs = list(product((1, -1), repeat=2))
    integer_roots = [
        a * axes[i] + b * axes[j]
        for i, j in combinations(range(8), 2)
        for a, b in signs
    ]
    return np.array(
        [
            *integer_roots,
            *(
                coords
                for coords in product((0.5, -0.5), repeat=8)
                if math.prod(coords) > 0
            ),
        ]
    )


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Return each row's nearest E8 point: all integers or all half-integers, with an even sum (Conway and Sloane, 1982)."""

    def round_to_even_sum(targets: np.ndarray) -> np.ndarray:
        rounded = np.rint(targets)
        odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
        max_error_dims = np.abs(targets[odd_rows] - rounded[odd_rows]).argmax(axis=1)
        rounded[odd_rows, max_error_dims] += np.where(
            targets[odd_rows, max_error_dims] >= rounded[odd_rows, max_error_dims],
            1,
            -1,
        )
        return rounded

    integers = round_to_even_sum(points)
    half_integers = round_to_even_sum(points - 0.5) + 0.5
    is_integer_nearer = np.square(points - integers).sum(axis=1) <= np.square(
        points - half_integers
    ).sum(axis=1)
    return np.where(is_integer_nearer[:, None], integers, half_integers)


def _rescale_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two to avoid overflow when squaring. Cosine similarity is preserved exactly."""
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


@dataclass(frozen=True)
class LatticeHash:
    """E8 lattice LSH. More ``tables`` improve recall; more ``groups`` per table reduce collisions of unrelated vectors."""

    threshold: float = 0.98
    tables: int = 20
    groups: int = 4
    seed: int = SEED

    def cell_keys(self, matrix: np.ndarray) -> np.ndarray:
        """Return the keys of each row's own cell and probed cells in every hash table."""
        rng = np.random.default_rng([self.seed, matrix.shape[1]])
        roots = e8_roots()
        keys = []
        scaled = _rescale_rows(matrix)
        max_distance = math.sqrt(max(2 * (1 - self.threshold), _ROUNDING_TOLERANCE))
        scaled *= (
            _SPREAD_AT_THRESHOLD
            / max_distance
            / np.linalg.norm(scaled, axis=1, keepdims=True)
        )

        def hash_points(points: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
            doubled = (2 * points).astype(np.int64).view(np.uint64)
            return (doubled.reshape(len(matrix), self.groups, 8) * multipliers).sum(
                axis=2
            )

        for _ in range(self.tables):
            directions = rng.standard_normal((matrix.shape[1], 8 * self.groups))
            points = (scaled @ directions + rng.uniform(0, 2, 8 * self.groups)).reshape(
                -1, 8
            )
            multipliers = rng.integers(1 << 64, size=(self.groups, 8), dtype=np.uint64)
            centres = nearest_e8(points)
            nearest_faces = (
                (points - centres).astype(np.float32) @ roots.T.astype(np.float32)
            ).argmax(axis=1)
            # The hash is linear in the coordinates, so a neighbour's key is the base key plus the hash of its offset.
            base_keys = hash_points(centres, multipliers).sum(
                axis=1, keepdims=True
            ) + rng.integers(1 << 64, dtype=np.uint64)
            keys += [
                base_keys,
                base_keys + hash_points(roots[nearest_faces], multipliers),
            ]
        return np.hstack(keys)

    def cells(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        ids = batch["id"].to_numpy()
        label_hashes = batch["label_hash"].to_numpy().view(np.uint64)
        for rows, matrix in iter_matrix_batches(batch["vector"], _ROWS_PER_BATCH):
            keys = combine_hashes(label_hashes[rows, None], self.cell_keys(matrix))
            yield to_records(keys.ravel(), np.repeat(ids[rows], keys.shape[1]))

    def compare(
        self, tile: pa.Table, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        links = np.zeros((len(tile), len(tile)), bool)
        for rows, matrix in iter_matrix_batches(tile["vector"], len(tile)):
            scaled = _rescale_rows(matrix)
            norms = np.linalg.norm(scaled, axis=1)
            in_left = np.isin(rows, left)
            in_right = np.isin(rows, right)
            links[np.ix_(rows[in_left], rows[in_right])] = (
                scaled[in_left]
                @ scaled[in_right].T
                / np.outer(norms[in_left], norms[in_right])
                >= self.threshold
            )
        label_ids = pc.index_in(tile["label"], pc.unique(tile["label"])).to_numpy()
        return links[np.ix_(left, right)] & (label_ids[left, None] == label_ids[right])


def cluster_embeddings(
    embeddings: DataFrame,
    hashing: LatticeHash = LatticeHash(),
    key: str = "vec_id",
    vector: str = "embedding",
    label: str | None = "label",
) -> DataFrame:
    """Cluster near-duplicate embeddings, returning ``n_links``, ``component_id`` and ``kept`` per integer id.

    Vectors with the same ``label`` (if given) are linked when their double-precision cosine similarity is at least the
    threshold; identical vectors always are. There are no false positives. With the defaults, about one in 10,000 pairs
    exactly at the threshold is missed, and far fewer above it. ``component_id`` is the smallest id in the connected
    component, and ``kept`` flags the row with that id.

    Null or zero vectors, vectors with a null or non-finite component and rows with a null label are never linked, nor
    are vectors of different dimensions. Rows with a null id are dropped, and duplicate ids keep the greatest vector.
    Other columns are not read, and empty input returns no rows.
    """
    label_expr = F.col(label).cast("string") if label else F.lit("")
    vectors = embeddings.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).alias("vector"),
        label_expr.alias("label"),
    )
    vectors = deduplicate_by_id(vectors, "id", "vector", "label")
    is_valid = is_valid_vector("vector") & F.col("label").isNotNull()

    digest = F.struct(
        "label",
        F.xxhash64("vector"),
        F.xxhash64("label", "vector"),
        F.when(~is_valid, F.col("id")),
    )
    exact_duplicates = assign_exact_duplicates(
        vectors.select("id", F.size("vector").alias("size"), digest.alias("digest"))
    )
    valid_vectors = vectors.filter(is_valid)
    estimated_cells = exact_duplicates.count() * hashing.tables * (hashing.groups + 1)
    cells = find_shared_keys(
        valid_vectors.withColumn("label_hash", F.xxhash64("label")),
        hashing.cells,
        estimated_cells,
        exact_duplicates,
    )

    half_angle_hashing = replace(
        hashing, threshold=math.sqrt((1 + hashing.threshold) / 2) + _ROUNDING_TOLERANCE
    )
    clusters = cluster_duplicates(
        valid_vectors,
        cells,
        exact_duplicates,
        hashing.compare,
        half_angle_hashing.compare,
    )
    is_representative = F.col("id") == F.col("component_id")
    return clusters.select(
        F.col("id").alias(key),
        "n_links",
        "component_id",
        is_representative.alias("kept"),
    )
