"""Approximate nearest neighbour search with randomly rotated one-bit quantization (Gao and Long, "RaBitQ", 2024).

Each vector is centred, randomly rotated and encoded as the signs of its components. Two scalars correct for the
quantization loss: its ``radius`` from the centroid, and the ``alignment`` of its direction with the code. Together they
give an unbiased estimate of the inner product with a query, and an error bound. Exact distances are computed only for
vectors that the bound cannot rule out of the current top k.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import SEED
from riskloom.llm.tables import deduplicate_by_id, checkpoint_table
from riskloom.llm.vectors import is_valid_vector, iter_matrix_batches, random_rotation

_ROWS_AT_ONCE, _QUERIES_AT_ONCE = 4096, 256
_COMPONENTS_PER_BATCH = 1 << 20
_INITIAL_CANDIDATES_PER_NEIGHBOUR = 16
_ROUNDING_TOLERANCE = 1e-5


class _Quantizer:
    """Centroid and rotation for vectors of a given dimension. Codes are padded to a multiple of 64 bits."""

    def __init__(self, centroid: np.ndarray, seed: int):
        self.centre = centroid
        self.bits = -(-len(centroid) // 64) * 64
        self._rotation = random_rotation(self.bits, np.random.default_rng(seed))[
            : len(centroid)
        ]

    def polar(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's radius and rotated unit direction. A row at the centroid gets an arbitrary direction."""
        rotated = (matrix - self.centre) @ self._rotation
        radii = np.linalg.norm(rotated, axis=1)
        default_directions = np.full_like(rotated, self.bits**-0.5)
        return radii, np.divide(
            rotated, radii[:, None], out=default_directions, where=radii[:, None] > 0
        )

    def encode(self, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's packed sign bits, radius and alignment."""
        radii, directions = self.polar(matrix)
        return (
            np.packbits(directions > 0, axis=1),
            radii,
            np.abs(directions).sum(axis=1) / math.sqrt(self.bits),
        )

    def estimators(
        self, packed_codes: np.ndarray, alignments: np.ndarray, confidence: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return rows whose dot products with a query direction are unbiased cosine estimates, and error bounds."""
        signs = 2.0 * np.unpackbits(packed_codes).reshape(-1, self.bits) - 1
        error_bounds = confidence * np.sqrt(
            np.maximum(alignments**-2 - 1, 0) / (self.bits - 1)
        )
        return (signs / (alignments[:, None] * math.sqrt(self.bits))).astype(
            np.float32
        ), error_bounds


class _QuantizerCache(dict):
    """Lazily created quantizers, keyed by dimension. A dimension without a centroid is centred on the origin."""

    def __init__(self, centroids: Mapping[int, np.ndarray], seed: int):
        super().__init__()
        self._centres, self._seed = centroids, seed

    def __missing__(self, dimension: int) -> _Quantizer:
        return self.setdefault(
            dimension,
            _Quantizer(self._centres.get(dimension, np.zeros(dimension)), self._seed),
        )


class _TopKSearch:
    """Running top-k nearest neighbours for a batch of queries of the same dimension."""

    def __init__(
        self, ids: np.ndarray, matrix: np.ndarray, quantizer: _Quantizer, k: int
    ):
        self._ids, self._matrix, self._k = ids, matrix, k
        self._radii, directions = quantizer.polar(matrix)
        self._directions = directions.astype(np.float32)
        self._found = np.zeros((len(ids), k), np.int64)
        self._distances = np.full((len(ids), k), np.inf)

    def visit(
        self,
        ids: np.ndarray,
        matrix: np.ndarray,
        radii: np.ndarray,
        estimators: np.ndarray,
        error_bounds: np.ndarray,
    ) -> None:
        """Update the top k from a batch of indexed vectors, pruning by distance lower bound before reranking."""
        max_cosines = (
            np.minimum(self._directions @ estimators.T + error_bounds, 1)
            + _ROUNDING_TOLERANCE
        )
        min_sq_distances = (
            self._radii[:, None] ** 2
            + radii**2
            - 2 * np.outer(self._radii, radii) * max_cosines
        )
        is_candidate = self._ids[:, None] != ids
        if np.isinf(self._distances).any() and len(ids) > (
            num_initial := _INITIAL_CANDIDATES_PER_NEIGHBOUR * self._k
        ):
            # Rerank the most promising candidates first to establish a pruning threshold for the rest.
            rows = np.argpartition(min_sq_distances, num_initial, axis=1)[
                :, :num_initial
            ].ravel()
            queries = np.repeat(np.arange(len(self._ids)), num_initial)
            not_self = is_candidate[queries, rows]
            self._rerank(queries[not_self], rows[not_self], ids, matrix)
            is_candidate[queries, rows] = False
        thresholds = self._distances[:, -1:] ** 2 * (1 + _ROUNDING_TOLERANCE)
        self._rerank(
            *np.nonzero(is_candidate & (min_sq_distances <= thresholds)), ids, matrix
        )

    def _rerank(
        self, queries: np.ndarray, rows: np.ndarray, ids: np.ndarray, matrix: np.ndarray
    ) -> None:
        exact_distances = np.empty(len(rows))
        chunk_size = max(_COMPONENTS_PER_BATCH // matrix.shape[1], 1)
        for chunk in (
            slice(start, start + chunk_size)
            for start in range(0, len(rows), chunk_size)
        ):
            diffs = self._matrix[queries[chunk]] - matrix[rows[chunk]]
            exact_distances[chunk] = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))

        within_threshold = exact_distances <= self._distances[queries, -1]
        all_queries = np.arange(len(self._ids))
        queries = np.append(np.repeat(all_queries, self._k), queries[within_threshold])
        neighbour_ids = np.append(self._found, ids[rows[within_threshold]])
        distances = np.append(self._distances, exact_distances[within_threshold])
        order = np.lexsort((neighbour_ids, distances, queries))
        top_k = order[
            np.searchsorted(queries[order], all_queries)[:, None] + np.arange(self._k)
        ]
        self._found, self._distances = neighbour_ids[top_k], distances[top_k]

    def result(self) -> pa.RecordBatch:
        queries, ranks = np.nonzero(np.isfinite(self._distances))
        columns = [
            self._ids[queries],
            self._found[queries, ranks],
            self._distances[queries, ranks],
        ]
        return pa.record_batch(columns, ["query_id", "id", "score"])


def _encode(
    quantizers: _QuantizerCache, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, matrix in iter_matrix_batches(batch["vector"], _ROWS_AT_ONCE):
            packed_codes, radii, alignments = quantizers[matrix.shape[1]].encode(matrix)
            columns = [
                *batch.take(rows).columns,
                pa.array([code.tobytes() for code in packed_codes]),
                radii,
                alignments,
            ]
            yield pa.record_batch(
                columns, [*batch.column_names, "code", "radius", "alignment"]
            )


def _search_partition(
    quantizers: _QuantizerCache,
    queries: Broadcast,
    k: int,
    confidence: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Search one partition of the index for one broadcast block of queries."""
    searches_by_dim: dict[int, list[_TopKSearch]] = {}
    for rows, matrix in iter_matrix_batches(queries.value["vector"], _QUERIES_AT_ONCE):
        search = _TopKSearch(
            queries.value["id"].take(rows).to_numpy(),
            matrix,
            quantizers[matrix.shape[1]],
            k,
        )
        searches_by_dim.setdefault(matrix.shape[1], []).append(search)

    for batch in batches:
        for rows, matrix in iter_matrix_batches(batch["vector"], _ROWS_AT_ONCE):
            ids, radii, alignments = (
                batch[name].to_numpy()[rows] for name in ("id", "radius", "alignment")
            )
            packed_codes = np.frombuffer(
                b"".join(batch["code"].take(rows).to_pylist()), np.uint8
            )
            estimators, error_bounds = quantizers[matrix.shape[1]].estimators(
                packed_codes, alignments, confidence
            )
            for search in searches_by_dim.get(matrix.shape[1], []):
                search.visit(ids, matrix, radii, estimators, error_bounds)
    yield from (
        search.result() for searches in searches_by_dim.values() for search in searches
    )


def _select_valid_vectors(embeddings: DataFrame, key: str, vector: str) -> DataFrame:
    vectors = embeddings.select(
        F.col(key).cast("long").alias("id"), F.col(vector).alias("vector")
    )
    return deduplicate_by_id(vectors, "id", "vector").filter(is_valid_vector("vector"))


@dataclass(frozen=True)
class OneBitIndex:
    """A checkpointed table of ``id``, ``vector``, ``code``, ``radius`` and ``alignment``, with its quantizers.

    In both the index and the queries, rows are dropped if they lack an integer id or if the vector is null, zero or has
    a null or non-finite component. Duplicate ids keep the greatest vector. Other columns are not read. A query is only
    compared with vectors of the same dimension, and an empty table on either side yields no neighbours.
    """

    table: DataFrame
    quantizers: _QuantizerCache

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        key: str = "vec_id",
        vector: str = "embedding",
        centroid_sample_size: int = 4096,
        seed: int = SEED,
    ) -> OneBitIndex:
        """Encode every row. Only the centroid is estimated from a sample, of at most ``centroid_sample_size`` rows."""
        vectors = _select_valid_vectors(embeddings, key, vector)
        sample = (
            vectors.orderBy(F.xxhash64(F.lit(seed), "id"))
            .limit(centroid_sample_size)
            .toArrow()
        )
        centroids = {
            matrix.shape[1]: matrix.mean(axis=0)
            for _, matrix in iter_matrix_batches(sample["vector"], centroid_sample_size)
        }
        quantizers = _QuantizerCache(centroids, seed)
        schema = f"id long, vector {dict(vectors.dtypes)['vector']}, code binary, radius double, alignment double"
        return cls(
            checkpoint_table(vectors.mapInArrow(partial(_encode, quantizers), schema)),
            quantizers,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        key: str = "vec_id",
        vector: str = "embedding",
        confidence: float = 3.0,
        block_components: int = 1 << 22,
    ) -> DataFrame:
        """Return each query's ``k`` nearest neighbours: ``query_id``, ``rank``, the id and exact Euclidean ``score``.

        Self-matches are excluded, ties go to the smaller id, and a query has fewer rows if there are fewer candidates.
        ``confidence`` is the error bound in standard deviations: at 3, a true neighbour is missed with a probability of
        at most about 0.1%. Queries are broadcast in blocks of about ``block_components`` vector components, so the
        index is never shuffled, and each block's result is checkpointed before the next block starts.
        """
        valid_queries = checkpoint_table(_select_valid_vectors(queries, key, vector))
        num_blocks = max(
            math.ceil(
                (valid_queries.agg(F.sum(F.size("vector"))).first()[0] or 0)
                / block_components
            ),
            1,
        )

        def search_query_block(block: int) -> DataFrame:
            block_queries = valid_queries.filter(
                F.pmod(F.xxhash64("id"), F.lit(num_blocks)) == block
            )
            broadcast_queries = valid_queries.sparkSession.sparkContext.broadcast(
                block_queries.toArrow()
            )
            scan = partial(
                _search_partition, self.quantizers, broadcast_queries, k, confidence
            )
            block_candidates = checkpoint_table(
                self.table.mapInArrow(scan, "query_id long, id long, score double")
            )
            broadcast_queries.destroy()
            return block_candidates

        candidates = reduce(DataFrame.union, map(search_query_block, range(num_blocks)))
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy("score", "id")
        )
        return candidates.select(
            "query_id", rank.alias("rank"), F.col("id").alias(key), "score"
        ).filter(F.col("rank") <= k)
