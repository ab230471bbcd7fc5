"""Shared utilities for the embedding operators."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_vector(vector_col: str) -> Column:
    """Return a Boolean column indicating whether a vector is non-null, nonzero and has only finite components."""
    is_finite = F.forall(vector_col, lambda component: F.abs(component) < math.inf)
    return F.coalesce(
        is_finite & F.exists(vector_col, lambda component: component != 0), F.lit(False)
    )


def iter_matrix_batches(
    vectors: pa.Array | pa.ChunkedArray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Batch valid vectors by dimension, yielding the row indices and a float64 matrix for each batch."""
    dimensions = pc.list_value_length(vectors).to_numpy()
    for dimension in np.unique(dimensions):
        indices = np.flatnonzero(dimensions == dimension)
        for batch_indices in np.split(
            indices, range(batch_size, len(indices), batch_size)
        ):
            yield batch_indices, pc.list_flatten(
                vectors.take(batch_indices)
            ).to_numpy().astype(float).reshape(len(batch_indices), dimension)


def random_rotation(size: int, rng: np.random.Generator) -> np.ndarray:
    """Sample an orthogonal matrix uniformly at random."""
    q, r = np.linalg.qr(rng.standard_normal((size, size)))
    return q * np.sign(np.diag(r))
