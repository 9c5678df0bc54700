"""Helpers for embedding vector columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, exists, forall, lit, size, struct, xxhash64

from gamelake.llm.support.arrays import flatten_lists, pad_lists


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether ``vector`` is non-null, non-zero and has only finite components."""
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def vector_key(*values: Column | str) -> Column:
    """Return a 128-bit hash key for a vector, since Spark is slow to sort and join on arrays."""
    return struct(
        *(xxhash64(lit(seed), *values).alias(f"half_{seed}") for seed in (1, 2))
    )


def get_max_dimension(df: DataFrame) -> int:
    return df.agg(F.max(size("vector"))).first()[0] or 1


def to_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Convert ``vectors`` to the rows of a float64 matrix, zero-padded to ``dimension``."""
    return pad_lists(*flatten_lists(vectors), dimension).astype(np.float64)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row by a power of two (an exact operation) so that squaring cannot overflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
