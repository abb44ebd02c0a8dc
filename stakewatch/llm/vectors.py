"""Helpers for treating array columns as vectors and matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from stakewatch.llm.ragged import concat_ranges


def squared_norm(vector: Column) -> Column:
    """Return the squared L2 norm, or null if the vector or any component is null.

    NaN propagates to the result, and Spark sorts it above infinity.
    """
    return F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")
    )


def is_finite(vector: Column) -> Column:
    """Return true if the vector is non-null and every component is non-null and finite."""
    return F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf"))


def to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int, dtype) -> np.ndarray:
    """Convert vectors to a matrix with one row per vector, zero-padded to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    padded = np.zeros(len(lengths) * width, dtype)
    padded[concat_ranges(np.arange(len(lengths)) * width, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return padded.reshape(-1, width)


def row_products(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute the inner products of the given row pairs, in chunks that fit in the CPU cache."""
    products = np.empty(len(left_indices), left.dtype)
    chunk_size = max(1, 65_536 // left.shape[1])
    for start in range(0, len(left_indices), chunk_size):
        chunk = slice(start, start + chunk_size)
        products[chunk] = np.einsum(
            "ij,ij->i", left[left_indices[chunk]], right[right_indices[chunk]]
        )
    return products
