"""Helpers to validate embeddings, convert them to NumPy matrices and normalise them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellcast.llm.execution import quoted_col


def select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Select ``id`` and ``vector`` from rows with a non-null id and a non-zero vector whose values are all finite."""
    all_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return df.select(
        quoted_col(id_col).cast("long").alias("id"),
        quoted_col(vector_col).alias("vector"),
    ).where(f"id IS NOT NULL AND {all_finite} AND exists(vector, x -> x != 0)")


def to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Convert vectors to a float64 matrix with one row per vector, zero-padding shorter vectors."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    values = list_array.flatten().to_numpy()
    if len(values) == len(list_array) * dimensions:
        return values.astype(np.float64).reshape(len(list_array), dimensions)
    matrix = np.zeros((len(list_array), dimensions))
    matrix[np.arange(dimensions) < list_array.value_lengths().to_numpy()[:, None]] = (
        values
    )
    return matrix


def l2_normalise(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding overflow and underflow for very large or very small components."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.sqrt(np.einsum("ij,ij->i", scaled, scaled))[:, None]
