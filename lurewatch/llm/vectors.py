"""Helpers for embedding tables, which have a ``vec_id`` and an ``embedding`` (an array of floats or doubles)."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit


def select_id_and_vector(embeddings: DataFrame) -> DataFrame:
    """Select the two columns that vector operators use, dropping the rest to avoid column name collisions."""
    return embeddings.select(col("vec_id").cast("long").alias("vec_id"), "embedding")


def is_finite(vector_col: str) -> Column:
    """True unless the vector is null or has a null, NaN or infinite component."""
    return coalesce(forall(vector_col, lambda x: F.abs(x) < float("inf")), lit(False))


def to_padded_matrix(
    vectors: pa.Array, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padding shorter vectors to ``width``."""
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix
