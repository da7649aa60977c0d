"""Validate Spark vector columns and convert them to matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null or non-finite components."""
    return F.forall(
        vector, lambda x: F.abs(x.cast("double")) < float("inf")
    ).eqNullSafe(True)


def as_matrix(
    vectors: pa.Array, dimension: int, dtype: type = np.float64
) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to `dimension`."""
    matrix = np.zeros((len(vectors), dimension), dtype)
    lengths = np.asarray(pc.list_value_length(vectors))
    matrix[np.arange(dimension) < lengths[:, None]] = np.asarray(vectors.flatten())
    return matrix
