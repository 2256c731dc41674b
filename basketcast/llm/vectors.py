"""Embedding vectors as whole numbers, so that results are exact and the same on every machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 256


def _finite(x: Column) -> Column:
    # NaN is larger than any number here.
    return x.isNotNull() & (F.abs(x) < F.lit(float("inf")))


def whole_vectors(vectors: DataFrame, *columns: str) -> DataFrame:
    """The ``columns`` and ``v``, the components as floor(256 * x).

    Rows are left out whose embedding is null, empty or holds null or non-finite components.  The other
    vectors have the same length.  Sums of products are exact for components up to 65,536.
    """
    x = F.col("embedding").cast("array<double>")
    usable = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(F.forall(x, _finite))
    return usable.select(*columns, F.transform(x, lambda c: F.floor(c * STEPS)).alias("v"))


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column as one row per vector."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 0))
