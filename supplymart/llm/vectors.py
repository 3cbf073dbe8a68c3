"""Vectors of whole numbers, on which scores and distances are exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Products of smaller components add up to less than 64 bits over up to 127 dimensions.
COMPONENT_LIMIT = 1 << 28


def is_complete(vector: str) -> Column:
    """Whether a vector is there and has neither null nor non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.col(vector).isNotNull() & F.forall(vector, finite)


def whole_vector(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of each component; one that no 64-bit score could hold is an error."""
    scaled = lambda x: F.floor(x.cast("double") * scale)
    fits = lambda x: F.abs(x.cast("double") * scale) < COMPONENT_LIMIT
    too_large = F.raise_error(F.lit(f"a component times {scale} passes {COMPONENT_LIMIT}")).cast("int")
    return F.transform(vector, lambda x: F.when(fits(x), scaled(x).cast("int")).otherwise(too_large))


def matrix_of(column: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    """A list column as a matrix; shorter vectors are filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(sizes.max(initial=0))
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    matrix = np.zeros((len(sizes), width), dtype=np.int64)
    matrix[np.arange(width) < sizes[:, None]] = flat
    return matrix
