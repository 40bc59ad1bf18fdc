"""Vector columns: which rows can be compared, and their values as a matrix."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Rows of equally long lists without nulls as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.asarray(column.flatten()).reshape(len(column), -1)


def comparable(rows: DataFrame, column: str = "vector") -> DataFrame:
    """Rows whose vector has only finite components and as many as most such vectors (of ties, the longer)."""
    finite = F.forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN counts as larger
    some = rows.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite)
    common = some.groupBy(F.size(column).alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return some.where(F.size(column) == (common["n"] if common else 0))
