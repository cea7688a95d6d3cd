"""What searches over vectors share: valid vectors, Arrow to numpy, and the final ranking."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def finite(vector: Column) -> Column:
    """Whether a vector is not null and free of null, NaN and infinite components."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")))
    return F.coalesce(fine, F.lit(False))


def matrix(column: pa.ChunkedArray, kind: type, width: int) -> np.ndarray:
    """Rows of a list column as a matrix; missing last components are 0."""
    lists = column.combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy(zero_copy_only=False)
    sizes = np.diff(offsets)
    if (sizes == width).all():
        return values[offsets[0] : offsets[-1]].reshape(-1, width).astype(kind)
    rows = np.zeros((len(sizes), width), kind)
    for row, (start, size) in enumerate(zip(offsets, sizes, strict=False)):
        rows[row, :size] = values[start : start + size]
    return rows


def nearest(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of each query_id, by score and then by smaller vec_id, with their rank."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
