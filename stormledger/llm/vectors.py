"""Utilities for embeddings as Spark columns and as NumPy matrices within a task.

An embeddings table has an integer `vec_id` column and an `embedding` column holding an array of floats or doubles.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows whose vector is non-empty and has no null or non-finite components."""
    vector = F.col("embedding")
    # Spark orders NaN above infinity, so the bounds check also excludes NaN.
    is_finite = (F.array_min(vector) > -math.inf) & (F.array_max(vector) < math.inf)
    vectors_df = embeddings.select(F.col("vec_id").cast("bigint"), vector)
    return vectors_df.filter(
        is_finite & ~F.exists(vector, lambda component: component.isNull())
    )


def compute_partition_count(num_rows: int, rows_per_partition: int) -> int:
    """Return the number of partitions needed for about `rows_per_partition` rows each, with a minimum of one."""
    if rows_per_partition < 1:
        raise ValueError(f"a part must hold at least one row, not {rows_per_partition}")
    return max(1, math.ceil(num_rows / rows_per_partition))


def assign_partition(num_partitions: int) -> Column:
    """Return a partition id for each row of a materialized table.

    The id depends on the row's storage position rather than its contents, so duplicate rows are distributed
    evenly and the assignment is deterministic across task retries.
    """
    return F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), F.lit(num_partitions)
    ).cast("int")


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(column), np.float64).reshape(len(column), -1)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two so its squares fit in float64. Cosine similarities are preserved exactly."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=1))


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / l2_norms(vectors)[:, None]


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise cosine similarity. Identical pairs give bit-identical results regardless of row position."""
    return (left * right).sum(axis=1) / (l2_norms(left) * l2_norms(right))
