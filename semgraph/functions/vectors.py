"""Validation and arithmetic for embedding columns.

Validation uses array functions that support Spark codegen. Arithmetic uses Arrow UDFs, because Spark
interprets the lambdas of ``zip_with`` and ``aggregate`` one element at a time.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, expr, when

from semgraph.functions.matrices import row_dots, row_norms, to_matrix, round_scores
from semgraph.model import DEFAULT_K, DIMENSION, MAX_K


def vector_validation_error(column: str, dim: int = DIMENSION) -> Column:
    """Return an error code for an invalid vector, or null if it has ``dim`` finite elements."""
    # array_contains returns null if nothing matches and an element is null. NaN sorts above infinity.
    return expr(f"""
        CASE WHEN {column} IS NULL THEN 'null_vector'
             WHEN size({column}) != {dim} THEN 'bad_dim'
             WHEN NOT array_contains({column}, float('-inf'))
                  AND array_max({column}) < float('inf') THEN NULL
             WHEN exists({column}, x -> x IS NULL) THEN 'null_element'
             ELSE 'non_finite' END""")


def is_nonzero(column: str) -> Column:
    return expr(f"array_max({column}) != 0 OR array_min({column}) != 0")


def query_validation_error(column: str, dim: int = DIMENSION) -> Column:
    """Return an error code for an invalid query vector, or null if it is valid and nonzero."""
    return coalesce(
        vector_validation_error(column, dim), when(~is_nonzero(column), "zero_vector")
    )


def clamped_k(column: str = "k") -> Column:
    """Clamp the requested hit count to ``[1, MAX_K]``, using ``DEFAULT_K`` when it is null."""
    return expr(f"least(greatest(coalesce({column}, {DEFAULT_K}), 1), {MAX_K})")


def norm(column: str, order: int = 2) -> Column:
    """Compute the vector norm in double precision: L2 by default, or L1 if ``order`` is 1."""

    def compute_norms(vectors: pa.Array) -> pa.Array:
        return pa.array(np.linalg.norm(to_matrix(vectors), order, axis=1))

    return arrow_udf(compute_norms, "double")(column)


def cosine_similarity(left: str, right: str) -> Column:
    """Compute cosine similarity to six decimals: null if a vector is null, else 0 if one is zero."""

    def compute_similarities(
        left_vectors: pa.Array, right_vectors: pa.Array
    ) -> pa.Array:
        both_valid = pc.and_(
            left_vectors.is_valid(), right_vectors.is_valid()
        ).to_numpy(zero_copy_only=False)
        a = to_matrix(left_vectors.filter(both_valid))
        b = to_matrix(right_vectors.filter(both_valid))
        norm_products = row_norms(a) * row_norms(b)
        result = np.zeros(len(both_valid))
        result[both_valid] = round_scores(
            row_dots(a, b) / np.where(norm_products > 0, norm_products, 1.0)
        )
        return pa.array(result, mask=~both_valid)

    return arrow_udf(compute_similarities, "double")(left, right)
