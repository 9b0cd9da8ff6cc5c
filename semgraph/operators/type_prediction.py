"""Train and apply a classifier that predicts entity types from embeddings."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from semgraph.functions.matrices import (
    sum_by_label,
    to_lists,
    to_matrix,
    normalize_rows,
)
from semgraph.functions.vectors import is_nonzero
from semgraph.model import ENTITY_KEY
from semgraph.operators.blocks import BlockedInput, Tiling, combine_blocks, sum_vectors
from semgraph.operators.keyed import first_row_per_key
from semgraph.runtime import materialize

TRAINING_ROWS = 8192
BLOCK_ROWS = 1024


def join_entity_embeddings(nodes: DataFrame, vectors: DataFrame) -> DataFrame:
    """Inner join vertices to non-zero vectors with the same id, adding ``embedding``."""
    embeddings = vectors.where(is_nonzero("embedding")).selectExpr(
        "db_id", "vector_id AS entity_id", "embedding"
    )
    return nodes.join(embeddings.hint("merge"), ENTITY_KEY)


def fit_type_model(examples: DataFrame, reg_param: float = 1.0) -> DataFrame:
    """Fit a linear classifier and return one row of ``weights`` per ``entity_type``.

    Uses ridge regression on normalized embeddings, which is robust to label noise. A single pass
    computes the per-type sums and the Gram matrix, whose size depends only on the dimension.
    """

    def compute_moments(block: pa.Table) -> pa.Table:
        normalized = normalize_rows(to_matrix(block["embedding"]))
        types = block["entity_type"].combine_chunks().dictionary_encode()
        sums = sum_by_label(normalized, types.indices.to_numpy())[1]
        dim = normalized.shape[1]
        return pa.table(
            {
                "axis": pa.array([*range(dim), *[None] * len(sums)], pa.int32()),
                "entity_type": pa.array(
                    [None] * dim + types.dictionary.to_pylist(), pa.string()
                ),
                "weights": to_lists(np.vstack([normalized.T @ normalized, sums])),
            }
        )

    schema = "axis int, entity_type string, weights array<double>"
    blocks = BlockedInput(
        examples.select("node_key", "entity_type", "embedding"),
        "node_key",
        TRAINING_ROWS,
    )
    totals = materialize(
        sum_vectors(combine_blocks(blocks, [], compute_moments, schema), "weights")
    )

    def solve_ridge(sums: pa.Table, gram_rows: pa.Table) -> pa.Table:
        gram = to_matrix(gram_rows.sort_by("axis")["weights"])
        weights = np.linalg.solve(
            gram + reg_param * np.eye(len(gram)), to_matrix(sums["weights"]).T
        )
        return pa.table(
            {"entity_type": sums["entity_type"], "weights": to_lists(weights.T)}
        )

    type_blocks = BlockedInput(totals.where("axis IS NULL"), "entity_type", BLOCK_ROWS)
    tiling = Tiling(type_blocks, BlockedInput(totals.where("axis IS NOT NULL")))
    return tiling.apply(solve_ridge, "entity_type string, weights array<double>")


def predict_types(entities: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted``, the top-scoring type for each ``embedding``; null for an empty model."""

    def predict_block(block: pa.Table, model_block: pa.Table) -> pa.Table:
        model_block = model_block.sort_by("entity_type")
        scores = (
            normalize_rows(to_matrix(block["embedding"]))
            @ to_matrix(model_block["weights"]).T
        )
        predicted = model_block["entity_type"].take(scores.round(12).argmax(axis=1))
        return pa.table(
            {
                "node_key": block["node_key"],
                "predicted": predicted,
                "fit": scores.max(1),
            }
        )

    entity_blocks = BlockedInput(
        entities.select("node_key", "embedding"), "node_key", BLOCK_ROWS
    )
    tiling = Tiling(entity_blocks, BlockedInput(model, "entity_type", BLOCK_ROWS))
    scored = tiling.apply(
        predict_block, "node_key bigint, predicted string, fit double"
    )
    return entities.join(
        first_row_per_key(scored, ["node_key"], "fit DESC, predicted"),
        "node_key",
        "left",
    )
