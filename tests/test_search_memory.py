import json

import numpy as np
import pyarrow as pa

from semgraph.functions.containment import terms
from semgraph.functions.matrices import to_lists, normalize_rows
from semgraph.operators.blocks import Tiling
from semgraph.operators.vector import knn
from tests.usage import measure_peak_memory_mb


def test_search_does_not_upcast_entire_tile():
    embeddings = np.random.default_rng(0).normal(size=(4096, 768)).astype(np.float32)
    vectors = pa.table(
        {"vector_id": -np.arange(4096), "embedding": to_lists(embeddings)}
    )
    queries = pa.table({"k": np.full(4096, 3), "query_vector": to_lists(embeddings)})
    result = []
    assert (
        measure_peak_memory_mb(
            lambda: result.extend(knn._compute_tile_top_k(queries, vectors))
        )
        < 30
    )
    unit_vectors = normalize_rows(embeddings.astype(float))
    assert (
        result[1].reshape(-1, 3)[::64]
        == np.argsort(-unit_vectors[::64] @ unit_vectors.T)[:, :3]
    ).all()


def test_tile_emits_each_matched_embedding_once(spark, monkeypatch):
    tile_outputs, original_apply = [], Tiling.apply

    def apply_and_record(*args):
        tile_outputs.append(original_apply(*args))
        return tile_outputs[-1]

    monkeypatch.setattr(Tiling, "apply", apply_and_record)
    vectors_df = spark.range(5).selectExpr(
        "id AS vector_id", "array(1F, float(id)) AS embedding"
    )
    queries_df = spark.range(40).selectExpr(
        "id AS request_id",
        "2 AS k",
        "array(1F, 0F) AS query_vector",
        "id < 30 AS include_vector",
    )
    hits = knn.nearest(queries_df, vectors_df, keep=["embedding"], scope=[]).collect()
    assert {(hit.request_id, hit.vector_id): hit.embedding for hit in hits} == {
        (request_id, id_): [1, id_] if request_id < 30 else None
        for request_id in range(40)
        for id_ in range(2)
    }
    assert tile_outputs[0].count() == 2


def test_memory_is_bounded_when_probing_many_cells():
    embeddings = np.random.default_rng(0).normal(size=(2048, 16))
    ids = np.arange(2048)
    vectors = pa.table(
        {"vector_id": ids, "cell": ids % 64, "embedding": to_lists(embeddings)}
    )
    cells = to_lists(np.tile(np.arange(64), (2048, 1)))
    queries = pa.table(
        {"k": 1 + ids % 20, "query_vector": to_lists(embeddings), "cells": cells}
    )
    expected = knn._compute_tile_top_k(queries.drop_columns("cells"), vectors)
    result = []
    assert (
        measure_peak_memory_mb(
            lambda: result.extend(knn._compute_tile_top_k(queries, vectors))
        )
        < 8
    )
    assert np.array_equal(result, expected)


def test_distinct_filter_masks_use_one_bit_per_vector():
    ids = np.arange(6001)
    owners = [{"owner": f"o{id_}"} for id_ in ids]
    texts = [*map(json.dumps, owners)]
    term_lists = [[*terms(owner)] for owner in owners]
    embeddings = to_lists(np.ones((len(ids), 2)))
    vector_columns = {
        "vector_id": ids,
        "embedding": embeddings,
        "metadata": texts,
        "terms": term_lists,
    }
    query_columns = {
        "k": np.full(len(ids), 2),
        "query_vector": embeddings,
        "metadata_filter": texts,
    }
    vectors = pa.table(vector_columns | {"cell": ids % 50})
    queries = pa.table(query_columns | {"cells": to_lists(ids[:, None] % 50)})
    assert np.array_equal(knn._compute_tile_top_k(queries, vectors)[:2], [ids, ids])
    assert (
        measure_peak_memory_mb(lambda: knn._compute_tile_top_k(queries, vectors)) < 20
    )
