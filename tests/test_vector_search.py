import json
import math
import shutil
from collections import defaultdict

import numpy as np
import pytest

from semgraph.cli import jobs
from semgraph.operators import blocks
from semgraph.operators.vector import clustering, knn
from semgraph.operators.vector.index import VectorIndex, measure_recall
from semgraph.plans import hybrid, vector_reads
from semgraph.plans.sql import load_statements
from semgraph.sources.tables import Tables
from semgraph.sources.versions import VersionedFolder
from tests.brute_force import is_valid, rank_by_distance
from tests.comparison import assert_same_table, run_statement
from tests.models import limit
from tests.tables import read_ordered_calls, make_uuid, vector, write_tables


def group_by_namespace(vectors):
    grouped = defaultdict(list)
    for row in vectors:
        grouped[row.db_id].append(row)
    return grouped


def compute_exact_rankings(folder, vectors, filtered=False):
    """Return ``k`` and all candidates ranked by distance for each valid request."""
    by_namespace = group_by_namespace(vectors)
    return {
        r.request_id: (
            10 if r.k is None else min(max(r.k, 1), 200),
            rank_by_distance(
                r.query_vector,
                by_namespace[r.db_id],
                filtered and json.loads(r.metadata_filter or "{}"),
            ),
        )
        for r in read_ordered_calls(folder, "search_requests", "nearest")
        if is_valid(r.query_vector) and any(r.query_vector)
    }


def assert_good_approximation(rows, exact_rankings):
    """Assert full hit counts, exact scores in rank order and at least 95% recall, allowing ties."""
    hits_by_request = defaultdict(list)
    for request_id, rank, id_, score in sorted(rows):
        hits_by_request[request_id].append((score, id_))
        assert rank == len(hits_by_request[request_id])
    assert hits_by_request.keys() <= exact_rankings.keys()
    correct_count = 0
    for request_id, (k, candidates) in exact_rankings.items():
        hits = hits_by_request[request_id]
        assert hits == sorted(set(hits) & set(candidates)) and len(hits) == len(
            candidates[:k]
        )
        correct_count += sum(score <= candidates[len(hits) - 1][0] for score, _ in hits)
    assert correct_count >= 0.95 * len(rows) > 0


@pytest.mark.parametrize(
    "name", ["nearest_by_id", "nearest_as_of", "hybrid_filter_first"]
)
def test_blockwise_knn_matches_exact_search(
    spark, awkward, monkeypatch, nothing_is_small, name
):
    monkeypatch.setattr(knn, "BLOCK_ROWS", 5)
    result = jobs()[name](spark, awkward).toArrow()
    assert_same_table(result, run_statement(load_statements()[name], awkward))


@pytest.mark.parametrize(
    "name", ["nearest_by_id", "nearest_self_join", "hybrid_filter_first"]
)
def test_broadcast_queries_match_exact_search(
    spark, awkward, tmp_path, monkeypatch, name
):
    monkeypatch.setattr(blocks, "MANY_FILES", 0)
    data_dir = shutil.copytree(
        awkward, tmp_path / "in", ignore=shutil.ignore_patterns("kg_vectors*")
    )
    Tables(spark, awkward).vectors.repartition(4).write.parquet(
        f"{data_dir}/kg_vectors.parquet"
    )
    result = jobs()[name](spark, data_dir).toArrow()
    assert_same_table(result, run_statement(load_statements()[name], awkward))


def test_distances_tie_breaking_and_rejected_queries(spark, tmp_path):
    directions = [(1, 0), (0, 1), (1, 1), (-1, 0), (0, 0), (1e-30, 0), (3e38, 0)]
    vector_rows = [
        {"db_id": "d", "vector_id": make_uuid(n), "embedding": vector(*d)}
        for n, d in enumerate(directions)
    ]
    queries = [vector(2), vector(), [1.0], vector(math.inf), None]
    requests = [
        {"request_id": n, "db_id": "d", "op": "nearest", "query_vector": q}
        for n, q in enumerate(queries)
    ]
    data_dir = write_tables(
        tmp_path / "in", kg_vectors=vector_rows, search_requests=requests
    )
    hits = sorted(
        vector_reads.nearest_neighbors(spark, data_dir, tmp_path / "out").collect()
    )
    expected = [(0, 0.0), (5, 0.0), (6, 0.0), (2, 0.292893), (1, 1.0), (3, 2.0)]
    assert [(hit.vector_id, hit.score) for hit in hits] == [
        (make_uuid(n), d) for n, d in expected
    ]
    rejected = sorted(
        VersionedFolder(spark, tmp_path / "out").read("refused").collect()
    )
    assert [r.reason for r in rejected] == [
        "zero_vector",
        "bad_dim",
        "non_finite",
        "null_vector",
    ]


def test_approximate_hybrid_search_closely_matches_exact_search(spark, sample):
    exact = run_statement(load_statements()["hybrid_search"], sample).to_pylist()
    approximate = hybrid.hybrid_search_approx(spark, sample).collect()
    exact, approximate = (
        {
            (r["request_id"], r["vector_id"], r["score"], str(r["neighbor_keys"]))
            for r in rows
        }
        for rows in (exact, approximate)
    )
    assert len(exact & approximate) >= 0.95 * len(exact | approximate)


def test_duplicate_vectors_break_ties_by_smallest_id(spark):
    embeddings = [[1.0, 1.0, 1.0]] * 500 + np.random.default_rng(0).normal(
        size=(500, 3)
    ).tolist()
    rows = [("d", id_, embedding) for id_, embedding in enumerate(embeddings)]
    vectors_df = spark.createDataFrame(
        rows, "db_id string, vector_id int, embedding array<float>"
    )
    neighbors_df = (
        VectorIndex.build(vectors_df)
        .neighbor_table(k=200)
        .where("vector_id IN (0, 499)")
    )
    neighbor_ids = [row.neighbor_id for row in sorted(neighbors_df.collect())]
    assert neighbor_ids == [*range(1, 201), *range(200)]


@pytest.mark.parametrize("block_rows", [clustering.BLOCK_ROWS, 1000])
def test_recall_meets_threshold_on_unclustered_data(spark, monkeypatch, block_rows):
    monkeypatch.setattr(clustering, "BLOCK_ROWS", block_rows)
    embeddings = np.random.default_rng(0).normal(size=(3100, 48)).tolist()
    rows = [("d", id_, embedding) for id_, embedding in enumerate(embeddings)]
    rows = spark.createDataFrame(
        rows, "db_id string, vector_id int, embedding array<float>"
    )
    vectors_df = rows.where("vector_id >= 100")
    queries_df = rows.where("vector_id < 100").selectExpr(
        "db_id",
        "vector_id AS request_id",
        "embedding AS query_vector",
        "1 + vector_id % 40 AS k",
    )
    approximate_hits_df = VectorIndex.build(vectors_df).nearest(queries_df)
    recalls = measure_recall(
        knn.nearest(queries_df, vectors_df), approximate_hits_df
    ).collect()
    assert (
        0.94
        <= sum(row.found for row in recalls) / sum(row.expected for row in recalls)
        < 1
    )


def test_index_retains_rows_in_namespaces_with_only_zero_vectors(spark, monkeypatch):
    monkeypatch.setattr(clustering, "BLOCK_ROWS", 3)
    rows = [(db_id, id_, [0.0, 0.0]) for id_, db_id in enumerate("aaaaab")]
    vectors_df = spark.createDataFrame(
        rows, "db_id string, vector_id int, embedding array<float>"
    )
    index = VectorIndex.build(vectors_df)
    assert [row.cell for row in index.members.collect()] == [
        None
    ] * 6 and index.cells.isEmpty()


def test_candidates_support_large_k_on_duplicate_vectors(spark):
    vectors_df = spark.range(400).selectExpr(
        "'d' db_id", "id vector_id", "array(1F, 2F) embedding"
    )
    query_df = vectors_df.limit(1).selectExpr(
        "db_id", "1 request_id", "embedding query_vector", "300 k"
    )
    hits = (
        VectorIndex.build(vectors_df).candidates(query_df, by=["request_id"]).collect()
    )
    assert sorted(hit.vector_id for hit in hits) == [*range(300)]


def test_cells_are_independent_of_block_size_and_other_namespaces(spark, monkeypatch):
    embeddings = (
        np.random.default_rng(1).integers(-2, 3, (700, 5)).astype(float).tolist()
    )
    rows = [
        ("aaabbbc"[id_ % 7], id_, embedding) for id_, embedding in enumerate(embeddings)
    ]
    vectors_df = spark.createDataFrame(
        rows, "db_id string, vector_id int, embedding array<float>"
    )

    def collect_namespace_a_index(df):
        index = VectorIndex.build(df.coalesce(2))
        members_df = index.members.where("db_id = 'a'").select(
            "vector_id", "cell", "distance"
        )
        cells_df = index.cells.where("db_id = 'a'").select(
            "cell", "page", "size", "probes"
        )
        return sorted(members_df.collect()), sorted(cells_df.collect())

    baseline = collect_namespace_a_index(vectors_df.where("db_id = 'a'"))
    monkeypatch.setattr(clustering, "BLOCK_ROWS", 70)
    assert collect_namespace_a_index(vectors_df) == baseline
    monkeypatch.setattr(clustering, "CENTRE_BYTES", -1)
    assert collect_namespace_a_index(vectors_df.where("db_id != 'b'")) == baseline
