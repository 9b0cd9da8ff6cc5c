"""Test traversals on sparse random multigraphs, where trails and walks differ most."""

import random

import pytest

from semgraph.operators import blocks
from semgraph.operators.graph import landmarks, lookups, small_spaces, traversal, walks
from semgraph.operators.graph.saved import SavedGraph
from semgraph.plans import graph_reads, hybrid, streams
from semgraph.plans.sql import load_statements
from semgraph.sources.tables import Tables, from_rows
from semgraph.sources.versions import VersionedFolder
from tests.brute_force import (
    GraphModel,
    normalize_uuid,
    assert_is_trail,
    rank_by_distance,
    shortest_trail_length,
)
from tests.comparison import assert_same_table, run_statement
from tests.tables import (
    read_ordered_calls,
    read_table_rows,
    make_uuid,
    vector,
    write_tables,
)


@pytest.fixture(scope="module")
def multigraphs(spark, tmp_path_factory):
    rng = random.Random(3)
    nodes, edges, requests = [], [], []
    for db_id in map(str, range(60)):
        keys = range(len(nodes), len(nodes) + rng.randrange(2, 16))
        for key in keys:
            label = rng.choice(["Entity"] * 5 + ["kg_type"])
            id_ = str(rng.choice([key] * 7 + [rng.choice(keys)]))
            nodes.append(
                {"node_key": key, "db_id": db_id, "label": label, "entity_id": id_}
            )
        for _ in range(rng.randrange(len(keys), 3 * len(keys) // 2 + 1)):
            src, dst = (
                rng.sample(keys, 2) if rng.random() < 0.97 else [rng.choice(keys)] * 2
            )
            edge_fields = {"src": src, "dst": dst, "label": rng.choice("AAAB")}
            edges.append({"edge_key": len(edges), "db_id": db_id, **edge_fields})
        for op in ("neighbors", "paths", "paths", "similarity", "traverse", "subgraph"):
            for key in keys:
                other_ids = [str(key), str(rng.choice(keys))] * 5 + [None]
                ids = {"entity_id": str(key), "other_id": rng.choice(other_ids)}
                depth = rng.choice([1, 2, 3, 4, 5, 5])
                relation = rng.choice([None, "A"])
                params = {
                    "db_id": db_id,
                    "op": op,
                    "depth": depth,
                    "relation": relation,
                }
                requests.append({"request_id": len(requests)} | params | ids)
    data_dir = tmp_path_factory.mktemp("multigraphs")
    return write_tables(
        data_dir, kg_nodes=nodes, kg_edges=edges, graph_requests=requests
    )


def assert_shortest_paths(spark, data_dir, job=graph_reads.graph_paths):
    model = GraphModel.load(data_dir)
    adjacency = model.steps()
    rows = {row.request_id: row for row in job(spark, data_dir).collect()}
    for request in read_ordered_calls(data_dir, "graph_requests", "paths"):
        depth = 5 if request.depth is None else request.depth
        if not 1 <= depth <= 5:
            continue
        row = rows.pop(request.request_id)
        endpoints = [
            model.entities(request.db_id, id_)
            for id_ in (request.entity_id, request.other_id)
        ]
        assert row.hops == shortest_trail_length(adjacency, *endpoints, depth), request
        if row.hops is None:
            assert row.node_keys is row.edge_keys is row.ids is None
        else:
            assert_is_trail(adjacency, *endpoints, row.node_keys, row.edge_keys)
            assert len(row.edge_keys) == row.hops
            assert row.ids == [
                model.nodes[key].entity_id or str(key) for key in row.node_keys
            ]
    assert not rows


def assert_neighbors(spark, data_dir):
    model = GraphModel.load(data_dir)
    expected = [
        (r.request_id, *neighbor)
        for r in read_ordered_calls(data_dir, "graph_requests", "neighbors")
        for neighbor in model.neighbors(
            r.db_id, r.entity_id, r.depth, r.relation
        ).items()
    ]
    rows = graph_reads.graph_neighbors(spark, data_dir).collect()
    assert sorted((row.request_id, row.node_key, row.hops) for row in rows) == sorted(
        expected
    )


def test_neighbors_match_brute_force_trail_enumeration(
    spark, multigraphs, nothing_is_small
):
    assert_neighbors(spark, multigraphs)


@pytest.mark.parametrize(
    "max_edges, steps_at_once", [(10, 1), (1000, 64), (1000, 1 << 20)]
)
def test_neighbors_are_independent_of_namespace_size_threshold(
    spark, multigraphs, monkeypatch, max_edges, steps_at_once
):
    monkeypatch.setattr(small_spaces, "MAX_EDGES", max_edges)
    monkeypatch.setattr(small_spaces, "STEPS_AT_ONCE", steps_at_once)
    monkeypatch.setattr(small_spaces, "BLOCK_SEARCHES", 6)
    assert_neighbors(spark, multigraphs)


@pytest.mark.parametrize("max_edges", [-1, 1000])
def test_duplicate_edge_row_does_not_create_cycle(
    spark, tmp_path, monkeypatch, max_edges
):
    monkeypatch.setattr(small_spaces, "MAX_EDGES", max_edges)
    namespaces = ["repeated", "repeated", "parallel", "parallel", "edgeless"]
    edges = [(7, 0, 1), (7, 0, 1), (8, 2, 3), (9, 2, 3)]
    data_dir = write_tables(
        tmp_path,
        kg_nodes=[
            {
                "node_key": key,
                "db_id": db_id,
                "label": "Entity",
                "entity_id": str(key % 2),
            }
            for key, db_id in enumerate(namespaces)
        ],
        kg_edges=[
            {
                "edge_key": key,
                "db_id": namespaces[src],
                "src": src,
                "dst": dst,
                "label": "A",
            }
            for key, src, dst in edges
        ],
        graph_requests=[
            {
                "request_id": n,
                "db_id": db_id,
                "op": "neighbors",
                "entity_id": "0",
                "depth": 4,
            }
            for n, db_id in enumerate(
                ["repeated", "parallel", "edgeless", "unknown", None]
            )
        ],
    )
    neighbors_df = graph_reads.graph_neighbors(spark, data_dir).select(
        "request_id", "node_key", "hops"
    )
    assert sorted(neighbors_df.collect()) == [(0, 1, 1), (1, 2, 2), (1, 3, 1)]


def test_landmarks_preserve_neighbors(spark, multigraphs, small_landmarks):
    assert_neighbors(spark, multigraphs)


@pytest.mark.parametrize("max_edges", [-1, 1000])
def test_copies_only_edges_eligible_for_deep_traversals(
    spark, multigraphs, monkeypatch, max_edges
):
    edge_dfs = []
    original_allowed_edges = walks.allowed_edges

    def spy_allowed_edges(*args):
        edge_dfs.append(original_allowed_edges(*args))
        return edge_dfs[-1]

    monkeypatch.setattr(walks, "allowed_edges", spy_allowed_edges)
    monkeypatch.setattr(small_spaces, "allowed_edges", spy_allowed_edges)
    monkeypatch.setattr(small_spaces, "MAX_EDGES", max_edges)
    monkeypatch.setattr(traversal, "FEW_SEARCHES", 2)
    request_params = [("3", 1, None), ("4", 3, "B"), ("5", 4, "A"), ("5", 3, None)]
    requests = [
        {
            "request_id": n,
            "db_id": db_id,
            "entity_id": "0",
            "depth": depth,
            "relation": label,
        }
        | {"relations": label and [label]}
        for n, (db_id, depth, label) in enumerate(request_params)
    ]
    graph = Tables(spark, multigraphs).graph
    requests = from_rows(spark, "graph_requests", requests)
    traversal.neighbors(graph, requests)
    traversal.traverse(graph, requests)
    shallow_requests_df = (
        Tables(spark, multigraphs).calls("graph_requests").where("depth <= 2")
    )
    for traversal_fn in (
        traversal.traverse,
        traversal.subgraph_paths,
        traversal.extract_subgraphs,
    ):
        traversal_fn(
            graph,
            requests.where("request_id < 3") if max_edges < 0 else shallow_requests_df,
        )
    expected = sorted(
        graph.edges.where("db_id = '5' OR db_id = '4' AND label = 'B'").collect()
    )
    assert [sorted(df.select(graph.edges.columns).collect()) for df in edge_dfs] == [
        expected
    ] * 2


@pytest.mark.parametrize(
    "name",
    ["graph_traverse", "subgraph_paths", "subgraph_extract", "neighbor_similarity"],
)
def test_deep_traversals_through_split_hubs_match_sql(
    spark, multigraphs, nothing_is_small, name
):
    result = getattr(graph_reads, name)(spark, multigraphs).toArrow()
    assert_same_table(result, run_statement(load_statements()[name], multigraphs))


@pytest.mark.parametrize("max_edges", [-1, small_spaces.MAX_EDGES])
def test_paths_are_shortest_trails(spark, data_dir, monkeypatch, max_edges):
    monkeypatch.setattr(small_spaces, "MAX_EDGES", max_edges)
    assert_shortest_paths(spark, data_dir)


def test_long_paths_and_cycles(spark, multigraphs):
    assert_shortest_paths(spark, multigraphs)


def test_trails_are_independent_of_namespace_size_threshold(
    spark, multigraphs, monkeypatch
):
    monkeypatch.setattr(small_spaces, "STEPS_AT_ONCE", 64)
    monkeypatch.setattr(small_spaces, "BLOCK_SEARCHES", 6)
    results = []
    for max_edges in (-1, 10, 1000):
        monkeypatch.setattr(small_spaces, "MAX_EDGES", max_edges)
        results.append(sorted(graph_reads.graph_paths(spark, multigraphs).collect()))
    assert results[0] == results[1] == results[2]


def test_landmarks_preserve_shortest_path_lengths(spark, multigraphs, small_landmarks):
    assert_shortest_paths(spark, multigraphs)


def test_landmarks_preserve_neighbor_similarity(spark, multigraphs, small_landmarks):
    result = graph_reads.neighbor_similarity(spark, multigraphs).toArrow()
    assert_same_table(
        result, run_statement(load_statements()["neighbor_similarity"], multigraphs)
    )


def test_each_hub_is_expanded_once(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(small_spaces, "MAX_EDGES", -1)
    monkeypatch.setattr(landmarks, "MIN_DEGREE", 10)
    rng = random.Random(5)
    hubs = range(50)
    leaves = range(50, 650)
    edges = [(leaf, hub) for leaf in leaves for hub in {leaf % 50, rng.choice(hubs)}]
    data_dir = write_tables(
        tmp_path,
        kg_nodes=[
            {"node_key": key, "db_id": "d", "label": "Entity", "entity_id": str(key)}
            for key in (*hubs, *leaves)
        ],
        kg_edges=[
            {"edge_key": key, "db_id": "d", "src": src, "dst": dst, "label": "A"}
            for key, (src, dst) in enumerate(edges)
        ],
        graph_requests=[
            {
                "request_id": 2 * leaf + op_index,
                "db_id": "d",
                "op": op,
                "depth": 2 + leaf % 2,
            }
            | {"entity_id": str(leaf), "other_id": str(rng.choice(leaves))}
            for leaf in leaves
            for op_index, op in enumerate(["neighbors", "similarity"])
        ],
    )
    fully_expanded_seeds = []
    original_explore = landmarks.explore

    def spy_explore(seeds, steps, halt_at=None):
        if halt_at is None:
            fully_expanded_seeds.append(sorted(seed.node for seed in seeds.collect()))
        return original_explore(seeds, steps, halt_at=halt_at)

    monkeypatch.setattr(landmarks, "explore", spy_explore)
    for name in ("graph_neighbors", "neighbor_similarity"):
        result = getattr(graph_reads, name)(spark, data_dir).toArrow()
        assert_same_table(result, run_statement(load_statements()[name], data_dir))
    assert fully_expanded_seeds == [[*hubs]] * 2


def test_landmarks_preserve_neighborhood_search_results(spark, sample, small_landmarks):
    result = hybrid.neighborhood_vector_search(spark, sample).toArrow()
    assert_same_table(
        result, run_statement(load_statements()["neighborhood_vector_search"], sample)
    )


def test_neighborhood_search_excludes_zero_vectors(spark, tmp_path):
    keys = range(3)
    data_dir = write_tables(
        tmp_path,
        kg_nodes=[
            {"node_key": k, "db_id": "d", "label": "Entity", "entity_id": make_uuid(k)}
            for k in keys
        ],
        kg_edges=[
            {"edge_key": k, "db_id": "d", "src": 0, "dst": k, "label": "WORKS_WITH"}
            for k in keys
        ],
        kg_vectors=[
            {"db_id": "d", "vector_id": make_uuid(k), "embedding": vector(k)}
            for k in keys
        ],
        search_requests=[
            {"request_id": 1, "db_id": "d", "op": "by_id", "source_id": make_uuid(1)}
        ],
    )
    assert hybrid.neighborhood_vector_search(spark, data_dir).collect() == [
        (1, 1, make_uuid(2), 0.0, 2)
    ]


def test_hybrid_explain_paths_returns_shortest_trails(spark, data_dir):
    model = GraphModel.load(data_dir)
    vectors = read_table_rows(data_dir, "kg_vectors")
    adjacency = model.steps(lambda edge: edge.label != "HAS_TYPE")
    edges = {
        (frozenset((e.src, e.dst)), e.label)
        for e in model.edges
        if e.label != "HAS_TYPE"
    }
    rows = {
        row[:2]: row for row in hybrid.hybrid_explain_paths(spark, data_dir).collect()
    }
    for request in read_ordered_calls(data_dir, "search_requests", "by_id"):
        vectors_by_id = {v.vector_id: v for v in vectors if v.db_id == request.db_id}
        source = vectors_by_id.pop(normalize_uuid(request.source_id), None)
        hits = (
            rank_by_distance(source.embedding, vectors_by_id.values())
            if source and any(source.embedding)
            else []
        )
        k = 10 if request.k is None else min(max(request.k, 1), 200)
        for rank, hit in enumerate(hits[:k], 1):
            row = rows.pop((request.request_id, rank))
            endpoints = [
                model.entities(request.db_id, id_) for id_ in (source.vector_id, hit[1])
            ]
            assert (row.score, row.vector_id, row.hops) == (
                *hit,
                shortest_trail_length(adjacency, *endpoints, 3),
            )
            if row.hops:
                path_edges = map(frozenset, zip(row.node_keys, row.node_keys[1:]))
                assert (
                    row.node_keys[0] in endpoints[0]
                    and row.node_keys[row.hops] in endpoints[1]
                )
                assert set(zip(path_edges, row.labels, strict=True)) <= edges
    assert not rows


@pytest.mark.parametrize("as_if_large", [False, True])
def test_entity_find_applies_filters(spark, data_dir, monkeypatch, as_if_large):
    if as_if_large:
        monkeypatch.setattr(lookups, "PARTIAL_LIMIT", 0)
        monkeypatch.setattr(blocks, "MANY_FILES", 0)
    monkeypatch.setattr(lookups, "BLOCK_ROWS", 64)
    entities = [
        node for node in read_table_rows(data_dir, "kg_nodes") if node.label == "Entity"
    ]
    rows = graph_reads.entity_find(spark, data_dir).collect()
    for request in read_ordered_calls(data_dir, "graph_requests", "find_entities"):
        matches = {
            (e.node_key, e.entity_id, e.name, e.description, e.entity_type)
            for e in entities
            if e.db_id == request.db_id
            and request.name in (None, e.name)
            and request.entity_type in (None, e.entity_type)
            and (request.phrase is None or e.description is not None)
            and (request.phrase or "") in (e.description or "")
        }
        actual = [row for row in rows if row.request_id == request.request_id]
        limit = 50 if request.max_rows is None else max(request.max_rows, 0)
        assert sorted(row.slot for row in actual) == list(
            range(1, min(limit, len(matches)) + 1)
        )
        assert [row[2:] for row in sorted(actual)] == sorted(matches)[:limit]


@pytest.mark.parametrize("small_landmarks", [2], indirect=True)
def test_saved_graph_returns_same_results(
    spark, multigraphs, monkeypatch, small_landmarks
):
    monkeypatch.setattr("semgraph.operators.graph.saved.SHELF_STEPS", 2)
    graph = SavedGraph.save(VersionedFolder(spark), Tables(spark, multigraphs).graph)
    assert graph.runs and not graph.hubs.isEmpty()
    monkeypatch.setattr(Tables, "graph", graph)
    monkeypatch.setattr(
        walks.Steps, "follow", lambda *_: pytest.fail("an edge table was read")
    )
    assert_neighbors(spark, multigraphs)
    assert_shortest_paths(spark, multigraphs)
    expected = run_statement(load_statements()["neighbor_similarity"], multigraphs)
    assert_same_table(
        graph_reads.neighbor_similarity(spark, multigraphs).toArrow(), expected
    )


def test_streaming_paths_are_shortest_trails(spark, data_dir):
    assert_shortest_paths(spark, data_dir, streams.stream_graph_paths)
