import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from semgraph.model import Graph
from semgraph.operators.graph import components, pagerank, similar_pairs
from semgraph.operators.graph.communities import communities
from semgraph.plans import graph_analytics
from semgraph.plans.sql import load_statements
from semgraph.sources.tables import from_rows
from semgraph.sources.versions import VersionedFolder
from tests.brute_force import GraphModel
from tests.comparison import assert_same_table, run_statement
from tests.tables import read_table_rows, write_tables


def exact_pagerank(model):
    rank_by_node = {}
    for db_id in {
        node.db_id for node in model.nodes.values() if node.label == "Entity"
    }:
        keys = [
            n.node_key
            for n in model.nodes.values()
            if (n.db_id, n.label) == (db_id, "Entity")
        ]
        transitions = np.zeros((len(keys), len(keys)))
        for edge in (e for e in model.entity_edges() if e.db_id == db_id):
            transitions[keys.index(edge.dst), keys.index(edge.src)] += 1
        transitions[:, transitions.sum(axis=0) == 0] = 1
        ranks = np.full(len(keys), 1 / len(keys))
        for _ in range(200):
            ranks = 0.15 / len(keys) + 0.85 * transitions @ (
                ranks / transitions.sum(axis=0)
            )
        rank_by_node |= dict(zip(keys, ranks))
    return rank_by_node


def assert_pagerank(spark, input_dir):
    rows = graph_analytics.entity_pagerank(spark, input_dir).collect()
    expected = exact_pagerank(GraphModel.load(input_dir))
    assert len(rows) == len(expected)
    assert {row.node_key: row.pagerank for row in rows} == pytest.approx(
        expected, rel=0.008
    )


def test_pagerank_approximates_fixed_point(spark, sample):
    assert_pagerank(spark, sample)


def test_pagerank_converges_across_blocks(spark, awkward, monkeypatch):
    monkeypatch.setattr(pagerank, "BLOCK_EDGES", 20)
    assert_pagerank(spark, awkward)


@pytest.mark.parametrize("name", ["connected_components", "reporting_closure"])
def test_long_chains_and_cycles(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(components, "BLOCK_EDGES", 8)
    edge_pairs = [(key, key + 1) for key in range(90) if key not in (59, 79, 80)] + [
        (79, 60),
        (80, 80),
    ]
    random.Random(1).shuffle(edge_pairs)
    nodes = [{"node_key": key, "db_id": "d", "label": "Entity"} for key in range(93)]
    edges = [
        {"edge_key": key, "db_id": "d", "src": src, "dst": dst, "label": "REPORTS_TO"}
        for key, (src, dst) in enumerate(edge_pairs)
    ]
    input_dir = write_tables(tmp_path, kg_nodes=nodes, kg_edges=edges)
    result = getattr(graph_analytics, name)(spark, input_dir).toArrow()
    assert_same_table(result, run_statement(load_statements()[name], input_dir))


def test_similar_pairs_when_all_vertices_are_hubs(
    spark, sample, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(similar_pairs, "PART_ROWS", 2)
    result = graph_analytics.similar_entity_pairs(spark, sample).toArrow()
    assert_same_table(
        result, run_statement(load_statements()["similar_entity_pairs"], sample)
    )


def test_communities_have_high_modularity_and_stay_within_components(spark, sample):
    rows_by_node = {
        row.node_key: row
        for row in graph_analytics.entity_communities(spark, sample).collect()
    }
    members_by_community = defaultdict(list)
    for entity in run_statement(
        load_statements()["connected_components"], sample
    ).to_pylist():
        members_by_community[rows_by_node[entity["node_key"]].community].append(entity)
    for community, members in members_by_community.items():
        assert community == min(member["node_key"] for member in members)
        assert len({member["component"] for member in members}) == 1
        assert {rows_by_node[member["node_key"]]["size"] for member in members} == {
            len(members)
        }
    edges = GraphModel.load(sample).entity_edges()
    undirected_edges = {
        (min(e.src, e.dst), max(e.src, e.dst), e.db_id) for e in edges if e.src != e.dst
    }
    edge_counts = Counter(db_id for _, _, db_id in undirected_edges)
    undirected_edges = [
        edge for edge in undirected_edges if edge_counts[edge[2]] >= 300
    ]
    volumes = Counter(
        (rows_by_node[key].community, db_id)
        for *endpoints, db_id in undirected_edges
        for key in endpoints
    )
    internal_edges = sum(
        rows_by_node[a].community == rows_by_node[b].community
        for a, b, _ in undirected_edges
    )
    expected_internal_edges = sum(
        volume**2 / (4 * edge_counts[db_id]) for (_, db_id), volume in volumes.items()
    )
    assert (internal_edges - expected_internal_edges) / len(undirected_edges) >= 0.53


def test_community_detection_converges_to_cliques_per_namespace(spark):
    clique_edges = [(a, b) for a in range(48) for b in range(a) if a // 8 == b // 8]
    ring_edges = [(a, (a + 9) % 48) for a in range(0, 48, 8)]
    nodes = [
        {"node_key": -1 - key, "db_id": "ring", "label": "Entity"} for key in range(48)
    ]
    edges = [
        {"db_id": "ring", "src": -1 - a, "dst": -1 - b}
        for a, b in clique_edges + ring_edges
    ]
    graph = Graph(
        from_rows(spark, "kg_nodes", nodes), from_rows(spark, "kg_edges", edges)
    )
    actual = {row.node_key: row.community for row in communities(graph).collect()}
    assert actual == {-1 - key: -8 * (key // 8 + 1) for key in range(48)}


def test_reach_estimates_are_within_tolerance(spark, data_dir):
    model = GraphModel.load(data_dir)
    adjacency = model.steps()
    entities = [key for key, node in model.nodes.items() if node.label == "Entity"]
    estimates = {
        row[:2]: row.reach
        for row in graph_analytics.reach_estimate(spark, data_dir).collect()
    }
    assert len(estimates) == 3 * len(entities)
    reachable = defaultdict(set, {key: {key} for key in entities})
    for depth in (1, 2, 3):
        reachable = {
            k: reachable[k].union(*(reachable[n] for n in adjacency[k].values()))
            for k in model.nodes
        }
        expected = {key: len(reachable[key]) - 1 for key in entities}
        within_tolerance = [
            abs(estimates[key, depth] - expected[key]) <= max(2, expected[key] / 10)
            for key in entities
        ]
        assert np.mean(within_tolerance) >= 0.99
        assert all(
            estimates.get((key, depth - 1), 0) <= estimates[key, depth]
            for key in entities
        )
        assert all(estimates[key, depth] == 0 for key in entities if not adjacency[key])


def test_types_are_predicted_for_held_out_entities(spark, sample, tmp_path):
    rows = graph_analytics.entity_type_prediction(spark, sample, tmp_path).collect()
    assert {row.predicted for row in rows} <= {
        r.entity_type for r in rows if r.role == "train"
    }
    accuracy = np.mean(
        [row.predicted == row.entity_type for row in rows if row.role == "test"]
    )
    assert (
        VersionedFolder(spark, tmp_path).read("accuracy").first().accuracy
        == accuracy
        >= 0.85
    )


def test_predictions_are_null_without_training_examples(spark, awkward, tmp_path):
    nodes = [
        vars(node) | {"node_key": 5 * node.node_key}
        for node in read_table_rows(awkward, "kg_nodes")
    ]
    vectors = list(map(vars, read_table_rows(awkward, "kg_vectors")))
    input_dir = write_tables(tmp_path, kg_nodes=nodes, kg_vectors=vectors)
    rows = graph_analytics.entity_type_prediction(spark, input_dir).collect()
    assert {(row.role, row.predicted) for row in rows} == {
        ("test", None),
        ("unlabelled", None),
    }


def test_link_prediction_recovers_most_held_out_links(spark, sample, tmp_path):
    edges = [
        e for e in GraphModel.load(sample).entity_edges() if e.label == "WORKS_WITH"
    ]
    train_links, held_out_links = (
        {
            frozenset((e.src, e.dst))
            for e in edges
            if e.src != e.dst and (e.edge_key % 10 == 0) == is_held_out
        }
        for is_held_out in (False, True)
    )
    train_nodes = set().union(*train_links)
    held_out_links = {
        pair for pair in held_out_links - train_links if pair <= train_nodes
    }
    rows = sorted(graph_analytics.link_prediction(spark, sample, tmp_path).collect())
    assert rows == sorted(
        rows, key=lambda row: (row.node_key, -row.score, row.suggested_key)
    )
    predicted_links = {frozenset((row.node_key, row.suggested_key)) for row in rows}
    assert (
        all(len(pair & train_nodes) == 2 for pair in predicted_links)
        and not predicted_links & train_links
    )
    recall = len(held_out_links & predicted_links) / len(held_out_links)
    assert (
        VersionedFolder(spark, tmp_path).read("report").first().share == recall >= 0.7
    )
