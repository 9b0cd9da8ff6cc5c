import pytest

from semgraph.model import Graph
from semgraph.operators.graph import changes
from semgraph.plans import graph_writes
from semgraph.sources.tables import Tables, from_rows
from semgraph.sources.versions import VersionedFolder
from tests.brute_force import GraphModel
from tests.tables import read_ordered_calls, read_table_rows

NODE_FIELDS = ["db_id", "label", "entity_id", "name", "description", "entity_type"]


def replay_into_model(input_dir, *ops):
    model = GraphModel.load(input_dir)
    namespaces = {row.db_id for row in read_table_rows(input_dir, "kg_spaces")}
    for call in read_ordered_calls(input_dir, "graph_changes", *ops):
        model.apply(call, namespaces)
    return model


def assert_same_vertices(rows, nodes, input_dir, fields=NODE_FIELDS):
    expected = {
        str(node.node_key): [getattr(node, name) for name in fields] for node in nodes
    }
    assert {row.ref: [row[name] for name in fields] for row in rows} == expected
    assert len({row.node_key for row in rows}) == len(rows) == len(expected)
    existing_keys = {node.node_key for node in read_table_rows(input_dir, "kg_nodes")}
    for row in rows:
        assert (
            row.node_key not in existing_keys
            if row.ref[0] == "c"
            else row.ref == str(row.node_key)
        )


def test_replayed_vertices_match_sequential_replay(spark, data_dir):
    rows = graph_writes.graph_log_replay_nodes(spark, data_dir).collect()
    assert_same_vertices(rows, replay_into_model(data_dir).nodes.values(), data_dir)


def test_replayed_edges_match_sequential_replay(spark, data_dir, tmp_path):
    rows = graph_writes.graph_log_replay_edges(spark, data_dir, tmp_path).collect()
    expected = [
        (str(e.edge_key).split()[0], str(e.src), str(e.dst), e.db_id, e.label, e.rel_id)
        + (sorted(e.props.items()),)
        for e in replay_into_model(data_dir).edges
    ]
    assert sorted(map(tuple, rows)) == sorted(expected)
    folder = VersionedFolder(spark, tmp_path)
    edges = folder.read("edges").collect()
    nodes = folder.read("nodes").collect()
    assert len({edge.edge_key for edge in edges}) == len(edges)
    assert {endpoint for e in edges for endpoint in (e.src, e.dst)} <= {
        node.node_key for node in nodes
    }
    assert "unknown_namespace" in {
        row.reason for row in folder.read("quarantine").collect()
    }


def test_entity_create_is_idempotent(spark, awkward, tmp_path):
    first, second = (
        graph_writes.entity_create(spark, awkward, tmp_path).collect() for _ in "12"
    )
    assert sorted(first) == sorted(second)
    assert_same_vertices(
        first, replay_into_model(awkward, "create_entity").nodes.values(), awkward
    )


def test_types_are_created_once(spark, awkward):
    rows = graph_writes.type_create(spark, awkward).collect()
    type_nodes = [
        n
        for n in replay_into_model(awkward, "create_type").nodes.values()
        if n.label == "kg_type"
    ]
    assert_same_vertices(rows, type_nodes, awkward, ["db_id", "name"])


def test_assign_types_is_idempotent(spark, awkward, nothing_is_small):
    tables = Tables(spark, awkward)
    calls_df = tables.calls("graph_changes", "assign_type")
    edges_df = changes.assign_types(tables.graph, calls_df).checkpoint()
    assert edges_df.count() == len(replay_into_model(awkward, "assign_type").edges)
    assert (
        changes.assign_types(Graph(tables.nodes, edges_df), calls_df).count()
        == edges_df.count()
    )


def test_type_is_reassigned_only_after_its_edge_is_deleted(spark):
    nodes = [
        {"node_key": 1, "db_id": "d", "label": "Entity", "entity_id": "e"},
        {"node_key": 2, "db_id": "d", "label": "kg_type", "name": "T"},
    ]
    type_edge = {
        "edge_key": 9,
        "db_id": "d",
        "src": 1,
        "dst": 2,
        "label": "HAS_TYPE",
        "rel_id": "r",
    }
    ops = [
        "assign_type",
        "delete_relationship",
        "assign_type",
        "delete_relationship",
        "assign_type",
    ]
    common_fields = {"db_id": "d", "entity_id": "e", "name": "T", "rel_id": "r"}
    calls_df = from_rows(
        spark,
        "graph_changes",
        [{"seq": n, "op": op, **common_fields} for n, op in enumerate(ops)],
    )
    graph = Graph(
        from_rows(spark, "kg_nodes", nodes), from_rows(spark, "kg_edges", [type_edge])
    )
    assert [
        edge.created_seq
        for edge in changes.replay_changes(graph, calls_df).edges.collect()
    ] == [2]


@pytest.mark.parametrize("op", ["delete_entity", "delete_relationship"])
def test_delete_report_matches_deleted_row_counts(spark, awkward, tmp_path, op):
    job = (
        graph_writes.entity_delete
        if op == "delete_entity"
        else graph_writes.relationship_delete
    )
    job(spark, awkward, tmp_path)
    report = dict(VersionedFolder(spark, tmp_path).read("report").collect())
    before = GraphModel.load(awkward)
    after = replay_into_model(awkward, op)
    assert report["edge"] == len(before.edges) - len(after.edges) > 0
    assert report.get("node", 0) == len(before.nodes) - len(after.nodes)


def test_every_relationship_call_is_applied_or_quarantined(spark, awkward, tmp_path):
    edges = graph_writes.relationship_create(spark, awkward, tmp_path).collect()
    applied_seqs = {int(edge.edge_ref[1:]) for edge in edges if edge.edge_ref[0] == "c"}
    quarantined = VersionedFolder(spark, tmp_path).read("quarantine").collect()
    calls = read_ordered_calls(awkward, "graph_changes", "create_relationship")
    assert sorted([*applied_seqs, *(row.seq for row in quarantined)]) == [
        call.seq for call in calls
    ]
    assert {"missing_relation", "unknown_source", "unknown_target"} <= {
        r.reason for r in quarantined
    }
