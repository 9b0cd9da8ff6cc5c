from semgraph.plans.graph_writes import entity_merge
from semgraph.sources.versions import VersionedFolder
from tests.tables import write_tables


def test_merge_deduplicates_entities_and_edges_and_is_idempotent(
    spark, tmp_path, nothing_is_small
):
    def make_props(*pairs):
        return [{"key": key, "value": value} for key, value in pairs]

    nodes = [
        (1, "d", "Entity", "ada", None, "first"),
        (2, "d", "Entity", "ada", "Ada", "second"),
        (3, "d", "Entity", "ada", "Ada L.", None),
        (4, "d", "Entity", "ADA", None, None),
        (5, "d", "Memo", "ada", None, None),
        (6, "d", "Entity", None, None, None),
        (7, "d", "Entity", None, None, None),
        (8, "e", "Entity", "ada", None, None),
    ]
    edges = [
        (10, 2, 4, make_props(("b", None), ("a", "1"))),
        (11, 1, 4, make_props(("a", "1"), ("b", None))),
        (12, 3, 4, make_props(("a", "1"))),
        (13, 2, 3, None),
        (14, 1, 1, []),
        (15, 4, 3, make_props(("a", "1"))),
    ]
    node_columns = ["node_key", "db_id", "label", "entity_id", "name", "description"]
    edge_columns = ["edge_key", "src", "dst", "props"]
    input_dir = write_tables(
        tmp_path / "in",
        kg_nodes=[dict(zip(node_columns, row)) for row in nodes],
        kg_edges=[dict(zip(edge_columns, row), db_id="d", label="R") for row in edges],
    )

    def run_merge(*inputs):
        copy_counts = dict(
            entity_merge(spark, inputs, output_dir)
            .select("element_key", "copies")
            .collect()
        )
        tables = map(
            VersionedFolder(spark, output_dir).read, ("nodes", "edges", "redirects")
        )
        return copy_counts, *(sorted(table.collect()) for table in tables)

    output_dir = tmp_path / "out"
    copy_counts, merged_nodes, merged_edges, redirects = run_merge(input_dir)
    expected_entity = (1, "d", "Entity", "ada", "Ada", "first")
    assert [row[:6] for row in merged_nodes] == [expected_entity, *nodes[3:]]
    assert [(e.edge_key, e.src, e.dst, e.props) for e in merged_edges] == [
        (10, 1, 4, [("b", None), ("a", "1")]),
        (12, 1, 4, [("a", "1")]),
        (13, 1, 1, None),
        (15, 4, 1, [("a", "1")]),
    ]
    assert redirects == [
        ("edge", 11, 10),
        ("edge", 14, 13),
        ("node", 2, 1),
        ("node", 3, 1),
    ]
    assert {key: count for key, count in copy_counts.items() if count > 1} == {
        1: 3,
        10: 2,
        13: 2,
    }
    assert run_merge(output_dir, input_dir) == (
        dict.fromkeys(copy_counts, 1),
        merged_nodes,
        merged_edges,
        [],
    )
