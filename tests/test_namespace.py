"""Tests for the Namespace API on a small graph with hand-computed expected results."""

import pytest

from semgraph.namespace import Namespace
from semgraph.operators.graph.patterns import Edge, Node
from semgraph.operators.hybrid import RelationalTable
from tests.tables import make_uuid

ADA = make_uuid(1)
BEN = make_uuid(2)
MILL = make_uuid(3)


@pytest.fixture(scope="module")
def team(spark):
    entities = {ADA: ("Ada", "Person"), BEN: ("Ben", "Person"), MILL: ("Mill", "Firm")}
    relationships = [
        (ADA, "WORKS_FOR", MILL),
        (BEN, "WORKS_FOR", MILL),
        (ADA, "WORKS_WITH", BEN),
    ]
    graph_changes = []
    for id_, (name, kind) in entities.items():
        graph_changes += [
            {"op": "create_type", "name": kind},
            {
                "op": "create_entity",
                "entity_id": id_,
                "name": name,
                "description": f"A {kind}",
            },
            {"op": "assign_type", "entity_id": id_, "name": kind},
        ]
    for source, relation, target in relationships:
        edge_fields = {"entity_id": source, "relation": relation, "target_id": target}
        graph_changes.append(
            {"op": "create_relationship", "props": {"since": 2020}, **edge_fields}
        )
    embeddings = {ADA: [1, 0], BEN: [1, 1], MILL: [-1, 0]}
    vector_changes = [
        {
            "op": "upsert",
            "vector_id": id_,
            "embedding": embeddings[id_],
            "metadata": {"kind": kind},
        }
        for id_, (_, kind) in entities.items()
    ]
    return (
        Namespace.create(spark, dim=2)
        .change_graph(graph_changes)
        .change_vectors(vector_changes)
    )


def collect_column(df, column):
    return [row[column] for row in df.collect()]


def test_lookups_and_counts(team):
    assert (
        collect_column(team.entity(ADA), "name") == ["Ada"]
        and team.entity("nobody").isEmpty()
    )
    assert sorted(collect_column(team.find_entities(phrase="Pers"), "name")) == [
        "Ada",
        "Ben",
    ]
    assert collect_column(team.types("Person"), "members") == [2]
    assert team.find_relationships(relation="WORKS_FOR").count() == 2
    assert collect_column(
        team.vector(BEN.upper(), include_vector=True), "embedding"
    ) == [[1.0, 1.0]]
    assert (
        team.stats().items()
        >= dict(nodes=5, edges=6, relationships=12, vectors=3).items()
    )
    assert ("edge", "HAS_TYPE", 3) in team.labels().collect()


def test_graph_traversals(team):
    assert collect_column(team.neighbors(ADA, relation="WORKS_WITH"), "name") == ["Ben"]
    neighbors = team.neighbors(ADA, depth=3).select("name", "hops").collect()
    assert dict(neighbors) == {"Ben": 1, "Mill": 1, "Ada": 3}
    assert collect_column(team.path(MILL, BEN), "ids") == [[MILL, BEN]]
    assert sorted(collect_column(team.traverse(ADA, 2, "out"), "end_id")) == [
        BEN,
        MILL,
        MILL,
    ]
    assert team.subgraph(ADA, 1, include_types=False).count() == 5
    assert team.similarity(ADA, BEN, depth=1) == pytest.approx(1 / 3)


def test_patterns_and_sql(team):
    cycles_df = team.match(
        Node("a", where="name = 'Ada'"), Edge("way", (), "both", 0, 3), Node("a")
    )
    assert sorted(map(len, collect_column(cycles_df, "way"))) == [0, 3, 3, 3, 3]
    query = "SELECT name FROM vertices WHERE name RLIKE '^.{3}$' OR name = :name ORDER BY name;"
    assert collect_column(team.sql(query, name="x' OR true --"), "name") == [
        "Ada",
        "Ben",
    ]
    with pytest.raises(ValueError, match="alternates"):
        team.match(Node("a"), Node("b"))


def test_vector_and_hybrid_search(spark, team):
    assert collect_column(team.nearest([2, 0]), "score") == [0.0, 0.292893, 2.0]
    assert collect_column(
        team.nearest(ADA, metadata_filter={"kind": "Person"}), "vector_id"
    ) == [BEN]
    desks = RelationalTable(
        spark.createDataFrame([(ADA, 1), (BEN, 2)], "id string, floor int")
    )
    assert team.hybrid(ADA, desks, {"floor": 2}, k=1).isEmpty()
    [hit] = team.hybrid(ADA, desks, {"floor": 2}, filter_first=True, k=1).collect()
    assert (hit.vector_id, hit.joined_row.floor, len(hit.neighbor_keys)) == (BEN, 2, 2)


def test_changes_do_not_mutate_original_namespace(team):
    rel_id = team.find_relationships(BEN, MILL).first().rel_id
    updated = team.change_graph(
        [
            {
                "op": "update_relationship",
                "rel_id": rel_id,
                "props": {"since": None, "role": "x"},
            },
            {"op": "update_entity", "entity_id": BEN, "props": {"type": "Staffer"}},
            {"op": "delete_entity", "entity_id": ADA},
        ]
    ).change_vectors([{"op": "delete", "vector_id": ADA}])
    assert collect_column(updated.relationship(rel_id), "props") == [[("role", "x")]]
    assert collect_column(updated.entity(BEN), "entity_type") == ["Staffer"]
    assert updated.stats().items() >= dict(nodes=4, edges=3, vectors=2).items()
    assert team.store.edges.count() == 6


def test_invalid_input_raises(team):
    with pytest.raises(ValueError, match="bad_dim at position 0"):
        team.change_vectors([{"op": "insert", "embedding": [1]}])
    with pytest.raises(ValueError, match="missing_name"):
        team.change_graph([{"op": "create_entity", "entity_id": "x"}])
    with pytest.raises(ValueError, match="no column nme"):
        team.change_graph([{"op": "create_type", "nme": "x"}])
    with pytest.raises(ValueError, match="zero_vector"):
        team.nearest([0, 0])
    with pytest.raises(ValueError, match="depth"):
        team.neighbors(ADA, depth=6)
    with pytest.raises(KeyError):
        Namespace.of(team.store, "elsewhere")
