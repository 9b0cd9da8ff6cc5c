"""Test that downstream jobs can read job output and that rejected rows are saved with a reason."""

import pytest

from semgraph.cli import jobs
from semgraph.plans import (
    graph_reads,
    hybrid,
    namespaces,
    store,
    vector_reads,
    vector_writes,
)
from semgraph.sources.versions import VersionedFolder
from tests.tables import make_uuid, vector, write_tables


def log(sequence_column, *calls):
    return [
        {sequence_column: seq, "db_id": "d"} | call for seq, call in enumerate(calls)
    ]


def read_rejection_reasons(spark, path, table, key_column):
    return sorted(
        VersionedFolder(spark, path).read(table).select(key_column, "reason").collect()
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    valid_item = {"vector_id": make_uuid(1), "embedding": vector(0, 1)}
    invalid_fields = [
        {"embedding": [1.0]},
        {"embedding": vector(None)},
        {"vector_id": "x"},
        {"db_id": "e"},
    ]
    items = [
        {"op": op} | valid_item | f
        for op in ("upsert", "insert", "update")
        for f in [*invalid_fields, {}]
    ]
    base_request = {"op": "hybrid", "query_vector": vector(0, 1), "k": 1}
    return write_tables(
        tmp_path_factory.mktemp("store"),
        kg_spaces=[{"db_id": "d"}],
        kg_nodes=[
            {"node_key": 2**63 - 2, "db_id": "d", "label": "Entity", "entity_id": "old"}
        ],
        kg_vectors=[{"db_id": "d", "vector_id": make_uuid(0), "embedding": vector(1)}],
        vector_changes=log("seq", *items, {"op": "delete", "vector_id": make_uuid(0)}),
        graph_changes=log(
            "seq",
            {"op": "create_entity", "entity_id": make_uuid(1), "name": "new"},
            {
                "op": "create_relationship",
                "entity_id": make_uuid(1),
                "target_id": "old",
                "relation": "R",
            },
            {"op": "create_entity", "entity_id": "nameless"},
            {"op": "upsert_person", "entity_id": "x"},
            {
                "op": "upsert_person",
                "entity_id": make_uuid(1),
                "props": [{"key": "role", "value": "r"}],
            },
        ),
        graph_requests=log("request_id", {"op": "neighbors", "entity_id": "old"}),
        search_requests=log(
            "request_id",
            base_request | {"join_table": "people"},
            base_request | {"join_table": "others"},
            base_request | {"join_table": "a b"},
            base_request
            | {"join_table": "people", "conditions": [{"key": "age", "value": "1"}]},
            base_request | {"depth": 0},
            base_request | {"query_vector": vector()},
            {"op": "hybrid", "source_id": make_uuid(9)},
            {"op": "hybrid"},
        ),
    )


def test_standalone_jobs_read_updated_store(spark, folder, tmp_path):
    for _ in range(2):
        assert store.store_update(spark, folder, tmp_path).collect() == [("d", 2, 1, 1)]
    hit = hybrid.hybrid_search(spark, [tmp_path, folder]).first()
    assert (hit.vector_id, hit.role, hit.neighbor_keys) == (
        make_uuid(1),
        "r",
        [2**63 - 2],
    )
    assert graph_reads.graph_neighbors(spark, [tmp_path, folder]).first().name == "new"
    assert read_rejection_reasons(spark, tmp_path, "refused_calls", "seq") == [
        (2, "missing_name")
    ]
    assert read_rejection_reasons(spark, tmp_path, "refused_people", "seq") == [
        (3, "bad_id")
    ]
    assert len(read_rejection_reasons(spark, tmp_path, "refused_items", "seq")) == 12


def test_writes_apply_incrementally_to_saved_store(spark, folder, tmp_path):
    snapshot_dir = tmp_path / "saved"
    updated_dir = tmp_path / "changed"
    for _ in range(2):
        namespaces.namespace_save_and_load(spark, folder, snapshot_dir)
    input_dirs = [updated_dir, snapshot_dir, folder]
    counts = []
    for write_job in (vector_writes.vector_batch_upsert, vector_writes.vector_delete):
        write_job(spark, input_dirs, updated_dir)
        counts.append(vector_reads.vector_stats(spark, input_dirs).first().vectors)
    assert counts == [2, 1]


@pytest.mark.parametrize(
    "name, first, count",
    [
        ("vector_batch_upsert", 0, 4),
        ("vector_batch_insert", 5, 4),
        ("vector_update", 10, 3),
    ],
)
def test_invalid_items_are_quarantined(spark, folder, tmp_path, name, first, count):
    jobs()[name](spark, folder, tmp_path)
    expected = ["bad_dim", "null_element", "bad_id", "unknown_namespace"][:count]
    assert read_rejection_reasons(spark, tmp_path, "quarantine", "seq") == [
        *enumerate(expected, first)
    ]


def test_invalid_hybrid_requests_are_rejected_with_reasons(spark, folder, tmp_path):
    hybrid.hybrid_search(spark, folder, tmp_path)
    expected = "unknown_table bad_table_name unknown_column bad_depth zero_vector unknown_source"
    assert read_rejection_reasons(spark, tmp_path, "refused", "request_id") == [
        *enumerate([*expected.split(), "no_query"], 1)
    ]
