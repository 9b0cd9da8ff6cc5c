import re
import shutil

import pytest

from semgraph import runtime
from semgraph.model import Graph
from semgraph.operators.graph import saved
from semgraph.operators.graph.saved import SavedGraph, SavedSteps
from semgraph.plans.graph_reads import PATH_STRING_EXPRS
from semgraph.plans.sql import load_statements
from semgraph.sources.tables import Tables, from_rows
from semgraph.sources.versions import VersionedFolder
from tests.comparison import assert_same_table, run_statement
from tests.usage import count_shuffled_records

LEAF_KEYS = range(2, 302)


@pytest.fixture(scope="module")
def star_folder(spark, tmp_path_factory):
    """Save a star graph whose hub, entity 0, has 300 leaves and an edge to type node 1."""
    path = tmp_path_factory.mktemp("star") / "it's saved"
    nodes = [
        {
            "node_key": k,
            "label": "kg_type" if k == 1 else "Entity",
            "entity_id": f"e{k}",
        }
        for k in (0, 1, *LEAF_KEYS)
    ]
    edges = [{"edge_key": k, "src": k, "dst": 0, "label": "IN"} for k in LEAF_KEYS]
    edges.append({"edge_key": 0, "src": 0, "dst": 1, "label": "HAS_TYPE"})
    tables = {"kg_nodes": nodes, "kg_edges": edges}
    graph = Graph(
        *(from_rows(spark, t, [r | {"db_id": "d"} for r in tables[t]]) for t in tables)
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(saved, "SHELF_STEPS", 20)
        SavedGraph.save(VersionedFolder(spark, path), graph)
    return path


@pytest.fixture(scope="module")
def star(spark, star_folder):
    return SavedGraph.open(VersionedFolder(spark, star_folder))


def traverse_one_hop(spark, graph, node, lane):
    frontier_df = spark.range(1).selectExpr(f"{node}L AS node", f"'{lane}' AS lane")
    return SavedSteps(graph).follow(runtime.measure(frontier_df))


def get_final_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("Initial Plan")[0]


def test_sharded_adjacency_lists_and_large_frontier_preserve_results(
    spark, awkward, monkeypatch, nothing_is_small
):
    monkeypatch.setattr(saved, "SHELF_STEPS", 1)
    tables = Tables(spark, awkward)
    graph = SavedGraph.save(VersionedFolder(spark), tables.graph)
    expected = run_statement(load_statements()["stream_graph_reads"], awkward)
    result_df = graph.surroundings(tables.calls("graph_requests")).selectExpr(
        "*", *PATH_STRING_EXPRS
    )
    assert graph.runs and not spark.catalog.listTables(pattern="semgraph_*")
    assert_same_table(result_df.select(expected.column_names).toArrow(), expected)


def test_single_request_is_served_from_saved_graph(star):
    rows = star.around("d", "e5", "subgraph", include_types=False).collect()
    assert len(rows) == 2 + len(LEAF_KEYS) - 1
    type_paths = [row for row in rows if "HAS_TYPE" in row.labels]
    assert type_paths == [
        (2, [5, 0], [5, 0], ["IN", "HAS_TYPE"], "e0", None, None, None)
    ]
    with pytest.raises(ValueError):
        star.around("d", "e5", "paths")


def test_hub_edges_are_split_across_shards(star):
    shard_sizes = star.steps.rows.where("tail = 0").groupBy("shelf").count().collect()
    assert (
        len(shard_sizes) == 1 + len(LEAF_KEYS) // 20
        and max(count for _, count in shard_sizes) < 40
    )


def test_single_node_hop_reads_only_the_bucket_for_its_label(
    spark, star, star_folder, tmp_path
):
    required_file = (
        star.steps.rows.where("shelf = 0").selectExpr("input_file_name()").first()[0]
    )
    copy_dir = shutil.copytree(star_folder, tmp_path / "copy")
    other_files = [
        file
        for file in copy_dir.glob("adjacency/*/steps/*.parquet")
        if file.name not in required_file
    ]
    for file in other_files:
        file.write_text("corrupted on purpose, made up for the test")
    hop_df = traverse_one_hop(
        spark, SavedGraph.open(VersionedFolder(spark, copy_dir)), 0, "=HAS_TYPE"
    )
    assert len(other_files) > runtime.FEW_FILES and [
        step.next for step in hop_df.collect()
    ] == [1]


def test_hop_does_not_shuffle_or_checkpoint_edges(
    spark, star, capsys, nothing_is_small
):
    hop_df = traverse_one_hop(spark, star, 0, "")
    operators = re.findall(r"- (?:\*\(\d+\) )?(\w+)", get_final_plan(hop_df, capsys))
    operators_above_scan = operators[
        operators.index("SortMergeJoin") + 1 : operators.index("FileScan")
    ]
    assert {*operators_above_scan} <= {"Sort", "Project", "Filter", "ColumnarToRow"}
    assert (
        all("/steps/" in name for name in hop_df.inputFiles()) and hop_df.inputFiles()
    )
    assert sorted(step.next for step in hop_df.collect()) == [1, *LEAF_KEYS]


def test_large_frontier_sorts_only_visited_edges(spark, star, capsys, nothing_is_small):
    frontier_df = spark.range(3000).selectExpr("id", "2 + id % 3 AS node", "'' AS lane")
    hop_df = SavedSteps(star).follow(runtime.measure(frontier_df))
    operators = re.findall(r"- (?:\*\(\d+\) )?(\w+)", get_final_plan(hop_df, capsys))
    operators_below_sort = operators[
        operators.index("Sort") : operators.index("FileScan")
    ]
    assert (
        "ShuffledHashJoin" in operators_below_sort
        and count_shuffled_records(hop_df, "edge_key") == 0
    )
    assert sorted((step.id, step.next) for step in hop_df.collect()) == [
        (n, 0) for n in range(3000)
    ]


def test_hot_key_rows_are_not_shuffled_to_their_shard(spark, star, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 1000)
    monkeypatch.setattr("semgraph.sources.shelves.CROWD", 100)
    skewed_df = spark.range(3000).selectExpr(
        "id", "IF(id < 400, nullif(id, 399), 0) AS vertex"
    )
    entities_df = star.only_entities(skewed_df, "vertex")
    assert count_shuffled_records(entities_df, "shelf") < 400
    assert sorted(row.id for row in entities_df.collect()) == [
        0,
        *LEAF_KEYS,
        *range(400, 3000),
    ]


def test_bucket_count_rounds_up_to_multiple_of_parallelism(spark, awkward, monkeypatch):
    graph = Tables(spark, awkward).graph
    folder = VersionedFolder(spark)
    cores = spark.sparkContext.defaultParallelism
    edges = [
        {"edge_key": key, "src": 0, "dst": key, "label": "IN"}
        for key in range(cores + 1)
    ]
    monkeypatch.setattr(saved, "BUCKET_EDGES", 1)
    saved_graph = SavedGraph.save(
        folder, Graph(graph.nodes, from_rows(spark, "kg_edges", edges))
    )
    assert saved_graph.steps.buckets == 2 * cores


def test_large_result_joins_vertex_records_without_shuffling_them(star, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 5000)
    result_df = star.around("d", "e0")
    assert count_shuffled_records(result_df, "description") == 0
    assert result_df.inputFiles() and all(
        "/vertices/" in name for name in result_df.inputFiles()
    )
    assert sorted(row.entity_id for row in result_df.collect()) == sorted(
        f"e{k}" for k in LEAF_KEYS
    )
