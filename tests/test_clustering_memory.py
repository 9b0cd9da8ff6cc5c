import numpy as np
import pyarrow as pa
import pytest

from semgraph.functions.matrices import to_lists
from semgraph.operators.vector import clustering
from tests.usage import measure_peak_memory_mb, count_shuffled_records


@pytest.fixture(scope="module")
def block():
    values = np.random.default_rng(0).normal(size=(4096, 768)).astype(np.float32)
    ids = np.arange(len(values))
    return pa.table({"vector_id": ids, "embedding": to_lists(values), "draw": ids})


def test_clustering_does_not_upcast_entire_block(block):
    assert measure_peak_memory_mb(lambda: clustering._cluster_block(block, 0.97)) < 25


def test_cell_sums_do_not_upcast_entire_block(block):
    cells = pa.table(
        {"db_id": ["a", "a"], "cell": [0, 1], "centre": block["embedding"][:2]}
    )
    assert (
        measure_peak_memory_mb(lambda: clustering._compute_block_sums(block, cells))
        < 10
    )


def test_sorting_by_cell_does_not_copy_entire_block(block):
    members = block.append_column("cell", pa.array(np.arange(len(block)) % 7))
    baseline_bytes = pa.total_allocated_bytes()
    ordered_ids = []
    for batch in clustering._iter_batches_by_cell(members):
        assert pa.total_allocated_bytes() - baseline_bytes < block.nbytes / 4
        ordered_ids += batch["vector_id"].to_pylist()
    assert ordered_ids == sorted(range(len(block)), key=lambda id_: id_ % 7)


def test_task_aggregates_blocks_in_single_python_worker(spark, monkeypatch, capsys):
    monkeypatch.setattr(clustering, "BLOCK_ROWS", 10)
    monkeypatch.setattr(clustering, "materialize", lambda df: df)
    one_hot_expr = "array(float(1 - id % 2), float(id % 2))"
    vectors = spark.range(0, 100, 1, 2).selectExpr(
        "'a' db_id", "id vector_id", f"{one_hot_expr} embedding"
    )
    cells = spark.range(2).selectExpr(
        "'a' AS db_id", "int(id) AS cell", f"{one_hot_expr} AS centre"
    )
    totals = clustering._compute_cell_totals(vectors, cells)
    totals.explain()
    assert (
        max(
            stage.count("InArrow")
            for stage in capsys.readouterr().out.split("Exchange")
        )
        == 1
    )
    assert count_shuffled_records(totals, "sums") == 2 * 2
    assert sorted(totals.collect()) == [
        ("a", 0, 50, 0, [50, 0]),
        ("a", 1, 50, 0, [0, 50]),
    ]
