from types import SimpleNamespace

import pytest

from semgraph import runtime
from semgraph.cli import jobs
from semgraph.operators.vector.knn import nearest
from semgraph.plans.sql import load_statements
from semgraph.runtime import new_scratch_path, get_shared_folder
from semgraph.sources.tables import Tables, from_rows
from tests.awkward import QUIET
from tests.comparison import assert_same_table, run_statement
from tests.tables import vector


def make_fake_cluster_session(settings, checkpoint_dirs):
    """Return a stub cluster session that records ``setCheckpointDir`` paths in ``checkpoint_dirs``."""
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_intermediate_results_use_configured_checkpoint_dir():
    checkpoint_dirs = []
    session = make_fake_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared"}, checkpoint_dirs
    )
    assert new_scratch_path(session, "step").startswith("hdfs:///shared/")
    assert checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}, []))


def test_single_namespace_search_pushes_down_filter(
    spark, awkward, capsys, monkeypatch
):
    monkeypatch.setattr("semgraph.runtime.FEW_FILES", 0)
    query = {"request_id": 1, "db_id": QUIET, "query_vector": vector(1), "k": 3}
    hits_df = nearest(
        from_rows(spark, "search_requests", [query]), Tables(spark, awkward).vectors
    )
    hits_df.explain("formatted")
    plan = capsys.readouterr().out
    assert f"EqualTo(db_id,{QUIET})" in plan and "payload" not in plan


@pytest.mark.parametrize("name", ["graph_neighbors", "first_match_context"])
def test_key_pushdown_preserves_results(spark, awkward, monkeypatch, name):
    monkeypatch.setattr("semgraph.runtime.FEW_FILES", 0)
    result = jobs()[name](spark, awkward).toArrow()
    assert_same_table(result, run_statement(load_statements()[name], awkward))


@pytest.mark.parametrize("count", [0, 100])
def test_missing_observation_is_recomputed_from_checkpoint(spark, monkeypatch, count):
    def collect_metrics():
        df = spark.range(count).selectExpr("id", "string(id) AS name")
        measured = runtime.measure(df, "id < 10", highest="max(id)")
        return measured.size, measured.subsets, measured.metrics, measured.rows.count()

    def observe_and_discard(df, *args):
        original_observe(df, *args)
        return df

    expected = collect_metrics()
    dataframe_cls = type(spark.range(0))
    original_observe = dataframe_cls.observe
    monkeypatch.setattr(runtime, "OBSERVATION_SECONDS", 0.2)
    monkeypatch.setattr(dataframe_cls, "observe", observe_and_discard)
    assert collect_metrics() == expected


def test_string_arrays_are_sized_without_json_serialization(spark):
    df = spark.sql(
        "VALUES (array('abc', NULL, 'é')), (array()), (NULL) AS lists(labels)"
    )
    assert "to_json" not in runtime.row_size_expr(df)
    assert runtime.measure(df).size == 3 * 16 + 3 * 8 + 2 * 5
