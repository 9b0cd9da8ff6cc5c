import pytest

from semgraph.operators.graph import reachability
from semgraph.plans import graph_analytics
from tests.usage import collect_shuffle_metrics


def test_small_namespaces_shuffle_edges_once_and_never_shuffle_sketches(spark, sample):
    ((shuffled_columns, _),) = collect_shuffle_metrics(
        graph_analytics.reach_estimate(spark, sample)
    )
    assert "sketch" not in shuffled_columns


def test_join_strategy_for_large_namespaces_matches_local_estimates(
    spark, data_dir, monkeypatch
):
    def collect_estimates():
        return {
            r[:2]: r.reach
            for r in graph_analytics.reach_estimate(spark, data_dir).collect()
        }

    local_estimates = collect_estimates()
    monkeypatch.setattr(reachability, "BLOCK_LINKS", 50)
    # The two strategies may give slightly different estimates for a full sketch.
    assert collect_estimates() == pytest.approx(local_estimates, rel=0.05)
