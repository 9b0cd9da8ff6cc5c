import pytest

from semgraph.operators import link_prediction
from semgraph.plans import graph_analytics


def test_small_namespaces_produce_same_links_without_per_hop_shuffle(
    spark, sample, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(
            link_prediction, "sum_vectors", lambda *_, **__: pytest.fail("a shuffle")
        )
        blockwise_rows = graph_analytics.link_prediction(spark, sample).collect()
    monkeypatch.setattr(link_prediction, "BLOCK_LINKS", 200)
    assert sorted(graph_analytics.link_prediction(spark, sample).collect()) == sorted(
        blockwise_rows
    )
