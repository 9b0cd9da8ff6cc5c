import pytest

from semgraph import runtime
from semgraph.operators.graph import communities
from semgraph.operators.keyed import join_facts
from semgraph.plans import graph_analytics
from tests.usage import collect_shuffle_metrics


def test_small_namespaces_produce_same_communities_without_joins(
    spark, sample, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(communities, "_moves", lambda *_: pytest.fail("a sweep by joins"))
        blockwise_rows = graph_analytics.entity_communities(spark, sample).collect()
    monkeypatch.setattr(communities, "BLOCK_EDGES", 300)
    assert sorted(
        graph_analytics.entity_communities(spark, sample).collect()
    ) == sorted(blockwise_rows)


def test_facts_are_replicated_only_for_hot_keys(spark, monkeypatch):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", 100)
    skewed_df = spark.range(10_000).selectExpr(
        "IF(id < 5000, 0, id % 100) AS key", "id AS seq"
    )
    facts_df = spark.range(100).selectExpr("id AS key", "id * 2 AS fact")
    joined_df = join_facts(skewed_df.hint("merge"), facts_df, ["key"], spread_by="seq")
    assert (
        sum(
            records
            for columns, records in collect_shuffle_metrics(joined_df)
            if "seq" not in columns
        )
        <= 102
    )
    assert sorted(joined_df.collect()) == sorted(
        skewed_df.join(facts_df, "key").collect()
    )
