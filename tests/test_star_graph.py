"""Data skew tests where nearly every row references the same namespace, hub, text and vector."""

import pytest
from pyspark.sql.functions import col, count

from semgraph.cli import jobs
from semgraph.operators.graph.traversal import with_neighbor_records
from semgraph.operators.namespaces import with_namespace_exists
from semgraph.plans.sql import load_statements
from semgraph.sources.tables import Tables
from tests.comparison import assert_same_table, run_statement
from tests.tables import make_uuid, vector, write_tables

LEAF_KEYS = range(2, 402)


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    def add_namespace(rows):
        return [row | {"db_id": "d"} for row in rows]

    keys = [0, 1, *LEAF_KEYS]
    response = {"status": 200, "response": str(vector(1))}
    texts = [None, "popular"]
    edges = [{"edge_key": k, "src": k, "dst": 0 if k else 1} for k in (0, *LEAF_KEYS)]
    return write_tables(
        tmp_path_factory.mktemp("star"),
        kg_spaces=add_namespace([{}]),
        kg_nodes=add_namespace(
            [
                {"node_key": k, "label": "Entity", "entity_id": make_uuid(k)}
                for k in keys
            ]
            + [{"node_key": -1, "label": "kg_type"}]
        ),
        kg_edges=add_namespace(edge | {"label": "REPORTS_TO"} for edge in edges),
        kg_vectors=add_namespace(
            {"vector_id": make_uuid(k), "embedding": vector(1, k)} for k in keys
        ),
        embed_calls=add_namespace(
            {"text_id": k, "content": texts[k % 2]} | response for k in keys
        ),
        documents=[{"doc_id": k, "text": texts[k % 2]} for k in keys],
    )


@pytest.fixture(autouse=True)
def everything_is_skewed(spark, nothing_is_small):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.mark.parametrize(
    "name", ["reporting_closure", "relationship_cosine", "embed_texts_cached"]
)
def test_exact_jobs_match_reference_sql_under_skew(spark, star, name):
    assert_same_table(
        jobs()[name](spark, star).toArrow(),
        run_statement(load_statements()[name], star),
    )


def test_star_graph_is_one_community_reachable_in_two_hops(spark, star):
    assert {row[2:] for row in jobs()["entity_communities"](spark, star).collect()} == {
        (0, 402)
    }
    for row in jobs()["reach_estimate"](spark, star).collect():
        assert row.reach == pytest.approx(
            1 if row.node_key and row.depth == 1 else 401, rel=0.05
        )


def test_hub_neighbors_are_numbered_per_request(spark, star):
    ids = [make_uuid(0), make_uuid(0), make_uuid(5), "unknown", None]
    requests_df = spark.createDataFrame(
        [(request_id, "d", id_, "", 1) for request_id, id_ in enumerate(ids)],
        "ask int, db_id string, entity_id string, relation string, depth int",
    )
    neighbors_df = with_neighbor_records(Tables(spark, star).graph, requests_df)
    hub_neighbors = [
        (request_id, key, make_uuid(key))
        for request_id in (0, 1)
        for key in (1, *LEAF_KEYS)
    ]
    expected = [*hub_neighbors, (2, 1, make_uuid(0)), (3, 0, None), (4, 0, None)]
    assert (
        sorted(
            neighbors_df.select("ask", "neighbor_no", "neighbor.entity_id").collect()
        )
        == expected
    )


def test_all_documents_with_duplicate_text_get_embeddings(spark, star):
    counts_df = (
        jobs()["embed_documents"](spark, star)
        .groupBy("first_doc_id")
        .agg(count("embedding"))
    )
    assert dict(counts_df.collect()) == {1: 201, None: 0}


def test_aqe_splits_remaining_skewed_joins(spark, star, capsys):
    tables = Tables(spark, star)
    df = spark.range(0, 8000, 1, 8).selectExpr(
        "id", "IF(id = 0, 'e', 'd') db_id", "sign(id) dst"
    )
    df = df.withColumn("dst", col("dst").cast("bigint"))
    namespace_joined_df = with_namespace_exists(df, tables.spaces)
    for joined_df in (namespace_joined_df, tables.graph.only_entities(df, "dst")):
        assert len(joined_df.collect()) == 8000
        joined_df.explain()
        assert "skew=true" in capsys.readouterr().out
