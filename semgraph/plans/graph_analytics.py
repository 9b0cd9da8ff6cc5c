"""Whole-graph analytics jobs: summaries, structure, centrality and predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from semgraph.model import Graph, filter_entities
from semgraph.operators.graph import components, reachability, summaries
from semgraph.operators.graph.communities import communities
from semgraph.operators.graph.pagerank import pagerank
from semgraph.operators.graph.similar_pairs import find_similar_pairs
from semgraph.operators.link_prediction import measure_holdout_recall, suggest_links
from semgraph.operators.type_prediction import (
    join_entity_embeddings,
    fit_type_model,
    predict_types,
)
from semgraph.runtime import materialize
from semgraph.sources.tables import Tables
from semgraph.sources.versions import publish


def graph_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices and relationships in each namespace."""
    tables = Tables(spark, data_dir)
    return summaries.graph_stats(tables.spaces, tables.graph)


def graph_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices and edges by label in each namespace."""
    tables = Tables(spark, data_dir)
    return summaries.count_labels(tables.spaces, tables.graph)


def type_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each namespace's types with the number of entities assigned to them."""
    return summaries.list_types(Tables(spark, data_dir).graph)


def type_relation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the observed graph schema: which types are linked by which relations."""
    return summaries.summarize_type_relations(Tables(spark, data_dir).graph)


def vertex_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the degrees of every vertex, for finding hubs and isolated entities."""
    return summaries.compute_degrees(Tables(spark, data_dir).graph)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the entity graph."""
    return components.connected_components(Tables(spark, data_dir).graph)


def entity_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected entities, for use as units of context."""
    return communities(Tables(spark, data_dir).graph)


def entity_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entity's PageRank within its namespace."""
    return pagerank(Tables(spark, data_dir).graph)


def reporting_closure(
    spark: SparkSession, data_dir: str, relation: str = "REPORTS_TO"
) -> DataFrame:
    """Compute a relation's transitive closure; by default, all direct and indirect managers."""
    return reachability.transitive_closure(Tables(spark, data_dir).graph, relation)


def reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each entity's neighbour count at depths 1, 2 and 3."""
    return reachability.estimate_reach(Tables(spark, data_dir).graph)


def similar_entity_pairs(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Find all entity pairs whose direct-neighbour similarity meets ``threshold``."""
    return find_similar_pairs(Tables(spark, data_dir).graph, threshold)


def entity_type_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the type property of every entity with a vector.

    Every fifth key is held out for testing. Writes the ``model`` and its test ``accuracy``.
    """
    tables = Tables(spark, data_dir)
    split_expr = "IF(entity_type IS NULL, 'unlabelled', IF(node_key % 5 = 0, 'test', 'train')) AS role"
    entity_embeddings = join_entity_embeddings(
        filter_entities(tables.nodes), tables.vectors
    )
    entities = materialize(
        entity_embeddings.selectExpr("node_key", split_expr, "entity_type", "embedding")
    )
    model = materialize(fit_type_model(entities.where("role = 'train'")))
    predictions = predict_types(entities, model)
    predictions = materialize(
        predictions.selectExpr("node_key", "role", "entity_type", "predicted")
    )
    accuracy = predictions.where("role = 'test'").selectExpr(
        "count(*) AS tested", "avg(int(predicted <=> entity_type)) AS accuracy"
    )
    publish(spark, out_dir, model=model, accuracy=accuracy)
    return predictions


def link_prediction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    relation: str = "WORKS_WITH",
) -> DataFrame:
    """Predict missing ``relation`` edges; by default, who works with whom.

    Every tenth such edge is held out. Writes ``report`` with the recall on the holdout set.
    """
    tables = Tables(spark, data_dir)
    is_link = col("label") == relation
    is_holdout = is_link & expr("edge_key % 10 = 0")
    train_graph = Graph(tables.nodes, tables.edges.where(~is_holdout))
    suggestions = materialize(suggest_links(train_graph, tables.vectors, relation))
    report = measure_holdout_recall(
        suggestions,
        known=train_graph.entity_edges.where(is_link),
        hidden=tables.edges.where(is_holdout),
    )
    publish(spark, out_dir, report=report)
    return suggestions
