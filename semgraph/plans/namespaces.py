"""Namespace-level jobs: build, save and drop namespaces.

Every result is computed from the written tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from semgraph.functions.vectors import is_nonzero
from semgraph.model import ENTITY_KEY, Graph
from semgraph.operators.graph import changes, summaries
from semgraph.operators.namespaces import (
    drop_namespaces,
    create_empty_store,
    build_inventory,
    count_rows_by_namespace,
)
from semgraph.operators.vector.changes import validate_items, upsert_vectors
from semgraph.operators.vector.knn import nearest
from semgraph.operators.vector.search import build_self_queries
from semgraph.runtime import run_concurrently, prepare_skew_join_side
from semgraph.sources.namespaces import NamespaceFolder
from semgraph.sources.tables import Tables
from semgraph.sources.versions import publish


def namespace_save_and_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save all namespaces, reload them and return an inventory of the loaded store."""
    folder = NamespaceFolder(spark, out_dir)
    folder.save(Tables(spark, data_dir).store)
    return build_inventory(folder.load())


def namespace_drop(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the store without the namespaces marked for deletion.

    Returns the removed and remaining row counts per namespace.
    """
    store = Tables(spark, data_dir).store
    folder = NamespaceFolder(spark, out_dir)
    namespaces_to_drop = store.spaces.where("drop_asked_at IS NOT NULL")
    folder.save(drop_namespaces(store, namespaces_to_drop), dropping=namespaces_to_drop)
    table_names = ("nodes", "edges", "vectors")
    remaining_counts = count_rows_by_namespace(folder.load()).toDF(
        "db_id", *(f"{name}_left" for name in table_names)
    )
    return (
        count_rows_by_namespace(store)
        .join(remaining_counts, "db_id", "left")
        .selectExpr(
            "db_id",
            "nodes_left IS NULL AS dropped",
            *(
                f"{name} - coalesce({name}_left, 0) AS {name}_removed"
                for name in table_names
            ),
            *(f"coalesce({name}_left, 0) AS {name}_left" for name in table_names),
        )
    )


def build_and_query(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Populate empty namespaces from the logs, then profile each entity from the written tables.

    Loads types, entities, relationships and vectors. Each profile contains the entity's types, its
    direct neighbor count and the ids of the two vectors nearest to its own.
    """
    tables = Tables(spark, data_dir)
    store = create_empty_store(tables.spaces)

    def load_graph() -> dict[str, DataFrame]:
        create_ops = (
            "create_type",
            "create_entity",
            "assign_type",
            "create_relationship",
        )
        calls, rejected = changes.validate_graph_calls(
            tables.calls("graph_changes", *create_ops), store.spaces
        )
        graph = changes.replay_changes(store.graph, calls)
        return {"nodes": graph.nodes, "edges": graph.edges, "refused_calls": rejected}

    def load_vectors() -> dict[str, DataFrame]:
        items, rejected = validate_items(
            tables.calls("vector_changes", "upsert"), store.spaces
        )
        vectors = upsert_vectors(store.vectors, items.where("fresh_seq IS NULL"))
        return {"vectors": vectors, "refused_items": rejected}

    graph_tables, vector_tables = run_concurrently(spark, load_graph, load_vectors)
    folder = publish(
        spark, out_dir, spaces=store.spaces, **graph_tables, **vector_tables
    )
    return _build_entity_profiles(
        Graph(folder.read("nodes"), folder.read("edges")), folder.read("vectors")
    )


def _build_entity_profiles(graph: Graph, vectors: DataFrame) -> DataFrame:
    types_by_node = summaries.get_assigned_types(graph).groupBy("node_key")
    queries = build_self_queries(vectors.where(is_nonzero("embedding")), k=2)
    nearest_ids = (
        nearest(queries, vectors, by=["db_id", "exclude_id"])
        .groupBy("db_id", expr("exclude_id AS entity_id"))
        .agg(
            expr(
                "sort_array(collect_list(struct(rank, vector_id))).vector_id AS nearest_ids"
            )
        )
    )
    return (
        graph.entities.join(
            summaries.compute_degrees(graph).drop("db_id", "label"), "node_key"
        )
        .join(
            types_by_node.agg(expr("sort_array(collect_list(type_name)) AS types")),
            "node_key",
            "left",
        )
        .join(prepare_skew_join_side(nearest_ids), ENTITY_KEY, "left")
        .selectExpr(
            "created_seq AS seq",
            "db_id",
            "entity_id",
            "name",
            "coalesce(types, array()) AS types",
            "entity_neighbors AS neighbors",
            "coalesce(nearest_ids, array()) AS nearest_ids",
        )
    )
