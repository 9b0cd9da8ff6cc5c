"""Namespace creation, existence checks, deletion and inventory statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from semgraph.functions.vectors import norm
from semgraph.model import Store
from semgraph.runtime import prepare_skew_join_side, repartition_small_scan
from semgraph.sources.tables import empty_table


def create_empty_store(namespaces: DataFrame) -> Store:
    """Create a store with the given namespaces and no vertices, edges or vectors."""
    spark = namespaces.sparkSession
    table_names = ("kg_nodes", "kg_edges", "kg_vectors")
    return Store(namespaces, *(empty_table(spark, name) for name in table_names))


def with_namespace_exists(calls: DataFrame, namespaces: DataFrame | None) -> DataFrame:
    """Add a ``listed`` flag, true if the call's namespace exists or ``namespaces`` is None."""
    if namespaces is None:
        return calls.selectExpr("*", "true AS listed")
    joined = calls.join(
        namespaces.selectExpr("db_id", "true AS listed"), "db_id", "left"
    )
    return joined.selectExpr(*calls.columns, "listed IS NOT NULL AS listed")


def drop_namespaces(store: Store, namespaces: DataFrame) -> Store:
    """Return the store without the given ``namespaces``; unknown ones are ignored."""
    dropped_ids = prepare_skew_join_side(namespaces.select("db_id").distinct())
    tables = (store.spaces, store.nodes, store.edges, store.vectors)
    return Store(*(table.join(dropped_ids, "db_id", "left_anti") for table in tables))


def count_rows_by_namespace(store: Store) -> DataFrame:
    """Count the ``nodes``, ``edges`` and ``vectors`` of each namespace found in any table."""
    table_names = ("spaces", "nodes", "edges", "vectors")
    namespaces, nodes, edges, vectors = (
        getattr(store, name).selectExpr("db_id", f"'{name}' AS source")
        for name in table_names
    )
    counts = [
        expr(f"count_if(source = '{name}') AS {name}") for name in table_names[1:]
    ]
    return (
        namespaces.union(nodes)
        .union(edges)
        .union(vectors)
        .groupBy("db_id")
        .agg(*counts)
    )


def build_inventory(store: Store) -> DataFrame:
    """Compute row counts and content totals per namespace to reconcile a copy with its source."""
    nodes = store.nodes.selectExpr(
        "db_id", "1 AS nodes", "length(description) AS description_chars"
    )
    edges = store.edges.selectExpr(
        "db_id", "1 AS edges", "array_size(props) AS edge_props"
    )
    vectors = (
        repartition_small_scan(store.vectors, "vector_id")
        .withColumn("embedding_mass", norm("embedding", order=1))
        .selectExpr(
            "db_id",
            "1 AS vectors",
            "length(metadata) AS metadata_chars",
            "embedding_mass",
        )
    )
    rows = store.spaces.select("db_id")
    for table_metrics in (nodes, edges, vectors):
        rows = rows.unionByName(table_metrics, allowMissingColumns=True)
    metric_names = (
        "nodes edges vectors description_chars edge_props metadata_chars embedding_mass"
    )
    return rows.groupBy("db_id").agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in metric_names.split())
    )
