"""Summary statistics for each namespace's graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from semgraph.model import ENTITY, HAS_TYPE, TYPE, Graph
from semgraph.operators.graph.walks import to_bidirectional_edges
from semgraph.runtime import prepare_skew_join_side, repartition_small_scan

UNTYPED = "(untyped)"


def graph_stats(namespaces: DataFrame, graph: Graph) -> DataFrame:
    """Count vertices and edges per namespace. ``relationships`` counts undirected matches."""
    rows = (
        namespaces.selectExpr("db_id", "'space' AS kind")
        .union(graph.nodes.selectExpr("db_id", "'node'"))
        .union(graph.edges.selectExpr("db_id", "IF(src = dst, 'loop', 'link')"))
    )
    return rows.groupBy("db_id").agg(
        expr("count_if(kind = 'node') AS nodes"),
        expr("count_if(kind IN ('loop', 'link')) AS edges"),
        expr("count_if(kind = 'loop') AS self_loops"),
        expr("2 * count_if(kind = 'link') + count_if(kind = 'loop') AS relationships"),
    )


def count_labels(namespaces: DataFrame, graph: Graph) -> DataFrame:
    """Count vertices and edges by namespace and label, including unused built-in labels."""
    builtin_labels_expr = (
        f"stack(3, 'vertex', '{ENTITY}', 'vertex', '{TYPE}', 'edge', '{HAS_TYPE}')"
    )
    rows = (
        namespaces.selectExpr(
            "db_id", f"{builtin_labels_expr} AS (kind, label)", "0 AS n"
        )
        .union(graph.nodes.selectExpr("db_id", "'vertex'", "label", "1"))
        .union(graph.edges.selectExpr("db_id", "'edge'", "label", "1"))
    )
    return rows.groupBy("db_id", "kind", "label").agg(expr("sum(n) AS n"))


def list_types(graph: Graph) -> DataFrame:
    """Return every type vertex with the number of distinct entities assigned to it."""
    member_counts = (
        graph.only_entities(graph.edges.where(f"label = '{HAS_TYPE}'"), "src")
        .groupBy(expr("dst AS node_key"))
        .agg(expr("count(DISTINCT src) AS members"))
    )
    return graph.types.join(member_counts, "node_key", "left").selectExpr(
        "node_key", "db_id", "name", "coalesce(members, 0) AS members"
    )


def get_assigned_types(graph: Graph) -> DataFrame:
    """Return the distinct type assignments as (``node_key``, ``type_name``) pairs."""
    type_names = graph.types.where("name IS NOT NULL").selectExpr(
        "node_key AS dst", "name"
    )
    type_edges = graph.edges.where(f"label = '{HAS_TYPE}'").join(type_names, "dst")
    return type_edges.selectExpr("src AS node_key", "name AS type_name").distinct()


def summarize_type_relations(graph: Graph) -> DataFrame:
    """Count entity edges and distinct endpoints by namespace, source type, label and target type."""
    types = prepare_skew_join_side(get_assigned_types(graph))
    edges = repartition_small_scan(graph.entity_edges, "src", "dst")
    for endpoint in ("src", "dst"):
        edges = edges.join(types.toDF(endpoint, f"{endpoint}_name"), endpoint, "left")
    return edges.groupBy(
        "db_id",
        expr(f"coalesce(src_name, '{UNTYPED}') AS src_type"),
        "label",
        expr(f"coalesce(dst_name, '{UNTYPED}') AS dst_type"),
    ).agg(
        expr("count(*) AS edges"),
        expr("count(DISTINCT src) AS sources"),
        expr("count(DISTINCT dst) AS targets"),
    )


def compute_degrees(graph: Graph) -> DataFrame:
    """Return each vertex's out-degree, in-degree and number of distinct adjacent entities."""
    non_entities = graph.nodes.where(f"label != '{ENTITY}'").selectExpr(
        "node_key AS next", "label"
    )
    degrees = (
        to_bidirectional_edges(graph.edges)
        .join(non_entities, "next", "left")
        .groupBy(expr("node AS node_key"))
        .agg(
            expr("count_if(forward) AS out_degree"),
            expr("count_if(NOT forward OR node = next) AS in_degree"),
            expr("count(DISTINCT IF(label IS NULL, next, NULL)) AS entity_neighbors"),
        )
    )
    return graph.nodes.join(degrees, "node_key", "left").selectExpr(
        "node_key",
        "db_id",
        "label",
        *(f"coalesce({c}, 0) AS {c}" for c in degrees.columns[1:]),
    )
