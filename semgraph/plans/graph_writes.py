"""Jobs that apply the change log to the graph and to the people table.

They commit the updated ``nodes``, ``edges`` or ``people`` as one version, with rejected calls in
``quarantine``. In their results a *ref* is either a stored key or 'c' followed by the ``seq`` of
the call that created the row.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from semgraph.functions.ids import origin_ref
from semgraph.functions.pairs import sorted_pairs
from semgraph.model import HAS_TYPE, Graph, Screened, filter_types
from semgraph.operators.graph import changes
from semgraph.operators.graph.merging import merge_entities
from semgraph.operators.people import upsert_people
from semgraph.runtime import repartition_small_scan
from semgraph.sources.tables import Tables
from semgraph.sources.versions import VersionedFolder, publish

_NODE_COLUMNS = [
    "node_key",
    "db_id",
    "label",
    "entity_id",
    "name",
    "description",
    "entity_type",
]
_EDGE_COLUMNS = ["edge_key", "db_id", "src", "dst", "label", "rel_id", "props"]


def entity_create(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Append the new entities."""
    tables = Tables(spark, data_dir)
    calls, rejected = _validate_calls(tables, "create_entity")
    nodes = changes.create_entities(tables.nodes, calls)
    return _with_node_refs(
        _publish_tables(spark, out_dir, nodes=nodes, quarantine=rejected).read("nodes")
    )


def entity_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Set or clear the names, descriptions and type properties of entities."""
    tables = Tables(spark, data_dir)
    nodes = changes.update_entities(tables.nodes, tables.deliveries("graph_changes"))
    return _publish_tables(spark, out_dir, nodes=nodes.selectExpr(*_NODE_COLUMNS)).read(
        "nodes"
    )


def entity_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete entities and their edges. Also writes deleted row counts to ``report``."""
    return _delete_vertices(Tables(spark, data_dir), "delete_entity", out_dir)


def entity_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate entities by id and merge their edges; return the rows with a ``copies`` count.

    Also writes ``redirects``, which maps each removed key to its surviving key.
    """
    merged = merge_entities(Tables(spark, data_dir).graph)
    nodes = merged.nodes.select(_NODE_COLUMNS)
    edges = merged.edges.select(_EDGE_COLUMNS)
    publish(spark, out_dir, nodes=nodes, edges=edges, redirects=merged.redirects)
    nodes = merged.nodes.selectExpr("'node' AS kind", "node_key AS element_key", "*")
    edges = merged.edges.selectExpr("'edge' AS kind", "edge_key AS element_key", "*")
    return nodes.unionByName(edges, allowMissingColumns=True).select(
        "kind", "element_key", *_NODE_COLUMNS[1:], "src", "dst", "rel_id", "copies"
    )


def type_create(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create the types that do not yet exist in their namespace; return all types."""
    tables = Tables(spark, data_dir)
    calls, rejected = _validate_calls(tables, "create_type")
    nodes = changes.create_types(tables.nodes, calls)
    published = _publish_tables(spark, out_dir, nodes=nodes, quarantine=rejected).read(
        "nodes"
    )
    return _with_node_refs(filter_types(published)).selectExpr(
        "ref", "node_key", "db_id", "name"
    )


def type_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete types and their assignments. Also writes deleted row counts to ``report``."""
    return _delete_vertices(Tables(spark, data_dir), "delete_type", out_dir)


def type_assign(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assign types to entities without creating duplicates; return all type edges."""
    tables = Tables(spark, data_dir)
    published = _create_edges(tables, "assign_type", changes.assign_types, out_dir)
    type_edges = _format_edges(published.where(f"label = '{HAS_TYPE}'"))
    return type_edges.selectExpr("edge_ref", "src", "dst", "db_id")


def relationship_create(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Create relationships between the existing entities that the calls reference by id."""
    tables = Tables(spark, data_dir)
    published = _create_edges(
        tables, "create_relationship", changes.create_relationships, out_dir
    )
    return _format_edges(published).selectExpr(
        "edge_ref", "src", "dst", "db_id", "label", "rel_id", "props"
    )


def relationship_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Set or remove relationship properties, leaving other properties unchanged."""
    tables = Tables(spark, data_dir)
    edges = changes.update_relationships(
        tables.edges, tables.deliveries("graph_changes")
    )
    published = _publish_tables(
        spark, out_dir, edges=edges.selectExpr(*_EDGE_COLUMNS)
    ).read("edges")
    return published.withColumn("props", sorted_pairs("props"))


def relationship_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete relationships by id. Also writes the deleted edge count to ``report``."""
    tables = Tables(spark, data_dir)
    edges = changes.delete_relationships(
        tables.edges, tables.deliveries("graph_changes")
    )
    report = _count_deleted_rows(tables.edges, edges, "edge")
    published = _publish_tables(
        spark, out_dir, edges=edges.selectExpr(*_EDGE_COLUMNS), report=report
    ).read("edges")
    return published.withColumn("props", sorted_pairs("props"))


def graph_log_replay_nodes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the full change log against the vertices, in call order."""
    tables = Tables(spark, data_dir)
    calls, rejected = _validate_calls(tables)
    nodes = changes.replay_vertex_changes(tables.nodes, calls)
    return _with_node_refs(
        _publish_tables(spark, out_dir, nodes=nodes, quarantine=rejected).read("nodes")
    )


def graph_log_replay_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the change log against the whole graph, with cascading deletes; return its edges."""
    tables = Tables(spark, data_dir)
    calls, rejected = _validate_calls(tables)
    graph = changes.replay_changes(tables.graph, calls)
    folder = _publish_tables(
        spark, out_dir, nodes=graph.nodes, edges=graph.edges, quarantine=rejected
    )
    edges = _format_edges(
        with_endpoint_refs(Graph(folder.read("nodes"), folder.read("edges")))
    )
    return edges.selectExpr(
        "edge_ref", "src_ref", "dst_ref", "db_id", "label", "rel_id", "props"
    )


def people_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert changed rows into the people table."""
    tables = Tables(spark, data_dir)
    calls = tables.calls("graph_changes", "upsert_person")
    people, rejected = upsert_people(tables.read("people"), calls, tables.spaces)
    return _publish_tables(spark, out_dir, people=people, quarantine=rejected).read(
        "people"
    )


def with_endpoint_refs(graph: Graph) -> DataFrame:
    """Add ``src_ref`` and ``dst_ref`` to the edges. Only newly created vertices need a lookup."""
    new_nodes = graph.nodes.where("created_seq IS NOT NULL").select(
        "node_key", "created_seq"
    )
    edges = graph.edges
    for endpoint in ("src", "dst"):
        edges = edges.join(
            new_nodes.toDF(endpoint, f"{endpoint}_seq"), endpoint, "left"
        )
    return edges.withColumns(
        {
            f"{endpoint}_ref": origin_ref(endpoint, f"{endpoint}_seq")
            for endpoint in ("src", "dst")
        }
    )


def _publish_tables(
    spark: SparkSession, out_dir: str | None, **tables: DataFrame
) -> VersionedFolder:
    if "edges" in tables:
        tables["edges"] = repartition_small_scan(tables["edges"], "edge_key")
    return publish(spark, out_dir, **tables)


def _validate_calls(tables: Tables, *ops: str) -> Screened:
    return changes.validate_graph_calls(
        tables.calls("graph_changes", *ops), tables.spaces
    )


def _create_edges(
    tables: Tables,
    op: str,
    add_edges: Callable[[Graph, DataFrame], DataFrame],
    out_dir: str | None,
) -> DataFrame:
    calls, incomplete = changes.validate_graph_calls(tables.calls("graph_changes", op))
    rejected = incomplete.unionByName(
        changes.find_calls_missing_endpoints(tables.graph, calls, op)
    )
    edges = add_edges(tables.graph, calls)
    return _publish_tables(
        tables.spark, out_dir, edges=edges, quarantine=rejected
    ).read("edges")


def _with_node_refs(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("ref", origin_ref("node_key")).selectExpr(
        "ref", *_NODE_COLUMNS
    )


def _format_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns(
        {"edge_ref": origin_ref("edge_key"), "props": sorted_pairs("props")}
    )


def _count_deleted_rows(before: DataFrame, after: DataFrame, kind: str) -> DataFrame:
    deltas = before.selectExpr("1 AS change").union(after.selectExpr("-1"))
    return deltas.select(
        lit(kind).alias("kind"), expr("coalesce(sum(change), 0) AS deleted")
    )


def _delete_vertices(tables: Tables, op: str, out_dir: str | None) -> DataFrame:
    graph = changes.delete_vertices(
        tables.graph, tables.deliveries("graph_changes", op)
    )
    report = _count_deleted_rows(tables.nodes, graph.nodes, "node").union(
        _count_deleted_rows(tables.edges, graph.edges, "edge")
    )
    folder = _publish_tables(
        tables.spark, out_dir, nodes=graph.nodes, edges=graph.edges, report=report
    )
    edges = folder.read("edges").selectExpr(
        "'edge' AS kind", "edge_key AS element_key", "db_id", "label", "src", "dst"
    )
    nodes = folder.read("nodes").selectExpr(
        "'node'", "node_key", "db_id", "label", "NULL", "NULL"
    )
    return edges.union(nodes)
