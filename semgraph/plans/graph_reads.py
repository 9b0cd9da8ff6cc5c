"""Jobs that process graph read requests: lookups, traversals and pattern matching."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from semgraph.operators.graph import lookups, patterns, traversal
from semgraph.operators.graph.paths import shortest_paths, with_path_ids
from semgraph.operators.graph.patterns import Edge, Node
from semgraph.operators.graph.similarity import neighbor_overlap
from semgraph.sources.tables import Tables

CITATION_CHAIN = (
    Node("author", where="entity_type = 'Staffer'"),
    Edge("first_edge", "WROTE"),
    Node("report"),
    Edge("cite_edge", "CITES"),
    Node("cited"),
    Edge("last_edge", "WROTE", direction="in"),
    Node("cited_author"),
)

COAUTHORS_IN_SAME_FIRM = (
    Node("author"),
    Edge("job_edge", "WORKS_FOR"),
    Node("firm"),
    Edge("coauthor_job_edge", "WORKS_FOR", direction="in"),
    Node("coauthor"),
    Edge("coauthor_report_edge", "WROTE"),
    Node("report"),
    Edge("report_edge", "WROTE", direction="in"),
    Node("author"),
)

CHAIN_OF_COMMAND = (
    Node("member"),
    Edge("line", "REPORTS_TO", min_hops=1, max_hops=3),
    Node("manager"),
    Edge("employment", "WORKS_FOR"),
    Node("firm"),
)

TEAM_SIZES_SQL = """
    SELECT manager.db_id, manager.node_key AS manager_key, manager.name AS manager_name,
           firm.node_key AS firm_key, firm.name AS firm_name,
           count(DISTINCT member.node_key) AS team, max(size(line)) AS levels
    FROM matches
    WHERE member.entity_type = :member_type
    GROUP BY ALL
    ORDER BY team DESC, manager_key, firm_key
"""

LARGEST_EMPLOYERS_SQL = r"""
    WITH jobs AS (
        SELECT src, dst,
               min(try_cast(regexp_extract(
                   map_from_entries(props)['from_year'], r'\A[0-9]{4}\z', 0) AS int)) AS from_year
        FROM edges LEFT ANTI JOIN vertices ON src = node_key AND vertices.label != 'Entity'
        WHERE label = :relation
        GROUP BY src, dst
    ),
    managed AS (SELECT DISTINCT src AS member FROM edges WHERE label = 'REPORTS_TO'),
    employers AS (
        SELECT dst AS node_key, count(*) AS staff, count_if(member IS NULL) AS unmanaged,
               min(from_year) AS first_year
        FROM jobs LEFT JOIN managed ON src = member
        GROUP BY dst
    ),
    ranked AS (
        SELECT db_id, row_number() OVER (PARTITION BY db_id ORDER BY staff DESC, node_key) AS rank,
               node_key, name, staff, unmanaged, first_year
        FROM employers JOIN vertices USING (node_key)
        WHERE label = 'Entity'
    )
    SELECT * FROM ranked WHERE rank <= :top
"""

PATH_STRING_EXPRS = [
    "array_join(CAST(node_keys AS array<string>), ',') AS node_path",
    "array_join(CAST(edge_keys AS array<string>), ',') AS edge_path",
]
_PAIR_COLUMNS = ["request_id", "db_id", "entity_id", "other_id", "depth"]


def entity_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up entities by id."""
    tables = Tables(spark, data_dir)
    entities = lookups.get_entities(
        tables.nodes, tables.calls("graph_requests", "get_entity")
    )
    return entities.selectExpr(
        "request_id", "node_key", "name", "description", "entity_type"
    )


def entity_find(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entities by name, type property and description phrase, up to a limit."""
    tables = Tables(spark, data_dir)
    return lookups.find_entities(
        tables.nodes, tables.calls("graph_requests", "find_entities")
    )


def type_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up types by name."""
    tables = Tables(spark, data_dir)
    types = lookups.get_types(tables.nodes, tables.calls("graph_requests", "get_type"))
    return types.selectExpr("request_id", "name", "node_key")


def relationship_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up relationships by id."""
    tables = Tables(spark, data_dir)
    requests = tables.calls("graph_requests", "get_relationship")
    relationships = lookups.get_relationships(tables.edges, requests)
    return relationships.selectExpr(
        "request_id", "edge_key", "src", "dst", "label", "props"
    )


def relationship_find(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find relationships by either endpoint and by relation, ignoring direction."""
    tables = Tables(spark, data_dir)
    requests = tables.calls("graph_requests", "find_relationships")
    return lookups.find_relationships(tables.graph, requests)


def graph_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the entities within the requested depth of each root, optionally along one relation."""
    tables = Tables(spark, data_dir)
    return traversal.neighbors(
        tables.graph, tables.calls("graph_requests", "neighbors")
    )


def graph_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find one shortest path for each requested pair of entities."""
    tables = Tables(spark, data_dir)
    pairs = traversal.resolve_depth(tables.calls("graph_requests", "paths"), "paths")
    paths = with_path_ids(
        shortest_paths(tables.graph, pairs.selectExpr(*_PAIR_COLUMNS)), tables.nodes
    )
    return paths.selectExpr("request_id", "hops", "node_keys", "edge_keys", "ids")


def graph_traverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enumerate all trails from each root to an entity, filtered by direction and relations."""
    tables = Tables(spark, data_dir)
    trails = traversal.traverse(
        tables.graph, tables.calls("graph_requests", "traverse")
    )
    return trails.selectExpr("request_id", *PATH_STRING_EXPRS, "hops", "end_id")


def subgraph_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subgraph around each centre as trails, optionally including type vertices."""
    tables = Tables(spark, data_dir)
    trails = traversal.subgraph_paths(
        tables.graph, tables.calls("graph_requests", "subgraph")
    )
    return trails.selectExpr("request_id", *PATH_STRING_EXPRS, "hops")


def subgraph_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the subgraph around each centre as sets of vertices and edges."""
    tables = Tables(spark, data_dir)
    return traversal.extract_subgraphs(
        tables.graph, tables.calls("graph_requests", "subgraph")
    )


def neighbor_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the neighbourhood overlap of each requested pair of entities."""
    tables = Tables(spark, data_dir)
    pairs = traversal.resolve_depth(
        tables.calls("graph_requests", "similarity"), "similarity"
    )
    scored = neighbor_overlap(tables.graph, pairs.selectExpr(*_PAIR_COLUMNS))
    return scored.selectExpr("request_id", "size_a", "size_b", "shared", "similarity")


def pattern_chain_match(
    spark: SparkSession, data_dir: str, chain: Sequence[Node | Edge] = CITATION_CHAIN
) -> DataFrame:
    """Return the keys of every chain match; by default, which staffer cites which author."""
    matches = patterns.match(Tables(spark, data_dir).graph, *chain)
    node_names = dict.fromkeys(node.name for node in chain[::2])
    return matches.selectExpr(
        *(f"`{edge.name}`" for edge in chain[1::2]),
        f"`{chain[0].name}`.db_id",
        *(f"`{name}`.node_key AS `{name}_key`" for name in node_names),
    )


def pattern_cycle_match(
    spark: SparkSession,
    data_dir: str,
    cycle: Sequence[Node | Edge] = COAUTHORS_IN_SAME_FIRM,
) -> DataFrame:
    """Return the keys of every cycle match; by default, coauthors who work for the same firm.

    Matching expands from the lower-degree end, which avoids pairing all employees of a large firm.
    Two authors match in both orders, and one with parallel edges matches as their own coauthor.
    """
    if cycle[0].name != cycle[-1].name:
        raise ValueError("a cycle ends at the node where it starts")
    return pattern_chain_match(spark, data_dir, cycle)


def pattern_triangle_match(
    spark: SparkSession,
    data_dir: str,
    link: str = "WORKS_WITH",
    membership: str = "WORKS_FOR",
) -> DataFrame:
    """Find pairs who work together and for the same firm, regardless of firm size."""
    triangles = patterns.find_shared_targets(
        Tables(spark, data_dir).graph, link, membership
    )
    return triangles.withColumnsRenamed(
        {"target_key": "firm_key", "target_name": "firm_name"}
    )


def graph_sql_report(
    spark: SparkSession,
    data_dir: str,
    query: str = LARGEST_EMPLOYERS_SQL,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run SQL over ``vertices``, ``edges`` and ``vectors``; by default, the largest employers."""
    tables = Tables(spark, data_dir)
    view_to_table = {
        "vertices": "kg_nodes",
        "edges": "kg_edges",
        "vectors": "kg_vectors",
    }
    views = {
        view: tables.read(table)
        for view, table in view_to_table.items()
        if tables.has(table)
    }
    query_params = {"relation": "WORKS_FOR", "top": 3, **(parameters or {})}
    return patterns.run_sql(query, query_params, **views)


def graph_query_adhoc(
    spark: SparkSession,
    data_dir: str,
    pattern: Sequence[Node | Edge] = CHAIN_OF_COMMAND,
    query: str = TEAM_SIZES_SQL,
    parameters: Mapping[str, Any] | None = None,
    db_id: str | None = None,
) -> DataFrame:
    """Match a pattern in one or all namespaces, and run SQL over its ``matches``.

    By default, counts the staffers who report to each firm's managers within three levels.
    """
    graph = Tables(spark, data_dir).graph
    graph = graph if db_id is None else patterns.filter_by_namespace(graph, db_id)
    return patterns.run_sql(
        query,
        {"member_type": "Staffer", **(parameters or {})},
        matches=patterns.match(graph, *pattern),
        vertices=graph.nodes,
        edges=graph.edges,
    )
