"""Ad-hoc queries: join-based graph pattern matching and user-supplied Spark SQL."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr

from semgraph.model import ENTITY, Graph
from semgraph.operators.blocks import SaltedTable
from semgraph.operators.graph.cycles import EMPTY_KEY_ARRAY, find_connecting_trails
from semgraph.operators.graph.walks import to_bidirectional_edges
from semgraph.runtime import (
    run_concurrently,
    prepare_skew_join_side,
    materialize,
    repartition_small_scan,
)


@dataclass(frozen=True)
class Node:
    """A pattern vertex. Repeated names bind the same vertex; ``label=None`` matches any label."""

    name: str
    label: str | None = ENTITY
    where: Column | str = "true"


@dataclass(frozen=True)
class Edge:
    """A pattern edge of ``min_hops`` to ``max_hops`` hops, in direction 'out', 'in' or 'both'."""

    name: str
    labels: Sequence[str] = ()
    direction: str = "out"
    min_hops: int = 1
    max_hops: int = 1
    where: Column | str = "true"

    def __post_init__(self):
        if self.direction not in ("out", "in", "both"):
            raise ValueError(
                f"direction must be 'out', 'in' or 'both', not {self.direction!r}"
            )
        if not 0 <= self.min_hops <= self.max_hops:
            raise ValueError("hops must satisfy 0 <= min_hops <= max_hops")
        if isinstance(self.labels, str):
            object.__setattr__(self, "labels", (self.labels,))


def match(graph: Graph, *pattern: Node | Edge) -> DataFrame:
    """Return all matches of an alternating node/edge pattern in which no edge is repeated.

    Each node produces a struct column holding the vertex. Each edge produces its ``edge_key``, or
    an array of keys unless it is fixed at one hop. A segment that ends at an already bound vertex
    is expanded from both endpoints: see ``cycles``.
    """
    nodes, edges = pattern[::2], pattern[1::2]
    element_types = [type(element) for element in pattern]
    if element_types != [Node, Edge] * len(edges) + [Node]:
        raise ValueError(
            "a pattern alternates nodes and edges, and starts and ends with a node"
        )
    segments = [*_split_into_segments([node.name for node in nodes])]
    expand_indices = [start for start, _, closes_cycle in segments if not closes_cycle]
    salting_jobs = (
        partial(SaltedTable, _steps(graph, edges[i]), ["_at"], "_edge")
        for i in expand_indices
    )
    salted_steps = dict(
        zip(expand_indices, run_concurrently(graph.nodes.sparkSession, *salting_jobs))
    )
    matches = repartition_small_scan(
        _match_vertices(graph, nodes[0]), "_at"
    ).selectExpr("*", f"{EMPTY_KEY_ARRAY} AS _used")
    for start, stop, closes_cycle in segments:
        if closes_cycle:
            matches = _match_closing_segment(
                graph, matches, nodes[start : stop + 1], edges[start:stop]
            )
        else:
            matches = _expand_edge(matches, edges[start], salted_steps[start])
            matches = matches.join(_match_vertices(graph, nodes[stop]), "_at")
    return matches.selectExpr(
        *dict.fromkeys(f"`{element.name}`" for element in pattern)
    )


def find_shared_targets(graph: Graph, link: str, membership: str) -> DataFrame:
    """Find triangles where two entities connected by ``link`` share a ``membership`` target.

    Avoids a self-join on each target's members: for each linked pair, enumerate the targets of the
    endpoint with fewer memberships and semi-join them against those of the other endpoint.
    """
    edges = graph.entity_edges.where("src != dst")
    memberships = edges.where(col("label") == membership)
    memberships = materialize(
        memberships.selectExpr("src AS member", "dst AS target").distinct()
    )
    counts = prepare_skew_join_side(memberships.groupBy("member").count())
    pairs = (
        edges.where(col("label") == link)
        .groupBy(expr("least(src, dst) AS a_key"), expr("greatest(src, dst) AS b_key"))
        .agg(expr("count(*) AS links"))
        .join(counts.toDF("a_key", "a_count"), "a_key")
        .join(counts.toDF("b_key", "b_count"), "b_key")
    )
    return (
        pairs.join(memberships, expr("member = IF(a_count <= b_count, a_key, b_key)"))
        .withColumn("member", expr("IF(a_count <= b_count, b_key, a_key)"))
        .join(memberships, ["member", "target"], "left_semi")
        .join(graph.nodes.selectExpr("node_key AS target", "db_id", "name"), "target")
        .selectExpr(
            "a_key",
            "b_key",
            "target AS target_key",
            "db_id",
            "name AS target_name",
            "links",
        )
    )


def filter_by_namespace(graph: Graph, db_id: str) -> Graph:
    """Return the subgraph for a single namespace."""
    return Graph(
        *(table.where(col("db_id") == db_id) for table in (graph.nodes, graph.edges))
    )


def run_sql(
    text: str, parameters: Mapping[str, Any] | None = None, **tables: DataFrame
) -> DataFrame:
    """Run a Spark SQL query on the named tables without exposing them to the rest of the session.

    Spark binds each ``:name`` marker to its parameter; values are never interpolated into the SQL.
    """
    if not tables:
        raise ValueError("name at least one table to query")
    spark = next(iter(tables.values())).sparkSession
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    query = text.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    return spark.sql(
        f"WITH {ctes} (\n{query}\n)", args=dict(parameters or {}), **tables
    )


def _match_vertices(graph: Graph, node: Node) -> DataFrame:
    vertices = (
        graph.nodes
        if node.label is None
        else graph.nodes.where(col("label") == node.label)
    )
    return vertices.where(node.where).selectExpr(
        "node_key AS _at", f"struct(*) AS `{node.name}`"
    )


def _split_into_segments(names: list[str]) -> Iterator[tuple[int, int, bool]]:
    """Yield ``(start, stop, closes_cycle)`` for each single edge or cycle-closing segment."""
    start = 0
    while start < len(names) - 1:
        repeat_index = next(
            (i for i in range(start + 1, len(names)) if names[i] in names[:i]), None
        )
        closes_cycle = (
            repeat_index is not None and names[repeat_index] in names[: start + 1]
        )
        stop = repeat_index if closes_cycle else start + 1
        yield start, stop, closes_cycle
        start = stop


def _match_closing_segment(
    graph: Graph, matches: DataFrame, nodes: Sequence[Node], edges: Sequence[Edge]
) -> DataFrame:
    """Match a segment whose last node is already bound, once per distinct endpoint pair."""
    endpoint_cols = ["_from", "_to"]
    target_expr = f"`{nodes[-1].name}`.node_key AS _at"
    matches = matches.selectExpr("* EXCEPT (_at)", "_at AS _from", target_expr)
    matches = matches.join(_match_vertices(graph, nodes[-1]), "_at", "left_semi")
    matches = materialize(matches.withColumn("_to", col("_at")))
    step_tables = [_steps(graph, edge) for edge in edges]
    for i, node in enumerate(nodes[1:-1]):
        for edge_index, join_key in ((i, "_next"), (i + 1, "_at")):
            if edges[edge_index].max_hops == 1:
                allowed_nodes = _match_vertices(graph, node).select(
                    col("_at").alias(join_key)
                )
                step_tables[edge_index] = step_tables[edge_index].join(
                    allowed_nodes, join_key, "left_semi"
                )
    hop_ranges = [range(edge.min_hops, edge.max_hops + 1) for edge in edges]
    trails = SaltedTable(
        find_connecting_trails(
            matches.select(endpoint_cols).distinct(), step_tables, hop_ranges
        ),
        endpoint_cols,
        "_edges",
    )
    matches = trails.join(matches).where("NOT arrays_overlap(_used, _edges)")
    for i, (edge, node) in enumerate(zip(edges, nodes[1:])):
        start_offset = f"_offsets[{i}]"
        end_offset = f"_offsets[{i + 1}]"
        edge_expr = _keys(
            edge, f"slice(_edges, {start_offset} + 1, {end_offset} - {start_offset})"
        )
        matches = matches.selectExpr(
            "* EXCEPT (_at)", edge_expr, f"_nodes[{end_offset}] AS _at"
        )
        if i + 1 < len(edges):
            matches = matches.join(_match_vertices(graph, node), "_at")
    used_edges = concat("_used", "_edges")
    return matches.withColumn("_used", used_edges).drop(
        *endpoint_cols, "_nodes", "_edges", "_offsets"
    )


def _keys(edge: Edge, keys_expr: str) -> str:
    """Build SQL for an edge's output column from ``keys_expr``, its array of traversed keys."""
    return f"{keys_expr}{'[0]' if edge.min_hops == edge.max_hops == 1 else ''} AS `{edge.name}`"


def _steps(graph: Graph, edge: Edge) -> DataFrame:
    edges = graph.edges.where(edge.where)
    if edge.labels:
        edges = edges.where(col("label").isin(*edge.labels))
    endpoint_cols = {
        "out": ("src", "dst"),
        "in": ("dst", "src"),
        "both": ("node", "next"),
    }[edge.direction]
    if edge.direction == "both":
        edges = to_bidirectional_edges(edges, "edge_key")
    return edges.select(*endpoint_cols, "edge_key").toDF("_at", "_next", "_edge")


def _expand_edge(matches: DataFrame, edge: Edge, steps: SaltedTable) -> DataFrame:
    bound_cols = [
        f"`{column}`" for column in matches.columns if column not in ("_at", "_used")
    ]
    matches_by_length = []
    for hops in range(edge.max_hops + 1):
        if hops:
            expanded = steps.join(matches).where("NOT array_contains(_used, _edge)")
            matches = expanded.selectExpr(
                *bound_cols, "_next AS _at", "concat(_used, array(_edge)) AS _used"
            )
        if hops >= edge.min_hops:
            edge_expr = _keys(edge, f"slice(_used, size(_used) - {hops} + 1, {hops})")
            matches_by_length.append(matches.selectExpr("*", edge_expr))
    return reduce(DataFrame.unionByName, matches_by_length)
