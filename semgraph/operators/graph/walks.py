"""Batched graph traversal that advances many searches with one join per hop.

A *step* is an edge oriented in the direction of traversal, from ``node`` to ``next``. A *lane*
encodes a search's edge filter: one label or any label, optionally restricted to one direction. It
is part of the join key, so a search passing through a hub only joins to edges matching its filter.
"""

import sys
from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import cached_property, partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from semgraph.model import ENTITY_KEY, Graph
from semgraph.operators.blocks import SaltedTable
from semgraph.runtime import Measured, run_concurrently, prepare_skew_join_side, measure

STEP_KEY = ["node", "lane"]
# Matches rows that have not reached their search's maximum depth.
BELOW_MAX_DEPTH = "hops < depth"
# Matches steps from a visited vertex to the visited vertex ``far`` in another search tree branch.
CLOSES_TRAIL = (
    "hops + far.hops = 0 OR nvl(edge_0, edge_key) != nvl(far.edge_0, edge_key)"
)


def lane(label: str = "NULL", forward: str = "NULL") -> str:
    """Build SQL for the ``lane`` join key from label and direction SQL; null matches any."""
    direction = f"CASE {forward} WHEN true THEN '>' WHEN false THEN '<' ELSE '' END"
    return f"concat_ws('=', {direction}, {label})"


def to_bidirectional_edges(edges: DataFrame, *columns: str) -> DataFrame:
    """Emit each edge in both directions as (node, next, forward); self-loops are forward only."""
    forward = "struct(src AS node, dst AS next, true AS forward)"
    backward = "struct(dst AS node, src AS next, false AS forward)"
    return edges.selectExpr(
        *columns,
        f"inline(IF(src = dst, array({forward}), array({forward}, {backward})))",
    )


class Walkable(Protocol):
    """A source of steps for expanding a search frontier."""

    def prepare(self) -> None:
        """Run any one-time setup needed before the first hop."""

    def follow(self, frontier: Measured) -> DataFrame:
        """Join each frontier row to its outgoing steps on ``node`` and ``lane``."""


class Adjacency(ABC):
    """A graph already organized by vertex, so searches do not need to scan or copy its edges.

    Neighbour, shortest-path and overlap searches accept it in place of a ``Graph``. ``hubs``
    holds the hubs returned by ``landmarks.get_hub_degrees``.
    """

    hubs: DataFrame

    @property
    @abstractmethod
    def entities(self) -> DataFrame:
        """The ``node_key`` and the record of each entity."""

    @property
    @abstractmethod
    def undirected(self) -> Walkable:
        """All edges, traversable in either direction."""

    @abstractmethod
    def starts(self, searches: Measured) -> DataFrame:
        """Resolve each search's ``entity_id`` to a start ``node``, one row per matching entity."""

    @abstractmethod
    def only_entities(self, rows: DataFrame, column: str) -> DataFrame:
        """Keep the rows whose vertex ``column`` is an entity."""


Searchable = Graph | Adjacency


class Steps:
    """The traversal steps of a graph, including any extra edge ``columns``.

    When ``searches`` is given, the edges they can traverse are hash-partitioned and materialized,
    so each hop reads only those edges and a hub's edges are spread across partitions. ``labels``
    is a SQL expression for the array of labels a search allows; a null element matches any label.
    """

    def __init__(
        self,
        edges: DataFrame,
        searches: Measured | None,
        *columns: str,
        directed: bool = False,
        labels: str | None = None,
    ):
        self._edges, self._searches = edges, searches
        self._directed, self._labels = directed, labels
        self._columns = [
            "edge_key",
            "label",
            *columns,
            *({"created_seq"} & {*edges.columns}),
        ]

    @cached_property
    def saved(self) -> Measured:
        """The edges the searches can traverse, or all edges (size unknown) without searches."""
        if self._searches is None:
            return Measured(self._edges, size=sys.maxsize)
        filtered = allowed_edges(self._edges, self._searches, self._labels)
        return measure(
            filtered.select("src", "dst", *self._columns).repartition("edge_key")
        )

    def prepare(self) -> None:
        """Materialize the edges if they are not already materialized."""
        _ = self.saved

    def follow(self, frontier: Measured) -> DataFrame:
        """Join each frontier row to its outgoing steps on ``node`` and ``lane``.

        A small frontier is broadcast. A large one uses a salted shuffle join to handle hub skew.
        """
        if frontier.is_small:
            joined = self._leaving(frontier.for_join).join(frontier.for_join, STEP_KEY)
        else:
            join_keys = prepare_skew_join_side(
                frontier.rows.select(STEP_KEY).distinct()
            )
            outgoing_steps = self._leaving(join_keys).join(
                join_keys, STEP_KEY, "left_semi"
            )
            joined = SaltedTable(outgoing_steps, STEP_KEY, "edge_key").join(
                frontier.rows
            )
        return filter_as_of(joined)

    def _leaving(self, nodes: DataFrame) -> DataFrame:
        """Return one row per step and lane, pruning large edge sets to steps from ``nodes``."""
        steps = to_bidirectional_edges(self.saved.rows, *self._columns)
        if not self.saved.is_small:
            steps = steps.join(nodes, "node", "left_semi")
        # A self-loop is a single step that covers both directions, so its lane is undirected.
        forward = "IF(node = next, NULL, forward)" if self._directed else "NULL"
        lanes_expr = (
            f"explode(array({lane('NULL', forward)}, {lane('label', forward)})) AS lane"
        )
        return steps.selectExpr("*", lanes_expr)


def build_undirected_steps(
    graph: Searchable, searches: Measured, labels: str | None = None
) -> Walkable:
    """Return the undirected steps for multi-hop searches."""
    if isinstance(graph, Adjacency):
        return graph.undirected
    return Steps(graph.edges, searches, labels=labels)


def allowed_edges(
    edges: DataFrame, searches: Measured, labels: str | None
) -> DataFrame:
    """Filter edges to the searched namespaces and, if given, the ``labels`` requested in each."""
    edges = searches.prune(edges, "db_id")
    if labels is None and searches.is_small:
        return edges.join(searches.for_join, "db_id", "left_semi")
    label = f"explode({labels})" if labels else "string(NULL)"
    filters = searches.rows.selectExpr(
        "db_id AS asked_in", f"{label} AS asked_for"
    ).distinct()
    filters = (
        broadcast(filters) if searches.is_small else prepare_skew_join_side(filters)
    )
    return edges.join(
        filters, expr("db_id = asked_in AND label = nvl(asked_for, label)"), "semi"
    )


def assign_search_ids(searches: DataFrame, *subsets: str, **metrics: str) -> Measured:
    """Add a compact ``search`` id to distinct searches and observe max depth as ``deepest``."""
    with_ids = searches.selectExpr("*", "monotonically_increasing_id() AS search")
    return measure(with_ids, *subsets, deepest="coalesce(max(depth), 0)", **metrics)


def starts(graph: Searchable, searches: Measured) -> DataFrame:
    """Resolve each search's ``entity_id`` to a start ``node``, one row per matching entity."""
    if isinstance(graph, Adjacency):
        return graph.starts(searches)
    seq_cols = {"created_seq"} & {*graph.nodes.columns}
    entities = searches.prune(graph.entities, "db_id")
    entities = entities.selectExpr(*ENTITY_KEY, "node_key AS node", *seq_cols)
    return filter_as_of(entities.join(searches.for_join, ENTITY_KEY)).drop(
        *ENTITY_KEY, *seq_cols
    )


def place(frontier: DataFrame, steps: Walkable, *subsets: str) -> Measured:
    """Measure the initial frontier while preparing the steps concurrently."""
    measure_frontier = partial(measure, frontier, *subsets)
    return run_concurrently(frontier.sparkSession, measure_frontier, steps.prepare)[0]


def filter_as_of(rows: DataFrame) -> DataFrame:
    """Drop rows whose ``created_seq`` is at or after the search's ``as_of``, when both are set."""
    has_as_of_cols = {"as_of", "created_seq"} <= {*rows.columns}
    return rows.where("nvl(created_seq < as_of, true)") if has_as_of_cols else rows


def explore(
    seeds: DataFrame,
    steps: Walkable,
    *,
    track: int = 0,
    subsets: Sequence[str] = (),
    halt_at: Measured | None = None,
) -> Measured:
    """Find each ``node`` within ``depth`` of a search's seeds by undirected breadth-first search.

    ``seeds`` has ``search``, ``lane``, ``depth`` and ``node``; the result adds the shortest
    distance as ``hops``. The first ``track`` vertices and edges of one shortest path are stored as
    ``node_0``, ``edge_0`` and so on: unlike arrays, scalar columns let Spark use hash aggregation.
    Vertices in ``halt_at`` can be visited but are not expanded.
    """
    search_cols = [column for column in seeds.columns if column != "node"]
    path_cols = [f"{kind}_{hop}" for hop in range(track) for kind in ("node", "edge")]
    aggs = [
        expr("min(hops) AS hops"),
        *(expr(f"min_by({c}, via) AS {c}") for c in path_cols),
    ]
    initial = seeds.selectExpr(
        *search_cols, "node", "0 AS hops", *(f"bigint(NULL) AS {c}" for c in path_cols)
    )
    levels = [place(initial, steps, BELOW_MAX_DEPTH, *subsets)]
    while not (frontier := levels[-1].where(BELOW_MAX_DEPTH)).is_empty:
        hop = len(levels) - 1
        path_updates = {f"node_{hop}": "node", f"edge_{hop}": "edge_key"}
        expandable = frontier.without(halt_at, "node") if halt_at else frontier
        candidates = steps.follow(expandable).selectExpr(
            *search_cols,
            "next AS node",
            "hops + 1 AS hops",
            *(
                f"{path_updates.get(column, column)} AS {column}"
                for column in path_cols
            ),
            "edge_key AS via",
        )
        # An undirected step goes back at most one level, unless it leads to a ``halt_at`` vertex.
        for level in levels if halt_at else levels[-2:]:
            candidates = candidates.union(
                level.rows.where(f"depth > {hop}").selectExpr("*", "NULL")
            )
        next_level = (
            candidates.groupBy(*search_cols, "node").agg(*aggs).where(f"hops > {hop}")
        )
        levels.append(measure(next_level, BELOW_MAX_DEPTH, *subsets))
    return reduce(Measured.union, levels)


def find_closed_trails(near: Measured, far: Measured, steps: Walkable) -> DataFrame:
    """Find seed-to-seed trails that cross from a ``near`` row to a ``far`` row of the same search.

    A trail cannot repeat an edge, so backtracking does not count. It must leave by one branch of
    the search tree and return by another, and for every seed a shortest such trail crosses within
    half its length of the seeds. Each result row has the crossing step and the struct ``far``.
    """
    endpoints = far.for_join.selectExpr("node AS next", "search", "struct(*) AS far")
    return steps.follow(near).join(endpoints, ["next", "search"]).where(CLOSES_TRAIL)
