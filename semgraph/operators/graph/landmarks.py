"""Share traversal work at hub vertices across searches.

A search that passes through a hub visits much of the graph, and many searches would repeat that
work. To avoid this, the highest-degree hubs of a heavily searched namespace become *landmarks*.
Searches stop at landmarks, and each landmark is expanded once for all of them. The choice of
landmarks affects only performance, never the results.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from semgraph.model import ENTITY_KEY
from semgraph.operators.blocks import SaltedTable
from semgraph.operators.graph.walks import (
    BELOW_MAX_DEPTH,
    Adjacency,
    Searchable,
    Walkable,
    explore,
    lane,
    assign_search_ids,
    starts,
    build_undirected_steps,
)
from semgraph.operators.keyed import top_n_per_key
from semgraph.runtime import Measured, measure

MIN_DEGREE = 1024
MIN_SEARCHES = 128
# Each landmark costs one extra search, so a namespace gets this many per MIN_SEARCHES searches,
# capped at the point where a landmark bitmap is as large as an embedding.
LANDMARK_COST_FACTOR = 12
MAX_PER_NAMESPACE = 4096


class SearchNeighborhoods(NamedTuple):
    """Reachable vertices per search, split into direct visits and shared landmark neighborhoods.

    ``listed`` has every ``node`` each ``search`` reaches without passing through a landmark,
    including its start vertices. ``gates`` has the landmarks it reaches, with the remaining depth
    as ``radius``. ``balls`` has the neighborhood of each ``landmark``. All three include ``hops``.
    """

    searches: Measured
    listed: DataFrame
    gates: DataFrame
    balls: DataFrame


def get_hub_degrees(edges: DataFrame) -> DataFrame:
    """Return ``db_id``, ``node`` and ``degree`` for vertices of degree ``MIN_DEGREE`` or more."""
    endpoints = edges.selectExpr("db_id", "explode(array(src, dst)) AS node")
    degrees = endpoints.groupBy("db_id", "node").agg(expr("count(*) AS degree"))
    return degrees.where(f"degree >= {MIN_DEGREE}")


def find_landmarks(
    graph: Searchable, searches: DataFrame, few: bool = False
) -> Measured:
    """Select landmarks for the searches, returning ``db_id``, ``node`` and a zero-based ``slot``.

    The ``slots`` metric is the maximum landmark count in any namespace. Set ``few`` if landmarks
    will be expanded much deeper than the searches themselves.
    """
    hot_namespaces = measure(
        searches.groupBy("db_id").count().where(f"count >= {MIN_SEARCHES}")
    )
    if hot_namespaces.is_empty:
        return Measured(
            hot_namespaces.rows.selectExpr("db_id", "0L AS node", "0 AS slot"), size=0
        )
    if isinstance(graph, Adjacency):
        hubs = graph.hubs.join(hot_namespaces.for_join, "db_id", "left_semi")
    else:
        hubs = get_hub_degrees(
            graph.edges.join(hot_namespaces.for_join, "db_id", "left_semi")
        )
    max_landmarks = (
        min(LANDMARK_COST_FACTOR, MAX_PER_NAMESPACE) if few else MAX_PER_NAMESPACE
    )
    top_hubs = top_n_per_key(hubs, ["db_id"], "degree DESC, node", max_landmarks)
    landmarks = top_hubs.join(hot_namespaces.for_join, "db_id")
    landmarks = landmarks.where(
        f"rank <= count * {LANDMARK_COST_FACTOR} / {MIN_SEARCHES}"
    )
    return measure(
        landmarks.selectExpr("db_id", "node", "rank - 1 AS slot"), slots="max(slot) + 1"
    )


def explore_sharing(
    seeds: DataFrame, steps: Walkable, landmarks: Measured
) -> DataFrame:
    """Return the minimum ``hops`` per ``search`` and ``node``.

    Equivalent to ``explore``, but expands each landmark only once.
    """
    visited = explore(seeds, steps, halt_at=landmarks).rows
    reached_landmarks = (
        visited.where(BELOW_MAX_DEPTH)
        .join(landmarks.for_join, "node", "left_semi")
        .selectExpr(
            "search",
            "lane",
            "node AS landmark",
            "hops AS lead",
            "depth - hops AS radius",
        )
    )
    roots = reached_landmarks.groupBy("landmark", "lane").agg(
        expr("max(radius) AS depth")
    )
    neighborhoods = explore(roots.selectExpr("*", "landmark AS node"), steps).rows.drop(
        "depth"
    )
    hop_levels = reached_landmarks.selectExpr(
        "*", "explode(sequence(1, radius)) AS hops"
    )
    via_landmarks = SaltedTable(
        neighborhoods, ["landmark", "lane", "hops"], "node"
    ).join(hop_levels)
    return (
        visited.select("search", "node", "hops")
        .union(via_landmarks.selectExpr("search", "node", "lead + hops"))
        .groupBy("search", "node")
        .agg(expr("min(hops) AS hops"))
    )


def surroundings(
    graph: Searchable, requests: DataFrame, landmarks: Measured
) -> SearchNeighborhoods:
    """Find the vertices within ``depth`` undirected hops of each distinct ``entity_id``."""
    searches = assign_search_ids(
        requests.select(*ENTITY_KEY, "depth").dropna().distinct()
    )
    steps = build_undirected_steps(graph, searches)
    any_lane = f"{lane()} AS lane"
    visited = explore(
        starts(graph, searches).selectExpr("*", any_lane), steps, halt_at=landmarks
    )
    reached_landmarks = (
        visited.rows.where(BELOW_MAX_DEPTH)
        .join(landmarks.for_join, "node")
        .selectExpr(
            "search",
            "db_id",
            "node AS landmark",
            "slot",
            "hops",
            "depth - hops AS radius",
        )
    )
    roots = reached_landmarks.groupBy("db_id", "landmark", "slot").agg(
        expr("max(radius) AS depth")
    )
    roots = roots.selectExpr("*", any_lane, "landmark AS node")
    neighborhoods = (
        roots.selectExpr("*", "0 AS hops")
        if landmarks.is_empty
        else explore(roots, steps).rows
    )
    return SearchNeighborhoods(
        searches, visited.rows, reached_landmarks, neighborhoods.where("hops > 0")
    )
