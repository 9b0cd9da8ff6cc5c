"""Depth-limited, multi-source traversals: neighbours, trail enumeration and subgraphs.

A trail never repeats an edge; its vertices may repeat and may have any label. A request starts
from every entity in its namespace that matches its ``entity_id``.
"""

from collections.abc import Callable
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, expr, lit, struct

from semgraph.model import ENTITY_KEY, MAX_DEPTH, TYPE, Graph
from semgraph.operators.blocks import SaltedTable
from semgraph.operators.graph.landmarks import explore_sharing, find_landmarks
from semgraph.operators.graph.small_spaces import (
    find_reachable_in_blocks,
    split_namespaces_by_size,
)
from semgraph.operators.graph.walks import (
    BELOW_MAX_DEPTH,
    Adjacency,
    Searchable,
    Steps,
    Walkable,
    find_closed_trails,
    explore,
    lane,
    assign_search_ids,
    place,
    starts,
    build_undirected_steps,
)
from semgraph.operators.keyed import join_facts, numbered
from semgraph.runtime import (
    Measured,
    run_concurrently,
    prepare_skew_join_side,
    materialize,
    measure,
)

# Default depth for each request kind, used when a request does not specify one.
DEFAULT_DEPTHS = {
    "neighbors": 1,
    "paths": 5,
    "traverse": 3,
    "subgraph": 2,
    "similarity": 2,
}
# Searches up to SHALLOW_DEPTH join the edge table directly at every hop, as do deeper searches
# when there are at most FEW_SEARCHES of them.
SHALLOW_DEPTH = 2
FEW_SEARCHES = 64
# Neighbour columns returned to callers, which also define the neighbours' sort order.
NEIGHBOR_COLUMNS = ["entity_id", "name", "description"]

_TYPE_ENDPOINT_FLAGS = ("src_is_type", "dst_is_type")
_LABEL_EXPR = "nullif(relation, '')"


class ReachabilityResult(NamedTuple):
    """Distinct searches with their ids, and the ``node_key`` and ``hops`` reached per ``search``."""

    searches: Measured
    found: DataFrame


def resolve_depth(requests: DataFrame, kind: str) -> DataFrame:
    """Fill in the default depth and drop the requests whose depth is out of range."""
    resolved_requests = requests.withColumn(
        "depth", expr(f"coalesce(depth, {DEFAULT_DEPTHS[kind]})")
    )
    return resolved_requests.where(f"depth BETWEEN 1 AND {MAX_DEPTH}")


def get_search_key(requests: DataFrame) -> list[str]:
    """Return the columns that uniquely identify a neighbourhood search."""
    return [
        *ENTITY_KEY,
        "relation",
        "depth",
        *(["as_of"] if "as_of" in requests.columns else []),
    ]


def reach(graph: Searchable, requests: DataFrame) -> ReachabilityResult:
    """Find the entities reachable by an undirected trail of 1 to ``depth`` edges.

    Identical requests are deduplicated and searched once. An empty ``relation`` allows any label.
    A start vertex is included only if a trail leads back to it. With ``as_of``, a request reads
    the graph as it was before that ``created_seq``.
    """
    if isinstance(graph, Adjacency) and "as_of" in requests.columns:
        raise ValueError("a saved graph has no earlier states")
    distinct_requests = (
        requests.where("entity_id IS NOT NULL")
        .selectExpr(*get_search_key(requests))
        .distinct()
    )
    is_single_hop = "depth <= 1"
    is_multi_hop = "depth > 1"
    searches = assign_search_ids(distinct_requests, is_single_hop, is_multi_hop)
    jobs = []
    if not searches.where(is_multi_hop).is_empty:
        jobs.append(
            partial(_find_reachable_within_depth, graph, searches.where(is_multi_hop))
        )
    if not jobs or not searches.where(is_single_hop).is_empty:
        jobs.append(partial(_adjacent, graph, searches.where(is_single_hop)))
    reachable = reduce(DataFrame.union, run_concurrently(requests.sparkSession, *jobs))
    return ReachabilityResult(searches, graph.only_entities(reachable, "node_key"))


def _build_seeds(graph: Searchable, searches: Measured) -> DataFrame:
    return starts(graph, searches).selectExpr(
        "* EXCEPT (relation)", f"{lane(_LABEL_EXPR)} AS lane"
    )


def _adjacent(graph: Searchable, searches: Measured) -> DataFrame:
    """Find one-hop neighbours with a single join, without copying the edges."""
    if isinstance(graph, Adjacency):
        steps = graph.undirected
    else:
        steps = Steps(searches.prune(graph.edges, "db_id"), searches=None)
    expanded = steps.follow(measure(_build_seeds(graph, searches)))
    return expanded.selectExpr("search", "next AS node_key", "1 AS hops").distinct()


def _find_reachable_within_depth(graph: Searchable, searches: Measured) -> DataFrame:
    """Search the edge tables of small namespaces in one pass; otherwise use one join per hop."""
    if isinstance(graph, Adjacency) or "as_of" in searches.rows.columns:
        return _find_reachable_with_joins(graph, searches)
    small_namespaces, large_namespaces = split_namespaces_by_size(graph, searches)
    results = []
    if not small_namespaces.is_empty:
        results.append(
            find_reachable_in_blocks(graph, searches, small_namespaces, _LABEL_EXPR)
        )
    if not large_namespaces.is_empty:
        results.append(
            _find_reachable_with_joins(
                graph, searches.without(small_namespaces, "db_id")
            )
        )
    return reduce(DataFrame.union, results)


def _find_reachable_with_joins(graph: Searchable, searches: Measured) -> DataFrame:
    """Search with one join per hop, sharing landmark traversals unless searches use ``as_of``."""
    steps = build_undirected_steps(graph, searches, labels=f"array({_LABEL_EXPR})")
    seeds = _build_seeds(graph, searches)
    if "as_of" in seeds.columns:
        return find_reachable_from_seeds(seeds, steps)
    select_landmarks = partial(find_landmarks, graph, searches.rows)
    landmarks, _ = run_concurrently(seeds.sparkSession, select_landmarks, steps.prepare)
    return find_reachable_from_seeds(seeds, steps, landmarks)


def find_reachable_from_seeds(
    seeds: DataFrame, steps: Walkable, landmarks: Measured | None = None
) -> DataFrame:
    """Return each ``node_key`` reachable from the seeds and its minimum ``hops`` per ``search``.

    Exploring to half the depth is enough to detect a trail that leads back to a start vertex.
    """
    near_filter = "2 * hops < longest"
    far_filter = "2 * hops <= longest"
    has_landmarks = landmarks is not None and not landmarks.is_empty
    radius = expr("int(depth DIV 2)" if has_landmarks else "depth")
    frontier = seeds.withColumns({"longest": col("depth"), "depth": radius})
    explore_with_tracking = partial(
        explore, frontier, steps, track=1, subsets=[near_filter, far_filter]
    )
    if has_landmarks:
        explore_with_landmarks = partial(explore_sharing, seeds, steps, landmarks)
        visited, reachable = run_concurrently(
            seeds.sparkSession, explore_with_tracking, explore_with_landmarks
        )
    else:
        visited = explore_with_tracking()
        reachable = visited.rows
    endpoints_expr = (
        "explode(array(nvl(node_0, node), nvl(far.node_0, next))) AS node_key"
    )
    reachable_seeds = (
        find_closed_trails(visited.where(near_filter), visited.where(far_filter), steps)
        .selectExpr("search", endpoints_expr, "hops + 1 + far.hops AS hops")
        .groupBy("search", "node_key")
        .agg(expr("min(hops) AS hops"))
    )
    return reachable_seeds.union(
        reachable.where("hops > 0").selectExpr("search", "node", "hops")
    )


def neighbors(graph: Searchable, requests: DataFrame) -> DataFrame:
    """Return one row per request and entity within ``depth``, following ``relation`` if set."""
    resolved_requests = resolve_depth(requests, "neighbors").fillna({"relation": ""})
    searches, reachable = reach(graph, resolved_requests)
    request_searches = resolved_requests.join(
        searches.for_join, get_search_key(resolved_requests)
    ).selectExpr("request_id", "search")
    vertices = graph.entities.selectExpr("node_key", "entity_id", "name")
    return (
        reachable.join(vertices, "node_key")
        .join(request_searches, "search")
        .selectExpr("request_id", "node_key", "entity_id", "name", "hops")
    )


def with_neighbor_keys(graph: Searchable, rows: DataFrame) -> DataFrame:
    """Add each request's reachable ``neighbor_keys``, ascending; null if ``entity_id`` is null."""
    searches, reachable = reach(graph, rows)
    neighbor_lists = reachable.groupBy("search").agg(
        expr("sort_array(collect_list(node_key)) AS found")
    )
    return rows.join(
        neighbor_lists.join(searches.for_join, "search"), get_search_key(rows), "left"
    ).selectExpr(
        *rows.columns,
        "IF(entity_id IS NULL, NULL, coalesce(found, array())) AS neighbor_keys",
    )


def with_neighbor_records(graph: Searchable, rows: DataFrame) -> DataFrame:
    """Return one row per request and reachable entity, with the entity in a ``neighbor`` struct.

    ``neighbor_no`` is a 1-based row number ordered by ``NEIGHBOR_COLUMNS``, nulls last. A request
    with no neighbours keeps one row, with a null record and row number 0. Duplicate requests are
    numbered once, and a hub's neighbours are never collected into one value or sorted in one task.
    """
    searches, reachable = reach(graph, rows)
    reachable = materialize(reachable)
    record_columns = ["node_key", *NEIGHBOR_COLUMNS, "entity_type"]
    neighbor_keys = prepare_skew_join_side(reachable.select("node_key").distinct())
    records = graph.entities.select(record_columns).join(
        neighbor_keys, "node_key", "left_semi"
    )
    enriched = join_facts(reachable, records, ["node_key"], spread_by="search")
    sort_order = [asc_nulls_last(column) for column in (*NEIGHBOR_COLUMNS, "node_key")]
    ranked = numbered(enriched, ["search"], sort_order, "neighbor_no")
    ranked = ranked.select(
        "search", "neighbor_no", struct(*record_columns, "hops").alias("neighbor")
    )
    salted_neighbors = SaltedTable(ranked, ["search"], "neighbor_no")
    requests = rows.join(searches.for_join, get_search_key(rows), "left")
    unmatched = requests.join(
        salted_neighbors.rows.where("neighbor_no = 1"), "search", "left_anti"
    )
    result = salted_neighbors.join(requests).unionByName(
        unmatched.withColumn("neighbor_no", lit(0)), True
    )
    return result.select(*rows.columns, "neighbor_no", "neighbor")


def traverse(graph: Graph, requests: DataFrame) -> DataFrame:
    """Return every trail ending at an entity, following ``direction`` and any listed ``relations``.

    A direction other than 'out' or 'in' means both.
    """
    searches = build_trail_searches(resolve_depth(requests, "traverse"))
    end_entities = graph.entities.selectExpr("node_key AS node", "entity_id AS end_id")
    return (
        _trails(graph, searches, directed=True).join(end_entities, "node").drop("node")
    )


def subgraph_paths(graph: Graph, requests: DataFrame) -> DataFrame:
    """Return every undirected trail.

    If ``include_types`` is false, type vertices are traversed but omitted from ``node_keys``.
    """
    searches = resolve_depth(requests, "subgraph").selectExpr(
        "request_id", *ENTITY_KEY, "depth", f"array({lane()}) AS lanes", "include_types"
    )
    node_filter = (
        "include_types IS NOT FALSE OR IF(forward, dst_is_type, src_is_type) IS NULL"
    )
    flagged_graph = Graph(graph.nodes, _flag_type_endpoints(graph))
    return _trails(
        flagged_graph, searches, *_TYPE_ENDPOINT_FLAGS, shown=node_filter
    ).drop("node")


def extract_subgraphs(graph: Graph, requests: DataFrame) -> DataFrame:
    """Return the vertices and trail edges within ``depth`` of each request's start vertices.

    If ``include_types`` is false, type vertices and their edges are filtered out after traversal.
    """
    searches = resolve_depth(requests, "subgraph").selectExpr(
        "request_id AS search",
        *ENTITY_KEY,
        "depth",
        f"{lane()} AS lane",
        "include_types",
    )
    return _walk_to_max_depth(
        _flag_type_endpoints(graph),
        searches,
        lambda batch, steps, _: _extract_subgraphs(graph, batch, steps),
        *_TYPE_ENDPOINT_FLAGS,
    )


def build_trail_searches(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Derive the allowed ``labels`` and directed ``lanes`` from ``direction`` and ``relations``."""
    labels_expr = "IF(array_size(relations) > 0, array_distinct(array_compact(relations)), array(NULL))"
    # A self-loop has a null orientation, which every direction allows.
    dirs = """CASE direction WHEN 'out' THEN array(true, NULL) WHEN 'in' THEN array(false, NULL)
                             ELSE array(true, false, NULL) END"""
    lanes_expr = f"flatten(transform({labels_expr}, one -> transform({dirs}, way -> {lane('one', 'way')})))"
    return requests.selectExpr(
        "request_id",
        *ENTITY_KEY,
        "depth",
        *extra_columns,
        f"{lanes_expr} AS lanes",
        f"{labels_expr} AS labels",
    )


def walk_trails(
    seeds: DataFrame,
    steps: Walkable,
    deepest: int,
    shown: str = "true",
    with_labels: bool = False,
) -> DataFrame:
    """Enumerate the trails of 1 to ``depth`` steps from each seed's ``node`` along its ``lanes``.

    Each row has the seed's columns, the final ``node``, ``hops``, ``edge_keys`` and optionally
    ``labels``. ``node_keys`` holds the start vertex and the targets of steps that match ``shown``.
    """
    seed_columns = [column for column in seeds.columns if column != "node"]
    frontier = seeds.selectExpr(
        "*",
        "0 AS hops",
        "array(node) AS node_keys",
        "CAST(array() AS array<bigint>) AS edge_keys",
        *["CAST(array() AS array<string>) AS labels"] * with_labels,
        "explode(lanes) AS lane",
    )
    frontier, levels = place(frontier, steps), []
    while True:
        expanded = steps.follow(frontier).where(
            "NOT array_contains(edge_keys, edge_key)"
        )
        level = expanded.selectExpr(
            *seed_columns,
            "next AS node",
            "hops + 1 AS hops",
            f"IF({shown}, concat(node_keys, array(next)), node_keys) AS node_keys",
            "concat(edge_keys, array(edge_key)) AS edge_keys",
            *["concat(labels, array(label)) AS labels"] * with_labels,
        )
        if len(levels) + 1 == deepest:
            return reduce(DataFrame.union, levels, level)
        # Trails that continue are materialized once per lane, so emit only the first copy.
        explode_lanes_expr = (
            f"posexplode(IF({BELOW_MAX_DEPTH}, lanes, array(NULL))) AS (copy, lane)"
        )
        materialized = measure(
            level.selectExpr("*", explode_lanes_expr), BELOW_MAX_DEPTH
        )
        levels.append(materialized.rows.where("copy = 0").drop("copy", "lane"))
        frontier = materialized.where(BELOW_MAX_DEPTH)


def _extract_subgraphs(graph: Graph, searches: Measured, steps: Steps) -> DataFrame:
    visited = explore(starts(graph, searches), steps)
    nodes = (
        visited.rows.join(graph.nodes.selectExpr("node_key AS node", "label"), "node")
        .where(f"include_types IS NOT FALSE OR label != '{TYPE}'")
        .selectExpr("search", "'node'", "node", "label", "hops")
    )
    edges = (
        steps.follow(visited.where(BELOW_MAX_DEPTH))
        .where(
            "include_types IS NOT FALSE OR coalesce(src_is_type, dst_is_type) IS NULL"
        )
        .groupBy("search", lit("edge"), "edge_key", "label")
        .agg(expr("min(hops) + 1"))
    )
    return nodes.union(edges).toDF(
        "request_id", "kind", "element_key", "label", "distance"
    )


def _flag_type_endpoints(graph: Graph) -> DataFrame:
    edges = graph.edges
    for endpoint, flag_column in zip(("src", "dst"), _TYPE_ENDPOINT_FLAGS):
        types = graph.types.selectExpr(
            f"node_key AS {endpoint}", f"true AS {flag_column}"
        )
        edges = edges.join(types, endpoint, "left")
    return edges


def _trails(
    graph: Graph,
    requests: DataFrame,
    *edge_columns: str,
    directed: bool = False,
    shown: str = "true",
) -> DataFrame:
    """Return each request's trails along its ``lanes``: ``node_keys``, ``edge_keys``, final ``node``."""

    def enumerate_trails(searches: Measured, steps: Steps, deepest: int) -> DataFrame:
        trails = walk_trails(
            starts(graph, searches).drop("labels"), steps, deepest, shown
        )
        return trails.selectExpr("request_id", "node_keys", "edge_keys", "hops", "node")

    return _walk_to_max_depth(
        graph.edges, requests, enumerate_trails, *edge_columns, directed=directed
    )


def _walk_to_max_depth(
    edges: DataFrame,
    requests: DataFrame,
    walk_fn: Callable[[Measured, Steps, int], DataFrame],
    *edge_columns: str,
    directed: bool = False,
) -> DataFrame:
    """Run ``walk_fn`` on the searches and their steps, up to the maximum requested depth.

    The eligible edges are copied only when there are enough deep searches to amortize the cost.
    """
    is_shallow = f"depth <= {SHALLOW_DEPTH}"
    is_deep = f"depth > {SHALLOW_DEPTH}"
    metric_exprs = {
        "deepest": "coalesce(max(depth), 1)",
        "deep": f"count_if({is_deep})",
    }
    searches = measure(requests, is_shallow, is_deep, **metric_exprs)
    max_depth, jobs = searches.metrics["deepest"], []
    if searches.metrics["deep"] > FEW_SEARCHES:
        labels_column = "labels" if "labels" in requests.columns else None
        copied_steps = Steps(
            edges,
            searches.where(is_deep),
            *edge_columns,
            directed=directed,
            labels=labels_column,
        )
        jobs.append(partial(walk_fn, searches.where(is_deep), copied_steps, max_depth))
        searches = searches.where(is_shallow)
        max_depth = SHALLOW_DEPTH
    if not jobs or not searches.is_empty:
        in_place_steps = Steps(
            searches.prune(edges, "db_id"), None, *edge_columns, directed=directed
        )
        jobs.append(partial(walk_fn, searches, in_place_steps, max_depth))
    return reduce(DataFrame.union, run_concurrently(requests.sparkSession, *jobs))
