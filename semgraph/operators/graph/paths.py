"""Find one shortest trail for each pair of entity ids in a batch.

A bidirectional search expands halfway from each endpoint, stops at landmarks and joins the halves
across one edge. Every trail either avoids all landmarks or passes through one, so taking the
shorter of the best trails from both cases is exact. Small namespaces are searched in a single
pass without landmarks.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from semgraph.model import ENTITY_KEY, MAX_DEPTH
from semgraph.operators.graph.landmarks import find_landmarks
from semgraph.operators.graph.small_spaces import (
    find_paths_in_blocks,
    split_namespaces_by_size,
)
from semgraph.operators.graph.walks import (
    CLOSES_TRAIL,
    Adjacency,
    Searchable,
    Walkable,
    find_closed_trails,
    explore,
    lane,
    assign_search_ids,
    starts,
    build_undirected_steps,
)
from semgraph.operators.keyed import first_row_per_key, top_n_per_key
from semgraph.runtime import (
    Measured,
    run_concurrently,
    prepare_skew_join_side,
    materialize,
    measure,
)

PAIR_KEY = [*ENTITY_KEY, "other_id", "depth"]
# Identifies a distinct pair: source search id, target search id and maximum trail length.
_SEARCH_PAIR_KEY = ["search", "other", "longest"]


def shortest_paths(graph: Searchable, pairs: DataFrame) -> DataFrame:
    """Add ``hops``, ``node_keys`` and ``edge_keys`` of a shortest undirected trail (null if none).

    The trail connects an entity with ``entity_id`` to one with ``other_id`` in 1 to ``depth``
    edges, so equal ids require a self-loop, a cycle or a second vertex with the same id.
    """
    requests = assign_search_ids(pairs.selectExpr(*PAIR_KEY).dropna().distinct())
    if requests.metrics["deepest"] > MAX_DEPTH:
        raise ValueError(
            f"depth must be at most {MAX_DEPTH}, not {requests.metrics['deepest']}"
        )
    if isinstance(graph, Adjacency):
        return pairs.join(
            _find_paths_with_joins(graph, requests.rows.select(PAIR_KEY)),
            PAIR_KEY,
            "left",
        )
    small, large = split_namespaces_by_size(graph, requests)
    results = []
    if not large.is_empty:
        results.append(
            _find_paths_with_joins(
                graph, requests.without(small, "db_id").rows.select(PAIR_KEY)
            )
        )
    if not results or not small.is_empty:
        trails = find_paths_in_blocks(graph, requests, small)
        results.append(trails.join(requests.for_join, "search").drop("search"))
    return pairs.join(reduce(DataFrame.unionByName, results), PAIR_KEY, "left")


def with_path_values(
    paths: DataFrame, keys: str, lookup: DataFrame, output_col: str
) -> DataFrame:
    """Add array ``output_col`` by mapping ``keys`` through a ``key``/``value`` lookup table."""
    values_expr = f"IF({keys} IS NULL, NULL, sort_array(collect_list(struct(place, value))).value)"
    return (
        paths.selectExpr("*", f"posexplode_outer({keys}) AS (place, key)")
        .join(lookup, "key", "left")
        .groupBy(paths.columns)
        .agg(expr(f"{values_expr} AS {output_col}"))
    )


def with_path_ids(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add an ``ids`` array with each path vertex's ``entity_id``, falling back to its key."""
    id_expr = "coalesce(nullif(entity_id, ''), string(node_key)) AS value"
    return with_path_values(
        paths, "node_keys", nodes.selectExpr("node_key AS key", id_expr), "ids"
    )


def _find_paths_with_joins(graph: Searchable, asked: DataFrame) -> DataFrame:
    """Return a shortest trail for each distinct pair, omitting pairs that have none."""
    endpoints_expr = """inline(array(
        struct(entity_id, int((depth - 1) DIV 2) AS radius, depth AS longest),
        struct(other_id AS entity_id, int(depth DIV 2) AS radius, 0 AS longest)))"""
    searches = assign_search_ids(
        asked.selectExpr("db_id", endpoints_expr)
        .groupBy(*ENTITY_KEY)
        .agg(expr("max(radius) AS depth"), expr("max(longest) AS longest_from")),
        longest="coalesce(max(longest_from), 0)",
    )
    radius = searches.metrics["deepest"]
    max_hops = searches.metrics["longest"]
    spark = asked.sparkSession
    steps = build_undirected_steps(graph, searches)
    search_pairs, landmarks, _ = run_concurrently(
        spark,
        partial(_build_search_pairs, asked, searches),
        partial(
            find_landmarks, graph, searches.rows.where("longest_from > 2"), few=True
        ),
        steps.prepare,
    )
    seeds = starts(graph, searches)
    jobs = [
        partial(_search_bidirectional, search_pairs, seeds, steps, landmarks, radius)
    ]
    if not landmarks.is_empty:
        jobs.append(
            partial(
                _find_trails_via_landmarks,
                search_pairs,
                seeds,
                steps,
                landmarks,
                max_hops,
            )
        )
    shortest = _select_shortest_trails(
        reduce(DataFrame.unionByName, run_concurrently(spark, *jobs))
    )
    results = shortest.join(search_pairs.for_join, _SEARCH_PAIR_KEY).withColumnRenamed(
        "longest", "depth"
    )
    return results.drop("search", "other")


def _build_search_pairs(asked: DataFrame, searches: Measured) -> Measured:
    sources = searches.for_join.selectExpr(*ENTITY_KEY, "search")
    targets = searches.for_join.selectExpr(
        "entity_id AS other_id", "db_id", "search AS other"
    )
    pairs = asked.join(sources, ENTITY_KEY).join(targets, ["other_id", "db_id"])
    return measure(
        pairs.withColumnRenamed("depth", "longest"), closed="count_if(search = other)"
    )


def _select_shortest_trails(trails: DataFrame) -> DataFrame:
    return first_row_per_key(
        trails.where("hops <= longest"), _SEARCH_PAIR_KEY, "hops, edge_keys, node_keys"
    )


def _search_bidirectional(
    links: Measured, seeds: DataFrame, steps: Walkable, landmarks: Measured, radius: int
) -> DataFrame:
    """Find trails that avoid landmarks by joining both searches at the middle edge.

    Expanding a source's two-hop frontier produces far more rows than any other level. It only
    yields five-edge trails, so it runs only for pairs that have no shorter trail.
    """
    inner_filter = "hops < 2 AND 2 * hops < longest_from"
    outer_filter = "hops = 2 AND longest_from = 5"
    track = max(radius, 1)
    seeds = seeds.selectExpr("*", f"{lane()} AS lane")
    reached = explore(
        seeds,
        steps,
        track=track,
        subsets=[inner_filter, outer_filter],
        halt_at=landmarks,
    )
    target_paths = reached.rows.selectExpr(
        "search AS other", "node AS next", "struct(*) AS far"
    )

    def join_frontiers(forward: Measured, pairs: Measured) -> DataFrame:
        backward = target_paths.join(
            pairs.for_join.selectExpr(*_SEARCH_PAIR_KEY), "other"
        )
        return (
            steps.follow(forward.without(landmarks, "node"))
            .join(backward.where("2 * far.hops <= longest"), ["next", "search"])
            .where(f"far.hops - hops IN (0, 1) AND (search != other OR {CLOSES_TRAIL})")
            .selectExpr(*_SEARCH_PAIR_KEY, *_build_joined_trail_exprs(track))
        )

    trails = join_frontiers(reached.where(inner_filter), links)
    if reached.where(outer_filter).is_empty:
        return trails
    trails = materialize(_select_shortest_trails(trails))
    unresolved = measure(
        links.rows.where("longest = 5").join(trails, _SEARCH_PAIR_KEY, "left_anti")
    )
    return trails.unionByName(
        join_frontiers(
            reached.where(outer_filter).within(unresolved, "search"), unresolved
        )
    )


def _find_trails_via_landmarks(
    links: Measured,
    seeds: DataFrame,
    steps: Walkable,
    landmarks: Measured,
    longest: int,
) -> DataFrame:
    """Find trails from a seed through a landmark to the target id, or to a second seed."""
    seeds = seeds.select("search", "node")
    # A landmark that is not an endpoint has an edge on each side, so search one hop less.
    roots = landmarks.rows.join(seeds, "node", "left").groupBy("node")
    roots = roots.agg(expr(f"{longest} - int(count(search) = 0) AS depth"))
    half_depth_filter = f"2 * hops <= {longest}"
    roots = roots.selectExpr("node AS search", f"{lane()} AS lane", "depth", "node")
    reached = explore(roots, steps, track=longest, subsets=[half_depth_filter])
    path_exprs = [f"{_nodes(longest)} AS nodes", f"{_edges(longest)} AS edges"]
    landmark_paths = reached.rows.selectExpr(
        "search AS landmark", "node", "hops", *path_exprs
    )
    nearest = top_n_per_key(
        landmark_paths.join(seeds, "node"), ["search", "landmark"], "hops, node", 2
    )
    nearest = prepare_skew_join_side(nearest)
    target_paths = nearest.selectExpr(
        "landmark", "search AS other", "rank", "struct(*) AS far"
    )
    trails = (
        links.rows.join(nearest.where("rank = 1"), "search")
        .withColumn("rank", expr("IF(search = other, 2, 1)"))
        .join(target_paths, ["other", "landmark", "rank"])
        .selectExpr(
            *_SEARCH_PAIR_KEY,
            "hops + far.hops AS hops",
            "concat(reverse(nodes), slice(far.nodes, 2, far.hops)) AS node_keys",
            "concat(reverse(edges), far.edges) AS edge_keys",
        )
    )
    if not links.metrics["closed"]:
        return trails
    cycle_seeds = seeds.join(links.for_join.where("search = other"), "search")
    cycle_seeds = cycle_seeds.selectExpr("node AS start", "other", "longest")
    return trails.unionByName(
        _find_landmark_cycles(
            reached.where(half_depth_filter), steps, cycle_seeds, longest
        )
    )


def _find_landmark_cycles(
    reached: Measured, steps: Walkable, cycle_seeds: DataFrame, track: int
) -> DataFrame:
    """Find cycles in the landmark searches and rotate each to start at a seed it contains.

    A cycle of up to five edges stays within two hops of its landmark. Within that radius, if a
    vertex's shortest cycle contains the landmark, the search finds an equally short cycle through
    that vertex.
    """
    path_nodes = reached.rows.selectExpr(
        "*", f"posexplode({_nodes(track)}) AS (turn, start)"
    )
    cycles = find_closed_trails(
        measure(path_nodes.join(cycle_seeds, "start")), reached, steps
    )
    return cycles.selectExpr(
        "other", "longest", "turn", *_build_joined_trail_exprs(track)
    ).selectExpr(
        "other AS search",
        "other",
        "longest",
        "hops",
        "slice(concat(slice(node_keys, 1, hops), node_keys), turn + 1, hops + 1) AS node_keys",
        "slice(concat(edge_keys, edge_keys), turn + 1, hops) AS edge_keys",
    )


def _build_joined_trail_exprs(track: int) -> list[str]:
    """Build SQL that concatenates a tracked path, one edge and the reversed ``far`` path."""
    return [
        "hops + 1 + far.hops AS hops",
        f"concat({_nodes(track)}, reverse({_nodes(track, 'far.')})) AS node_keys",
        f"concat({_edges(track)}, array(edge_key), reverse({_edges(track, 'far.')})) AS edge_keys",
    ]


def _nodes(track: int, prefix: str = "") -> str:
    columns = ", ".join(f"{prefix}node_{hop}" for hop in range(track))
    return f"concat(slice(array({columns}), 1, {prefix}hops), array({prefix}node))"


def _edges(track: int, prefix: str = "") -> str:
    columns = ", ".join(f"{prefix}edge_{hop}" for hop in range(track))
    return f"slice(array({columns}), 1, {prefix}hops)"
