"""Reachability: exact transitive closure of one relation, or approximate counts over all edges."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from semgraph.model import ENTITY, Graph
from semgraph.operators.blocks import SaltedTable
from semgraph.operators.graph.walks import to_bidirectional_edges
from semgraph.runtime import materialize, measure

# A namespace with at most this many links (counting both directions) runs all hops in one task.
BLOCK_LINKS = 1 << 19
# Target links per task, small enough to sort in memory with a sketch on every row.
LINKS_PER_TASK = 1 << 17


def transitive_closure(graph: Graph, relation: str) -> DataFrame:
    """Return each entity's reachable ``ancestor_key`` values via ``relation``, with min ``hops``.

    Each iteration doubles the distance covered. Any longer shortest path has a prefix of exactly
    the current distance, so only those paths are extended and cycles terminate naturally.
    """
    pair_key = ["node_key", "ancestor_key", "db_id"]
    distance = 1
    paths = (
        graph.entity_edges.where(col("label") == relation)
        .selectExpr("src AS node_key", "dst AS ancestor_key", "db_id", "1 AS hops")
        .distinct()
    )
    while True:
        closure = measure(paths, extensible=f"count_if(hops = {distance})")
        if not closure.metrics["extensible"]:
            return closure.rows
        frontier = closure.rows.where(f"hops = {distance}").selectExpr(
            "node_key", "ancestor_key AS via"
        )
        suffixes = closure.rows.withColumnRenamed("node_key", "via")
        extended = SaltedTable(frontier, ["via"], "node_key").join(suffixes)
        paths = (
            closure.rows.union(extended.selectExpr(*pair_key, f"hops + {distance}"))
            .groupBy(*pair_key)
            .agg(expr("min(hops) AS hops"))
        )
        distance *= 2


def estimate_reach(graph: Graph, max_depth: int = 3, precision: int = 11) -> DataFrame:
    """Estimate the number of other entities within ``depth`` hops, per entity and depth.

    Each vertex keeps a HyperLogLog sketch of ``2 ** precision`` registers and merges those of its
    neighbours once per hop (Boldi et al., "HyperANF"), so a hub's cost is linear in its degree.
    Sketches are shuffled only for namespaces that are too large for one task.
    """
    weights = graph.edges.selectExpr("db_id", "2 AS n").union(
        graph.nodes.selectExpr("db_id", "1")
    )
    is_large = f"links > {BLOCK_LINKS}"
    link_counts = weights.groupBy("db_id").agg(expr("sum(n) AS links"))
    namespace_stats = measure(
        link_counts, is_large, fitting=f"nvl(sum(IF({is_large}, 0, links)), 0)"
    )
    large_namespaces = namespace_stats.where(is_large)
    small_graph, large_graph = (
        Graph(
            *(
                df.join(large_namespaces.for_join, "db_id", how)
                for df in (graph.nodes, graph.edges)
            )
        )
        for how in ("left_anti", "left_semi")
    )
    parallelism = graph.nodes.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        namespace_stats.metrics["fitting"] // LINKS_PER_TASK, parallelism
    )
    estimates = _estimate_reach_with_windows(
        small_graph, max_depth, precision, num_partitions
    )
    if not large_namespaces.is_empty:
        estimates = estimates.union(
            _estimate_reach_with_joins(large_graph, max_depth, precision)
        )
    reach_array = f"array({', '.join(estimates.columns[1:])})"
    return estimates.selectExpr(
        "*", f"explode(sequence(1, {max_depth})) AS depth"
    ).selectExpr(
        "node AS node_key",
        "depth",
        f"array_max(slice({reach_array}, 1, depth)) AS reach",
    )


def _estimate_reach_with_windows(
    graph: Graph, max_depth: int, precision: int, num_partitions: int
) -> DataFrame:
    """Estimate reach with one window aggregation per hop, partitioning only once by namespace.

    Each window attaches a vertex's sketch to its outgoing links. Links are bidirectional, so
    alternating the window key between endpoints propagates the sketch to the neighbours.
    Estimates are stored on each vertex's self-loop row.
    """
    flag_exprs = f"label = '{ENTITY}' AS listed", f"label != '{ENTITY}' AS other"
    self_loops = graph.nodes.selectExpr(
        "db_id", "node_key AS node", "node_key AS next", *flag_exprs
    )
    links = (
        to_bidirectional_edges(graph.edges, "db_id")
        .where("node != next")
        .drop("forward")
    )
    df = links.unionByName(self_loops, allowMissingColumns=True).repartition(
        num_partitions, "db_id"
    )
    counted_expr = (
        "IF(any(other) OVER (PARTITION BY db_id, next), NULL, next) AS counted"
    )
    df = df.selectExpr("*", counted_expr)
    sketch_expr = f"hll_sketch_agg(counted, {precision})"
    reach_cols = [f"reach_{depth}" for depth in range(1, max_depth + 1)]
    for reach_col, window_key in zip(reach_cols, cycle(["node", "next"])):
        df = df.withColumn(
            "sketch", expr(f"{sketch_expr} OVER (PARTITION BY db_id, {window_key})")
        )
        df = df.withColumn(
            reach_col, expr("IF(listed, hll_sketch_estimate(sketch) - 1, NULL)")
        )
        sketch_expr = "hll_union_agg(sketch)"
    return df.where("listed AND node IS NOT NULL").select("node", *reach_cols)


def _estimate_reach_with_joins(
    graph: Graph, max_depth: int, precision: int
) -> DataFrame:
    self_loops = graph.nodes.selectExpr("node_key", "node_key")
    adjacency = materialize(
        to_bidirectional_edges(graph.edges).drop("forward").union(self_loops).distinct()
    )
    merged = graph.only_entities(adjacency, "next").groupBy("node")
    merged = merged.agg(expr(f"hll_sketch_agg(next, {precision}) AS sketch"))
    estimates = graph.entities.selectExpr("node_key AS node")
    for depth in range(1, max_depth + 1):
        sketches = materialize(merged) if depth < max_depth else merged
        reach_expr = f"hll_sketch_estimate(sketch) - 1 AS reach_{depth}"
        estimates = estimates.join(sketches.selectExpr("node", reach_expr), "node")
        # Spark estimates a sketch at a few bytes, so force a sort-merge join to avoid a broadcast.
        neighbor_sketches = adjacency.join(
            sketches.toDF("next", "sketch").hint("merge"), "next"
        )
        merged = neighbor_sketches.groupBy("node").agg(
            expr("hll_union_agg(sketch) AS sketch")
        )
    return estimates
