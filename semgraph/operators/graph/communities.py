"""Community detection on entities by greedy modularity optimization."""

from functools import reduce
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from semgraph.functions.modularity import detect_communities
from semgraph.model import Graph
from semgraph.operators.graph.components import label_entity_groups
from semgraph.operators.graph.walks import to_bidirectional_edges
from semgraph.operators.keyed import join_facts
from semgraph.runtime import materialize, measure, spill

# Each sweep skips some vertices, so convergence requires this many sweeps without improvement.
MAX_STALLED_SWEEPS = 2
# A namespace with at most this many edges runs all its sweeps in a single task.
BLOCK_EDGES = 1 << 18

_VERTEX_COLUMNS = ["node", "db_id", "degree", "total"]


def communities(graph: Graph, tolerance: float = 0.001) -> DataFrame:
    """Label each entity with its ``community`` (the smallest member key) and community ``size``.

    Runs the local moving phase of the Louvain method with synchronous updates. Each namespace
    iterates until its modularity stops improving by at least ``tolerance``, and keeps its best
    assignment. Community labels only propagate along edges, and the result is deterministic.

    The edges of a small namespace are shuffled once. A large namespace requires joins in every
    sweep. Both strategies produce the same communities.
    """
    if tolerance <= 0:
        raise ValueError("tolerance must be positive")
    edges = graph.entity_edges.where("src != dst AND db_id IS NOT NULL")
    large_namespaces = measure(
        graph.edges.groupBy("db_id").count().where(f"count > {BLOCK_EDGES}")
    )
    assignments = _run_louvain_in_blocks(
        edges.join(large_namespaces.for_join, "db_id", "left_anti"), tolerance
    )
    if not large_namespaces.is_empty:
        assignments = assignments.union(
            _run_louvain_with_joins(
                edges.join(large_namespaces.for_join, "db_id", "semi"), tolerance
            )
        )
    return label_entity_groups(graph, assignments, "community")


def _run_louvain_in_blocks(edges: DataFrame, tolerance: float) -> DataFrame:
    def detect_block_communities(block: pa.Table) -> pa.Table:
        endpoints = block.select(["src", "dst"])
        adjacency = pa.concat_tables(
            [endpoints, endpoints.select([1, 0]).rename_columns(endpoints.column_names)]
        )
        adjacency = adjacency.group_by(
            endpoints.column_names, use_threads=False
        ).aggregate([])
        assignments = detect_communities(
            adjacency["src"].to_numpy(),
            adjacency["dst"].to_numpy(),
            tolerance,
            MAX_STALLED_SWEEPS,
        )
        return pa.table([*assignments], ["node", "best"])

    edges_by_namespace = edges.selectExpr(
        "db_id", "bigint(src) AS src", "bigint(dst) AS dst"
    ).groupBy("db_id")
    return edges_by_namespace.applyInArrow(
        detect_block_communities, "node bigint, best bigint"
    )


def _run_louvain_with_joins(edges: DataFrame, tolerance: float) -> DataFrame:
    adjacency = materialize(
        to_bidirectional_edges(edges, "db_id").drop("forward").distinct()
    )
    totals = adjacency.groupBy("db_id").agg(expr("count(*) AS total"))
    degrees = adjacency.groupBy("db_id", "node").agg(expr("count(*) AS degree"))
    vertices = spill(join_facts(degrees, totals, ["db_id"], spread_by="node"))
    adjacency = adjacency.drop("db_id")
    state = _seed_communities(adjacency, vertices).selectExpr("*", "community AS best")
    best_scores = totals.selectExpr("db_id", "-1D AS record", "0 AS idle")
    converged = []
    is_active = f"idle < {MAX_STALLED_SWEEPS}"
    for sweep in count():
        moves = spill(_moves(adjacency, state, sweep))
        progress = measure(_track_convergence(moves, best_scores, tolerance), is_active)
        next_state = join_facts(
            moves, progress, ["db_id"], spread_by="node"
        ).selectExpr(
            *_VERTEX_COLUMNS,
            "choice AS community",
            "IF(improved, community, best) AS best",
            "idle",
        )
        converged.append(next_state.where(f"NOT {is_active}").select("node", "best"))
        if progress.where(is_active).is_empty:
            return reduce(DataFrame.union, converged)
        state = next_state.where(is_active).drop("idle")
        best_scores = progress.rows.drop("improved")


def _seed_communities(adjacency: DataFrame, vertices: DataFrame) -> DataFrame:
    """Assign each vertex to the lowest-hash vertex within two hops.

    Hashes are weighted by degree, so hubs are unlikely to be chosen as seeds.
    """
    seeds = vertices.selectExpr("node", "node", "abs(double(xxhash64(node))) * degree")
    with_self_loops = adjacency.union(vertices.select("node", "node"))
    for _ in range(2):
        seeds = (
            join_facts(
                with_self_loops,
                seeds.toDF("next", "community", "draw"),
                ["next"],
                spread_by="node",
            )
            .groupBy("node")
            .agg(
                expr("min_by(community, draw) AS community"), expr("min(draw) AS draw")
            )
        )
    return vertices.join(seeds.drop("draw"), "node")


def _moves(adjacency: DataFrame, state: DataFrame, sweep: int) -> DataFrame:
    """Select each vertex's next community (``choice``) by modularity gain.

    Also returns the vertex's edge count within its current community (``inside``) and that
    community's total degree (``volume``). Each sweep freezes a different quarter of the vertices
    to prevent neighbors from swapping communities indefinitely.
    """
    assignments = measure(state)
    volumes = assignments.rows.groupBy("community").agg(expr("sum(degree) AS volume"))
    with_volume = join_facts(assignments.rows, volumes, ["community"], spread_by="node")
    neighbor_communities = measure(
        with_volume.selectExpr("node AS next", "community AS option", "volume")
    )
    edge_counts = (
        join_facts(adjacency, neighbor_communities, ["next"], spread_by="node")
        .unionByName(neighbor_communities.rows.withColumnRenamed("next", "node"), True)
        .groupBy("node", "option", "volume")
        .agg(expr("count(next) AS ties"))
    )
    is_current = "option = community"
    is_frozen = f"pmod(xxhash64({sweep}, node), 4) = 0"
    gain = f"ties - degree * ((volume - IF({is_current}, degree, 0)) / total)"
    # Spill the edge counts for a non-broadcast join, which reads them twice.
    candidates = edge_counts if assignments.is_small else spill(edge_counts)
    return (
        join_facts(candidates, assignments, ["node"], spread_by="option")
        .groupBy(*state.columns)
        .agg(
            expr(
                f"max_by(option, struct({is_frozen} AND {is_current}, {gain}, option)) AS choice"
            ),
            expr(f"max(IF({is_current}, ties, 0)) AS inside"),
            expr(f"max(IF({is_current}, volume, 0)) AS volume"),
        )
    )


def _track_convergence(
    moves: DataFrame, records: DataFrame, tolerance: float
) -> DataFrame:
    """Update each namespace's best modularity (``record``) and stalled sweep count (``idle``)."""
    null_model_term = "double(sum(CAST(degree AS decimal(19)) * volume))"
    modularity = expr(
        f"(sum(inside) - {null_model_term} / total) / total AS modularity"
    )
    return (
        moves.groupBy("db_id", "total")
        .agg(modularity)
        .join(records, "db_id")
        .selectExpr(
            "db_id",
            "greatest(modularity, record) AS record",
            f"IF(modularity >= record + {tolerance}, 0, idle + 1) AS idle",
            "modularity > record AS improved",
        )
    )
