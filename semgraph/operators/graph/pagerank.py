"""Compute entity PageRank within each namespace.

Solves ``mass = 1 + damping * inflow`` and normalizes each namespace to sum to one. This is
equivalent to the standard formulation, where dangling vertices redistribute their rank uniformly,
but avoids computing a total in every iteration.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from semgraph.model import Graph
from semgraph.operators.blocks import BlockedInput, SaltedTable, combine_blocks
from semgraph.runtime import prepare_skew_join_side, materialize, measure, spill

BLOCK_EDGES = 2_000_000
ITERATIONS_PER_CHECK = 8

_VERTEX_KEY = ["node_key", "db_id"]


def pagerank(
    graph: Graph, damping: float = 0.85, tolerance: float = 0.008
) -> DataFrame:
    """Compute each entity's ``pagerank`` to within a relative ``tolerance`` of the fixed point.

    Power iteration is warm-started from the local result of each edge block, as in BlockRank
    (Kamvar et al.). Each namespace stops iterating once its error bound is within tolerance.
    """
    edges = graph.entity_edges
    weighted_edges = materialize(
        edges.join(
            prepare_skew_join_side(edges.groupBy("src").count()), "src"
        ).selectExpr(
            "db_id",
            "edge_key",
            "src AS node_key",
            "dst",
            f"{damping}D / count AS share",
        )
    )
    base_mass = graph.entities.selectExpr("db_id", "node_key", "1D AS mass")
    warm_start = combine_blocks(
        BlockedInput(weighted_edges, "edge_key", BLOCK_EDGES),
        ["db_id"],
        lambda block: _compute_local_inflow(block, tolerance / 1000),
        "db_id string, node_key bigint, mass double",
    )
    # The remaining error is at most this factor times one iteration's largest relative change.
    error_factor = (
        f"ln(count(*) / {1 - damping}D) / {-math.log(damping)}D + {1 / (1 - damping)}D"
    )
    converged_expr = (
        f"max(abs(mass - before) / mass) * ({error_factor}) <= {tolerance}D AS settled"
    )
    masses = _total(base_mass.union(warm_start))
    results = []
    join_edges = partial(weighted_edges.join, on=_VERTEX_KEY)
    while True:
        masses = materialize(masses)
        previous = masses.withColumnRenamed("mass", "before")
        masses = materialize(
            _total(
                _propagate_mass(base_mass, join_edges(masses)).unionByName(
                    previous, True
                )
            )
        )
        namespace_stats = measure(
            masses.groupBy("db_id").agg(
                expr("sum(mass) AS total"), expr(converged_expr)
            ),
            "NOT settled",
        )
        converged = masses.join(namespace_stats.for_join, "db_id").where("settled")
        results.append(converged.selectExpr(*_VERTEX_KEY, "mass / total AS pagerank"))
        if (unconverged := namespace_stats.where("NOT settled")).is_empty:
            return reduce(DataFrame.union, results)
        if len(results) == 1:
            remaining_edges = weighted_edges.join(
                unconverged.for_join, "db_id", "left_semi"
            )
            join_edges = SaltedTable(remaining_edges, _VERTEX_KEY, "edge_key").join
        masses = spill(
            masses.join(unconverged.for_join, "db_id", "left_semi").drop("before")
        )
        base_mass = masses.withColumn("mass", lit(1.0))
        for _ in range(ITERATIONS_PER_CHECK):
            masses = _total(_propagate_mass(base_mass, join_edges(masses)))


def _propagate_mass(base_mass: DataFrame, edges_with_mass: DataFrame) -> DataFrame:
    return base_mass.union(edges_with_mass.selectExpr("db_id", "dst", "mass * share"))


def _total(rows: DataFrame) -> DataFrame:
    sums = [expr(f"sum({column}) AS {column}") for column in rows.columns[2:]]
    return rows.groupBy("db_id", "node_key").agg(*sums)


def _compute_local_inflow(edges: pa.Table, tolerance: float) -> pa.Table:
    """Compute each vertex's incoming mass using only the edges in this block."""
    endpoints = np.concatenate([edges["node_key"].to_numpy(), edges["dst"].to_numpy()])
    nodes, first_indices, node_indices = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    sources, targets = node_indices.reshape(2, -1)
    weights = edges["share"].to_numpy()
    mass = delta = np.ones(len(nodes))
    while (delta > tolerance * mass).any():
        delta = np.bincount(targets, delta[sources] * weights, len(nodes))
        mass = mass + delta
    namespaces = edges["db_id"].take(first_indices % len(edges))
    return pa.table({"db_id": namespaces, "node_key": nodes, "mass": mass - 1})
