"""Connected components by iterative graph contraction."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from semgraph.model import Graph
from semgraph.operators.blocks import BlockedInput, combine_blocks
from semgraph.runtime import prepare_skew_join_side, materialize, measure, spill

BLOCK_EDGES = 2_000_000

_ROOTS_SCHEMA = "node bigint, root bigint"


def connected_components(graph: Graph) -> DataFrame:
    """Label each entity with its ``component`` (the smallest member key) and component ``size``.

    A combiner first computes the components within each block of edges, which fully resolves small
    namespaces. For large namespaces, the edges between blocks are then contracted using joins.
    """
    edges = BlockedInput(
        graph.entity_edges.select("db_id", "edge_key", "src", "dst"),
        "edge_key",
        BLOCK_EDGES,
    )
    assignments = _merge_block_roots(
        combine_blocks(edges, ["db_id"], local_roots, _ROOTS_SCHEMA)
    )
    return label_entity_groups(graph, assignments, "component")


def find_link_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a (``src``, ``dst``) edge list to its component's ``leader``."""
    measured_edges = measure(edges.select("src", "dst"), count="count(*)")
    block_id = pmod(
        xxhash64("src", "dst"), lit(measured_edges.metrics["count"] // BLOCK_EDGES + 1)
    )
    blocks = measured_edges.rows.withColumn("block", block_id).groupBy("block")
    return _merge_block_roots(blocks.applyInArrow(local_roots, _ROOTS_SCHEMA))


def label_entity_groups(graph: Graph, assignments: DataFrame, name: str) -> DataFrame:
    """Label each entity with its group's smallest key and ``size``, given (node, leader) pairs.

    An entity without a leader forms a singleton group.
    """
    members = materialize(
        graph.entities.join(
            assignments.toDF("node_key", "leader"), "node_key", "left"
        ).selectExpr("node_key", "db_id", "coalesce(leader, node_key) AS leader")
    )
    group_stats = members.groupBy("leader").agg(
        expr(f"min(node_key) AS {name}"), expr("count(*) AS size")
    )
    return members.join(prepare_skew_join_side(group_stats), "leader").drop("leader")


def local_roots(edges: pa.Table) -> pa.Table:
    """Map each vertex in a block of edges to the smallest vertex in its local component."""
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    src, dst = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return pa.table({"node": nodes, "root": nodes[parent]})


def _merge_block_roots(roots: DataFrame) -> DataFrame:
    """Merge the per-block roots into one leader per component."""
    roots = materialize(roots)
    leaders = measure(
        roots.groupBy("node").agg(
            expr("min(root) AS leader"), expr("max(root) AS rival")
        ),
        disputed="count_if(leader != rival)",
    )
    assignments = leaders.rows.select("node", "leader")
    if not leaders.metrics["disputed"]:
        return assignments
    root_edges = roots.join(assignments, "node").selectExpr("root AS a", "leader AS b")
    return _resolve_leaders([assignments, *_contract_graph(root_edges)])


def _contract_graph(edges: DataFrame) -> list[DataFrame]:
    """Merge vertices into neighbors until no edges remain; return each pass's leader mapping.

    The leader is the vertex with the lowest hash, reseeded on every pass, so even a long chain
    shrinks by a constant factor (Bögeholz et al., "In-database connected component analysis").
    """
    leader_mappings = []
    while not (edges := spill(edges.where("a != b").distinct())).isEmpty():
        candidates = edges.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, choice)"
        )
        leader = expr(
            f"min_by(choice, xxhash64({len(leader_mappings)}, choice)) AS leader"
        )
        leaders = spill(candidates.groupBy("node").agg(leader))
        leader_mappings.append(leaders)
        edges = (
            edges.join(leaders.toDF("a", "x"), "a")
            .join(leaders.toDF("b", "y"), "b")
            .selectExpr("least(x, y) AS a", "greatest(x, y) AS b")
        )
    return leader_mappings


def _resolve_leaders(leader_mappings: list[DataFrame]) -> DataFrame:
    """Resolve each node's final leader by composing the mappings, last (smallest) first."""
    resolved = leader_mappings[-1]
    for leaders in reversed(leader_mappings[:-1]):
        joined = leaders.join(resolved.toDF("leader", "last"), "leader", "left")
        resolved = spill(joined.selectExpr("node", "coalesce(last, leader) AS leader"))
    return resolved
