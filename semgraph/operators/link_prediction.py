"""Link prediction from graph structure and entity vectors."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, expr

from semgraph.functions.matrices import UnitRows, to_lists, to_matrix, normalize_rows
from semgraph.model import ENTITY_KEY, Graph
from semgraph.operators.blocks import sum_vectors
from semgraph.operators.keyed import top_n_per_key
from semgraph.operators.vector.index import VectorIndex
from semgraph.runtime import Measured, materialize, measure

POSITION_DIM = 96
POSITION_NORM = 1024
SMOOTHING_HOPS = 3
# A namespace with at most this many links, counting both directions, is smoothed in one task.
BLOCK_LINKS = 1 << 17


def suggest_links(
    graph: Graph, vectors: DataFrame, relation: str, top: int = 10
) -> DataFrame:
    """Predict the ``top`` missing links per entity, among entities with a ``relation`` edge.

    Each node gets a position (node embedding): a random signature plus a projection of its vector,
    averaged over its neighbourhood three times (Chen et al., "Fast and Accurate Network Embeddings
    via Very Sparse Random Projection"). Nodes with common neighbours or similar vectors end up
    close, so a nearest-neighbour search finds them without enumerating a hub's neighbour pairs.
    """
    edges = graph.entity_edges.where((col("label") == relation) & expr("src != dst"))
    # Emit each link in both directions and add a self-loop for each node.
    endpoints = "stack(4, src, dst, dst, src, src, src, dst, dst) AS (node, next)"
    links = measure(edges.selectExpr("db_id", endpoints).distinct())
    members = links.rows.groupBy("node", "db_id").agg(expr("count(*) - 1 AS degree"))
    positions = _compute_positions(graph, vectors, links, members).join(members, "node")
    positions = materialize(positions.withColumnRenamed("node", "vector_id"))
    # Over-fetch by the node's degree, since its existing neighbours may all rank first.
    queries = positions.selectExpr(
        "db_id",
        "vector_id AS exclude_id",
        "embedding AS query_vector",
        f"int(degree + {top}) AS k",
    )
    unlinked = (
        VectorIndex.build(positions.drop("degree"))
        .candidates(queries, by=["exclude_id"])
        .selectExpr(
            "exclude_id AS node", "vector_id AS next", "round(1 - score, 6) AS score"
        )
        .join(links.for_join, ["node", "next"], "left_anti")
    )
    return top_n_per_key(unlinked, ["node"], "score DESC, next", top).selectExpr(
        "node AS node_key", "rank", "next AS suggested_key", "score"
    )


def measure_holdout_recall(
    suggestions: DataFrame, known: DataFrame, hidden: DataFrame
) -> DataFrame:
    """Compute recall over pairs of nodes in ``known`` linked only by held-out ``hidden`` edges."""
    known = known.where("src != dst")
    members = known.selectExpr("explode(array(src, dst)) AS member")
    suggested = suggestions.selectExpr("node_key AS src", "suggested_key AS dst")
    holdout_pairs, known_pairs, suggested_pairs = (
        rows.selectExpr(
            "least(src, dst) AS a", "greatest(src, dst) AS b", f"'{kind}' AS kind"
        )
        for kind, rows in (
            ("hidden", hidden),
            ("known", known),
            ("suggested", suggested),
        )
    )
    for endpoint in ("a", "b"):
        holdout_pairs = holdout_pairs.join(
            members, expr(f"{endpoint} = member"), "left_semi"
        )
    pairs = (
        holdout_pairs.union(known_pairs)
        .union(suggested_pairs)
        .groupBy("a", "b")
        .agg(
            *(
                expr(f"any(kind = '{kind}') AS {kind}")
                for kind in ("hidden", "known", "suggested")
            )
        )
    )
    return pairs.where("a != b AND hidden AND NOT known").selectExpr(
        "count(*) AS hidden_pairs",
        "count_if(suggested) AS found",
        "avg(int(suggested)) AS share",
    )


def _compute_positions(
    graph: Graph, vectors: DataFrame, links: Measured, members: DataFrame
) -> DataFrame:
    """Compute the smoothed position of each ``node`` as ``embedding``.

    Coordinates are rounded to integers, so their sums do not depend on partitioning.
    """

    def project_embeddings(embeddings: pa.Array) -> pa.Array:
        unit_rows = UnitRows.of(embeddings)
        basis = np.random.default_rng(0).standard_normal(
            (unit_rows.values.shape[1], POSITION_DIM)
        )
        return to_lists(unit_rows.dots(basis.T).T)

    def initialize(keys: pa.Array, projections: pa.Array) -> pa.Array:
        return to_lists(_init_positions(keys, projections))

    # Project vectors before the shuffle to reduce the amount of data shuffled.
    projected = vectors.dropna(subset="embedding").select(
        "db_id",
        expr("vector_id AS entity_id"),
        arrow_udf(project_embeddings, "array<double>")("embedding").alias("embedding"),
    )
    seeds = (
        graph.entities.selectExpr("node_key AS node", *ENTITY_KEY)
        .join(members, "node", "left_semi")
        .join(projected.hint("merge"), ENTITY_KEY, "left")
        .drop("entity_id")
    )
    large_namespaces = measure(
        links.rows.groupBy("db_id").count().where(f"count > {BLOCK_LINKS}")
    )
    small_groups = seeds.join(large_namespaces.for_join, "db_id", "left_anti").groupBy(
        "db_id"
    )
    cogrouped = small_groups.cogroup(
        links.without(large_namespaces, "db_id").rows.groupBy("db_id")
    )
    smoothed = cogrouped.applyInArrow(
        _smooth_block, "node bigint, embedding array<double>"
    )
    if large_namespaces.is_empty:
        return smoothed
    links = links.within(large_namespaces, "db_id")
    positions = seeds.join(large_namespaces.for_join, "db_id", "left_semi").select(
        "node",
        arrow_udf(initialize, "array<double>")("node", "embedding").alias("embedding"),
    )
    rescale = arrow_udf(
        lambda sums: to_lists(_quantize_positions(to_matrix(sums))), "array<double>"
    )
    for _ in range(SMOOTHING_HOPS):
        messages = positions.join(links.for_join, "node").selectExpr(
            "next AS node", "embedding"
        )
        sums = sum_vectors(messages, "embedding", combine_first=True)
        positions = sums.withColumn("embedding", rescale("embedding"))
    return smoothed.union(positions)


def _quantize_positions(positions: np.ndarray) -> np.ndarray:
    return np.rint(normalize_rows(positions) * POSITION_NORM)


def _init_positions(keys: pa.Array, projections: pa.Array) -> np.ndarray:
    hashes = (
        hashlib.blake2b(key, digest_size=POSITION_DIM // 8) for key in keys.to_numpy()
    )
    bits = np.unpackbits(np.frombuffer(b"".join(h.digest() for h in hashes), np.uint8))
    positions = bits.reshape(len(keys), POSITION_DIM) * 2.0 - 1
    has_projection = projections.is_valid().to_numpy(zero_copy_only=False)
    positions[has_projection] += to_matrix(projections.drop_null()).reshape(
        -1, POSITION_DIM
    )
    return _quantize_positions(positions)


def _smooth_block(seeds: pa.Table, links: pa.Table) -> pa.Table:
    keys = np.union1d(seeds["node"].to_numpy(), links["node"].to_numpy())
    seed_idx, src_idx, dst_idx = (
        np.searchsorted(keys, column.to_numpy())
        for column in (seeds["node"], links["node"], links["next"])
    )
    positions = np.zeros((len(keys), POSITION_DIM))
    np.add.at(positions, seed_idx, _init_positions(seeds["node"], seeds["embedding"]))
    has_position = np.bincount(seed_idx, minlength=len(keys)) > 0
    for _ in range(SMOOTHING_HOPS):
        sums = [
            np.bincount(dst_idx, coords[src_idx], len(keys)) for coords in positions.T
        ]
        positions = _quantize_positions(np.column_stack(sums))
        has_position = np.bincount(dst_idx, has_position[src_idx], len(keys)) > 0
    return pa.table(
        {"node": keys[has_position], "embedding": to_lists(positions[has_position])}
    )
