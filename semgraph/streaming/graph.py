"""Ingest streaming graph writes and serve streaming read requests from a saved graph."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from semgraph.model import ENTITY_KEY, Graph
from semgraph.operators.graph.changes import (
    ensure_created_seq,
    build_new_entities,
    build_new_relationships,
    validate_graph_calls,
)
from semgraph.operators.graph.paths import PAIR_KEY, shortest_paths, with_path_ids
from semgraph.operators.graph.saved import SUPPORTED_READS, SavedGraph
from semgraph.operators.graph.similarity import neighbor_overlap
from semgraph.operators.graph.traversal import resolve_depth
from semgraph.operators.keyed import with_surrogate_keys
from semgraph.runtime import prepare_skew_join_side, materialize, measure
from semgraph.sources.tables import filter_by_op
from semgraph.sources.versions import Append, VersionedFolder
from semgraph.streaming.runner import write_versions

EDGE_IDENTITY_COLUMNS = ["created_seq", "src", "dst"]


def ingest_graph(
    calls: DataFrame, graph: Graph, spaces: DataFrame, folder: VersionedFolder
) -> DataStreamWriter:
    """Append new entities to ``nodes`` and new relationships to ``edges``, starting from ``graph``.

    A relationship links entities with a lower ``seq``, regardless of arrival order. Entity IDs are
    not unique, so even a resolved relationship may gain endpoints. All relationship calls are
    therefore stored in ``relationships`` and reprocessed when an entity they reference arrives.
    """
    if not folder.has("nodes"):
        folder.commit(
            {
                "nodes": ensure_created_seq(graph.nodes),
                "edges": ensure_created_seq(graph.edges),
            }
        )

    def process_batch(batch: DataFrame) -> dict:
        accepted, rejected = validate_graph_calls(batch, spaces)
        nodes = folder.read("nodes")
        edges = folder.read("edges")
        new_nodes = with_surrogate_keys(
            build_new_entities(accepted), "node_key", ["created_seq"], nodes
        )
        new_nodes = materialize(new_nodes)
        pending = new_relationships = filter_by_op(accepted, "create_relationship")
        if folder.has("relationships"):
            pending = pending.unionByName(
                _filter_referencing_relationships(
                    folder.read("relationships"), new_nodes
                )
            )
        pending = measure(pending)
        candidate_edges = build_new_relationships(
            Graph(nodes.unionByName(new_nodes), edges), pending.rows
        )
        existing_edges = edges.join(
            pending.for_join.selectExpr("seq AS created_seq"),
            "created_seq",
            "left_semi",
        )
        new_edges = candidate_edges.join(
            existing_edges, EDGE_IDENTITY_COLUMNS, "left_anti"
        )
        return {
            "nodes": Append(new_nodes),
            "edges": Append(
                with_surrogate_keys(new_edges, "edge_key", EDGE_IDENTITY_COLUMNS, edges)
            ),
            "relationships": Append(new_relationships),
            "quarantine": Append(rejected),
        }

    create_calls = filter_by_op(calls, "create_entity", "create_relationship")
    return write_versions(create_calls.dropDuplicates(["seq"]), folder, process_batch)


def serve_reads(
    requests: DataFrame, graph: SavedGraph, folder: VersionedFolder
) -> DataStreamWriter:
    """Append each request's neighborhood to ``answers``, ignoring duplicate requests."""
    return _serve_requests(
        filter_by_op(requests, *SUPPORTED_READS), folder, graph.surroundings
    )


def serve_paths(
    requests: DataFrame, graph: SavedGraph, folder: VersionedFolder
) -> DataStreamWriter:
    """Append one shortest path per 'paths' request to ``answers``, or nulls if no path exists."""

    def answer_batch(batch: DataFrame) -> DataFrame:
        paths = with_path_ids(
            shortest_paths(graph, _pairs(batch, "paths")), graph.nodes
        )
        return paths.select("request_id", "hops", "node_keys", "edge_keys", "ids")

    return _serve_requests(filter_by_op(requests, "paths"), folder, answer_batch)


def serve_similarities(
    requests: DataFrame, graph: SavedGraph, folder: VersionedFolder
) -> DataStreamWriter:
    """Append the neighborhood overlap of each 'similarity' request's entity pair to ``answers``."""

    def answer_batch(batch: DataFrame) -> DataFrame:
        return neighbor_overlap(graph, _pairs(batch, "similarity")).drop(*PAIR_KEY)

    return _serve_requests(filter_by_op(requests, "similarity"), folder, answer_batch)


def _serve_requests(
    requests: DataFrame,
    folder: VersionedFolder,
    answer_batch: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    deduplicated = requests.dropDuplicates(["request_id"])
    return write_versions(
        deduplicated, folder, lambda batch: {"answers": Append(answer_batch(batch))}
    )


def _pairs(requests: DataFrame, op: str) -> DataFrame:
    return resolve_depth(requests, op).select("request_id", *PAIR_KEY)


def _filter_referencing_relationships(
    relationships: DataFrame, entities: DataFrame
) -> DataFrame:
    """Return the relationship calls that have an endpoint in ``entities`` with a lower ``seq``."""
    earliest = entities.groupBy(*ENTITY_KEY).agg(
        expr("min(created_seq) AS created_seq")
    )
    endpoints = relationships.withColumn(
        "entity_id", expr("explode(array(entity_id, target_id))")
    )
    matched = endpoints.join(prepare_skew_join_side(earliest), ENTITY_KEY).where(
        "created_seq < seq"
    )
    return relationships.join(matched, "seq", "left_semi")
