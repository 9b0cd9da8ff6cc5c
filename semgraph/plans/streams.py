"""Jobs that replay a recorded log through a streaming pipeline and return the table it maintains.

Rerunning a job with the same ``out_dir`` resumes it from where it stopped.
"""

from pyspark.sql import DataFrame, SparkSession

from semgraph.model import Graph
from semgraph.operators.graph.saved import SUPPORTED_READS, SavedGraph
from semgraph.operators.vector.saved import SUPPORTED_LOOKUPS, SavedVectors
from semgraph.plans.graph_reads import PATH_STRING_EXPRS
from semgraph.plans.graph_writes import with_endpoint_refs
from semgraph.plans.hybrid import get_joinable_tables
from semgraph.plans.vector_writes import VECTOR_COLUMNS
from semgraph.sources.tables import Tables, empty_table
from semgraph.sources.versions import VersionedFolder
from semgraph.streaming import search, vectors
from semgraph.streaming.graph import (
    ingest_graph,
    serve_paths,
    serve_reads,
    serve_similarities,
)
from semgraph.streaming.runner import run_available_now, replay_as_stream


def stream_vector_upserts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert incoming vectors into an initially empty table; the last write per id wins."""
    tables = Tables(spark, data_dir)
    folder = VersionedFolder(spark, out_dir)
    items = replay_as_stream(tables.deliveries("vector_changes", "upsert"), folder)
    run_available_now(vectors.load_upserts(items, tables.spaces, folder))
    return folder.read("vectors").selectExpr(*VECTOR_COLUMNS, "seq")


def stream_vector_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply a stream of out-of-order writes of all operation types to the stored vectors."""
    tables = Tables(spark, data_dir)
    folder = VersionedFolder(spark, out_dir)
    items = replay_as_stream(tables.deliveries("vector_changes"), folder)
    run_available_now(
        vectors.apply_changes(items, tables.vectors, tables.spaces, folder)
    )
    return folder.read("vectors").selectExpr(*VECTOR_COLUMNS)


def stream_ingest_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Track vector ingestion counts per namespace and day."""
    tables = Tables(spark, data_dir)
    folder = VersionedFolder(spark, out_dir)
    items = replay_as_stream(
        tables.deliveries("vector_changes", "insert", "upsert"), folder
    )
    run_available_now(vectors.count_loads(items, tables.spaces, folder))
    return folder.read("counts")


def stream_embedding_cache(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Populate the embedding cache from incoming texts and responses."""
    tables = Tables(spark, data_dir)
    folder = VersionedFolder(spark, out_dir)
    calls = replay_as_stream(tables.deliveries("embed_calls"), folder)
    run_available_now(
        vectors.populate_cache(calls, tables.read("embedding_cache"), folder)
    )
    return folder.read("cache")


def stream_nearest_neighbors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Serve incoming nearest-neighbor search requests."""
    tables = Tables(spark, data_dir)
    folder = VersionedFolder(spark, out_dir)
    requests = replay_as_stream(tables.deliveries("search_requests", "nearest"), folder)
    run_available_now(search.serve_nearest(requests, tables.vectors, folder))
    return folder.read("answers")


def stream_vector_reads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the vectors by id once, then serve incoming lookup and similarity requests."""
    tables = Tables(spark, data_dir)
    folder = VersionedFolder(spark, out_dir)
    saved_vectors = SavedVectors.open_or_save(folder, tables.vectors)
    requests = replay_as_stream(
        tables.deliveries("search_requests", *SUPPORTED_LOOKUPS), folder
    )
    run_available_now(search.serve_lookups(requests, saved_vectors, folder))
    return folder.read("answers")


def stream_filter_match(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the metadata once, then list the vectors matching each new incoming filter."""
    tables = Tables(spark, data_dir)
    folder = VersionedFolder(spark, out_dir)
    saved_vectors = SavedVectors.open_or_save(folder, tables.vectors)
    filters = tables.deliveries("search_requests").select(
        "db_id", "metadata_filter", "received_at"
    )
    run_available_now(
        search.serve_filters(replay_as_stream(filters, folder), saved_vectors, folder)
    )
    return folder.read("answers")


def stream_hybrid_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the graph by vertex once, then serve incoming hybrid search requests."""
    tables = Tables(spark, data_dir)
    folder = VersionedFolder(spark, out_dir)
    graph = SavedGraph.open_or_save(folder, tables.graph)
    requests = replay_as_stream(tables.deliveries("search_requests", "hybrid"), folder)
    joinable_tables = get_joinable_tables(tables)
    run_available_now(
        search.serve_hybrid(requests, graph, tables.vectors, joinable_tables, folder)
    )
    return folder.read("answers")


def stream_graph_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Ingest entities and relationships on top of the stored vertices and return the new edges."""
    tables = Tables(spark, data_dir)
    folder = VersionedFolder(spark, out_dir)
    calls = replay_as_stream(tables.deliveries("graph_changes"), folder)
    initial_graph = Graph(tables.nodes, empty_table(spark, "kg_edges"))
    run_available_now(ingest_graph(calls, initial_graph, tables.spaces, folder))
    return with_endpoint_refs(
        Graph(folder.read("nodes"), folder.read("edges"))
    ).selectExpr("created_seq AS seq", "src_ref", "dst_ref", "db_id", "label", "rel_id")


def stream_graph_reads(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the graph by vertex once, then serve incoming entity neighborhood requests.

    Each neighbor or trail includes the record of its destination vertex.
    """
    tables = Tables(spark, data_dir)
    folder = VersionedFolder(spark, out_dir)
    graph = SavedGraph.open_or_save(folder, tables.graph)
    requests = replay_as_stream(
        tables.deliveries("graph_requests", *SUPPORTED_READS), folder
    )
    run_available_now(serve_reads(requests, graph, folder))
    other_columns = "* EXCEPT (request_id, node_keys, edge_keys)"
    return folder.read("answers").selectExpr(
        "request_id", *PATH_STRING_EXPRS, other_columns
    )


def stream_graph_paths(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the graph by vertex once, then find one shortest path for each incoming pair."""
    tables = Tables(spark, data_dir)
    folder = VersionedFolder(spark, out_dir)
    graph = SavedGraph.open_or_save(folder, tables.graph)
    requests = replay_as_stream(tables.deliveries("graph_requests", "paths"), folder)
    run_available_now(serve_paths(requests, graph, folder))
    return folder.read("answers")


def stream_neighbor_similarity(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Index the graph by vertex once, then score incoming pairs by their common neighbors."""
    tables = Tables(spark, data_dir)
    folder = VersionedFolder(spark, out_dir)
    graph = SavedGraph.open_or_save(folder, tables.graph)
    requests = replay_as_stream(
        tables.deliveries("graph_requests", "similarity"), folder
    )
    run_available_now(serve_similarities(requests, graph, folder))
    return folder.read("answers")
