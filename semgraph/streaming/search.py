"""Serve streaming search requests against a static store.

Request IDs are kept in streaming state, so each request is answered once, even with late or
duplicate deliveries. Every batch appends to ``answers``; search batches also append to ``refused``.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from semgraph.model import DIMENSION, Screened
from semgraph.operators.graph.walks import Searchable
from semgraph.operators.hybrid import RelationalTable, hybrid_search
from semgraph.operators.vector.filters import FILTER_KEY
from semgraph.operators.vector.knn import HIT_COLUMNS, nearest
from semgraph.operators.vector.saved import SUPPORTED_LOOKUPS, SavedVectors
from semgraph.operators.vector.search import validate_queries
from semgraph.sources.tables import filter_by_op
from semgraph.sources.versions import Append, VersionedFolder
from semgraph.streaming.runner import write_versions


def serve_nearest(
    requests: DataFrame,
    vectors: DataFrame,
    folder: VersionedFolder,
    dim: int = DIMENSION,
) -> DataStreamWriter:
    """Serve 'nearest' requests using exact nearest-neighbor search."""

    def answer_batch(batch: DataFrame) -> Screened:
        queries, rejected = validate_queries(batch, dim)
        return Screened(nearest(queries, vectors).selectExpr(*HIT_COLUMNS), rejected)

    return _serve_requests(filter_by_op(requests, "nearest"), folder, answer_batch)


def serve_hybrid(
    requests: DataFrame,
    graph: Searchable,
    vectors: DataFrame,
    tables: Mapping[str, RelationalTable],
    folder: VersionedFolder,
    dim: int = DIMENSION,
) -> DataStreamWriter:
    """Serve 'hybrid' search requests."""

    def answer_batch(batch: DataFrame) -> Screened:
        # The output omits embeddings, so avoid carrying them with every tile's candidates.
        batch = batch.withColumn("include_vector", lit(False))
        hits, rejected = hybrid_search(batch, graph, vectors, tables, dim=dim)
        return Screened(hits.selectExpr(*HIT_COLUMNS, "neighbor_keys"), rejected)

    return _serve_requests(filter_by_op(requests, "hybrid"), folder, answer_batch)


def serve_lookups(
    requests: DataFrame, vectors: SavedVectors, folder: VersionedFolder
) -> DataStreamWriter:
    """Serve 'get' and 'cosine' requests by looking up only the referenced vectors."""
    deduplicated = filter_by_op(requests, *SUPPORTED_LOOKUPS).dropDuplicates(
        ["request_id"]
    )
    return write_versions(
        deduplicated, folder, lambda batch: {"answers": Append(vectors.look_up(batch))}
    )


def serve_filters(
    requests: DataFrame, vectors: SavedVectors, folder: VersionedFolder
) -> DataStreamWriter:
    """List the vectors matching each ``metadata_filter`` on its first use in a namespace."""
    new_filters = requests.select(FILTER_KEY).dropna().dropDuplicates()
    return write_versions(
        new_filters, folder, lambda batch: {"answers": Append(vectors.matching(batch))}
    )


def _serve_requests(
    requests: DataFrame,
    folder: VersionedFolder,
    answer_batch: Callable[[DataFrame], Screened],
) -> DataStreamWriter:
    def process_batch(batch: DataFrame) -> dict:
        hits, rejected = answer_batch(batch)
        rejection_report = rejected.selectExpr("request_id", "db_id", "reason")
        return {"answers": Append(hits), "refused": Append(rejection_report)}

    return write_versions(
        requests.dropDuplicates(["request_id"]), folder, process_batch
    )
