"""Jobs that read vectors: lookups, filters, similarities and exact nearest neighbors."""

from pyspark.sql import DataFrame, SparkSession

from semgraph.model import Screened
from semgraph.operators.vector import search
from semgraph.operators.vector.changes import validate_items
from semgraph.operators.vector.filters import find_matching_vectors
from semgraph.operators.vector.history import SEND_TIME, build_version_history
from semgraph.operators.vector.knn import HIT_COLUMNS, nearest
from semgraph.runtime import run_concurrently
from semgraph.sources.tables import Tables
from semgraph.sources.versions import publish


def validate_nearest_requests(tables: Tables) -> Screened:
    """Split the 'nearest' requests into valid and rejected rows."""
    return search.validate_queries(tables.calls("search_requests", "nearest"))


def get_unfiltered_queries(tables: Tables) -> DataFrame:
    """Return the valid 'nearest' requests with their metadata filters dropped."""
    return validate_nearest_requests(tables).rows.drop("metadata_filter")


def get_writes_with_ids(tables: Tables) -> DataFrame:
    """Return the valid deletes and the valid upserts that have an explicit id."""
    items = validate_items(
        tables.calls("vector_changes", "upsert", "delete"), tables.spaces
    )
    return items.rows.where("fresh_seq IS NULL")


def nearest_neighbors(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the exact nearest neighbors of each query using its own ``k`` and metadata filter.

    Requests with an invalid query vector are written to ``refused`` with the rejection reason.
    """
    tables = Tables(spark, data_dir)
    queries, rejected = validate_nearest_requests(tables)
    publish(
        spark, out_dir, refused=rejected.selectExpr("request_id", "db_id", "reason")
    )
    return search.search(queries, tables.vectors)


def nearest_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest neighbors of each requested stored vector, excluding the vector itself."""
    tables = Tables(spark, data_dir)
    queries = search.build_anchor_queries(
        tables.calls("search_requests", "by_id"), tables.vectors
    )
    return search.search(queries, tables.vectors)


def nearest_self_join(
    spark: SparkSession, data_dir: str, dim: int = 64, k: int = 10
) -> DataFrame:
    """Run an exact k-NN self-join on the plain ``embeddings`` table, excluding self-matches."""
    return search.knn_self_join(
        Tables(spark, data_dir).read("embeddings"), "vec_id", dim, k
    )


def nearest_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run point-in-time searches, each reflecting the upserts and deletes sent before it."""
    tables = Tables(spark, data_dir)
    queries, history = run_concurrently(
        spark,
        lambda: get_unfiltered_queries(tables).selectExpr(
            "*", f"{SEND_TIME.moment} AS as_of"
        ),
        lambda: build_version_history(
            tables.vectors, get_writes_with_ids(tables), SEND_TIME
        ),
    )
    hits = nearest(queries, history, keep=["version_seq"])
    return hits.selectExpr(*HIT_COLUMNS, "version_seq")


def vector_get(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up vector metadata by id, including the embedding when requested."""
    tables = Tables(spark, data_dir)
    return search.get_vectors(tables.calls("search_requests", "get"), tables.vectors)


def vector_pair_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cosine similarity of each requested pair of stored vectors."""
    tables = Tables(spark, data_dir)
    pairs = search.compute_requested_similarities(
        tables.calls("search_requests", "cosine"), tables.vectors
    )
    return pairs.select("request_id", "similarity")


def metadata_filter_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each metadata filter used by a namespace's requests with its matching vectors."""
    tables = Tables(spark, data_dir)
    return find_matching_vectors(tables.deliveries("search_requests"), tables.vectors)


def vector_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize vector counts and lengths per namespace."""
    tables = Tables(spark, data_dir)
    return search.summarize_vectors(tables.spaces, tables.vectors)
