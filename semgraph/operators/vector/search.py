"""Batch vector reads: lookups, pairwise similarities and exact nearest-neighbour search."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, isnull

from semgraph.functions.ids import canonical_id
from semgraph.functions.vectors import (
    clamped_k,
    cosine_similarity,
    is_nonzero,
    norm,
    query_validation_error,
)
from semgraph.model import DEFAULT_K, DIMENSION, VECTOR_KEY, Screened
from semgraph.operators.keyed import split_by_keys
from semgraph.operators.vector.knn import HIT_COLUMNS, nearest
from semgraph.runtime import materialize, measure, repartition_small_scan


def validate_queries(requests: DataFrame, dim: int = DIMENSION) -> Screened:
    """Split requests by whether their ``query_vector`` is valid, and clamp their ``k``."""
    checks = {"k": clamped_k(), "reason": query_validation_error("query_vector", dim)}
    return Screened.by_reason(materialize(requests.withColumns(checks)))


def filter_requested_vectors(
    vectors: DataFrame, requests: DataFrame, *id_columns: str
) -> DataFrame:
    """Return the requested vectors, ignoring id case. A small id set becomes a scan filter."""
    requested_ids = explode(array(*map(canonical_id, id_columns))).alias("vector_id")
    return split_by_keys(vectors, requests.select("db_id", requested_ids), VECTOR_KEY)[
        1
    ]


def with_source_vector(
    requests: DataFrame, vectors: DataFrame, *vector_exprs: str
) -> DataFrame:
    """Add SQL expressions evaluated on the ``source_id`` vector, or nulls if it is missing."""
    source_vectors = filter_requested_vectors(
        vectors, requests, "source_id"
    ).selectExpr("db_id", "vector_id AS _id", *vector_exprs)
    keyed_requests = requests.withColumn("_id", canonical_id("source_id"))
    return keyed_requests.join(source_vectors, ["_id", "db_id"], "left").drop("_id")


def build_anchor_queries(requests: DataFrame, vectors: DataFrame) -> DataFrame:
    """Build queries that use the stored ``source_id`` vector (the anchor) as the query vector.

    ``exclude_id`` excludes it from the hits. Requests with a missing or zero anchor are dropped.
    """
    anchors = vectors.selectExpr(
        "db_id", "vector_id AS exclude_id", "embedding AS query_vector"
    )
    keyed_requests = requests.drop("query_vector").withColumns(
        {"k": clamped_k(), "exclude_id": canonical_id("source_id")}
    )
    keyed_requests = measure(keyed_requests)
    join_keys = ["exclude_id", "db_id"]
    if not keyed_requests.is_small:
        _, anchors = split_by_keys(anchors, keyed_requests.rows, join_keys)
    queries = materialize(anchors.join(keyed_requests.for_join, join_keys))
    return queries.where(is_nonzero("query_vector"))


def search(queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """Return exact k-NN hits for validated or anchor queries, with metadata and embeddings."""
    hits = nearest(queries, vectors, keep=["metadata", "embedding"])
    return hits.selectExpr(*HIT_COLUMNS, "metadata", "embedding")


def build_self_queries(vectors: DataFrame, k: int = DEFAULT_K) -> DataFrame:
    """Build one k-NN query per vector, excluding the vector itself through ``exclude_id``."""
    queries = vectors.withColumnsRenamed(
        {"vector_id": "exclude_id", "embedding": "query_vector"}
    )
    return queries.withColumn("k", clamped_k(str(int(k))))


def knn_self_join(
    df: DataFrame, id_column: str, dim: int = DIMENSION, k: int = DEFAULT_K
) -> DataFrame:
    """Find the exact ``k`` nearest other rows for each row with a valid ``embedding``."""
    valid_rows = df.where(isnull(query_validation_error("embedding", dim)))
    vectors = materialize(
        valid_rows.selectExpr(f"{id_column} AS vector_id", "embedding")
    )
    return nearest(
        build_self_queries(vectors, k), vectors, by=["exclude_id"], scope=[]
    ).selectExpr(
        f"exclude_id AS {id_column}", "rank", "vector_id AS neighbor_id", "score"
    )


def get_vectors(requests: DataFrame, vectors: DataFrame) -> DataFrame:
    """Look up each ``source_id``; return ``found``, metadata and, if requested, the embedding."""
    joined = with_source_vector(
        requests, vectors, "true AS found", "metadata", "embedding"
    )
    return joined.selectExpr(
        "request_id",
        "found IS NOT NULL AS found",
        "metadata",
        "IF(include_vector, embedding, NULL) AS embedding",
    )


def with_pair_similarity(
    pairs: DataFrame, vectors: DataFrame, left: str, right: str
) -> DataFrame:
    """Add the cosine ``similarity`` for two id columns; null if either id has no exact match.

    Id pairs are deduplicated first, so embeddings are not shuffled with every input row. The
    vectors are never broadcast because they are far larger in memory than on disk.
    """
    join_keys = [left, right, "db_id"]
    scored = pairs.selectExpr(*join_keys).dropna().distinct()
    for column in (left, right):
        embeddings = vectors.selectExpr(
            "db_id", f"vector_id AS {column}", f"embedding AS _{column}"
        )
        scored = scored.join(embeddings.hint("merge"), [column, "db_id"])
    scored = scored.select(
        *join_keys, cosine_similarity(f"_{left}", f"_{right}").alias("similarity")
    )
    return pairs.join(scored, join_keys, "left")


def compute_requested_similarities(
    requests: DataFrame, vectors: DataFrame
) -> DataFrame:
    """Compute the ``similarity`` of each request's ``source_id`` and ``other_id`` vectors."""
    ids = ("source_id", "other_id")
    pairs = requests.select(
        "request_id", "db_id", *(canonical_id(id_).alias(id_) for id_ in ids)
    )
    return with_pair_similarity(
        pairs, filter_requested_vectors(vectors, pairs, *ids), *ids
    )


def summarize_vectors(namespaces: DataFrame, vectors: DataFrame) -> DataFrame:
    """Compute the vector count, zero-vector count and norm statistics for each namespace."""
    norms = repartition_small_scan(vectors, "vector_id").select(
        "db_id", norm("embedding").alias("length")
    )
    return (
        norms.union(namespaces.selectExpr("db_id", "NULL"))
        .groupBy("db_id")
        .agg(
            expr("count(length) AS vectors"),
            expr("count_if(length = 0) AS zero_vectors"),
            expr("min(length) AS min_norm"),
            expr("avg(length) AS avg_norm"),
            expr("max(length) AS max_norm"),
        )
    )
