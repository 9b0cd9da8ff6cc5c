"""Jobs that embed texts using the embedding cache, then store or search with the vectors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from semgraph.functions.embedders import Embedder, hashed_embedding
from semgraph.functions.ids import canonical_id
from semgraph.functions.vectors import is_nonzero
from semgraph.model import DEFAULT_K, Screened
from semgraph.operators import embedding
from semgraph.operators.namespaces import with_namespace_exists
from semgraph.operators.vector.changes import upsert_vectors
from semgraph.operators.vector.knn import nearest
from semgraph.runtime import materialize
from semgraph.sources.tables import Tables, empty_table
from semgraph.sources.versions import Append, VersionedFolder, publish

MAX_DOCUMENTS_PER_COMMIT = 5000


def embedding_reply_decode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Decode all recorded embedding service responses. Writes failures to ``quarantine``."""
    decoded = materialize(
        embedding.decode_responses(Tables(spark, data_dir).calls("embed_calls"))
    )
    publish(
        spark, out_dir, quarantine=decoded.where("outcome != 'ok'").drop("embedding")
    )
    return decoded.selectExpr("text_id", "outcome", "layout", "embedding")


def embed_texts_cached(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Get each call's embedding from the cache or its response. Writes ``cache`` and ``failed``."""
    result = _run_embed_calls(Tables(spark, data_dir))
    publish(spark, out_dir, cache=result.cache, failed=result.failures)
    return result.calls.selectExpr("text_id", "content_hash", "outcome", "embedding")


def embedding_cache_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report embedding cache coverage for each namespace's texts."""
    tables = Tables(spark, data_dir)
    return embedding.build_cache_report(
        tables.deliveries("embed_calls"), tables.read("embedding_cache")
    )


def embedding_service_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the embedding service's daily reliability from its recorded responses."""
    return embedding.summarize_service_health(
        Tables(spark, data_dir).calls("embed_calls")
    )


def embed_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    embedder: Embedder | None = None,
    commits: int | None = None,
) -> DataFrame:
    """Embed each distinct document text once, appending to the ``cache`` in ``out_dir``.

    A rerun embeds only uncached texts, so using several ``commits`` limits the work lost to an
    interruption; by default their number grows logarithmically with the document count.
    ``refused`` lists the distinct texts that have no valid vector yet.
    """
    documents = Tables(spark, data_dir).read("documents")
    folder = VersionedFolder(spark, out_dir)
    cache = (
        folder.read("cache")
        if folder.has("cache")
        else empty_table(spark, "embedding_cache")
    )
    commits = (
        commits or 1 + (documents.count() // MAX_DOCUMENTS_PER_COMMIT).bit_length()
    )
    embedder = hashed_embedding() if embedder is None else embedder
    for batch_index in range(commits):
        batch = documents.where(f"pmod(xxhash64(text), {commits}) = {batch_index}")
        new_entries, rejected = embedding.embed_missing(batch, cache, embedder)
        if folder.has("refused"):
            attempted_hashes = new_entries.select("content_hash").union(
                rejected.select("content_hash")
            )
            rejected = rejected.union(
                folder.read("refused").join(
                    attempted_hashes, "content_hash", "left_anti"
                )
            )
        folder.commit({"cache": Append(new_entries), "refused": rejected})
    return embedding.with_cached_vectors(documents, folder.read("cache"))


def text_vector_store(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Embed and upsert the texts of 'store' calls. Writes ``vectors``, ``cache`` and ``failed``."""
    tables = Tables(spark, data_dir)
    result = _run_embed_calls(tables)
    calls = with_namespace_exists(result.calls.where("op = 'store'"), tables.spaces)
    reason_expr = "IF(listed, nvl2(clean_id, reason, 'bad_id'), 'unknown_namespace')"
    normalized = calls.withColumn("clean_id", canonical_id("vector_id"))
    accepted, failed = Screened.by_reason(
        materialize(normalized.withColumn("reason", expr(reason_expr)))
    )
    upserts = accepted.selectExpr(
        "db_id",
        "clean_id AS vector_id",
        "embedding",
        "text_id AS seq",
        "bigint(NULL) AS fresh_seq",
    )
    merged = upsert_vectors(tables.vectors, upserts).withColumnRenamed(
        "last_seq", "text_id"
    )
    folder = publish(
        spark,
        out_dir,
        vectors=merged,
        cache=result.cache,
        failed=failed.drop("embedding"),
    )
    return folder.read("vectors").selectExpr(
        "db_id", "vector_id", "embedding", "metadata", "text_id"
    )


def text_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find the ten nearest vectors to each query text. Writes embedding failures to ``failed``."""
    tables = Tables(spark, data_dir)
    search_calls = materialize(_run_embed_calls(tables).calls.where("op = 'search'"))
    publish(
        spark,
        out_dir,
        failed=search_calls.where("outcome = 'failed'").drop("embedding"),
    )
    queries = search_calls.where(is_nonzero("embedding")).selectExpr(
        "text_id", "db_id", "embedding AS query_vector", f"{DEFAULT_K} AS k"
    )
    hits = nearest(queries, tables.vectors, by=["text_id"], keep=["metadata"])
    return hits.selectExpr("text_id", "rank", "vector_id", "score", "metadata")


def _run_embed_calls(tables: Tables) -> embedding.EmbeddingResult:
    return embedding.embed_calls(
        tables.calls("embed_calls"), tables.read("embedding_cache")
    )
