"""Text embedding with a cache keyed by the SHA-256 hash of the text."""

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from semgraph.functions.embedders import Embedder
from semgraph.functions.replies import decode_response
from semgraph.functions.times import utc_day
from semgraph.functions.vectors import vector_validation_error
from semgraph.model import DIMENSION, Screened
from semgraph.operators.keyed import first_row_per_key
from semgraph.runtime import prepare_skew_join_side, materialize

TEXTS_PER_CALL = 256


class EmbeddingResult(NamedTuple):
    """Calls with their ``outcome`` and ``embedding``, and the updated cache."""

    calls: DataFrame
    cache: DataFrame

    @property
    def failures(self) -> DataFrame:
        return self.calls.where("outcome = 'failed'").drop("outcome", "embedding")


def decode_responses(calls: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Add ``content_hash`` and the decoded response fields to each call. See ``decode_response``."""
    decoded = calls.withColumn("reply", decode_response("status", "response", dim))
    return decoded.selectExpr(
        *calls.columns, "sha2(content, 256) AS content_hash", "reply.*"
    )


def get_first_valid_responses(decoded: DataFrame, cache: DataFrame) -> DataFrame:
    """Return new cache entries: the first valid response by ``text_id`` for each uncached hash."""
    valid_responses = decoded.where("outcome = 'ok' AND content_hash IS NOT NULL")
    entries = valid_responses.selectExpr("content_hash", "embedding", "text_id")
    return first_row_per_key(entries, ["content_hash"], "text_id").join(
        cache, "content_hash", "left_anti"
    )


def embed_calls(
    calls: DataFrame, cache: DataFrame, dim: int = DIMENSION
) -> EmbeddingResult:
    """Resolve distinct calls as if they ran in ``text_id`` order, each updating the cache.

    The outcome is 'cache' if the text was already cached, 'service' if the call's own response
    supplied the vector, and otherwise 'failed', with a ``reason``. Failures are not cached.
    """
    decoded = materialize(decode_responses(calls, dim).drop("content", "response"))
    new_entries = materialize(get_first_valid_responses(decoded, cache))
    updated_cache = new_entries.unionByName(
        cache.select("content_hash", "embedding"), True
    )
    resolved_calls = (
        decoded.selectExpr(
            "text_id", "db_id", "op", "vector_id", "content_hash", "outcome AS reply"
        )
        .join(
            updated_cache.withColumnRenamed("text_id", "added_by"),
            "content_hash",
            "left",
        )
        .selectExpr(
            "*", "embedding IS NULL OR nvl(text_id < added_by, false) AS failed"
        )
        .selectExpr(
            "text_id",
            "db_id",
            "op",
            "vector_id",
            "content_hash",
            "IF(failed, 'failed', IF(text_id = added_by, 'service', 'cache')) AS outcome",
            "IF(failed, nvl2(content_hash, reply, 'null_content'), NULL) AS reason",
            "IF(failed, NULL, embedding) AS embedding",
        )
    )
    return EmbeddingResult(resolved_calls, updated_cache.drop("text_id"))


def embed_missing(
    texts: DataFrame, cache: DataFrame, embedder: Embedder, dim: int = DIMENSION
) -> Screened:
    """Embed the distinct ``text`` values missing from ``cache`` and return the new entries.

    The result is checkpointed so downstream steps do not rerun the embedder. Vectors with the
    wrong dimension or non-finite elements are rejected.
    """

    def embed_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_PER_CALL):
                chunk = batch.slice(start, TEXTS_PER_CALL)
                vectors = pa.array(
                    list(embedder(chunk["text"].to_pylist())), pa.list_(pa.float32())
                )
                yield pa.record_batch(
                    {"content_hash": chunk["content_hash"], "embedding": vectors}
                )

    uncached_texts = (
        texts.where("text IS NOT NULL")
        .selectExpr("sha2(text, 256) AS content_hash", "text")
        .dropDuplicates(["content_hash"])
        .join(cache, "content_hash", "left_anti")
    )
    if isinstance(embedder, Column):
        embeddings = uncached_texts.select(
            "content_hash", embedder.cast("array<float>").alias("embedding")
        )
    else:
        embeddings = uncached_texts.mapInArrow(
            embed_partition, "content_hash string, embedding array<float>"
        )
    return Screened.by_reason(
        materialize(
            embeddings.withColumn("reason", vector_validation_error("embedding", dim))
        )
    )


def with_cached_vectors(documents: DataFrame, cache: DataFrame) -> DataFrame:
    """Return each document's content hash, cached vector and the first ``doc_id`` with that text."""
    doc_hashes = materialize(
        documents.selectExpr("doc_id", "sha2(text, 256) AS content_hash")
    )
    first_doc_ids = doc_hashes.groupBy("content_hash").agg(
        expr("min(doc_id) AS first_doc_id")
    )
    return (
        doc_hashes.join(cache.hint("merge"), "content_hash", "left")
        .join(prepare_skew_join_side(first_doc_ids), "content_hash", "left")
        .selectExpr(
            "doc_id",
            "content_hash",
            "first_doc_id",
            "doc_id != first_doc_id AS cache_hit",
            "embedding",
        )
    )


def build_cache_report(calls: DataFrame, cache: DataFrame) -> DataFrame:
    """Count cache hits, cache misses and texts still to embed for each namespace."""
    text_usage = (
        calls.groupBy("db_id", expr("sha2(content, 256) AS content_hash"))
        .agg(expr("count(DISTINCT text_id) AS uses"))
        .join(
            cache.selectExpr("content_hash", "true AS cached"), "content_hash", "left"
        )
        .selectExpr("*", "content_hash IS NOT NULL AND cached IS NULL AS missing")
    )
    return text_usage.groupBy("db_id").agg(
        expr("sum(uses) AS calls"),
        expr("sum(IF(content_hash IS NULL, uses, 0)) AS null_texts"),
        expr("sum(IF(cached, uses, 0)) AS hits"),
        expr("sum(IF(missing, uses, 0)) AS misses"),
        expr("count(content_hash) AS distinct_texts"),
        expr("count_if(missing) AS texts_to_embed"),
    )


def summarize_service_health(calls: DataFrame, dim: int = DIMENSION) -> DataFrame:
    """Report total responses, HTTP errors, invalid responses and success rate per UTC day."""
    responses = decode_responses(calls.where("status IS NOT NULL"), dim)
    return responses.groupBy(utc_day("sent_at").alias("day")).agg(
        expr("count(*) AS replies"),
        expr("count_if(outcome = 'http_error') AS http_errors"),
        expr("count_if(outcome NOT IN ('ok', 'http_error')) AS unusable"),
        expr("avg(int(outcome = 'ok')) AS good_share"),
    )
