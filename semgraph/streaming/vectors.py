"""Incrementally update vector tables, their load counts and the embedding cache.

These pipelines have no watermark, so late data is always processed. Each batch writes only the
changed rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull
from pyspark.sql.streaming import DataStreamWriter

from semgraph.functions.times import utc_day
from semgraph.model import DIMENSION, VECTOR_KEY
from semgraph.operators.embedding import decode_responses
from semgraph.operators.vector.changes import (
    STORED_COLUMNS,
    prepare_valid_items,
    with_rejection_reason,
    compute_final_rows,
    validate_items,
)
from semgraph.runtime import measure, repartition_small_scan
from semgraph.sources.tables import filter_by_op
from semgraph.sources.versions import REMOVED_COLUMN, Append, Merge, VersionedFolder
from semgraph.streaming.runner import write_versions
from semgraph.streaming.state import keep_running_max_by_key


def load_upserts(
    items: DataFrame, spaces: DataFrame, folder: VersionedFolder, dim: int = DIMENSION
) -> DataStreamWriter:
    """Upsert items into ``vectors``, keeping the row with the highest ``seq`` per ID.

    The state store tracks the highest ``seq`` per ID, so batches never read the table. Each invalid
    item gets its own key, so it is written to ``quarantine`` exactly once.
    """

    def process_batch(batch: DataFrame) -> dict:
        upserts = prepare_valid_items(batch).select(
            *VECTOR_KEY, "embedding", "metadata", "seq", "fresh_seq"
        )
        rejected = batch.where("reason IS NOT NULL")
        return {"vectors": Merge(upserts, VECTOR_KEY), "quarantine": Append(rejected)}

    validated = with_rejection_reason(filter_by_op(items, "upsert"), spaces, dim)
    key = "IF(reason IS NULL AND clean_id IS NOT NULL, clean_id || db_id, string(seq))"
    return write_versions(
        keep_running_max_by_key(validated, key, rank="seq"), folder, process_batch
    )


def apply_changes(
    items: DataFrame,
    vectors: DataFrame,
    spaces: DataFrame,
    folder: VersionedFolder,
    dim: int = DIMENSION,
) -> DataStreamWriter:
    """Maintain ``vectors`` by applying all received changes to the snapshot in ``seq`` order.

    A late item can alter the effect of items with a higher ``seq``, so accepted items are stored
    in ``history``. Each batch replays the history of only the IDs it affects.
    """
    if not folder.has("vectors"):
        snapshot = repartition_small_scan(vectors, "vector_id").selectExpr(
            *STORED_COLUMNS
        )
        folder.commit(
            {"vectors": snapshot.selectExpr("*", "bigint(NULL) AS fresh_seq")}
        )

    def process_batch(batch: DataFrame) -> dict:
        accepted, rejected = validate_items(batch, spaces, dim)
        new_items = accepted.selectExpr(
            *VECTOR_KEY, "seq", "op", "embedding", "metadata", "fresh_seq"
        )
        affected_keys = measure(new_items.select(VECTOR_KEY).distinct())
        history = new_items
        if folder.has("history"):
            prior_items = folder.read("history").join(
                affected_keys.for_join, VECTOR_KEY, "left_semi"
            )
            history = history.unionByName(prior_items)
        current = compute_final_rows(
            vectors.join(affected_keys.for_join, VECTOR_KEY, "left_semi"), history
        )
        changes = affected_keys.rows.join(current, VECTOR_KEY, "left")
        return {
            "vectors": Merge(
                changes.withColumn(REMOVED_COLUMN, isnull("embedding")), VECTOR_KEY
            ),
            "history": Append(new_items),
            "quarantine": _build_deduplicated_merge(rejected, "seq"),
        }

    return write_versions(
        filter_by_op(items, "upsert", "insert", "update", "delete"),
        folder,
        process_batch,
    )


def count_loads(
    items: DataFrame, spaces: DataFrame, folder: VersionedFolder, dim: int = DIMENSION
) -> DataStreamWriter:
    """Maintain ``counts`` of accepted, rejected and late items per namespace and UTC day."""
    counts = (
        with_rejection_reason(filter_by_op(items, "insert", "upsert"), spaces, dim)
        .withColumn("day", utc_day("sent_at"))
        .selectExpr(
            "seq",
            "db_id",
            "day",
            "IF(reason IS NULL, op, 'error') AS kind",
            "received_at > sent_at + INTERVAL 1 HOUR AS is_late",
        )
        .dropDuplicates(["seq"])
        .groupBy("db_id", "day")
        .agg(
            expr("count_if(kind = 'insert') AS inserted"),
            expr("count_if(kind = 'upsert') AS updated"),
            expr("count_if(kind = 'error') AS errors"),
            expr("count_if(is_late) AS late"),
        )
    )
    writer = write_versions(
        counts, folder, lambda batch: {"counts": Merge(batch, ["db_id", "day"])}
    )
    return writer.outputMode("update")


def populate_cache(
    calls: DataFrame, cache: DataFrame, folder: VersionedFolder, dim: int = DIMENSION
) -> DataStreamWriter:
    """Add the first valid response for each uncached text to ``cache``, keeping existing entries."""
    if not folder.has("cache"):
        folder.commit({"cache": cache.selectExpr("*", "bigint(NULL) AS text_id")})

    def process_batch(batch: DataFrame) -> dict:
        valid_df = batch.where("outcome = 'ok'").select(
            "content_hash", "embedding", "text_id"
        )
        return {
            "cache": Merge(
                valid_df.join(cache, "content_hash", "left_anti"), ["content_hash"]
            ),
            "quarantine": Append(batch.where("outcome != 'ok'").drop("embedding")),
        }

    responses = decode_responses(calls.where("status IS NOT NULL"), dim)
    responses = responses.withColumn(
        "response", expr("IF(outcome = 'ok', NULL, response)")
    )
    key = (
        "IF(outcome = 'ok' AND content_hash IS NOT NULL, content_hash, string(text_id))"
    )
    earliest = keep_running_max_by_key(responses, key, rank="~text_id")
    return write_versions(
        earliest.where("outcome != 'ok' OR content IS NOT NULL"), folder, process_batch
    )


def _build_deduplicated_merge(df: DataFrame, key: str) -> Merge:
    return Merge(df.dropDuplicates([key]), [key])
