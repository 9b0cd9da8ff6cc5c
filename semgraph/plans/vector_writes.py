"""Jobs that validate and apply vector writes, and import and export vectors.

Jobs that modify the table commit it as ``vectors``, with rejected items in ``quarantine``. In their
results, ``ref`` is the vector id, or the item's ``seq`` if the id was generated.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from semgraph.model import Screened
from semgraph.operators.vector import changes
from semgraph.runtime import materialize, new_scratch_path, repartition_small_scan
from semgraph.sources.tables import Tables
from semgraph.sources.vector_text import (
    parse_vector_text,
    read_vector_text,
    write_vector_text,
)
from semgraph.sources.versions import publish

REF_EXPR = "coalesce(string(fresh_seq), vector_id) AS ref"
VECTOR_COLUMNS = ["db_id", REF_EXPR, "vector_id", "embedding", "metadata"]


def validate_vector_writes(tables: Tables) -> Screened:
    """Split the upserts, inserts, updates and deletes into valid and rejected rows."""
    change_log = tables.calls("vector_changes", "upsert", "insert", "update", "delete")
    return changes.validate_items(change_log, tables.spaces)


def vector_validate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return each incoming vector's validation result. Writes ``accepted`` and ``quarantine``."""
    tables = Tables(spark, data_dir)
    items = tables.calls("vector_changes", "upsert", "insert")
    validated = materialize(changes.with_rejection_reason(items, tables.spaces))
    rejected = validated.where("reason IS NOT NULL")
    publish(
        spark,
        out_dir,
        accepted=changes.prepare_valid_items(validated),
        quarantine=rejected,
    )
    return validated.selectExpr(
        "seq",
        "coalesce(reason, 'ok') AS verdict",
        "array_size(embedding) AS dim",
        "clean_id",
    )


def vector_batch_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the upserts into the vector table; the last write per id wins."""
    tables = Tables(spark, data_dir)
    items = changes.validate_items(
        tables.calls("vector_changes", "upsert"), tables.spaces
    )
    updated_vectors = _apply_and_publish(changes.upsert_vectors, tables, items, out_dir)
    return updated_vectors.selectExpr(*VECTOR_COLUMNS, "payload", "last_seq")


def vector_batch_insert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert vectors without overwriting existing rows; the first write per id wins."""
    tables = Tables(spark, data_dir)
    items = changes.validate_items(
        tables.calls("vector_changes", "insert"), tables.spaces
    )
    updated_vectors = _apply_and_publish(changes.insert_vectors, tables, items, out_dir)
    return updated_vectors.selectExpr(*VECTOR_COLUMNS, "payload", "last_seq")


def vector_update(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update stored vectors by replacing their embeddings, metadata or both."""
    tables = Tables(spark, data_dir)
    items = changes.validate_items(tables.calls("vector_changes", "update"))
    return _apply_and_publish(changes.update_vectors, tables, items, out_dir)


def vector_delete(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Delete vectors by id. Also writes the number of rows actually deleted to ``report``."""
    tables = Tables(spark, data_dir)
    items, rejected = changes.validate_items(tables.calls("vector_changes", "delete"))
    remaining, deleted = changes.delete_vectors(tables.vectors, items)
    report = deleted.selectExpr("count(*) AS deleted")
    folder = publish(
        spark, out_dir, vectors=remaining, report=report, quarantine=rejected
    )
    return folder.read("vectors").selectExpr(*changes.STORED_COLUMNS)


def vector_log_replay(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay all logged upserts, inserts, updates and deletes against the vector table."""
    tables = Tables(spark, data_dir)
    updated_vectors = _apply_and_publish(
        changes.replay_items, tables, validate_vector_writes(tables), out_dir
    )
    return updated_vectors.selectExpr(*VECTOR_COLUMNS, "payload")


def vector_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accepted, rejected, added and deleted items for each bulk call."""
    tables = Tables(spark, data_dir)
    change_log = tables.calls("vector_changes", "upsert", "insert", "delete")
    return changes.compute_batch_counts(
        tables.vectors, changes.validate_items(change_log, tables.spaces)
    )


def vector_text_import(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse text-encoded vectors. Writes ``accepted``, and ``quarantine`` with the raw text."""
    items = Tables(spark, data_dir).calls("vector_changes", "import")
    key_columns = ["seq", "db_id", "vector_id"]
    parsed = materialize(
        parse_vector_text(items.selectExpr(*key_columns, "metadata", "embedding_text"))
    )
    publish(
        spark,
        out_dir,
        accepted=parsed.where("status = 'ok'").selectExpr(
            *key_columns, "embedding", "metadata"
        ),
        quarantine=parsed.where("status != 'ok'").drop("embedding"),
    )
    return parsed.selectExpr(*key_columns, "status", "dim", "embedding")


def vector_text_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export all vectors as text files to a new folder under ``out_dir`` and read them back."""
    path = (
        f"{out_dir}/export-{uuid.uuid4().hex}"
        if out_dir
        else new_scratch_path(spark, "export")
    )
    write_vector_text(
        repartition_small_scan(Tables(spark, data_dir).vectors, "vector_id"), path
    )
    return read_vector_text(spark, path).selectExpr(
        "db_id", "vector_id", "embedding_text", "embedding", "metadata", "payload"
    )


def _apply_and_publish(
    apply_changes: Callable[[DataFrame, DataFrame], DataFrame],
    tables: Tables,
    items: Screened,
    out_dir: str | None,
) -> DataFrame:
    updated_vectors = apply_changes(tables.vectors, items.rows)
    return publish(
        tables.spark, out_dir, vectors=updated_vectors, quarantine=items.refused
    ).read("vectors")
