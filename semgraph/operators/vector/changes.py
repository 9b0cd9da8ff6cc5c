"""Apply change logs to a vector table.

An item is an 'upsert', 'insert', 'update' or 'delete' of one id, and ``seq`` is its sequence number
in the log. Items are not applied one by one: the final state of each id comes from aggregates that
Spark partially computes before the shuffle, so a hot key costs no more than any other.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr, when

from semgraph.functions.ids import canonical_id, derived_id
from semgraph.functions.vectors import vector_validation_error
from semgraph.model import DIMENSION, VECTOR_KEY, Screened
from semgraph.operators.keyed import (
    first_row_per_key,
    with_running_aggregate,
    split_by_keys,
)
from semgraph.operators.namespaces import with_namespace_exists
from semgraph.runtime import prepare_skew_join_side, materialize, repartition_small_scan

IS_UPSERT_OR_INSERT = "op IN ('upsert', 'insert')"
STORED_COLUMNS = ["db_id", "vector_id", "embedding", "metadata", "payload"]
EMPTY_JSON_OBJECT = "'{}'"


def with_rejection_reason(
    items: DataFrame, namespaces: DataFrame | None, dim: int = DIMENSION
) -> DataFrame:
    """Add the canonical id as ``clean_id`` and a rejection ``reason``, null for valid items."""
    reason = coalesce(
        expr(
            """CASE WHEN op NOT IN ('upsert', 'insert', 'update', 'delete') THEN 'unknown_op'
                       WHEN NOT listed THEN 'unknown_namespace' END"""
        ),
        when(
            expr(f"{IS_UPSERT_OR_INSERT} OR (op = 'update' AND embedding IS NOT NULL)"),
            vector_validation_error("embedding", dim),
        ),
        expr(
            f"IF(clean_id IS NOT NULL OR {IS_UPSERT_OR_INSERT} AND nvl(vector_id, '') = '', NULL, 'bad_id')"
        ),
    )
    normalized = items.withColumn("clean_id", canonical_id("vector_id"))
    return (
        with_namespace_exists(normalized, namespaces)
        .withColumn("reason", reason)
        .drop("listed")
    )


def prepare_valid_items(validated: DataFrame) -> DataFrame:
    """Return valid items ready to apply. Those without an id get a new one and a ``fresh_seq``."""
    return (
        validated.where("reason IS NULL")
        .withColumns(
            {
                "vector_id": coalesce("clean_id", derived_id("db_id", "seq")),
                "metadata": expr(
                    f"IF({IS_UPSERT_OR_INSERT}, coalesce(metadata, {EMPTY_JSON_OBJECT}), metadata)"
                ),
                "fresh_seq": expr("IF(clean_id IS NULL, seq, NULL)"),
            }
        )
        .drop("reason", "clean_id", "embedding_text")
    )


def validate_items(
    items: DataFrame, namespaces: DataFrame | None = None, dim: int = DIMENSION
) -> Screened:
    """Split items into valid rows to apply and rejected rows to quarantine."""
    validated = materialize(with_rejection_reason(items, namespaces, dim))
    return Screened(
        prepare_valid_items(validated), validated.where("reason IS NOT NULL")
    )


def upsert_vectors(vectors: DataFrame, items: DataFrame) -> DataFrame:
    """Upsert the latest item for each id, recording its ``seq`` in ``last_seq``.

    The existing ``payload`` is preserved, as is ``metadata`` if the items have no such column.
    """
    unaffected, affected = _split_affected_rows(vectors, items)
    preserved_columns = (
        ["payload"] if "metadata" in items.columns else ["metadata", "payload"]
    )
    existing = affected.selectExpr(
        *VECTOR_KEY, f"struct({', '.join(preserved_columns)}) AS stored"
    )
    upserted = (
        first_row_per_key(items, VECTOR_KEY, "seq DESC")
        .join(existing, VECTOR_KEY, "left")
        .selectExpr(
            "*",
            *(
                f"IF(stored IS NULL, {EMPTY_JSON_OBJECT}, stored.{c}) AS {c}"
                for c in preserved_columns
            ),
        )
    )
    return _append_written_rows(unaffected, upserted)


def insert_vectors(vectors: DataFrame, items: DataFrame) -> DataFrame:
    """Insert the earliest item for each new id, recording its ``seq`` in ``last_seq``."""
    new_items = first_row_per_key(items, VECTOR_KEY, "seq").join(
        vectors, VECTOR_KEY, "left_anti"
    )
    inserted = new_items.selectExpr("*", f"{EMPTY_JSON_OBJECT} AS payload")
    return _append_written_rows(repartition_small_scan(vectors, "vector_id"), inserted)


def update_vectors(vectors: DataFrame, items: DataFrame) -> DataFrame:
    """Update existing vectors with the latest non-null value of each field.

    ``embedding_seq`` and ``metadata_seq`` identify the items that supplied the values.
    """
    unaffected, affected = _split_affected_rows(vectors, items)
    latest = items.groupBy(*VECTOR_KEY).agg(*_latest_non_null_exprs("true"))
    updated = affected.join(latest, VECTOR_KEY).selectExpr(
        "db_id",
        "vector_id",
        "coalesce(new_embedding.value, embedding) AS embedding",
        "coalesce(new_metadata.value, metadata) AS metadata",
        "payload",
        "new_embedding.seq AS embedding_seq",
        "new_metadata.seq AS metadata_seq",
    )
    return updated.unionByName(unaffected, allowMissingColumns=True)


def delete_vectors(vectors: DataFrame, items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the remaining vectors and those actually deleted."""
    return _split_affected_rows(vectors, items)


def replay_items(vectors: DataFrame, items: DataFrame) -> DataFrame:
    """Return the table after any mix of operations, as if they were applied sequentially."""
    unaffected, affected = _split_affected_rows(vectors, items)
    return compute_final_rows(affected, items).unionByName(
        unaffected, allowMissingColumns=True
    )


def compute_final_rows(vectors: DataFrame, items: DataFrame) -> DataFrame:
    """Return the final row for each id in ``items``, omitting ids that do not exist afterwards.

    Only items after an id's last delete apply. The base row is the last upsert, falling back to
    the stored row and then the first insert. Later updates overwrite individual fields.
    """
    last_deletes = prepare_skew_join_side(
        items.where("op = 'delete'")
        .groupBy(*VECTOR_KEY)
        .agg(expr("max(seq) AS deleted_seq"))
    )
    row_struct = "struct(seq, embedding, metadata)"
    writes = (
        items.join(last_deletes, VECTOR_KEY, "left")
        .where("deleted_seq IS NULL OR seq > deleted_seq")
        .groupBy(*VECTOR_KEY)
        .agg(
            expr(f"max_by({row_struct}, IF(op = 'upsert', seq, NULL)) AS upserted"),
            expr(f"min_by({row_struct}, IF(op = 'insert', seq, NULL)) AS inserted"),
            expr("max(fresh_seq) AS fresh_seq"),
            *_latest_non_null_exprs("op = 'update'"),
        )
    )
    retained = vectors.join(last_deletes, VECTOR_KEY, "left_anti").selectExpr(
        *VECTOR_KEY,
        "struct(bigint(NULL) AS seq, embedding, metadata) AS stored",
        "payload",
    )
    field_exprs = [
        f"IF(new_{c} IS NULL OR new_{c}.seq < base.seq, base.{c}, new_{c}.value) AS {c}"
        for c in ("embedding", "metadata")
    ]
    return (
        writes.join(retained, VECTOR_KEY, "left")
        .selectExpr("*", "coalesce(upserted, stored, inserted) AS base")
        .where("base IS NOT NULL")
        .selectExpr(
            "db_id",
            "vector_id",
            *field_exprs,
            f"IF(stored IS NULL, {EMPTY_JSON_OBJECT}, payload) AS payload",
            "fresh_seq",
        )
    )


def with_existence_flag(vectors: DataFrame, items: DataFrame) -> DataFrame:
    """Add ``present``: whether the id existed immediately before each item.

    Expects distinct upserts, inserts and deletes.
    """
    with_previous = with_running_aggregate(
        items,
        "before",
        "max",
        f"struct(seq, {IS_UPSERT_OR_INSERT} AS adds)",
        keys=VECTOR_KEY,
    )
    joined = with_previous.join(
        vectors.selectExpr(*VECTOR_KEY, "true AS stored"), VECTOR_KEY, "left"
    )
    return joined.selectExpr(
        *items.columns, "coalesce(before.adds, stored, false) AS present"
    )


def compute_batch_counts(vectors: DataFrame, validated: Screened) -> DataFrame:
    """Count accepted items by operation, rejected items and actual changes per ``call_id``."""
    items = validated.rows.selectExpr("seq", "call_id", "op", *VECTOR_KEY)
    accepted = with_existence_flag(vectors, items).selectExpr(
        "call_id", "op", "true AS valid", "present"
    )
    return (
        accepted.union(validated.refused.selectExpr("call_id", "op", "false", "NULL"))
        .groupBy("call_id")
        .agg(
            expr("count(*) AS items"),
            expr("count_if(valid AND op = 'insert') AS inserted"),
            expr("count_if(valid AND op = 'upsert') AS updated"),
            expr(f"count_if(NOT valid AND {IS_UPSERT_OR_INSERT}) AS errors"),
            expr(f"count_if({IS_UPSERT_OR_INSERT} AND NOT present) AS added"),
            expr("count_if(op = 'delete' AND present) AS deleted"),
        )
    )


def _split_affected_rows(
    vectors: DataFrame, items: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Filter the table into unaffected and affected rows, shuffling at most the affected rows."""
    unaffected, affected = split_by_keys(
        vectors.selectExpr(*STORED_COLUMNS), items, VECTOR_KEY
    )
    return repartition_small_scan(unaffected, "vector_id"), affected


def _append_written_rows(vectors: DataFrame, written: DataFrame) -> DataFrame:
    rows = written.selectExpr(*STORED_COLUMNS, "fresh_seq", "seq AS last_seq")
    return rows.unionByName(
        vectors.selectExpr(*STORED_COLUMNS), allowMissingColumns=True
    )


def _latest_non_null_exprs(condition: str) -> list:
    return [
        expr(
            f"max_by(struct(seq, {c} AS value), IF({condition} AND {c} IS NOT NULL, seq, NULL))"
            f" AS new_{c}"
        )
        for c in ("embedding", "metadata")
    ]
