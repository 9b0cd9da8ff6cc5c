"""DataFrame transformations shared by the text operators."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructType

from semgraph.llm.arrays import CHUNK_BYTES, iter_chunks
from semgraph.runtime import measure

WORD_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"
BATCH_BYTES = 8 * CHUNK_BYTES

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null texts with empty strings.

    Also lowers the session's Arrow batch size unless it is already configured, because Spark holds
    several copies of each batch it sends to Python (64 MB each by default).
    """
    if docs.sparkSession.conf.get(_BATCH_BYTES_CONF, None) is None:
        docs.sparkSession.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    return docs.select(col("doc_id").cast("bigint"), _text_or_empty().alias("text"))


def select_texts_with_hash(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts`` and add a ``text_hash`` to distinguish rows with the same id."""
    return select_texts(docs).withColumn("text_hash", xxhash64("text"))


def clean_labels(labels: DataFrame) -> DataFrame:
    """Return one 0/1 ``label`` per ``doc_id``, dropping null, invalid and conflicting labels."""
    typed_labels = labels.select(col("doc_id").cast("bigint"), col("label").cast("int"))
    return (
        typed_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .where("label = highest")
        .drop("highest")
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence],
    output_ddl: str,
    source: str = "text",
) -> DataFrame:
    """Apply ``func`` to chunks of ``source``, replacing it with the columns in ``output_ddl``.

    Invalid UTF-8 in a string column is converted to replacement characters first.
    """
    passthrough_schema = df.drop(source).schema
    schema = StructType([*passthrough_schema, *StructType.fromDDL(output_ddl)])
    passthrough_cols = passthrough_schema.names
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, source):
            columns = [*chunk.select(passthrough_cols).columns, *func(chunk[source])]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow_schema)

    if isinstance(df.schema[source].dataType, StringType):
        df = df.withColumn(source, make_valid_utf8(source))
    return df.mapInArrow(map_batches, schema)


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object of bounded size together with its class, which executors may lack."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


class _PickleByValue:
    def __init__(self, model: Any):
        self.model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` to ``rejected`` on ``doc_id`` and ``text_hash``, keeping all columns."""
    keys = measure(rejected.select(_verdict_key()).distinct())
    return _join_on_row_key(docs, keys.for_join, "left_anti")


def filter_kept_docs(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the ``docs`` marked ``kept`` in ``verdicts``, deduplicated by id and text."""
    key_stats = verdicts.groupBy(_verdict_key()).agg(
        bool_or("kept").alias("kept"), count("*").alias("copies")
    )
    affected_keys = measure(key_stats.where("copies > 1 OR NOT kept"), "kept")
    unique_docs = _join_on_row_key(docs, affected_keys.for_join, "left_anti")
    duplicate_keys = affected_keys.where("kept")
    if duplicate_keys.is_empty:
        return unique_docs
    duplicates = _join_on_row_key(docs, duplicate_keys.for_join, "left_semi")
    deduplicated = duplicates.groupBy(_row_key()).agg(
        expr("min_by(struct(*), to_json(struct(*))) AS row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _row_key() -> Column:
    """Build a null-safe join key: structs with null fields compare equal in joins."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64(_text_or_empty()).alias("text_hash"),
    )


def _verdict_key() -> Column:
    return struct("doc_id", "text_hash").alias("key")


def _join_on_row_key(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return docs.join(keys, _row_key() == keys["key"], how)
