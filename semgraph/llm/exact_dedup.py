"""Incremental exact deduplication of a corpus ingested in batches.

Ingested data is stored in immutable snapshots. Each holds its distinct texts, bucketed by digest,
and a static binary fuse filter per bucket. A new batch probes the filters with only its 64-bit
digests. The few positives are joined to their buckets and compared byte for byte, so neither a
false positive nor a hash collision can drop a document. Duplicates within the batch are grouped
separately, by SHA-256, without shuffling any text.

Texts are duplicates if they are identical after removing ASCII whitespace.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    replace,
    sha2,
    xxhash64,
)

from semgraph.llm.corpus import select_texts_with_hash
from semgraph.llm.fuse_filter import FuseFilter
from semgraph.llm.words import WHITE_SPACE
from semgraph.operators.keyed import join_facts
from semgraph.runtime import prepare_skew_join_side, new_scratch_path, spill

BUCKET_ROWS = 50_000

_TEXTS_SCHEMA = "bucket int, digest bigint, body string"
_FILTERS_SCHEMA = "bucket int, n_buckets int, filter binary"


@dataclass(frozen=True)
class Snapshot:
    """Distinct normalised ``texts``, bucketed by digest, with per-bucket membership ``filters``."""

    texts: DataFrame
    filters: DataFrame
    n_buckets: int

    @classmethod
    def freeze(cls, docs: DataFrame, path: str | None = None) -> "Snapshot":
        """Write a snapshot to a new directory. Filters are written last and mark it complete."""
        path = path or new_scratch_path(docs.sparkSession, "snapshot")
        n_buckets = max(math.ceil(docs.count() / BUCKET_ROWS), 1)
        texts = (
            _normalise_texts(docs)
            .select(_bucket(n_buckets), "digest", "body")
            .distinct()
        )
        texts.sortWithinPartitions("bucket", "digest").write.parquet(
            f"{path}/texts", compression="zstd"
        )

        def build_filter(key: tuple[pa.Scalar, ...], bucket: pa.Table) -> pa.Table:
            fuse_filter = FuseFilter.build(bucket["digest"].to_numpy())
            bucket_count = pa.array([n_buckets], pa.int32())
            return pa.table(
                {
                    "bucket": [key[0]],
                    "n_buckets": bucket_count,
                    "filter": [fuse_filter.to_bytes()],
                }
            )

        digests = (
            docs.sparkSession.read.schema(_TEXTS_SCHEMA)
            .parquet(f"{path}/texts")
            .drop("body")
        )
        digests.groupBy("bucket").applyInArrow(
            build_filter, _FILTERS_SCHEMA
        ).write.parquet(f"{path}/filters")
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Snapshot":
        filters = spark.read.schema(_FILTERS_SCHEMA).parquet(f"{path}/filters")
        n_buckets = (filters.select("n_buckets").first() or [1])[0]
        return cls(
            spark.read.schema(_TEXTS_SCHEMA).parquet(f"{path}/texts"),
            filters,
            n_buckets,
        )

    def screen(self, digests: DataFrame) -> DataFrame:
        """Return the distinct digests that pass the filters.

        There are no false negatives, and the false positive rate is 1/256.
        """

        def probe_filter(bucket_digests: pa.Table, filters: pa.Table) -> pa.Table:
            if not len(filters):
                return bucket_digests.slice(0, 0)
            fuse_filter = FuseFilter.from_bytes(filters["filter"][0].as_py())
            return bucket_digests.filter(
                fuse_filter.may_contain(bucket_digests["digest"].to_numpy())
            )

        probe_digests = (
            digests.select("digest")
            .distinct()
            .select(_bucket(self.n_buckets), "digest")
        )
        cogrouped = probe_digests.groupBy("bucket").cogroup(
            self.filters.groupBy("bucket")
        )
        return cogrouped.applyInArrow(probe_filter, "bucket int, digest bigint")

    def confirm(self, positives: DataFrame, docs: DataFrame) -> DataFrame:
        """Verify filter positives byte for byte and return the ``text_sha256`` of each match."""
        positives = prepare_skew_join_side(positives)
        candidates = _normalise_texts(docs).join(
            positives.select("digest"), "digest", "left_semi"
        )
        stored_texts = self.texts.join(positives, ["bucket", "digest"], "left_semi")
        matches = (
            candidates.select("digest", "body")
            .distinct()
            .join(stored_texts, ["digest", "body"])
        )
        return matches.select(sha2("body", 256).alias("text_sha256"))


def match_against_snapshots(
    docs: DataFrame, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Return each document's ``origin``: the index of the first snapshot containing its text.

    Unmatched texts get ``len(snapshots)``. The other columns are ``doc_id``, ``text_hash``,
    ``text_sha256``, ``n_chars`` (length of the original text) and ``row`` (a unique row id).
    """
    doc_hashes = spill(
        _normalise_texts(docs).select(
            "doc_id",
            "text_hash",
            "digest",
            sha2("body", 256).alias("text_sha256"),
            length("text").alias("n_chars"),
            monotonically_increasing_id().alias("row"),
        )
    )
    if not snapshots:
        return doc_hashes.drop("digest").withColumn("origin", lit(0))
    matches = (
        snapshot.confirm(snapshot.screen(doc_hashes), docs).withColumn(
            "origin", lit(snapshot_idx)
        )
        for snapshot_idx, snapshot in enumerate(snapshots)
    )
    origins = (
        reduce(DataFrame.union, matches)
        .groupBy("text_sha256")
        .agg(expr("min(origin) origin"))
    )
    with_origin = join_facts(
        doc_hashes, origins, ["text_sha256"], spread_by="row", how="left"
    )
    return with_origin.drop("digest").fillna({"origin": len(snapshots)})


def deduplicate(
    batches: Sequence[DataFrame], history: Sequence[Snapshot] = ()
) -> DataFrame:
    """Ingest one or more batches in order and mark one row to keep per duplicate group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` (of the normalised
    text), ``seen_before`` and ``text_hash`` for each row. The row with the most code points is
    kept, with ties broken by smallest id, nulls last; among identical rows exactly one is ``kept``.
    Null, empty and blank texts form one group. The result does not depend on how rows are batched.
    A group whose text is in ``history`` is marked ``seen_before`` and none of its rows are kept.
    """
    snapshots, ranked_batches = [*history], []
    for batch_idx, batch in enumerate(batches):
        if batch_idx:
            snapshots.append(Snapshot.freeze(batches[batch_idx - 1]))
        rank_sql = f"struct(-n_chars AS brevity, doc_id IS NULL AS unnamed, doc_id, {batch_idx} AS n, row)"
        ranked_batches.append(
            match_against_snapshots(batch, snapshots).withColumn("rank", expr(rank_sql))
        )
    ranked_docs = reduce(DataFrame.unionByName, ranked_batches)
    group_keys = ["origin", "text_sha256"]
    group_stats = ranked_docs.groupBy(*group_keys).agg(
        expr("min(rank) AS best"), expr("count(*) group_size")
    )
    return join_facts(ranked_docs, group_stats, group_keys, spread_by="row").selectExpr(
        "doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        f"rank = best AND origin >= {len(history)} AS kept",
        "text_sha256",
        f"origin < {len(history)} AS seen_before",
        "text_hash",
    )


def split_into_batches(docs: DataFrame, count: int = 2) -> list[DataFrame]:
    """Split an unbatched corpus into ``count`` batches by hashing ``doc_id``."""
    batch_id = pmod(xxhash64("doc_id"), lit(count))
    return [docs.where(batch_id == i) for i in range(count)]


def digest_of(normalised_text: Column) -> Column:
    """Hash a normalised text to the 64-bit key used for filters and bucketing."""
    return xxhash64(normalised_text)


def _normalise_texts(docs: DataFrame) -> DataFrame:
    whitespace = map(lit, WHITE_SPACE.decode())
    normalised = select_texts_with_hash(docs).withColumn(
        "body", reduce(replace, whitespace, col("text"))
    )
    return normalised.withColumn("digest", digest_of(col("body")))


def _bucket(n_buckets: int) -> Column:
    return pmod("digest", lit(n_buckets)).cast("int").alias("bucket")
