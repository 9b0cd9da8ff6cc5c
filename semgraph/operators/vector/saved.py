"""Persisted vectors, bucketed and indexed for lookups by id and filtering by metadata.

Each record is bucketed by its lookup key (the ``shelf`` column). Metadata is parsed at write time
into an inverted index: a term's posting list holds the vectors that contain it, and the lists of
frequent terms are salted across many lookup keys. Only the requests are shuffled, never the stored
tables. Small request batches benefit from bucket pruning, and a filter parses metadata only for
the vectors that contain its rarest term.
"""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, lit

from semgraph.functions.ids import canonical_id
from semgraph.model import VECTOR_KEY
from semgraph.operators.keyed import first_row_per_key, join_facts
from semgraph.operators.vector.filters import (
    FILTER_KEY,
    extract_metadata_terms,
    verify_filter_matches,
    extract_filter_terms,
)
from semgraph.operators.vector.search import get_vectors, compute_requested_similarities
from semgraph.runtime import Measured, run_concurrently, materialize, measure
from semgraph.sources.shelves import Shelves
from semgraph.sources.tables import filter_by_op
from semgraph.sources.versions import VersionedFolder

SUPPORTED_LOOKUPS = ("get", "cosine")
SHELF_POSTINGS = 2048
VECTORS_PER_BUCKET = 1 << 16

_SCHEMAS = {
    "records": "shelf string, metadata string, embedding array<float>",
    "terms": "shelf string, holders bigint, parts bigint",
    "postings": "shelf string, vector_id string, plain boolean",
}
_RECORD_LOOKUP_KEY_EXPR = f"to_json(array({', '.join(VECTOR_KEY)})) AS shelf"
# A term is as long as the metadata value it encodes, so use its hash as the key.
_TERM_LOOKUP_KEY_EXPR = "sha2(to_json(array(db_id, term)), 256) AS shelf"


@dataclass(frozen=True)
class SavedVectors:
    """Bucketed tables of vector records, per-term vector counts and posting lists."""

    records: Shelves
    terms: Shelves
    postings: Shelves

    @classmethod
    def save(cls, folder: VersionedFolder, vectors: DataFrame) -> "SavedVectors":
        """Replace the folder's saved vectors in one commit. Expects one row per key."""
        spark = folder.spark
        relative_path = f"catalogue/{uuid.uuid4().hex}"
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        num_buckets = max(
            vectors.count() // VECTORS_PER_BUCKET, spark.sparkContext.defaultParallelism
        )
        tables, num_buckets = _build_storage_tables(vectors), min(
            num_buckets, max_buckets
        )
        paths = {name: f"{folder.path}/{relative_path}/{name}" for name in tables}
        run_concurrently(
            spark,
            *(partial(Shelves.write, tables[n], paths[n], num_buckets) for n in tables),
        )
        catalog_columns = lit(relative_path).alias("place"), lit(num_buckets).alias(
            "buckets"
        )
        folder.commit(
            {"catalogue": spark.range(1, numPartitions=1).select(*catalog_columns)}
        )
        return cls.open(folder)

    @classmethod
    def open(cls, folder: VersionedFolder) -> "SavedVectors":
        relative_path, num_buckets = folder.read("catalogue").first()
        paths = {name: f"{folder.path}/{relative_path}/{name}" for name in _SCHEMAS}
        return cls(
            **{
                n: Shelves.open(folder.spark, paths[n], num_buckets, _SCHEMAS[n])
                for n in paths
            }
        )

    @classmethod
    def open_or_save(
        cls, folder: VersionedFolder, vectors: DataFrame
    ) -> "SavedVectors":
        return (
            cls.open(folder) if folder.has("catalogue") else cls.save(folder, vectors)
        )

    def named(self, requests: DataFrame, *id_columns: str) -> DataFrame:
        """Return the distinct vectors referenced in ``id_columns``, ignoring id case."""
        ids = explode(array(*map(canonical_id, id_columns))).alias("vector_id")
        keys = (
            requests.select("db_id", ids)
            .dropna()
            .distinct()
            .selectExpr("*", _RECORD_LOOKUP_KEY_EXPR)
        )
        return self.records.meet(measure(keys)).drop("shelf")

    def look_up(self, requests: DataFrame) -> DataFrame:
        """Return one row per 'get' or 'cosine' request, with its ``request_id`` and ``op``.

        ``found`` is true if all referenced vectors exist. In that case a 'get' returns the
        ``metadata`` and, if requested, the ``embedding``; a 'cosine' returns the ``similarity``.
        """
        requests = filter_by_op(requests, *SUPPORTED_LOOKUPS)
        vectors = materialize(self.named(requests, "source_id", "other_id"))
        get_results = get_vectors(filter_by_op(requests, "get"), vectors).selectExpr(
            "request_id", "'get' AS op", "* EXCEPT (request_id)"
        )
        cosine_results = compute_requested_similarities(
            filter_by_op(requests, "cosine"), vectors
        ).selectExpr(
            "request_id",
            "'cosine' AS op",
            "similarity IS NOT NULL AS found",
            "similarity",
        )
        return get_results.unionByName(cosine_results, allowMissingColumns=True)

    def matching(self, filters: DataFrame) -> DataFrame:
        """Pair each distinct filter with its vector ids, like ``filters.find_matching_vectors``.

        A single-term filter is resolved from the postings alone. A filter with a term that occurs
        in no vector reads no postings.
        """
        filter_terms = extract_filter_terms(filters)
        lookups = self._visits(filter_terms)
        columns = [*FILTER_KEY, "vector_id"]
        index_matches = self.postings.meet(lookups.where("decided")).select(columns)
        if lookups.where("NOT decided").is_empty:
            return index_matches
        candidates = self.postings.meet(lookups.where("NOT decided"))
        candidates = candidates.selectExpr(
            *columns, "plain", "simple", _RECORD_LOOKUP_KEY_EXPR
        )
        candidates = measure(candidates, odd="count_if(NOT (plain AND simple))")
        pairs = self.records.meet(candidates).select(
            *candidates.rows.columns, "metadata"
        )
        verified = verify_filter_matches(
            pairs, filter_terms.metrics["levels"], candidates.metrics["odd"] > 0
        )
        return index_matches.union(verified.select(columns))

    def _visits(self, filter_terms: Measured) -> Measured:
        """Return one row per filter and postings lookup key (``shelf``) of its rarest term."""
        term_keys = measure(
            filter_terms.rows.selectExpr(
                *FILTER_KEY, "decided", "plain simple", _TERM_LOOKUP_KEY_EXPR
            )
        )
        term_stats = self.terms.meet(
            Measured(term_keys.rows.select("shelf").distinct(), term_keys.size)
        )
        with_stats = join_facts(
            term_keys.rows,
            term_stats,
            ["shelf"],
            spread_by="metadata_filter",
            how="left",
        )
        rarest_terms = first_row_per_key(
            with_stats, FILTER_KEY, "holders NULLS FIRST, shelf"
        )
        lookups = rarest_terms.selectExpr(
            "*", "explode(sequence(0L, parts - 1)) AS part"
        )
        lookups = lookups.selectExpr(
            *FILTER_KEY, "decided", "simple", _part_lookup_key_expr("part")
        )
        return measure(lookups, "decided", "NOT decided")


def _build_storage_tables(vectors: DataFrame) -> dict[str, DataFrame]:
    """Build the tables defined in ``_SCHEMAS``."""
    postings = extract_metadata_terms(vectors).rows.selectExpr(
        _TERM_LOOKUP_KEY_EXPR, "vector_id", "plain"
    )
    agg_exprs = expr("count(*) AS holders"), expr(
        f"ceil(count(*) / {SHELF_POSTINGS}) AS parts"
    )
    term_stats = measure(postings.groupBy("shelf").agg(*agg_exprs), "parts > 1")
    with_stats = join_facts(
        postings,
        term_stats.where("parts > 1"),
        ["shelf"],
        spread_by="vector_id",
        how="left",
    )
    salted_key_expr = _part_lookup_key_expr("pmod(xxhash64(vector_id), nvl(parts, 1))")
    return {
        "records": vectors.selectExpr(_RECORD_LOOKUP_KEY_EXPR, "metadata", "embedding"),
        "terms": term_stats.rows,
        "postings": with_stats.selectExpr(salted_key_expr, "vector_id", "plain"),
    }


def _part_lookup_key_expr(part: str) -> str:
    return f"concat(shelf, ':', string({part})) AS shelf"
