"""Jobs that combine vectors, the people table and the graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from semgraph.functions.vectors import clamped_k
from semgraph.model import filter_entities
from semgraph.operators import context, hybrid
from semgraph.operators.vector.index import VectorIndex
from semgraph.operators.vector.knn import HIT_COLUMNS
from semgraph.operators.vector.search import build_anchor_queries
from semgraph.plans.vector_reads import get_unfiltered_queries
from semgraph.sources.tables import Tables
from semgraph.sources.versions import VersionedFolder

_PERSON_COLUMNS = ["people_row.region", "people_row.role"]


def get_joinable_tables(tables: Tables) -> dict[str, hybrid.RelationalTable]:
    """Return the relational tables that requests may reference."""
    return {
        "people": hybrid.RelationalTable(tables.read("people"), id_column="person_id")
    }


def hybrid_search(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Find similar vectors, apply a relational post-filter and add their graph neighbours.

    Writes rejected requests and their rejection reasons to ``refused``.
    """
    hits = _run_search(Tables(spark, data_dir), VersionedFolder(spark, out_dir))
    return hits.selectExpr(
        *HIT_COLUMNS, "metadata", *_PERSON_COLUMNS, "embedding", "neighbor_keys"
    )


def hybrid_filter_first(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run hybrid search with the relational filter before top-k selection, so ``k`` hits remain."""
    hits = _run_search(
        Tables(spark, data_dir), VersionedFolder(spark, out_dir), filter_first=True
    )
    return hits.selectExpr(*HIT_COLUMNS, *_PERSON_COLUMNS, "neighbor_keys")


def hybrid_search_approx(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run approximate hybrid search on the vector index in ``out_dir``, building it if missing."""
    tables = Tables(spark, data_dir)
    folder = VersionedFolder(spark, out_dir)
    hits = _run_search(
        tables, folder, index=VectorIndex.open_or_build(folder, tables.vectors)
    )
    return hits.selectExpr("request_id", "vector_id", "score", "neighbor_keys")


def first_match_context(
    spark: SparkSession, data_dir: str, region: str = "north", k: int = 5
) -> DataFrame:
    """Return the top person in ``region`` among each query's ``k`` hits, with graph context."""
    tables = Tables(spark, data_dir)
    queries = get_unfiltered_queries(tables).withColumn("k", clamped_k(str(int(k))))
    people = tables.read("people").where(col("region") == region)
    eligible = people.withColumnRenamed("person_id", "vector_id")
    top_hits = context.best_match_context(
        queries, tables.graph, tables.vectors, eligible
    )
    return top_hits.selectExpr(
        "request_id", "matches", "vector_id", "score", "role", "neighbor_keys"
    )


def hybrid_explain_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each anchor's search hits, with a shortest path between the anchor and each hit."""
    tables = Tables(spark, data_dir)
    hits_with_paths = context.explain_hits(
        _build_anchor_queries(tables), tables.graph, tables.vectors
    )
    return hits_with_paths.selectExpr(*HIT_COLUMNS, "hops", "node_keys", "labels")


def hit_overlap_rerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerank each anchor's search hits by their neighbour overlap with the anchor."""
    tables = Tables(spark, data_dir)
    ranked = context.rerank_by_overlap(
        _build_anchor_queries(tables), tables.graph, tables.vectors
    )
    return ranked.selectExpr(
        "request_id", "vector_id", "score", "vector_rank", "overlap", "rank"
    )


def neighborhood_vector_search(
    spark: SparkSession, data_dir: str, relation: str = "WORKS_WITH"
) -> DataFrame:
    """Find each anchor's graph neighbourhood along ``relation``, ranked by vector similarity."""
    tables = Tables(spark, data_dir)
    hits = context.search_neighborhood(
        _build_anchor_queries(tables), tables.graph, tables.vectors, relation
    )
    return hits.selectExpr(*HIT_COLUMNS, "hops")


def relationship_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight every relationship by the cosine similarity of its endpoints' vectors."""
    tables = Tables(spark, data_dir)
    weighted_edges = context.add_relationship_similarity(tables.graph, tables.vectors)
    return weighted_edges.selectExpr("edge_key", "db_id", "label", "similarity")


def store_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cross-table id inconsistencies that make hybrid search drop or duplicate context."""
    tables = Tables(spark, data_dir)
    return context.audit_id_consistency(
        filter_entities(tables.nodes), tables.vectors, tables.read("people")
    )


def _run_search(tables: Tables, folder: VersionedFolder, **options) -> DataFrame:
    requests = tables.calls("search_requests", "hybrid")
    hits, rejected = hybrid.hybrid_search(
        requests, tables.graph, tables.vectors, get_joinable_tables(tables), **options
    )
    folder.commit({"refused": rejected})
    return hits


def _build_anchor_queries(tables: Tables) -> DataFrame:
    requests = tables.calls("search_requests", "by_id")
    return build_anchor_queries(
        requests.select("request_id", "db_id", "source_id", "k"), tables.vectors
    )
