"""Additional operators that combine graph, vector and relational data.

Vectors join to entities on an exact match of ``vector_id`` and ``entity_id``. *Anchor* queries
come from ``search.build_anchor_queries`` and search for vectors similar to a stored vector.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from semgraph.functions.ids import canonical_id
from semgraph.functions.vectors import is_nonzero
from semgraph.model import ENTITY_KEY, HAS_TYPE, MAX_K, VECTOR_KEY, Graph
from semgraph.operators.graph.landmarks import find_landmarks, surroundings
from semgraph.operators.graph.paths import shortest_paths, with_path_values
from semgraph.operators.graph.similarity import neighbor_overlap
from semgraph.operators.graph.traversal import with_neighbor_keys
from semgraph.operators.keyed import first_row_per_key, top_n_per_key
from semgraph.operators.vector.knn import candidates, nearest
from semgraph.operators.vector.search import with_pair_similarity
from semgraph.runtime import prepare_skew_join_side, materialize

_ANCHOR_KEY = ["exclude_id", "db_id"]


def best_match_context(
    queries: DataFrame, graph: Graph, vectors: DataFrame, eligible: DataFrame
) -> DataFrame:
    """Return each query's top hit in ``eligible``, its neighbors and the eligible hit count."""
    request_window = "OVER (PARTITION BY request_id)"
    top_hits = (
        nearest(queries, vectors, keep=["db_id"])
        .join(eligible, VECTOR_KEY)
        .selectExpr(
            "*",
            f"int(count(*) {request_window}) AS matches",
            f"min(rank) {request_window} AS top",
        )
        .where("rank = top")
        .selectExpr("*", "vector_id AS entity_id", "'' AS relation", "1 AS depth")
    )
    return with_neighbor_keys(graph, materialize(top_hits))


def explain_hits(
    anchor_queries: DataFrame, graph: Graph, vectors: DataFrame, depth: int = 3
) -> DataFrame:
    """Return each hit with a shortest path from its anchor, as ``node_keys`` and ``labels``.

    Type edges are excluded because a shared type does not explain a match.
    """
    filtered_graph = Graph(graph.nodes, graph.edges.where(f"label != '{HAS_TYPE}'"))
    paths = shortest_paths(
        filtered_graph, _search_anchor_neighbors(anchor_queries, vectors, depth)
    )
    labels = filtered_graph.edges.selectExpr("edge_key AS key", "label AS value")
    return with_path_values(paths, "edge_keys", labels, "labels")


def rerank_by_overlap(
    anchor_queries: DataFrame, graph: Graph, vectors: DataFrame
) -> DataFrame:
    """Rerank hits by the ``overlap`` between their direct neighbors and the anchor's."""
    scored = neighbor_overlap(
        graph, _search_anchor_neighbors(anchor_queries, vectors, depth=1)
    )
    renamed = scored.withColumnsRenamed(
        {"rank": "vector_rank", "similarity": "overlap"}
    )
    return top_n_per_key(renamed, ["request_id"], "overlap DESC, vector_rank", MAX_K)


def search_neighborhood(
    anchor_queries: DataFrame,
    graph: Graph,
    vectors: DataFrame,
    relation: str,
    depth: int = 2,
) -> DataFrame:
    """Find the ``k`` nearest vectors among the entities within ``depth`` hops of the anchor.

    Small neighborhoods are scored pairwise. A landmark's neighborhood is shared by all anchors
    that reach it, so their queries run against it in one batch, as if it were a separate table.
    """
    filtered_graph = Graph(graph.nodes, graph.edges.where(col("label") == relation))
    graph_requests = anchor_queries.selectExpr(
        "db_id", "exclude_id AS entity_id", f"{depth} AS depth"
    )
    landmarks = find_landmarks(filtered_graph, graph_requests)
    neighborhoods = surroundings(filtered_graph, graph_requests, landmarks)
    anchors = neighborhoods.searches.for_join.selectExpr(
        "search", "db_id", "entity_id AS exclude_id"
    )
    candidate_pairs = materialize(
        _get_reached_vector_ids(
            graph, neighborhoods.listed.join(anchors, "search"), *_ANCHOR_KEY
        )
        .where("vector_id != exclude_id")
        .join(vectors, VECTOR_KEY, "left_semi")
    )
    nonzero_vectors = vectors.where(is_nonzero("embedding"))
    scored = (
        with_pair_similarity(
            candidate_pairs, nonzero_vectors, "vector_id", "exclude_id"
        )
        .where("similarity IS NOT NULL")
        .selectExpr(
            *_ANCHOR_KEY, "vector_id", "round(1 - similarity, 6) AS score", "hops"
        )
    )
    if not landmarks.is_empty:
        anchor_landmarks = neighborhoods.gates.drop("db_id").join(anchors, "search")
        scored = (
            scored.union(
                _search_landmark_balls(
                    anchor_queries,
                    anchor_landmarks,
                    neighborhoods.balls,
                    graph,
                    vectors,
                )
            )
            .groupBy(*_ANCHOR_KEY, "vector_id")
            .agg(expr("min(score) AS score"), expr("min(hops) AS hops"))
        )
    ranked = top_n_per_key(scored, _ANCHOR_KEY, "score, vector_id", MAX_K)
    requests = anchor_queries.select("request_id", *_ANCHOR_KEY, "k")
    return requests.join(prepare_skew_join_side(ranked), _ANCHOR_KEY).where("rank <= k")


def add_relationship_similarity(graph: Graph, vectors: DataFrame) -> DataFrame:
    """Return each edge between entities with the ``similarity`` of its endpoints' vectors."""
    vector_ids = vectors.selectExpr("db_id", "vector_id AS entity_id", "vector_id")
    endpoints = graph.entities.join(vector_ids, ENTITY_KEY, "left")
    endpoints = prepare_skew_join_side(endpoints.select("node_key", "vector_id"))
    edges = graph.edges.select("edge_key", "db_id", "label", "src", "dst")
    for endpoint in ("src", "dst"):
        edges = edges.join(endpoints.toDF(endpoint, f"{endpoint}_id"), endpoint)
    return with_pair_similarity(materialize(edges), vectors, "src_id", "dst_id")


def audit_id_consistency(
    entities: DataFrame, vectors: DataFrame, people: DataFrame
) -> DataFrame:
    """Report ids that are inconsistent across the three tables, one row per ``finding``."""
    id_occurrences = (
        entities.where("entity_id IS NOT NULL")
        .selectExpr("db_id", "entity_id AS id", "'entity' AS source")
        .union(vectors.selectExpr("db_id", "vector_id", "'vector'"))
        .union(people.selectExpr("db_id", "person_id", "'person'"))
    )
    checks = {
        "duplicate_entity": "vertices > 1",
        "entity_without_vector": "vertices > 0 AND NOT is_vector",
        "case_mismatch": "vertices > 0 AND NOT is_vector AND lower_is_vector",
        "vector_without_entity": "is_vector AND vertices = 0",
        "person_without_vector": "is_person AND NOT is_vector",
    }
    findings_sql = ", ".join(
        f"IF({condition}, '{finding}', NULL)" for finding, condition in checks.items()
    )
    return (
        id_occurrences.groupBy("db_id", "id")
        .agg(
            expr("count_if(source = 'entity') AS vertices"),
            expr("any(source = 'vector') AS is_vector"),
            expr("any(source = 'person') AS is_person"),
        )
        .withColumn("vector_id", coalesce(canonical_id("id"), "id"))
        .join(
            vectors.selectExpr(*VECTOR_KEY, "true AS lower_is_vector"),
            VECTOR_KEY,
            "left",
        )
        .selectExpr(
            "db_id",
            "id",
            f"explode(array_compact(array({findings_sql}))) AS finding",
            "vertices",
        )
    )


def _search_anchor_neighbors(
    anchor_queries: DataFrame, vectors: DataFrame, depth: int
) -> DataFrame:
    hits = nearest(anchor_queries, vectors, keep=["db_id", "exclude_id"])
    return materialize(
        hits.selectExpr(
            "*", "exclude_id AS entity_id", "vector_id AS other_id", f"{depth} AS depth"
        )
    )


def _get_reached_vector_ids(
    graph: Graph, reached_nodes: DataFrame, *keys: str
) -> DataFrame:
    """Return the distinct entity ids reached per key, each with its minimum hop count."""
    ids = graph.entities.selectExpr("node_key AS node", "entity_id AS vector_id")
    return (
        reached_nodes.join(ids, "node")
        .groupBy(*keys, "vector_id")
        .agg(expr("min(hops) AS hops"))
    )


def _search_landmark_balls(
    anchor_queries: DataFrame,
    anchor_landmarks: DataFrame,
    neighborhoods: DataFrame,
    graph: Graph,
    vectors: DataFrame,
) -> DataFrame:
    """Return each anchor's top hits in every landmark neighborhood it reaches.

    These always include the anchor's overall top hits across those neighborhoods.
    """
    scope = ["landmark", "radius"]
    neighborhood_vectors = (
        _get_reached_vector_ids(graph, neighborhoods, "db_id", "landmark", "depth")
        .join(vectors, VECTOR_KEY)
        .selectExpr("*", "hops AS onward", "explode(sequence(hops, depth)) AS radius")
    )
    queries = anchor_landmarks.join(
        first_row_per_key(anchor_queries, _ANCHOR_KEY, "k DESC"), _ANCHOR_KEY
    )
    hits = candidates(
        queries,
        neighborhood_vectors,
        by=_ANCHOR_KEY,
        keep=["hops", "onward"],
        scope=scope,
    ).rows
    return hits.selectExpr(*_ANCHOR_KEY, "vector_id", "score", "hops + onward")
