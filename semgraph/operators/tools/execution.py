"""Execute a log of tool calls as a few set-based jobs.

All writes are applied first and keep their sequence numbers. Each read then uses its own sequence
number as ``as_of`` and sees exactly the writes before it, so the results match those of sequential
execution.
"""

from collections.abc import Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from semgraph.functions.ids import derived_id
from semgraph.functions.vectors import is_nonzero
from semgraph.model import DIMENSION, ENTITY_KEY, Graph, Screened, Store
from semgraph.operators import hybrid
from semgraph.operators.graph.changes import (
    create_entities,
    create_relationships,
    ensure_created_seq,
)
from semgraph.operators.graph.similarity import neighbor_overlap
from semgraph.operators.graph.traversal import (
    get_search_key,
    resolve_depth,
    with_neighbor_records,
)
from semgraph.operators.keyed import first_row_per_key, join_facts
from semgraph.operators.namespaces import drop_namespaces
from semgraph.operators.tools.outcomes import resolve_step_outcomes
from semgraph.operators.vector import changes
from semgraph.operators.vector.history import (
    build_version_history,
    get_visible_versions,
)
from semgraph.runtime import run_concurrently, prepare_skew_join_side, materialize

SEARCH_TOOLS = ("vector_nearest_neighbors", "vector_query_by_id", "cross_join_query")
_STEP_PATH_EXPR = "array_join(CAST(path AS array<string>), '.') AS step"
_VERTEX_JSON_EXPR = (
    "to_json(struct(node_key, entity_id AS id, name, description, entity_type AS type))"
)


class ExecutionResult(NamedTuple):
    """The updated store, and each step's ``outcome`` with a JSON ``result`` or an ``error``.

    A high-degree vertex has too many neighbors for one value, so 'graph_neighbors' steps and
    'cross_join_query' hits report only a neighbor count in the result. The records are in
    ``neighbors``, keyed by step, hit ``rank`` (if any) and ``neighbor_no``.
    """

    store: Store
    results: DataFrame
    neighbors: DataFrame


def execute(
    calls: DataFrame,
    store: Store,
    tables: Mapping[str, hybrid.RelationalTable],
    dim: int = DIMENSION,
) -> ExecutionResult:
    """Execute distinct calls in ``call_id`` order, and batch operations in list order.

    ``step`` is empty for a top-level call, '2' for its second operation and '2.1' for the first
    operation nested in that one. An error aborts its batch unless ``continue_on_error`` is set;
    earlier writes are not rolled back.
    """
    spark = calls.sparkSession
    steps = resolve_step_outcomes(calls, store.spaces, tables, dim)
    run = steps.where("outcome = 'ok'").selectExpr(
        "*", "seq AS request_id", "seq AS as_of"
    )
    graph, (items, history) = run_concurrently(
        spark,
        partial(_apply_graph_writes, store, run),
        partial(_apply_vector_writes, store, run, dim),
    )
    (neighbors, search_results), *other_results = run_concurrently(
        spark,
        partial(_run_searches, run, graph, history, tables),
        partial(_build_similarity_results, run, graph),
        partial(_build_lookup_results, run, graph, history),
        partial(_build_write_results, run, graph, store.vectors, items),
    )
    step_results = _union([search_results, *other_results]).toDF("seq", "result")
    default_result = f"""CASE WHEN tool = 'create_db' THEN to_json(struct(db_id))
                         WHEN tool = 'delete_db' THEN to_json(struct(db_id AS deleted))
                         WHEN tool IN {SEARCH_TOOLS} THEN '[]' ELSE 'null' END"""
    results = steps.join(step_results, "seq", "left").selectExpr(
        "call_id",
        _STEP_PATH_EXPR,
        "tool",
        "outcome",
        "error",
        f"IF(outcome = 'ok', coalesce(result, {default_result}), NULL) AS result",
    )
    requests = _filter_by_tools(run, "graph_neighbors", "cross_join_query")
    requests = requests.selectExpr("request_id", "call_id", _STEP_PATH_EXPR)
    step_neighbors = join_facts(
        neighbors, requests, ["request_id"], spread_by="rank, neighbor_no"
    )
    step_neighbors = step_neighbors.select(
        "call_id", "step", "rank", "neighbor_no", "neighbor.*"
    )
    return ExecutionResult(
        _build_final_store(store, calls, run, graph, items.rows),
        results,
        step_neighbors,
    )


def _filter_by_tools(run: DataFrame, *tools: str) -> DataFrame:
    return run.where(f"tool IN ({', '.join(map(repr, tools))})")


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)


def _vector_json_expr(fields: str, metadata: str = "nvl(metadata, 'null')") -> str:
    """Build SQL for a JSON object of the non-null ``fields`` and the verbatim metadata."""
    return f"""concat('{{"metadata":', {metadata}, ',', substr(to_json(struct({fields})), 2))"""


def _apply_graph_writes(store: Store, run: DataFrame) -> Graph:
    entities = _filter_by_tools(run, "graph_create_entity").selectExpr(
        "seq",
        "db_id",
        "'create_entity' AS op",
        "id AS entity_id",
        "name",
        "description",
    )
    # Sequence numbers from an earlier log are not comparable with those in this one.
    nodes = store.nodes.drop("created_seq")
    edges = store.edges.drop("created_seq")
    nodes = _checkpoint_new_rows(nodes, create_entities(nodes, entities))
    relationships = _filter_by_tools(run, "graph_create_relationship").withColumn(
        "rel_id", derived_id("call_id", "place")
    )
    relationships = relationships.selectExpr(
        "seq",
        "db_id",
        "'create_relationship' AS op",
        "source_id AS entity_id",
        "target_id",
        "relation",
        "coalesce(properties['id'], rel_id) AS rel_id",
        "map_entries(properties) AS props",
    )
    updated_edges = create_relationships(Graph(nodes, edges), relationships)
    return Graph(nodes, _checkpoint_new_rows(edges, updated_edges))


def _checkpoint_new_rows(existing: DataFrame, updated: DataFrame) -> DataFrame:
    """Return the updated table, checkpointing only its new rows."""
    return ensure_created_seq(existing).unionByName(
        materialize(updated.where("created_seq IS NOT NULL"))
    )


def _apply_vector_writes(
    store: Store, run: DataFrame, dim: int
) -> tuple[Screened, DataFrame]:
    """Return the validated items of all vector writes and the resulting version history."""
    call_columns = ("seq AS call_id", "db_id")
    single_adds = _filter_by_tools(run, "vector_add").selectExpr(
        *call_columns,
        "seq",
        "'upsert' AS op",
        "id AS vector_id",
        "query_vector AS embedding",
        "metadata",
    )
    batch_adds = (
        _filter_by_tools(run, "vector_batch_add")
        .selectExpr("call_id", "place", "seq", "db_id", "upsert", "posexplode(items)")
        .withColumn("fresh_id", derived_id("call_id", "place", "pos"))
        .withColumnRenamed("col", "item")
        .selectExpr(
            *call_columns,
            "seq + pos",
            "IF(upsert, 'upsert', 'insert')",
            "coalesce(nullif(item.id, ''), fresh_id)",
            "item.vector",
            "item.metadata",
        )
    )
    batch_deletes = (
        _filter_by_tools(run, "vector_batch_delete")
        .selectExpr(*call_columns, "posexplode(ids)")
        .selectExpr(
            "call_id", "db_id", "call_id + pos", "'delete'", "col", "NULL", "NULL"
        )
    )
    items = changes.validate_items(
        _union([single_adds, batch_adds, batch_deletes]), dim=dim
    )
    flagged_items = changes.with_existence_flag(store.vectors, items.rows)
    effective_items = materialize(flagged_items.where("op != 'insert' OR NOT present"))
    return items, build_version_history(store.vectors, effective_items)


def _build_write_results(
    run: DataFrame, graph: Graph, vectors: DataFrame, items: Screened
) -> DataFrame:
    entities = graph.nodes.where("created_seq IS NOT NULL").selectExpr(
        "created_seq", _VERTEX_JSON_EXPR
    )
    edges = first_row_per_key(
        graph.edges.where("created_seq IS NOT NULL"), ["created_seq"], "src, dst"
    )
    edges = edges.selectExpr(
        "created_seq",
        """to_json(struct(edge_key, rel_id AS id, src, dst, label AS relation,
                          map_from_entries(props) AS properties))""",
    )
    add_results = _filter_by_tools(run, "vector_add").selectExpr(
        "seq", _vector_json_expr("id", "nvl(metadata, '{}')")
    )
    counts = changes.compute_batch_counts(vectors, items).withColumnRenamed(
        "call_id", "seq"
    )
    batch_steps = _filter_by_tools(
        run, "vector_batch_add", "vector_batch_delete"
    ).select("seq", "tool")
    batch_results = batch_steps.join(counts, "seq", "left").fillna(0)
    batch_results = batch_results.selectExpr(
        "seq",
        """IF(tool = 'vector_batch_add',
              to_json(struct(inserted, updated, errors)), to_json(struct(deleted)))""",
    )
    return materialize(_union([entities, edges, add_results, batch_results]))


def _build_lookup_results(
    run: DataFrame, graph: Graph, history: DataFrame
) -> DataFrame:
    entity_lookups = _filter_by_tools(run, "graph_get_entity").selectExpr(
        "seq", "db_id", "id AS entity_id"
    )
    matched = graph.entities.join(entity_lookups, ENTITY_KEY, "left_semi")
    earliest = prepare_skew_join_side(
        first_row_per_key(matched, ENTITY_KEY, "created_seq NULLS FIRST, node_key")
    )
    entities = entity_lookups.join(earliest, ENTITY_KEY).where(
        "nvl(created_seq < seq, true)"
    )
    vector_lookups = _filter_by_tools(run, "vector_get").select(
        "seq", "db_id", "id", "include_vector"
    )
    vector_json = _vector_json_expr(
        "vector_id AS id, IF(include_vector, embedding, NULL) AS vector"
    )
    vectors = get_visible_versions(vector_lookups, history, "id").join(
        vector_lookups, "seq"
    )
    return materialize(
        entities.selectExpr("seq", _VERTEX_JSON_EXPR).union(
            vectors.selectExpr("seq", vector_json)
        )
    )


def _build_similarity_results(run: DataFrame, graph: Graph) -> DataFrame:
    pairs = resolve_depth(
        _filter_by_tools(run, "graph_similarity"), "similarity"
    ).selectExpr(
        "as_of", "db_id", "entity_a AS entity_id", "entity_b AS other_id", "depth"
    )
    return materialize(
        neighbor_overlap(graph, pairs).selectExpr("as_of", "string(similarity)")
    )


def _run_searches(
    run: DataFrame,
    graph: Graph,
    history: DataFrame,
    tables: Mapping[str, hybrid.RelationalTable],
) -> tuple[DataFrame, DataFrame]:
    """Return neighbor records for steps and hits, using one traversal, and the steps' results."""
    hits = hybrid.search_filtered_hits(
        _build_hybrid_queries(run, history), history, tables
    )
    traversals = resolve_depth(
        _filter_by_tools(run, "graph_neighbors"), "neighbors"
    ).fillna({"relation": ""})
    hit_key = ["request_id", "rank"]
    request_columns = ["request_id", *get_search_key(hits)]
    requests = hits.select("rank", *request_columns).unionByName(
        traversals.select(request_columns), allowMissingColumns=True
    )
    neighbors = with_neighbor_records(graph, requests.where("entity_id IS NOT NULL"))
    neighbors = materialize(neighbors.select(*hit_key, "neighbor_no", "neighbor"))
    counts = neighbors.groupBy(hit_key).agg(F.max("neighbor_no").alias("neighbors"))
    traversal_results = counts.where("rank IS NULL").selectExpr(
        "request_id", "to_json(struct(neighbors))"
    )

    table_fields = "".join(f", {name}_row" for name in tables)
    hit_json = _vector_json_expr(
        f"vector_id AS id, rank, score, embedding AS vector, neighbors{table_fields}"
    )
    sorted_hits = f"sort_array(collect_list(struct(rank, {hit_json} AS hit))).hit"
    result_json = expr(f"concat('[', array_join({sorted_hits}, ','), ']')")
    search_results = (
        hits.join(counts, hit_key, "left").groupBy("request_id").agg(result_json)
    )
    return neighbors.where("neighbor_no > 0"), materialize(
        search_results.union(traversal_results)
    )


def _build_hybrid_queries(run: DataFrame, history: DataFrame) -> DataFrame:
    """Express all searches as hybrid queries; plain vector searches have no table or neighbors."""
    is_hybrid = "tool = 'cross_join_query'"
    by_id = "tool = 'vector_query_by_id'"
    requests = _filter_by_tools(run, *SEARCH_TOOLS).selectExpr(
        *"seq request_id as_of db_id k include_vector conditions depth relation".split(),
        f"{by_id} AS anchored",
        f"IF({by_id}, id, source_id) AS source_id",
        f"IF({by_id}, NULL, query_vector) AS query_vector",
        f"IF({is_hybrid}, NULL, metadata_filter) AS metadata_filter",
        f"IF({is_hybrid}, join_table, NULL) AS join_table",
        f"IF({is_hybrid}, include_neighbors, false) AS include_neighbors",
    )
    source_vectors = get_visible_versions(
        requests.where("query_vector IS NULL"), history, "source_id"
    )
    resolved = requests.join(source_vectors, "seq", "left").selectExpr(
        "* EXCEPT (query_vector, vector_id, embedding, metadata)",
        "coalesce(query_vector, embedding) AS query_vector",
        "IF(anchored, vector_id, NULL) AS exclude_id",
    )
    return materialize(hybrid.with_defaults(resolved).where(is_nonzero("query_vector")))


def _build_final_store(
    store: Store, calls: DataFrame, run: DataFrame, graph: Graph, items: DataFrame
) -> Store:
    new_namespaces = (
        _filter_by_tools(run, "create_db")
        .select("call_id", "db_id")
        .join(calls, "call_id")
    )
    updated_store = Store(
        store.spaces.unionByName(
            new_namespaces.selectExpr("db_id", "sent_at AS created_at"), True
        ),
        graph.nodes.drop("created_seq"),
        graph.edges.drop("created_seq"),
        changes.replay_items(store.vectors, items).drop("fresh_seq"),
    )
    return drop_namespaces(updated_store, _filter_by_tools(run, "delete_db"))
