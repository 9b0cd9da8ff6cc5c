"""Batch lookups and searches of vertices and edges for DataFrames of requests.

Optional filters become join keys: each stored row is exploded into every combination of its values
and a wildcard. A request therefore joins only to matching rows, never to its whole namespace.
"""

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from semgraph.functions.pairs import sorted_pairs
from semgraph.model import ENTITY_KEY, Graph, filter_entities, filter_types
from semgraph.operators.blocks import BlockedInput, SaltedTable, Tiling
from semgraph.operators.keyed import (
    PARTIAL_LIMIT,
    first_row_per_key,
    with_running_aggregate,
    counter_bucket_exprs,
    top_n_per_key,
)
from semgraph.runtime import (
    Measured,
    prepare_skew_join_side,
    measure,
    repartition_small_scan,
)

DEFAULT_MAX_ROWS = 50
BLOCK_ROWS = 32768

ENTITY_COLUMNS = ["node_key", "entity_id", "name", "description", "entity_type"]


def get_entities(nodes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the first entity matching each request's ``entity_id``, or nulls if none matches."""
    return _join_first_match(requests, filter_entities(nodes), "entity_id", "node_key")


def get_types(nodes: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the first type matching each request's ``name``, or nulls if none matches."""
    types = filter_types(nodes).selectExpr("db_id", "name", "node_key")
    return _join_first_match(requests, types, "name", "node_key")


def get_relationships(edges: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the first edge matching each request's ``rel_id``, or nulls if none matches."""
    normalized_edges = edges.withColumn("props", sorted_pairs("props"))
    return _join_first_match(requests, normalized_edges, "rel_id", "edge_key")


def find_entities(nodes: DataFrame, requests: DataFrame) -> DataFrame:
    """Find up to ``max_rows`` entities matching all filters of each request, ranked by ``slot``.

    ``name`` and ``entity_type`` must match exactly, and ``phrase`` must be a substring of the
    description. The entities with the smallest keys are returned, ranked in key order.
    """
    # Wrap the filters in structs for a null-safe join, since an omitted filter is null.
    search_key = ["db_id", "scope", "text"]
    keyed_requests = requests.selectExpr(
        "request_id",
        "db_id",
        "struct(name, entity_type) AS scope",
        "struct(phrase) AS text",
        f"coalesce(max_rows, {DEFAULT_MAX_ROWS}) AS max_rows",
    ).where("max_rows > 0")
    distinct_searches = keyed_requests.groupBy(*search_key).agg(
        expr("max(max_rows) AS room")
    )
    searches = measure(
        distinct_searches.selectExpr(
            "*", "text.phrase", "monotonically_increasing_id() AS search"
        ),
        most="coalesce(max(room), 1)",
    )
    scopes = ", ".join(
        f"struct({name_expr} AS name, {type_expr} AS entity_type)"
        for name_expr in ("name", "string(NULL)")
        for type_expr in ("entity_type", "string(NULL)")
    )
    candidates = filter_entities(nodes).selectExpr(
        "db_id",
        f"explode(array_distinct(array({scopes}))) AS scope",
        "node_key",
        "description",
    )
    scope_matches = candidates.join(
        searches.for_join.where("nvl(phrase, '') = ''"), ["db_id", "scope"]
    ).where("phrase IS NULL OR description IS NOT NULL")
    matches = scope_matches.select("search", "node_key").union(
        _find_phrase_matches(searches, candidates)
    )
    ranked_matches = _assign_result_slots(matches, searches.metrics["most"])
    request_limits = keyed_requests.join(searches.for_join, search_key).select(
        "request_id", "search", "max_rows"
    )
    return (
        ranked_matches.join(request_limits, "search")
        .where("slot <= max_rows")
        .join(nodes, "node_key")
        .selectExpr("request_id", "slot", *ENTITY_COLUMNS)
    )


def find_relationships(graph: Graph, requests: DataFrame) -> DataFrame:
    """Find edges between entities by ``entity_id``, ``other_id`` and ``relation``.

    A null or empty filter is a wildcard. Each edge is matched in both directions (self-loops only
    once), and ``forward`` marks the stored direction.
    """
    filters = {"entity_id": "from_id", "other_id": "to_id", "relation": "label"}
    pattern = ", ".join(f"nullif({column}, '') AS {column}" for column in filters)
    salted_requests = SaltedTable(
        requests.selectExpr("request_id", "db_id", f"struct({pattern}) AS pattern"),
        ["db_id", "pattern"],
        "request_id",
    )
    requested_ids = salted_requests.rows.selectExpr(
        "db_id", "explode(array(pattern.entity_id, pattern.other_id)) AS entity_id"
    )
    # Null out unrequested ids so that most edges explode into only two rows per direction.
    endpoints = graph.entities.join(
        prepare_skew_join_side(
            requested_ids.distinct().selectExpr("*", "entity_id AS named")
        ),
        ENTITY_KEY,
        "left",
    )
    edges = repartition_small_scan(graph.edges, "edge_key")
    for endpoint in ("src", "dst"):
        edges = edges.join(
            endpoints.selectExpr(f"node_key AS {endpoint}", f"named AS {endpoint}_id"),
            endpoint,
        )
    directions = [
        f"struct({a} AS from_key, {b} AS to_key, {a}_id AS from_id, {b}_id AS to_id)"
        for a, b in (("src", "dst"), ("dst", "src"))
    ]
    candidates = edges.selectExpr(
        "*", f"inline(slice(array({', '.join(directions)}), 1, IF(src = dst, 1, 2)))"
    )
    for column, edge_column in filters.items():
        match_values = (
            f"IF({edge_column} IS NULL, array(NULL), array(NULL, {edge_column}))"
        )
        candidates = candidates.selectExpr("*", f"explode({match_values}) AS {column}")
    matched = salted_requests.join(
        candidates.selectExpr("*", f"struct({', '.join(filters)}) AS pattern")
    )
    orientation = ["from_key", "to_key", "from_key = src AS forward"]
    return matched.selectExpr("request_id", "edge_key", *orientation, "label", "rel_id")


def _join_first_match(
    requests: DataFrame, rows: DataFrame, column: str, order: str
) -> DataFrame:
    join_key = [column, "db_id"]
    request_keys = requests.selectExpr("request_id", *join_key)
    first_matches = first_row_per_key(
        rows.join(request_keys, join_key, "left_semi"), join_key, order
    )
    return request_keys.join(prepare_skew_join_side(first_matches), join_key, "left")


def _find_phrase_matches(searches: Measured, candidates: DataFrame) -> DataFrame:
    """Find the first ``room`` entities per tile whose description contains each search's phrase."""
    has_phrase = "phrase != ''"
    group_exprs = ["db_id", "to_json(scope) AS scope"]
    phrases = searches.rows.where(has_phrase).selectExpr(
        *group_exprs, "search", "phrase", "room"
    )
    descriptions = (
        candidates.where("description != ''")
        .join(searches.for_join.where(has_phrase), ["db_id", "scope"], "left_semi")
        .selectExpr(*group_exprs, "node_key", "description")
    )
    inputs = BlockedInput(phrases, "search", BLOCK_ROWS), BlockedInput(
        descriptions, "node_key", BLOCK_ROWS
    )
    return Tiling(*inputs, ["db_id", "scope"]).apply(
        _match_phrases_in_tile, "search bigint, node_key bigint"
    )


def _match_phrases_in_tile(searches: pa.Table, entities: pa.Table) -> pa.Table:
    """Match all phrases in a single scan of each description using Aho-Corasick."""
    automaton = ahocorasick.Automaton()
    for index, phrase in enumerate(searches["phrase"].to_pylist()):
        automaton.add_word(phrase, index)
    automaton.make_automaton()
    search_ids = searches["search"].to_pylist()
    remaining = searches["room"].to_pylist()
    entities = entities.sort_by("node_key")
    matches = {"search": [], "node_key": []}
    for key, text in zip(
        entities["node_key"].to_pylist(), entities["description"].to_pylist()
    ):
        for index in {index for _, index in automaton.iter(text) if remaining[index]}:
            remaining[index] -= 1
            matches["search"].append(search_ids[index])
            matches["node_key"].append(key)
    return pa.table(matches)


def _assign_result_slots(matches: DataFrame, most: int) -> DataFrame:
    if most <= PARTIAL_LIMIT:
        return top_n_per_key(matches, ["search"], "node_key", most, "slot")
    window_kwargs = {
        "keys": ["search"],
        "order": ["node_key"],
        "slices": counter_bucket_exprs("node_key"),
    }
    ranked = with_running_aggregate(matches, "earlier", "sum", "1", **window_kwargs)
    top_matches = ranked.where(f"earlier < {most}")
    return top_matches.selectExpr("search", "node_key", "int(earlier + 1) AS slot")
