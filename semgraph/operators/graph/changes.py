"""Apply logs of write calls to a graph using set-based operations instead of sequential replay.

Each new row stores the sequence number of the call that created it in ``created_seq``, which is
null for stored rows. A call only affects rows created before it, so the final graph is determined
by the *latest* delete of each id and the *latest* update of each field. Both can be computed as
aggregations, regardless of how many calls reference the same id.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from semgraph.functions.pairs import PAIRS_TYPE
from semgraph.model import ENTITY, ENTITY_KEY, HAS_TYPE, TYPE, Graph, Screened
from semgraph.operators.blocks import SaltedTable
from semgraph.operators.keyed import with_running_aggregate, with_surrogate_keys
from semgraph.operators.namespaces import with_namespace_exists
from semgraph.runtime import run_concurrently, prepare_skew_join_side, materialize
from semgraph.sources.tables import filter_by_op

# Required arguments for each operation.
REQUIRED_ARGUMENTS = {
    "create_entity": ("entity_id", "name"),
    "update_entity": ("entity_id",),
    "delete_entity": ("entity_id",),
    "upsert_person": ("entity_id",),
    "create_type": ("name",),
    "delete_type": ("name",),
    "assign_type": ("entity_id", "name"),
    "create_relationship": ("entity_id", "target_id", "relation"),
    "update_relationship": ("rel_id",),
    "delete_relationship": ("rel_id",),
}
# Maps each updatable entity property to its column.
ENTITY_PROPERTIES = {
    "name": "name",
    "description": "description",
    "type": "entity_type",
}

REL_KEY = ["rel_id", "db_id"]

# Calls reference a vertex by a lookup id (``handle``): an entity's id or a type's name.
_LOOKUP_ID_EXPR = f"""CASE label WHEN '{ENTITY}' THEN 'entity:' || entity_id
                         WHEN '{TYPE}' THEN 'type:' || name END"""
_LOOKUP_KEY = ["handle", "db_id"]
_ENDPOINT_EXPRS = {
    "create_relationship": {
        "src": "'entity:' || entity_id",
        "dst": "'entity:' || target_id",
    },
    "assign_type": {"src": "'entity:' || entity_id", "dst": "'type:' || name"},
}


def validate_graph_calls(
    calls: DataFrame, namespaces: DataFrame | None = None
) -> Screened:
    """Separate valid calls from those with an unknown op, unknown namespace or missing argument."""
    missing_conditions = {"relation": "nvl(relation, '') = ''"}
    missing_cases = " ".join(
        f"WHEN op = '{op}' AND {missing_conditions.get(name, f'{name} IS NULL')} THEN 'missing_{name}'"
        for op, names in REQUIRED_ARGUMENTS.items()
        for name in names
    )
    reason = expr(
        f"""CASE WHEN op NOT IN {tuple(REQUIRED_ARGUMENTS)} THEN 'unknown_op'
                             WHEN NOT listed THEN 'unknown_namespace' {missing_cases} END"""
    )
    checked = (
        with_namespace_exists(calls, namespaces)
        .withColumn("reason", reason)
        .drop("listed")
    )
    return Screened.by_reason(materialize(checked))


def ensure_created_seq(df: DataFrame) -> DataFrame:
    """Add a null ``created_seq`` column if it is missing."""
    if "created_seq" in df.columns:
        return df
    return df.selectExpr("*", "bigint(NULL) AS created_seq")


def build_new_entities(calls: DataFrame) -> DataFrame:
    """Build vertex rows from 'create_entity' calls, without surrogate keys."""
    return filter_by_op(calls, "create_entity").selectExpr(
        "db_id",
        f"'{ENTITY}' AS label",
        "entity_id",
        "name",
        "description",
        "string(NULL) AS entity_type",
        "seq AS created_seq",
    )


def create_entities(nodes: DataFrame, calls: DataFrame) -> DataFrame:
    """Add one entity per distinct call, even if its id already exists."""
    return _add_vertices(nodes, build_new_entities(calls), stored=nodes)


def create_types(nodes: DataFrame, calls: DataFrame) -> DataFrame:
    """Add the requested types that do not already exist in their namespace."""
    return _add_vertices(
        nodes, _filter_missing_types(_build_new_types(calls), nodes), stored=nodes
    )


def update_entities(nodes: DataFrame, calls: DataFrame) -> DataFrame:
    """Set the fields in ``props`` on every entity matching a call's id; null clears a field."""
    updates = (
        _get_latest_property_values(filter_by_op(calls, "update_entity"), ENTITY_KEY)
        .where(f"key IN {tuple(ENTITY_PROPERTIES)}")
        .groupBy(*ENTITY_KEY, expr(f"'{ENTITY}' AS label"))
        .agg(expr("map_from_entries(collect_list(struct(key, last))) AS updates"))
    )
    nodes = ensure_created_seq(nodes)
    updated_columns = {
        column: expr(
            f"IF({_created_before_expr(f'updates.{key}.seq')}, updates.{key}.value, {column})"
        )
        for key, column in ENTITY_PROPERTIES.items()
    }
    joined = nodes.join(prepare_skew_join_side(updates), [*ENTITY_KEY, "label"], "left")
    return joined.withColumns(updated_columns).selectExpr(*nodes.columns)


def delete_vertices(graph: Graph, calls: DataFrame) -> Graph:
    """Delete entities by id and types by name, along with their incident edges."""
    deleted_nodes = _join_deletes(graph.nodes, _get_latest_deletes(calls), "left_semi")
    deleted_nodes = prepare_skew_join_side(deleted_nodes.select("node_key"))
    return Graph(
        graph.nodes.join(deleted_nodes, "node_key", "left_anti"),
        _detach(graph.edges, deleted_nodes),
    )


def build_new_relationships(graph: Graph, calls: DataFrame) -> DataFrame:
    """Build edge rows from 'create_relationship' calls, without surrogate keys."""
    return _resolve_endpoints(graph, calls, "create_relationship").selectExpr(
        "db_id",
        "src",
        "dst",
        "relation AS label",
        "rel_id",
        "filter(coalesce(props, array()), entry -> entry.value IS NOT NULL) AS props",
        "seq AS created_seq",
    )


def create_relationships(graph: Graph, calls: DataFrame) -> DataFrame:
    """Link every entity with ``entity_id`` to every one with ``target_id``; return all edges."""
    return _add_edges(
        graph.edges, build_new_relationships(graph, calls), stored=graph.edges
    )


def assign_types(graph: Graph, calls: DataFrame) -> DataFrame:
    """Link entities to types by name, skipping existing assignments; return all edges."""
    first_calls = calls.groupBy("op", *ENTITY_KEY, "name").agg(expr("min(seq) AS seq"))
    type_edges = graph.edges.where(f"label = '{HAS_TYPE}'")
    new_assignments = _resolve_endpoints(graph, first_calls, "assign_type").join(
        type_edges, ["src", "dst"], "left_anti"
    )
    return _add_edges(
        graph.edges, _build_type_edges(new_assignments), stored=graph.edges
    )


def find_calls_missing_endpoints(graph: Graph, calls: DataFrame, op: str) -> DataFrame:
    """Return the 'create_relationship' or 'assign_type' calls with an unknown source or target."""
    calls = filter_by_op(calls, op)
    endpoints = _ENDPOINT_EXPRS[op]
    existing_ids = prepare_skew_join_side(
        _find_endpoint_vertices(graph, calls, op)
        .selectExpr(*_LOOKUP_KEY, "true")
        .distinct()
    )
    keyed_calls = calls.withColumns(
        {endpoint: expr(lookup_expr) for endpoint, lookup_expr in endpoints.items()}
    )
    for endpoint in endpoints:
        keyed_calls = keyed_calls.join(
            existing_ids.toDF(endpoint, "db_id", f"has_{endpoint}"),
            [endpoint, "db_id"],
            "left",
        )
    return keyed_calls.where("has_src IS NULL OR has_dst IS NULL").selectExpr(
        *calls.columns, "IF(has_src, 'unknown_target', 'unknown_source') AS reason"
    )


def update_relationships(edges: DataFrame, calls: DataFrame) -> DataFrame:
    """Set ``props`` on every edge matching a call's ``rel_id``; null removes a property."""
    updates = (
        _get_latest_property_values(filter_by_op(calls, "update_relationship"), REL_KEY)
        .groupBy(*REL_KEY)
        .agg(
            expr(
                "sort_array(collect_list(struct(key, last.value, last.seq))) AS updates"
            )
        )
    )
    edges = ensure_created_seq(edges)
    merged_props = """concat(
        filter(coalesce(props, array()), own -> NOT array_contains(updates.key, own.key)),
        transform(filter(updates, u -> u.value IS NOT NULL), u -> struct(u.key, u.value)))"""
    return (
        edges.join(prepare_skew_join_side(updates), REL_KEY, "left")
        .withColumn(
            "updates", expr(f"filter(updates, u -> {_created_before_expr('u.seq')})")
        )
        .withColumn("props", expr(f"IF(updates IS NULL, props, {merged_props})"))
        .selectExpr(*edges.columns)
    )


def delete_relationships(edges: DataFrame, calls: DataFrame) -> DataFrame:
    """Delete every edge matching a call's ``rel_id``."""
    deletes = (
        filter_by_op(calls, "delete_relationship")
        .groupBy(expr("db_id AS in_db"), expr("rel_id AS named"))
        .agg(expr("max(seq) AS seq"))
    )
    join_condition = expr(
        f"db_id = in_db AND rel_id = named AND {_created_before_expr('seq')}"
    )
    return ensure_created_seq(edges).join(
        prepare_skew_join_side(deletes), join_condition, "left_anti"
    )


def replay_vertex_changes(nodes: DataFrame, calls: DataFrame) -> DataFrame:
    """Apply any mix of distinct, valid calls to the vertices, as if executed sequentially."""
    deletes = _get_latest_deletes(calls)
    remaining_nodes, entities, types = (
        _join_deletes(df, deletes, "left_anti")
        for df in (nodes, build_new_entities(calls), _build_new_types(calls))
    )
    new_nodes = entities.unionByName(
        _filter_missing_types(types, remaining_nodes), allowMissingColumns=True
    )
    return update_entities(
        _add_vertices(remaining_nodes, new_nodes, stored=nodes), calls
    )


def replay_changes(graph: Graph, calls: DataFrame) -> Graph:
    """Apply any mix of distinct, valid calls to the graph, as if executed sequentially.

    An edge is kept only if both endpoints are, so calls are resolved against the final vertices.
    """
    updated_graph = Graph(
        materialize(replay_vertex_changes(graph.nodes, calls)), graph.edges
    )
    deleted_nodes = graph.nodes.select("node_key").join(
        updated_graph.nodes, "node_key", "left_anti"
    )
    deleted_keys, new_edges = run_concurrently(
        calls.sparkSession,
        lambda: prepare_skew_join_side(deleted_nodes),
        lambda: materialize(build_new_relationships(updated_graph, calls)),
    )
    lifetimes = _compute_type_edge_lifetimes(
        ensure_created_seq(graph.edges).unionByName(new_edges, True), calls
    )
    already_assigned = expr(
        f"""src = link_src AND dst = link_dst AND {_created_before_expr("seq")}
                        AND nvl(seq < deleted_seq, true)"""
    )
    new_type_edges = _build_type_edges(
        _resolve_endpoints(updated_graph, calls, "assign_type").join(
            lifetimes, already_assigned, "left_anti"
        )
    )
    edges = _add_edges(
        _detach(graph.edges, deleted_keys),
        new_edges.unionByName(new_type_edges),
        graph.edges,
    )
    return Graph(
        updated_graph.nodes,
        update_relationships(delete_relationships(edges, calls), calls),
    )


def _created_before_expr(seq: str) -> str:
    """Build a SQL predicate checking that ``seq`` is not null and the row was created before it."""
    return f"({seq} IS NOT NULL AND (created_seq IS NULL OR created_seq < {seq}))"


def _get_latest_property_values(calls: DataFrame, keys: list[str]) -> DataFrame:
    entries = calls.selectExpr(*keys, "seq", "inline(props)")
    return entries.groupBy(*keys, "key").agg(
        expr("max_by(struct(seq, value), seq) AS last")
    )


def _get_latest_deletes(calls: DataFrame) -> DataFrame:
    lookup_expr = (
        "IF(op = 'delete_type', 'type:' || name, 'entity:' || entity_id) AS named"
    )
    deletes = filter_by_op(calls, "delete_entity", "delete_type")
    return prepare_skew_join_side(
        deletes.groupBy(expr("db_id AS in_db"), expr(lookup_expr)).agg(
            expr("max(seq) AS seq")
        )
    )


def _join_deletes(nodes: DataFrame, deletes: DataFrame, how: str) -> DataFrame:
    join_condition = expr(
        f"db_id = in_db AND {_LOOKUP_ID_EXPR} = named AND {_created_before_expr('seq')}"
    )
    return ensure_created_seq(nodes).join(deletes, join_condition, how)


def _detach(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = edges.join(vertices, expr(f"{endpoint} = node_key"), "left_anti")
    return edges


def _build_new_types(calls: DataFrame) -> DataFrame:
    return filter_by_op(calls, "create_type").selectExpr(
        "db_id",
        f"'{TYPE}' AS label",
        "string(NULL) AS entity_id",
        "name",
        "string(NULL) AS description",
        "seq AS created_seq",
    )


def _filter_missing_types(types: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep the earliest new type per namespace and name, excluding those already in ``nodes``."""
    deduplicated = types.groupBy(types.columns[:-1]).agg(
        expr("min(created_seq) AS created_seq")
    )
    return deduplicated.join(
        nodes.where(f"label = '{TYPE}'"), ["db_id", "name"], "left_anti"
    )


def _add_vertices(
    nodes: DataFrame, new_nodes: DataFrame, stored: DataFrame
) -> DataFrame:
    keyed = with_surrogate_keys(new_nodes, "node_key", ["created_seq"], stored)
    return nodes.unionByName(keyed, allowMissingColumns=True)


def _add_edges(edges: DataFrame, new_edges: DataFrame, stored: DataFrame) -> DataFrame:
    keyed = with_surrogate_keys(
        new_edges, "edge_key", ["created_seq", "src", "dst"], stored
    )
    return edges.unionByName(keyed, allowMissingColumns=True)


def _find_endpoint_vertices(graph: Graph, calls: DataFrame, op: str) -> DataFrame:
    """Return the vertices that the calls reference as a source or target."""
    referenced_ids = calls.selectExpr(
        "db_id", f"explode(array({', '.join(_ENDPOINT_EXPRS[op].values())})) AS handle"
    )
    vertices = ensure_created_seq(graph.nodes).selectExpr(
        "db_id", f"{_LOOKUP_ID_EXPR} AS handle", "node_key", "created_seq"
    )
    return vertices.join(referenced_ids, _LOOKUP_KEY, "left_semi")


def _resolve_endpoints(graph: Graph, calls: DataFrame, op: str) -> DataFrame:
    """Return one row per ``op`` call and matching (``src``, ``dst``) pair created before it."""
    calls = filter_by_op(calls, op)
    salted_vertices = SaltedTable(
        _find_endpoint_vertices(graph, calls, op), _LOOKUP_KEY, "node_key"
    )
    for endpoint, lookup_expr in _ENDPOINT_EXPRS[op].items():
        matched = salted_vertices.join(
            calls.selectExpr("*", f"{lookup_expr} AS handle")
        ).where(_created_before_expr("seq"))
        calls = matched.selectExpr(*calls.columns, f"node_key AS {endpoint}")
    return calls


def _build_type_edges(assignments: DataFrame) -> DataFrame:
    deduplicated = assignments.groupBy("db_id", "src", "dst").agg(
        expr("min(seq) AS created_seq")
    )
    return deduplicated.selectExpr(
        "*",
        f"'{HAS_TYPE}' AS label",
        "string(NULL) AS rel_id",
        f"CAST(array() AS {PAIRS_TYPE}) AS props",
    )


def _compute_type_edge_lifetimes(edges: DataFrame, calls: DataFrame) -> DataFrame:
    """Compute each type edge's validity interval, ending at the next delete of its ``rel_id``."""
    type_edges = edges.where(f"label = '{HAS_TYPE}'").selectExpr(
        *REL_KEY, "src AS link_src", "dst AS link_dst", "created_seq"
    )
    deletes = filter_by_op(calls, "delete_relationship").selectExpr(
        *REL_KEY, "seq", "seq AS deletion"
    )
    events = (
        type_edges.where("rel_id IS NOT NULL")
        .selectExpr("*", f"coalesce(created_seq, {-(2**63)}) AS seq")
        .unionByName(
            deletes.join(type_edges, REL_KEY, "left_semi"), allowMissingColumns=True
        )
    )
    with_next_delete = with_running_aggregate(
        events, "deleted_seq", "min", "deletion", keys=REL_KEY, backwards=True
    )
    lifetimes = type_edges.where("rel_id IS NULL").unionByName(
        with_next_delete.where("deletion IS NULL"), True
    )
    return lifetimes.select("link_src", "link_dst", "created_seq", "deleted_seq")
