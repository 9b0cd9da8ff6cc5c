"""Hybrid search: vector retrieval with relational filtering and graph neighbour enrichment.

A request has ``request_id``, ``db_id``, a ``query_vector`` or a fallback ``source_id``, and these
optional settings: ``k``, ``include_vector``, ``join_table`` with its ``conditions``, and
``include_neighbors`` with ``depth`` and ``relation``.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from semgraph.functions.ids import IDENTIFIER_PATTERN
from semgraph.functions.vectors import clamped_k, query_validation_error
from semgraph.model import DIMENSION, MAX_DEPTH, VECTOR_KEY, Screened
from semgraph.operators.graph.traversal import with_neighbor_keys, with_neighbor_records
from semgraph.operators.graph.walks import Searchable
from semgraph.operators.keyed import join_facts
from semgraph.operators.vector.index import VectorIndex
from semgraph.operators.vector.knn import nearest
from semgraph.operators.vector.search import with_source_vector
from semgraph.runtime import prepare_skew_join_side, materialize

_SETTING_COLUMNS = [
    "db_id",
    "join_table",
    "conditions",
    "include_neighbors",
    "depth",
    "relation",
]


@dataclass(frozen=True)
class RelationalTable:
    """A table with at most one row per lower-case UUID in ``id_column``.

    Rows are scoped by namespace if there is a ``db_id`` column, and shared by all otherwise.
    Conditions can filter on the remaining columns, whose values are compared as strings.
    """

    rows: DataFrame
    id_column: str = "id"

    @property
    def fields(self) -> list[str]:
        return [
            name for name in self.rows.columns if name not in ("db_id", self.id_column)
        ]

    def attach(self, hits: DataFrame, struct_col: str) -> DataFrame:
        """Left-join the row for each ``vector_id`` as ``struct_col``, null if unmatched."""
        struct_fields = ", ".join(
            f"`{column}`" for column in (self.id_column, *self.fields)
        )
        lookup = self.rows.selectExpr(
            *self._scope,
            f"`{self.id_column}` AS vector_id",
            f"struct({struct_fields}) AS {struct_col}",
        )
        return hits.join(lookup, ["vector_id", *self._scope], "left")

    def eligible(self, queries: DataFrame, table_name: str) -> DataFrame:
        """Return every matching ``vector_id`` for each ``selection`` queried on this table.

        Each row generates one join key per set of filtered columns, so the conditions can be
        evaluated with an equi-join.
        """
        keys = [*self._scope, "join_table"]
        id_expr = f"`{self.id_column}` AS vector_id"
        column_sets = queries.groupBy(*keys).agg(
            expr("collect_set(sort_array(conditions.key)) sets")
        )
        rows = self.rows.selectExpr(
            *self._scope, f"'{table_name}' join_table", id_expr, "struct(*) row"
        )
        pairs_expr = (
            f"transform(names, key -> struct(key, {self.as_text('row')}[key] AS value))"
        )
        row_keys = (
            join_facts(rows, column_sets, keys, spread_by="vector_id")
            .selectExpr("*", "explode(sets) AS names")
            .selectExpr(
                *self._scope,
                "vector_id",
                f"{_selection_key_expr(pairs_expr)} AS selection",
            )
        )
        query_keys = queries.select("db_id", "selection").distinct()
        return join_facts(
            row_keys, query_keys, [*self._scope, "selection"], spread_by="vector_id"
        )

    def as_text(self, struct_col: str) -> str:
        """Build SQL converting the joined row to a map of filterable column names to strings."""
        entries = ", ".join(
            f"'{field}', string({struct_col}.`{field}`)" for field in self._filterable
        )
        return f"IF({struct_col} IS NULL, NULL, CAST(map({entries}) AS map<string, string>))"

    def lacks(self, names_expr: str) -> str:
        """Build SQL testing whether the array ``names_expr`` names a non-filterable column."""
        return f"size(array_except({names_expr}, array({', '.join(map(repr, self._filterable))}))) > 0"

    @property
    def _scope(self) -> list[str]:
        return ["db_id"] if "db_id" in self.rows.columns else []

    @property
    def _filterable(self) -> list[str]:
        return [field for field in self.fields if is_identifier(field)]


def is_identifier(name: str) -> bool:
    return re.fullmatch(IDENTIFIER_PATTERN, name) is not None


def hybrid_search(
    requests: DataFrame,
    graph: Searchable,
    vectors: DataFrame,
    tables: Mapping[str, RelationalTable],
    *,
    filter_first: bool = False,
    index: VectorIndex | None = None,
    records: bool = False,
    dim: int = DIMENSION,
) -> Screened:
    """Run a hybrid search for distinct requests, rejecting invalid ones with a reason.

    By default the ``k`` nearest vectors are post-filtered, so fewer may remain; ``filter_first``
    pre-filters to return ``k`` matching hits. With an ``index`` the search is approximate.
    A hit has ``rank``, ``vector_id``, ``score``, ``metadata``, ``embedding``, ``neighbor_keys``
    and a struct ``<table>_row`` per table, which is null unless the request joined that table.
    ``records`` returns one row per ``neighbor`` instead of the keys, which suits large hubs.
    """
    resolved = with_source_vector(requests, vectors, "embedding AS source_vector")
    query_vector = coalesce("query_vector", "source_vector")
    normalized = with_defaults(resolved).withColumns(
        {"query_vector": query_vector, "reason": get_request_error(tables)}
    )
    reason = coalesce(
        "reason",
        expr("IF(query_vector IS NULL, 'unknown_source', NULL)"),
        query_validation_error("query_vector", dim),
    )
    validated = materialize(
        normalized.withColumn("reason", reason).drop("source_vector", "metadata_filter")
    )
    queries, rejected = Screened.by_reason(validated)
    hits = search_filtered_hits(
        queries, vectors, tables, filter_first=filter_first, index=index
    )
    with_neighbors = with_neighbor_records if records else with_neighbor_keys
    hits = with_neighbors(graph, hits).drop(
        *_SETTING_COLUMNS, "entity_id", "k", "as_of"
    )
    return Screened(hits, rejected.select("request_id", "db_id", "reason"))


def with_defaults(requests: DataFrame) -> DataFrame:
    """Fill in defaults for missing request settings."""
    return requests.withColumns(
        {
            "k": clamped_k(),
            "join_table": expr("nullif(join_table, '')"),
            "conditions": expr("coalesce(conditions, array())"),
            "include_neighbors": expr("coalesce(include_neighbors, true)"),
            "depth": expr("coalesce(depth, 1)"),
            "relation": expr("coalesce(relation, '')"),
        }
    )


def get_request_error(tables: Mapping[str, RelationalTable]) -> Column:
    """Return a request's error code from checks independent of stored data, or null if valid."""
    for name, table in tables.items():
        if not (is_identifier(name) and is_identifier(table.id_column)):
            raise ValueError(f"not a plain identifier: {name!r} or {table.id_column!r}")
    matches_identifier = rf"RLIKE r'\A{IDENTIFIER_PATTERN}\z'"
    table_cases = " ".join(
        f"WHEN join_table = '{name}'"
        f" THEN IF({table.lacks('conditions.key')}, 'unknown_column', NULL)"
        for name, table in tables.items()
    )
    return expr(f"""
        CASE WHEN query_vector IS NULL AND source_id IS NULL THEN 'no_query'
             WHEN depth NOT BETWEEN 1 AND {MAX_DEPTH} THEN 'bad_depth'
             WHEN nvl(join_table, '') = '' THEN NULL
             WHEN join_table NOT {matches_identifier} THEN 'bad_table_name'
             WHEN exists(conditions, c -> c.key NOT {matches_identifier}) THEN 'bad_column_name'
             {table_cases}
             ELSE 'unknown_table' END""")


def search_filtered_hits(
    queries: DataFrame,
    vectors: DataFrame,
    tables: Mapping[str, RelationalTable],
    *,
    filter_first: bool = False,
    index: VectorIndex | None = None,
) -> DataFrame:
    """Return filtered hits for validated requests whose defaults and query vectors are resolved.

    Each hit also serves as a neighbour query; ``entity_id`` is null if none were requested.
    """
    keep_cols = [
        *_SETTING_COLUMNS,
        *(["as_of"] if "as_of" in queries.columns else []),
        "metadata",
        "embedding",
    ]
    if filter_first and tables:
        if index is not None:
            raise ValueError("filtering first needs the exact search")
        hits = _search_prefiltered(queries, vectors, tables, keep_cols)
    else:
        hits = (
            index.nearest(queries, keep=keep_cols)
            if index
            else nearest(queries, vectors, keep=keep_cols)
        )
    for name, table in tables.items():
        row_col = f"{name}_row"
        joins_table = f"join_table <=> '{name}'"
        meets_conditions = (
            f"forall(conditions, c -> {table.as_text(row_col)}[c.key] = c.value)"
        )
        hits = (
            table.attach(hits, row_col)
            .where(
                f"NOT {joins_table} OR ({row_col} IS NOT NULL AND {meets_conditions})"
            )
            .withColumn(row_col, expr(f"IF({joins_table}, {row_col}, NULL)"))
        )
    return materialize(
        hits.selectExpr("*", "IF(include_neighbors, vector_id, NULL) AS entity_id")
    )


def _search_prefiltered(
    queries: DataFrame,
    vectors: DataFrame,
    tables: Mapping[str, RelationalTable],
    keep_cols: list[str],
) -> DataFrame:
    """Search only the vectors matching each ``selection`` (a table and a set of conditions)."""
    selection_expr = (
        f"nvl2(join_table, {_selection_key_expr('sort_array(conditions)')}, '')"
    )
    queries = queries.where(
        "join_table IS NULL OR forall(conditions, c -> c.value IS NOT NULL)"
    )
    queries = queries.withColumn("selection", expr(selection_expr))
    candidates = vectors.withColumn("selection", lit(""))
    for name, table in tables.items():
        eligible = table.eligible(queries.where(col("join_table") == name), name)
        candidates = candidates.unionByName(
            vectors.join(prepare_skew_join_side(eligible), VECTOR_KEY)
        )
    return nearest(queries, candidates, keep=keep_cols, scope=["db_id", "selection"])


def _selection_key_expr(pairs_expr: str) -> str:
    """Build SQL for a join key encoding ``join_table`` and sorted (column, value) pairs."""
    encoded_pair = "concat_ws(' ', pair.key, nvl(length(pair.value), -1), pair.value)"
    return (
        f"concat_ws(' ', join_table, transform({pairs_expr}, pair -> {encoded_pair}))"
    )
